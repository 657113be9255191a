"""Token files, packing and SentencePiece encoding against the libraries."""

import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

import corpus_pipeline
from dialmart.llm.packing import STEPS, pack_documents, packed_sequences, plan_sequences
from dialmart.llm.piece_encoding import PieceEncoder, encode_pieces
from dialmart.llm.token_files import SequenceFile, read_token_files, write_token_files
from dialmart.llm.word_tokens import WordEncoder
from tests.llm.texts import frame, odd_texts, prose, tokenizer

WORDS, PIECES, END = "word_bpe_49k.json", "piece_bpe_32k.model", 2


@cache
def word_tokenizer():
    return Tokenizer.from_file(tokenizer(WORDS))


def wanted_ids(text):
    return word_tokenizer().encode(text or "", add_special_tokens=False).ids + [END]


def random_texts(seed, count):
    rng = random.Random(seed)
    parts = [*"abIthe.,'!?0é ü\n\t", " ", "  ", "İ", "ß", "가", "́", "the", "ing", "▁", "==", "🙂", "'s"]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(count)]


def test_words_are_encoded_as_whole_texts_are():
    texts = [t or "" for t in odd_texts()] + random_texts(1, 3000)
    ids, counts = WordEncoder(tokenizer(WORDS), END).encode(pa.array(texts))
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [wanted_ids(t) for t in texts[:20]] + [
        x.ids + [END] for x in word_tokenizer().encode_batch(texts[20:], add_special_tokens=False)]


def test_pieces_are_those_of_the_library():
    encoder = PieceEncoder(tokenizer(PIECES))
    texts = [t or "" for t in odd_texts()] + random_texts(2, 3000)
    ids, counts = encoder.encode(pa.array(texts))
    found = [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]
    assert found == [x + [END] for x in encoder.model.encode(texts)]


def test_piece_encoding_of_a_table_keeps_its_other_columns(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer(PIECES))
    texts = odd_texts()
    rows = encode_pieces(frame(spark, texts).withColumnRenamed("source", "IDS"), tokenizer(PIECES)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = model.encode(row.text or "") + [END]
        assert row.ids == ids and row.decoded == model.decode(ids) and row.text == texts[row.doc_id]


def test_token_files_hold_the_stream_in_order_of_ids(spark, tmp_path):
    texts = [(7 * i % 12, t) for i, t in enumerate(odd_texts())] + [(3, "again"), (None, "no id")]
    files = write_token_files(frame(spark, texts), str(tmp_path / "ids"), tokenizer(WORDS), END, length=64, files=3)
    rows = read_token_files(files).orderBy("start").collect()
    ordered = sorted(texts, key=lambda x: (x[0] is not None, x[0] or 0, x[1] or ""))
    assert [r.id for r in rows] == [i for i, _ in ordered]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == [wanted_ids(t) for _, t in ordered]
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    for file in files.collect():
        opened = SequenceFile(file.file)
        masks = [opened.sequence(k)[1] for k in range(-(-file.file_tokens // 64))]
        assert sum(int(m.sum()) for m in masks) == file.file_tokens and all(len(m) == 64 for m in masks)


def test_no_documents_give_no_files_and_no_sequences(spark, tmp_path):
    empty = frame(spark, ["x"]).where("doc_id < 0")
    assert write_token_files(empty, str(tmp_path / "none"), tokenizer(WORDS), END).count() == 0
    assert pack_documents(empty, tokenizer(WORDS), END).count() == 0


def test_packed_pieces_fill_sequences_without_gaps(spark):
    texts = [*odd_texts(), *(prose(k, 20 + 37 * k % 700) for k in range(200))]
    rows = pack_documents(frame(spark, texts), tokenizer(WORDS), END, window=512).collect()
    ids, places = {}, {}
    for r in rows:
        ids.setdefault(r.id, wanted_ids(texts[r.id]))
        part = np.array(ids[r.id][r.start:r.start + r.length], "<u4")
        assert r.doc_tokens == len(ids[r.id]) and r.ids == part.tobytes()
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum(map(len, ids.values())) and len(ids) == len(texts)
    for parts in places.values():
        ends = np.cumsum([0, *(n for _, n in sorted(parts))])
        assert [o for o, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 512
    assert len(places) <= 1.03 * sum(map(len, ids.values())) / 512 + 1


def test_packed_sequences_hold_their_documents_ids(spark):
    texts = [prose(k, 40 + k) for k in range(30)]
    for row in packed_sequences(frame(spark, texts), tokenizer(WORDS), END, window=256).collect():
        wanted = [i for d in row.documents for i in wanted_ids(texts[d.id])[d.start:d.start + d.length]]
        assert np.frombuffer(row.ids, "<u4").tolist() == wanted


def test_pipeline_ends_with_the_token_ids_of_each_document(spark):
    texts = [prose(k, 40 + k) for k in range(5)]
    rows = corpus_pipeline.packed_sequences(spark, frame(spark, texts), "").collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in rows} == {k: wanted_ids(t) for k, t in enumerate(texts)}


@pytest.mark.parametrize("histogram", [{}, {1: 1}, {STEPS: 5}, {200: 7, 56: 9, 3: 1000}, {129: 50}])
def test_a_plan_uses_every_length_up(histogram):
    counts = np.zeros(STEPS + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    used = np.zeros(STEPS + 1, np.int64)
    for pattern, repeats in plan_sequences(counts):
        assert sum(pattern) <= STEPS
        np.add.at(used, pattern, repeats)
    assert (used == counts).all()
