"""The checksums and digests that the corpus jobs report, computed text by text."""

import re
import zlib
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from dialmart.llm import jobs
from tests.llm.texts import frame, odd_texts, prose, tokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COPIED = prose(7, 120)
TEXTS = [*odd_texts(), COPIED, f"{prose(8, 30)} {COPIED}", prose(9, 9000)]


def digest(data) -> str:
    return sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    frame(spark, TEXTS).write.parquet(str(folder / "documents.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def word_ids():
    encoder = Tokenizer.from_file(tokenizer(jobs.WORD_TOKENIZER))
    return [np.array(encoder.encode(t or "", add_special_tokens=False).ids + [jobs.END_ID], "<u4") for t in TEXTS]


def test_token_files_report_places_and_checksums(spark, tables, word_ids):
    starts = np.cumsum([0, *map(len, word_ids)])
    assert sorted(tuple(r)[:4] for r in jobs.token_file_index(spark, tables).collect()) == [
        (i, starts[i], len(ids), zlib.crc32(ids.tobytes())) for i, ids in enumerate(word_ids)]


def test_packed_pieces_report_checksums_and_fill_their_sequences(spark, tables, word_ids):
    pieces = jobs.packed_documents(spark, tables).collect()
    assert all(p.ids_crc32 == zlib.crc32(word_ids[p.doc_id][p.start:p.start + p.length].tobytes())
               and p.doc_tokens == len(word_ids[p.doc_id]) for p in pieces)
    for group, start in (("doc_id", "start"), ("sequence_id", "offset")):  # no gap and no overlap
        ends = {}
        for p in sorted(pieces, key=lambda p: (p[group], p[start])):
            assert p[start] == ends.get(p[group], 0)
            ends[p[group]] = p[start] + p.length
        assert group == "doc_id" and ends == {i: len(ids) for i, ids in enumerate(word_ids)} or max(ends.values()) <= 4096


def test_piece_digests_are_those_of_the_library(spark, tables):
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer(jobs.PIECE_MODEL))
    ids = [library.encode(t or "", add_eos=True) for t in TEXTS]
    assert sorted(tuple(r)[:4] for r in jobs.piece_encoded_documents(spark, tables).collect()) == [
        (i, len(x), digest(" ".join(map(str, x))), digest(library.decode(x))) for i, x in enumerate(ids)]


def test_digests_of_what_removals_keep(spark, tables):
    seen, passages = set(), []
    for i, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            gone |= set(range(at, at + 20)) if window in seen else set()
            seen.add(window)
        passages.append((i, len(words), len(gone), digest(" ".join(w for k, w in enumerate(words) if k not in gone))))
    assert sum(row[2] > 0 for row in passages) >= 3
    assert sorted(tuple(r)[:4] for r in jobs.documents_without_passages(spark, tables).collect()) == passages

    data = [(t or "").encode() for t in TEXTS]
    places = {}
    for i, text in enumerate(data):
        for at in range(len(text) - 399):
            places.setdefault(text[at:at + 400], []).append((i, at))
    gone = [np.zeros(len(text) + 1, bool) for text in data]
    for found in places.values():
        for i, at in found if len(found) > 1 else []:
            gone[i][at:at + 400] = True
    spans = [int((g[:-1] & ~np.roll(g, 1)[:-1]).sum()) for g in gone]
    assert sorted(tuple(r)[:5] for r in jobs.documents_without_repeats(spark, tables).collect()) == [
        (i, len(text), int(g.sum()), n, digest(bytes(np.frombuffer(text, np.uint8)[~g[:-1]])))
        for i, (text, g, n) in enumerate(zip(data, gone, spans))]
