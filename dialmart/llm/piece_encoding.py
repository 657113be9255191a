"""Encoding and decoding with a merge-type SentencePiece model.

A merge-type encoding is the one sequence of pieces in which every two
neighbours, merged again from their characters, come out as themselves.  So it
is found by walking the text from left to right: take the longest piece that
fits and agrees with the piece before, and step back when nothing fits.  A
position from which the text cannot be finished is never tried again, so the
walk takes time in proportion to the text.

The model must leave texts as they are but for marking spaces, as the identity
normaliser with a leading space mark does.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from dialmart.llm.remembered import RememberedIds
from dialmart.llm.text import append_columns, lists, offsets, run_sums

SPACE = "▁"
#: Stands before a part that no space precedes.
JOINED = "\0"
#: Characters of distinct text parts a worker remembers before it starts afresh.
REMEMBERED = 6 << 20


class PieceEncoder:
    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        model = self.model
        if model.normalize(" a\tb ") != f"{SPACE}{SPACE}a\tb{SPACE}":
            raise ValueError("the model changes texts before it encodes them")
        self.pieces = {
            model.id_to_piece(i): i for i in range(model.get_piece_size())
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        self.scores = {piece: model.get_score(i) for piece, i in self.pieces.items()}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(SPACE in p.lstrip(SPACE) for p in self.pieces):
            raise ValueError("the model has pieces that reach over a space")
        self.lines_apart = not any("\n" in p for p in self.pieces if len(p) > 1)
        self.found = ahocorasick.Automaton()
        for piece in self.pieces:
            self.found.add_word(piece, len(piece))
        self.found.make_automaton()
        self.agreeing: dict[tuple[str, str], bool] = {}
        self.known = RememberedIds([model.eos_id()], REMEMBERED)

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging: best score first, then leftmost."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def agree(self, before: str, piece: str) -> bool:
        """Whether two neighbours come out as themselves when merged again."""
        pair = before, piece
        if pair not in self.agreeing:
            if len(self.agreeing) > 1 << 20:
                self.agreeing.clear()
            self.agreeing[pair] = self.merged(before + piece) == [x for x in pair if x]
        return self.agreeing[pair]

    def split(self, text: str) -> list[str]:
        """The merge-type encoding of a text, as pieces and unknown characters."""
        fitting = [[1] for _ in text]  # lengths of the pieces from each position, ascending
        for last, length in self.found.iter(text):
            if length > 1:
                fitting[last + 1 - length].append(length)
        failed = bytearray(len(text) + 1)
        path, at = [""], 0
        untried = [fitting[0][:]] if text else []
        while at < len(text):
            while untried[-1]:
                length = untried[-1].pop()
                piece = text[at:at + length]
                if not failed[at + length] and self.agree(path[-1], piece):
                    path.append(piece)
                    at += length
                    untried.append(fitting[at][:] if at < len(text) else [])
                    break
            else:
                failed[at] = 1
                untried.pop()
                at -= len(path.pop())
        return path[1:]

    def encode_part(self, text: str) -> list[int]:
        ids = []
        for piece in self.split(text):
            known = self.pieces.get(piece)
            ids += [known] if known is not None else [self.bytes[b] for b in piece.encode()]
        return ids

    def entries(self, parts: list[str], spell) -> np.ndarray:
        new = [p for p in dict.fromkeys(parts) if p not in self.known.entries]
        self.known.add(new, [self.encode_part(spell(p)) for p in new])
        return self.known.find(parts)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids end to end, and each text's number of ids.  The end id
        closes every text; an empty text has it alone."""
        self.known.make_room()
        rare = pc.match_substring_regex(texts, f"  |^ | $|{SPACE}|{JOINED}").to_numpy(zero_copy_only=False)
        if not self.lines_apart:
            rare[:] = True
        empty = pc.equal(texts, "").to_numpy(zero_copy_only=False)
        plain = pc.if_else(pa.array(rare), "", texts)
        parted = pc.split_pattern(pc.replace_substring(plain, "\n", f" {JOINED}\n {JOINED}"), " ")
        coded = parted.flatten().dictionary_encode()
        entry = self.entries(coded.dictionary.to_pylist(), lambda p: p[1:] if p[:1] == JOINED else SPACE + p)
        codes = coded.indices.to_numpy()
        counts = pc.list_value_length(parted).to_numpy(zero_copy_only=False).astype(np.int64)
        ends, pieces = offsets(counts), []
        end = np.zeros(1, np.int64)
        for i in range(len(texts)):
            if rare[i]:
                marked = SPACE + texts[i].as_py().replace(" ", SPACE)
                runs = [JOINED + x for x in re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", marked)]
                pieces += [self.entries(runs, lambda p: p[1:]), end]
            elif empty[i]:
                pieces.append(end)
            else:
                pieces += [entry[codes[ends[i]:ends[i + 1]]], end]
        flat = np.concatenate(pieces) if pieces else end[:0]
        closing = np.flatnonzero(flat == 0)
        sizes = np.diff(closing, prepend=-1)
        ids, lengths = self.known.read(flat)
        return ids, run_sums(lengths, sizes)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        ends = offsets(counts)
        return [self.model.decode(ids[a:b].tolist()) for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def piece_encoder(model_file: str) -> PieceEncoder:
    """The worker's encoder, kept from task to task with what it knows."""
    return PieceEncoder(model_file)


def encode_pieces(docs: DataFrame, model_file: str, text_column: str = "text") -> DataFrame:
    """Add ``ids`` (closed by the end id) and ``decoded``, the text they stand
    for.  Null and empty texts have the end id alone and decode to nothing."""
    def make():
        encoder = piece_encoder(model_file)

        def run(texts: pa.Array) -> list:
            ids, counts = encoder.encode(texts)
            return [lists(ids, counts), pa.array(encoder.decode(ids, counts), pa.string())]
        return run

    return append_columns(docs, text_column, [
        T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())], make)
