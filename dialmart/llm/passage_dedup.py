"""Removing passages that stand earlier in the corpus, by compressed indexes.

Fragments that may repeat are dealt out into shards by their anchors.  Each shard
gets an FM-index: the words before its sorted suffixes, held in a wavelet tree of
packed bits.  The fragments are then streamed against the index; backward search
extends each match word by word, and the windows whose match reaches the full
length in more than one place are repeated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dialmart.llm.repeated_windows import FOUND, Windows, removed_tokens, repeated_spans, spans
from dialmart.llm.text import Words, map_texts, offsets, ragged, run_sums

WINDOW_WORDS, ANCHOR_WORDS = 20, 6
#: Words in the index of one shard, about.
SHARD_WORDS = 500_000


def word_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words(texts)
    return words.hashes(xxhash.xxh3_64_intdigest), words.counts


WORD_WINDOWS = Windows(WINDOW_WORDS, ANCHOR_WORDS, word_tokens, first_stays=True, slice_bytes=4 << 20,
                       most_fragments=10_000)


class WaveletTree:
    """Counts a symbol's occurrences before any place of a sequence."""

    def __init__(self, symbols: np.ndarray, kinds: int):
        self.levels = []
        order = symbols
        for bit in reversed(range(max(1, int(kinds - 1).bit_length()))):
            ones = (order >> bit) & 1 == 1
            packed = np.packbits(np.pad(ones, (0, 64 - len(ones) % 64)), bitorder="little").view(np.uint64)
            before = np.zeros(len(packed) + 1, np.int64)
            np.cumsum(np.bitwise_count(packed), out=before[1:])
            self.levels.append((bit, packed, before, len(ones) - int(ones.sum())))
            order = np.concatenate([order[~ones], order[ones]])
        self.first = self.descend(np.arange(kinds), np.zeros(kinds, np.int64))

    def descend(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for bit, packed, before, zeros in self.levels:
            word, inside = places >> 6, (places & 63).astype(np.uint64)
            ones = before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << inside) - np.uint64(1)))
            places = np.where((symbols >> bit) & 1, zeros + ones, places - ones)
        return places

    def count(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        return self.descend(symbols, places) - self.first[symbols]


class PassageIndex:
    """An FM-index for patterns of up to ``reach`` symbols; symbol 0 parts texts."""

    def __init__(self, text: np.ndarray, reach: int):
        rank, known = text.astype(np.int64), 1
        while known < reach + 1:  # ranks of twice as long prefixes from those known
            pair = rank * (int(rank.max()) + 1) + np.concatenate([rank[known:], np.zeros(min(known, len(rank)), np.int64)])
            rank, known = np.unique(pair, return_inverse=True)[1], known * 2
        order = np.argsort(rank, kind="stable")
        kinds = int(text.max()) + 1
        self.starts = offsets(np.bincount(text, minlength=kinds))
        self.tree = WaveletTree(text[order - 1], kinds)
        self.order = order

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of matches with one more symbol before them."""
        start = self.starts[symbols]
        return start + self.tree.count(symbols, low), start + self.tree.count(symbols, high)


def matched_windows(index: PassageIndex, text: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """For the windows from places ``at`` of the indexed text: a number that equal
    windows share, or -1 where a window occurs once."""
    out, live = np.full(len(at), -1), np.arange(len(at))
    last = text[at + size - 1]
    low, high = index.starts[last], index.starts[last + 1]
    for step in range(size - 2, -1, -1):
        low, high = index.extend(text[at[live] + step], low, high)
        shared = high - low > 1
        live, low, high = live[shared], low[shared], high[shared]
    out[live] = low
    return out


def earliest_match(index: PassageIndex, places: np.ndarray, words: np.ndarray, ends: np.ndarray, length: np.ndarray) -> np.ndarray:
    """For whole fragments streamed against the index, which end before ``ends`` of
    ``words``: the least of the indexed ``places`` where one matches over its full length."""
    last = words[ends - 1]
    low, high = index.starts[last], index.starts[last + 1]
    live = np.arange(len(ends))
    for step in range(2, int(length.max(initial=0)) + 1):
        live = live[(length[live] >= step) & (high[live] > low[live])]
        low[live], high[live] = index.extend(words[ends[live] - step], low[live], high[live])
    out = np.full(len(ends), len(places))
    found = np.flatnonzero(high > low)
    if len(found):
        by_order = np.append(places[index.order], len(places))
        out[found] = np.minimum.reduceat(by_order, np.stack([low[found], high[found]], 1).ravel())[::2]
    return out


def search_shards(cut: DataFrame) -> DataFrame:
    """Windows of fragments that also stand in an earlier one.

    The first copies make up the index; second copies are streamed against it."""
    def search(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        part = pa.Table.from_batches(rows).combine_chunks()
        n = part.column("n").to_numpy().astype(np.int64)
        length = n - 1 + WINDOW_WORDS
        words = np.frombuffer(b"".join(part.column("tokens").to_pylist()), np.uint64)
        words = np.unique(words, return_inverse=True)[1] + 1
        ends = offsets(length)[1:]
        places = np.stack([part.column("id").to_numpy(), part.column("anchor").to_numpy()], 1)
        place = np.unique(places, axis=0, return_inverse=True)[1].ravel()  # equal rows have one place
        second = part.column("content").to_numpy() % 2 != 0

        first = np.flatnonzero(~second)
        text = np.zeros(int(length[first].sum()) + len(first) + 2, np.int64)
        text[-2] = words.max(initial=0)  # so that the index knows every word
        starts = offsets(length[first] + 1)[:-1]
        text[ragged(starts, length[first])] = words[ragged(ends[first] - length[first], length[first])]
        index = PassageIndex(text, max(WINDOW_WORDS, int(length[second].max(initial=0))))
        group = matched_windows(index, text, ragged(starts, n[first]), WINDOW_WORDS)
        owner = np.repeat(place[first], n[first])
        earliest = np.full(len(text) + 1, len(n))
        np.minimum.at(earliest, group, owner)
        marked = np.zeros(int(n.sum()), bool)
        marked[ragged(offsets(n)[first], n[first])] = (group >= 0) & (owner > earliest[group])

        at = np.append(np.repeat(place[first], length[first] + 1), [len(n)] * 2)
        streamed = np.flatnonzero(second)
        known = earliest_match(index, at, words, ends[streamed], length[streamed]) < place[streamed]
        marked[ragged(offsets(n)[streamed], n[streamed] * known)] = True
        found = pa.array(run_sums(marked.astype(np.int64), n) > 0)
        return pa.RecordBatch.from_arrays(
            [part.column(c).combine_chunks().filter(found) for c in ("gram", "content")]
            + [spans(marked, n).filter(found)], names=["gram", "content", "spans"])

    def run(batches):
        waiting, words, last = [], 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            grams = batch.column("gram").to_numpy()
            edge = np.flatnonzero(grams[1:] != grams[:-1]) + 1  # fragments of an anchor stay together
            cuts = [0, *edge.tolist(), batch.num_rows]
            first = 0
            sizes = offsets(batch.column("n").to_numpy().astype(np.int64) + WINDOW_WORDS)
            for a, b in zip(cuts, cuts[1:]):
                if words + sizes[a] - sizes[first] > SHARD_WORDS and grams[a] != last:
                    if a > first:
                        waiting.append(batch.slice(first, a - first))
                    yield search(waiting)
                    waiting, words, first = [], 0, a
                last = grams[a]
            waiting.append(batch.slice(first))
            words += int(sizes[-1] - sizes[first])
        if waiting:
            yield search(waiting)

    n = int(cut.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cut.repartition(n, "gram").sortWithinPartitions("gram", "content").mapInArrow(run, FOUND)


REMAINS = "n_words long, n_removed long, kept string"


def remove_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``n_words``, ``n_removed``, ``kept`` (the remaining words joined by one
    space) of every text.

    A word goes when it lies in ``WINDOW_WORDS`` consecutive words that also
    start earlier, in a row of smaller id or before in the same text.  Null and
    empty texts have no words.  Rows without an id come last; rows that share id
    and text keep the same words.
    """
    def run(part: pa.RecordBatch, texts: pa.Array) -> list:
        words = Words(texts)
        gone = removed_tokens(part.column("__removed"), words.counts)
        distinct = words.vocabulary.to_pylist()
        left, ends = words.codes[~gone], offsets(run_sums((~gone).astype(np.int64), words.counts))
        kept = [" ".join([distinct[w] for w in left[a:b]]) for a, b in zip(ends, ends[1:])]
        return [part.column("id"), pa.array(words.counts), pa.array(run_sums(gone.astype(np.int64), words.counts)),
                pa.array(kept, pa.string())]

    source = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text"))
    found = repeated_spans(source, WORD_WINDOWS, np.uint64, search_shards, "id", "text")
    return map_texts(found, "text", T.StructType.fromDDL(f"id long, {REMAINS}"), lambda: run)
