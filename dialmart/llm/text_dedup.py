"""Removing byte strings that stand more than once in the corpus, by sorted suffixes.

For fragments that may repeat, the text after their anchor and, backwards, the
text before it are sorted.  Tasks exchange such suffixes as front-coded sorted
runs, and merge the runs of an anchor with loser trees.  The merge gives how far
neighbours agree, and with it how far any two fragments agree on either side of
the anchor: long enough together, and a window repeats.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dialmart.llm.repeated_windows import FOUND, Windows, removed_tokens, repeated_spans, spans
from dialmart.llm.string_runs import LoserTree, read_run, write_run
from dialmart.llm.text import binaries, map_texts, offsets, ragged, run_sums

WINDOW_BYTES, ANCHOR_BYTES = 400, 48


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    counts = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    return np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8), counts


BYTE_WINDOWS = Windows(WINDOW_BYTES, ANCHOR_BYTES, text_bytes, first_stays=False, slice_bytes=1 << 19,
                       most_fragments=2000)

#: Fragments of one anchor in the order of the text after it; ``backwards`` is
#: the order of the text before it, read from the anchor.
RUN = {"gram": "long", "contents": "binary", "places": "binary", "lengths": "binary", "after": "binary", "backwards": "binary",
       "before": "binary"}


def sorted_runs(batches):
    """One run for each anchor of a batch."""
    for batch in batches:
        rows = sorted(zip(*(batch.column(c).to_pylist() for c in (
            "gram", "content", "left", "n", "tokens", "id", "anchor"))), key=lambda r: (r[0], r[4][r[2]:]))
        runs = []
        for gram, own in groupby(rows, key=lambda r: r[0]):
            own = list(own)
            before = [tokens[:left][::-1] for _, _, left, _, tokens, _, _ in own]
            order = sorted(range(len(own)), key=before.__getitem__)
            runs.append((gram, np.array([r[1] for r in own], "<i8").tobytes(),
                         np.array([r[5:] for r in own], "<i8").tobytes(),
                         np.array([r[2:4] for r in own], "<i4").tobytes(),
                         write_run([r[4][r[2]:] for r in own]), np.array(order, "<i4").tobytes(),
                         write_run([before[i] for i in order])))
        if runs:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(x), pa.int64() if k == 0 else pa.binary()) for k, x in enumerate(zip(*runs))],
                names=list(RUN))


def agreement(runs: list[bytes], orders: list[np.ndarray]) -> np.ndarray:
    """How far every two strings of the runs agree; ``orders`` number them."""
    order, shared = [], []
    for run, place, agreed in LoserTree([read_run(r) for r in runs]).merge():
        order.append(orders[run][place])
        shared.append(agreed)
    out = np.zeros((len(order), len(order)), np.int32)
    shared = np.array(shared, np.int32)
    for i in range(len(order) - 1):  # the least agreement of neighbours between them
        out[order[i], order[i + 1:]] = np.minimum.accumulate(shared[i + 1:])
    return np.maximum(out, out.T)


def repeated_in(runs: list[dict], size: int, first_stays: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Contents, numbers of windows and marked windows of an anchor's fragments."""
    contents = np.concatenate([np.frombuffer(r["contents"], "<i8") for r in runs])
    left, n = np.concatenate([np.frombuffer(r["lengths"], "<i4").reshape(-1, 2) for r in runs]).T
    first = offsets(np.array([len(r["contents"]) // 8 for r in runs]))
    after = agreement([r["after"] for r in runs], [np.arange(a, b) for a, b in zip(first, first[1:])])
    before = agreement([r["before"] for r in runs],
                       [np.frombuffer(r["backwards"], "<i4") + a for r, a in zip(runs, first)])
    low = np.maximum(left[:, None] - before, 0)
    high = np.minimum(left[:, None] + after - size, n[:, None] - 1)
    repeats = (low <= high) & ~np.eye(len(n), dtype=bool)
    if first_stays:
        texts, anchors = np.concatenate([np.frombuffer(r["places"], "<i8").reshape(-1, 2) for r in runs]).T
        repeats &= (texts < texts[:, None]) | ((texts == texts[:, None]) & (anchors < anchors[:, None]))
    one, other = np.nonzero(repeats)
    start, n = offsets(n), n.astype(np.int64)
    change = np.zeros(int(start[-1]) + 1, np.int64)
    np.add.at(change, start[one] + low[one, other], 1)
    np.add.at(change, start[one] + high[one, other] + 1, -1)
    return contents, n, np.cumsum(change[:-1]) > 0


def search_sorted(cut: DataFrame, size: int, first_stays: bool) -> DataFrame:
    """Windows of fragments that also stand in another one, or an earlier one."""
    def run(batches):
        rows = (row for batch in batches for first in range(0, batch.num_rows, 200)
                for row in batch.slice(first, 200).to_pylist())
        held, waiting = 0, []

        def put() -> pa.RecordBatch:
            grams, contents, n, marked = (np.concatenate(x) for x in zip(*waiting))
            found = pa.array(run_sums(marked.astype(np.int64), n) > 0)
            return pa.RecordBatch.from_arrays([pa.array(grams).filter(found), pa.array(contents).filter(found),
                                               spans(marked, n).filter(found)], names=["gram", "content", "spans"])

        for gram, own in groupby(rows, key=lambda r: r["gram"]):
            contents, n, marked = repeated_in(list(own), size, first_stays)
            waiting.append((np.full(len(n), gram), contents, n, marked))
            held += len(marked)
            if held > 1 << 20:
                yield put()
                held, waiting = 0, []
        if waiting:
            yield put()

    partitions = int(cut.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (cut.mapInArrow(sorted_runs, ", ".join(f"{name} {kind}" for name, kind in RUN.items()))
            .repartition(partitions, "gram").sortWithinPartitions("gram").mapInArrow(run, FOUND))


REMAINS = "id long, n_bytes long, n_removed long, n_spans long, kept binary"


def repeats(docs: DataFrame, first_stays: bool, id_column: str, text_column: str, window_bytes: int) -> DataFrame:
    if window_bytes < ANCHOR_BYTES:
        raise ValueError(f"a window has at least {ANCHOR_BYTES} bytes, not {window_bytes}")
    return repeated_spans(docs, replace(BYTE_WINDOWS, size=window_bytes, first_stays=first_stays), np.uint8,
                          partial(search_sorted, size=window_bytes, first_stays=first_stays), id_column, text_column)


def remove_repeats(docs: DataFrame, first_stays: bool = False, id_column: str = "doc_id",
                   text_column: str = "text", window_bytes: int = WINDOW_BYTES) -> DataFrame:
    """``id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and
    ``kept`` (the remaining bytes) of every text.

    A byte goes when it lies in ``window_bytes`` bytes that also start anywhere
    else, in another row or the same; with ``first_stays`` only when they start
    earlier, in the order of ids and places.  Null and empty texts have no bytes.
    Rows with equal texts, whatever their ids, are copies of each other.
    """
    def run(part: pa.RecordBatch, texts: pa.Array) -> list:
        data, counts = text_bytes(texts)
        gone = removed_tokens(part.column("__removed"), counts)
        starts = gone.copy()
        starts[1:] &= ~gone[:-1]
        filled = offsets(counts)[:-1][counts > 0]
        starts[filled] = gone[filled]
        removed, edges = (run_sums(x.astype(np.int64), counts) for x in (gone, starts))
        return [part.column("id"), pa.array(counts), pa.array(removed), pa.array(edges),
                binaries(data[~gone], counts - removed)]

    source = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text"))
    return map_texts(repeats(source, first_stays, "id", "text", window_bytes), "text", T.StructType.fromDDL(REMAINS), lambda: run)


def short_runs(data: np.ndarray, counts: np.ndarray, gone: np.ndarray, least_words: int) -> np.ndarray:
    """Marks the bytes of those removed runs that hold fewer words.  A word that the
    run cuts apart does not count, but one that it parts from a sign does."""
    padded = np.concatenate([data, [32]]).astype(np.uint8)
    space = (padded == 32) | ((padded >= 9) & (padded <= 13))
    letter = (padded >= 128) | ((padded | 32) - 97 < 26) | (padded - 48 < 10)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets(counts)] = True
    marked = np.concatenate([gone, [False]])
    first = np.flatnonzero(marked & (edge | ~np.roll(marked, 1)))
    last = np.flatnonzero(gone & (edge[1:] | ~marked[1:])) + 1
    begins = ~space & (edge | np.roll(space, 1))
    before = offsets(begins)
    words = before[last] - before[first] + (~space[first] & ~begins[first])
    cut = letter & np.roll(letter, 1) & ~edge  # a word goes on here
    few = np.maximum(words - cut[first] - cut[last], 0) < least_words
    out = np.zeros(len(data), bool)
    out[ragged(first[few], (last - first)[few])] = True
    return out


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    window_bytes: int = WINDOW_BYTES, least_words: int = 0) -> DataFrame:
    """The rows of ``docs`` with their repeated strings of ``window_bytes`` or more
    cut from the text, but for the first copy of each.

    Where repeated strings together hold fewer than ``least_words`` whole words, they
    stay.  A character that is cut in part goes whole; a null text stays null.  Rows
    with the same id and text are cut alike, and an empty table stays empty."""
    def run(part: pa.RecordBatch, texts: pa.Array) -> list:
        data, counts = text_bytes(texts)
        gone = removed_tokens(part.column("__removed"), counts)
        if len(data):
            character = np.cumsum((data & 0xC0) != 0x80)
            gone = np.bincount(character, gone, int(character[-1]) + 1)[character] > 0
            gone &= ~short_runs(data, counts, gone, least_words)
        left = binaries(data[~gone], run_sums((~gone).astype(np.int64), counts)).cast(pa.string())
        left = pc.if_else(part.column(text_column).is_valid(), left, pa.scalar(None, pa.string()))
        return [left if c == text_column else part.column(c) for c in columns]

    columns = docs.columns
    found = repeats(docs, True, id_column, text_column, window_bytes)
    return map_texts(found, text_column, docs.schema, lambda: run)
