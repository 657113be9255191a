"""Finding runs of tokens that occur more than once in a corpus.

A window is a run of a fixed number of tokens of one text.  In every window the
n-gram with the smallest hash is its anchor.  Neighbouring windows mostly share
their anchor; such a stretch of windows is a fragment.  Equal windows have equal
anchors at the same place in them, so a window can only repeat within fragments
of the same anchor n-gram.  Of the fragments that share their anchor, each differing
one is handed, with its tokens, to a search that compares the windows themselves, and
twice if it occurs more than once.  What the search finds in the second copy holds for
all further ones.

The search works on all fragments of an anchor at once.  Where one anchor has
more differing fragments than the search takes, as at the edges of a passage that
very many texts quote, its windows are compared one by one by hash instead, in
a sum that Spark combines task by task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dialmart.llm.text import binaries, lists, map_texts, offsets, ragged, run_sums
from dialmart.session import materialize

BASE = 0x9E3779B97F4A7C15
PLACE_BITS = np.uint64(34)


@dataclass(frozen=True)
class Windows:
    """``size`` tokens a window, ``gram`` tokens an anchor.  ``tokens`` takes texts
    apart: all tokens end to end, and each text's number of them.  With
    ``first_stays`` a window is repeated when an equal one stands earlier, in the
    order of ids and places; without it, when there is any other.  A search takes up to
    ``most_fragments`` fragments of one anchor at once."""

    size: int
    gram: int
    tokens: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    first_stays: bool
    slice_bytes: int
    most_fragments: int


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Hashes:
    """Hashes of any run of a token array."""

    def __init__(self, tokens: np.ndarray):
        values = mixed((tokens.astype(np.uint64) + np.uint64(1)) * np.uint64(BASE))
        up, down = (np.full(len(values) + 1, base, np.uint64) for base in (BASE, pow(BASE, -1, 1 << 64)))
        up[0] = down[0] = 1
        self.down = np.cumprod(down)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * np.cumprod(up)[:-1], out=self.sums[1:])

    def of(self, starts, ends) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def grams(self, n: int) -> np.ndarray:
        return mixed((self.sums[n:] - self.sums[:-n]) * self.down[:-n])


def fragments(tokens: np.ndarray, counts: np.ndarray, windows: Windows) -> dict[str, np.ndarray]:
    """The fragments of texts: ``row``, ``start`` (of the first window), ``anchor``
    (both in their text), ``n`` (windows), ``gram`` and ``content`` (hashes, the latter even)."""
    size, before = windows.size, offsets(counts)
    at = ragged(before[:-1], np.maximum(counts - size + 1, 0))
    if not len(at):
        return {k: np.zeros(0, np.int64) for k in ("row", "start", "anchor", "n", "gram", "content")}
    hashes = Hashes(tokens)
    grams = hashes.grams(windows.gram)
    least = (grams >> PLACE_BITS << PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    span, wanted = 1, size - windows.gram + 1
    while span * 2 <= wanted:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < wanted:
        least = np.minimum(least[:span - wanted], least[wanted - span:])
    anchor = (least[at] & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    n = np.diff(first, append=len(at))
    start, anchor = at[first], anchor[first]
    row = np.searchsorted(before, start, "right") - 1
    return {"row": row, "start": start - before[row], "anchor": anchor - before[row], "n": n,
            "gram": grams[anchor].view(np.int64), "content": hashes.of(start, start + n - 1 + size).view(np.int64) & -2}


def find_fragments(texts: DataFrame, windows: Windows) -> DataFrame:
    names = ("start", "anchor", "n", "gram", "content")
    schema = T.StructType([texts.schema["id"], texts.schema["key"], *(
        T.StructField(c, T.LongType() if c in ("gram", "content") else T.IntegerType()) for c in names)])

    def run(part: pa.RecordBatch, column: pa.Array) -> list:
        found = fragments(*windows.tokens(column), windows)
        row = pa.array(found["row"])
        return [part.column("id").take(row), part.column("key").take(row),
                *(pa.array(found[c]).cast(pa.int64() if c in ("gram", "content") else pa.int32()) for c in names)]

    return map_texts(texts, "text", schema, lambda: run, windows.slice_bytes)


#: A fragment with its tokens; ``id`` and ``anchor`` place the copy.  The ``content`` of a
#: second copy is one higher.
CUT = "gram long, content long, id long, anchor int, left int, n int, rivals long, tokens binary"


def cut_fragments(texts: DataFrame, wanted: DataFrame, windows: Windows) -> DataFrame:
    """The tokens of the ``wanted`` fragments, cut out of their texts."""
    listed = wanted.groupBy("id", "key").agg(F.collect_list(F.struct(
        "start", "n", "anchor", "gram", "content", "rivals")).alias("wanted"))

    def run(part: pa.RecordBatch, column: pa.Array) -> list:
        tokens, counts = windows.tokens(column)
        listed = part.column("wanted")
        each = np.asarray(pa.compute.list_value_length(listed)).astype(np.int64)
        row = np.repeat(np.arange(len(each)), each)
        values = dict(zip(("start", "n", "anchor", "gram", "content", "rivals"), listed.flatten().flatten()))
        start, n, anchor = (np.asarray(values[c]).astype(np.int64) for c in ("start", "n", "anchor"))
        length = n - 1 + windows.size
        cut = tokens[ragged(offsets(counts)[row] + start, length)]
        return [values["gram"], values["content"], part.column("id").take(pa.array(row)), values["anchor"],
                pa.array((anchor - start).astype(np.int32)), values["n"], values["rivals"],
                binaries(cut.view(np.uint8), length * tokens.itemsize)]

    joined = texts.join(listed, ["id", "key"])
    return map_texts(joined, "text", T.StructType.fromDDL(CUT), lambda: run, windows.slice_bytes)


def spans(marked: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Runs of marked windows of each fragment, as first and end places in turn."""
    row = np.repeat(np.arange(len(counts)), counts)
    change = np.diff(np.concatenate([[0], marked.astype(np.int8), [0]]))
    ends = offsets(counts)[1:-1]
    split = ends[marked[ends] & marked[ends - 1]] if len(ends) else ends  # runs do not cross fragments
    first = np.sort(np.concatenate([np.flatnonzero(change == 1), split]))
    last = np.sort(np.concatenate([np.flatnonzero(change == -1), split]))
    both = np.stack([first, last], 1) - offsets(counts)[row[first]][:, None] if len(first) else np.zeros((0, 2), int)
    return lists(both.ravel().astype(np.int32), 2 * np.bincount(row[first], minlength=len(counts)))


def search_one_by_one(cut: DataFrame, windows: Windows, item: np.dtype) -> DataFrame:
    """Repeated windows of crowded anchors: ``gram``, ``content`` and ``spans``."""
    schema = "gram long, content long, id long, anchor int, place int, n int, window long"

    def explode(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 2000):
                part = batch.slice(first, 2000)
                tokens = np.frombuffer(b"".join(part.column("tokens").to_pylist()), item)
                n = part.column("n").to_numpy().astype(np.int64)
                starts = ragged(offsets(n + windows.size - 1)[:-1], n)
                row = pa.array(np.repeat(np.arange(len(n)), n))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c).take(row) for c in ("gram", "content", "id", "anchor")),
                     pa.array(ragged(np.zeros(len(n), np.int64), n).astype(np.int32)), part.column("n").take(row),
                     pa.array(Hashes(tokens).of(starts, starts + windows.size).view(np.int64))],
                    names=["gram", "content", "id", "anchor", "place", "n", "window"])

    each = cut.mapInArrow(explode, schema)
    shared = (each.groupBy("window").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("id", "anchor")).alias("first"))
              .where("copies > 1").drop("copies"))
    found = each.join(shared, "window")
    if windows.first_stays:
        found = found.where(F.struct("id", "anchor") > F.col("first"))
    def merge(batches):
        for batch in batches:
            n = batch.column("n").to_numpy().astype(np.int64)
            places = batch.column("places")
            marked = np.zeros(int(n.sum()), bool)
            row = np.repeat(np.arange(len(n)), np.asarray(pa.compute.list_value_length(places)))
            marked[offsets(n)[row] + np.asarray(places.flatten())] = True
            yield pa.RecordBatch.from_arrays([batch.column("gram"), batch.column("content"), spans(marked, n)],
                                             names=["gram", "content", "spans"])
    return (found.groupBy("gram", "content", "n").agg(F.collect_list("place").alias("places"))
            .mapInArrow(merge, FOUND))


FOUND = "gram long, content long, spans array<int>"


def repeated_spans(docs: DataFrame, windows: Windows, item: np.dtype, search: Callable[[DataFrame], DataFrame],
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All rows of ``docs`` with ``__removed``: first and end places, in turn, of the
    tokens in repeated windows, or null.

    ``search`` takes cut fragments (see ``CUT``) and returns those with repeated
    windows (see ``FOUND``).  Rows without an id come after all others.  Rows
    that share id and text share a place, so neither is earlier than the other.
    """
    last = F.lit((1 << 63) - 1)
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    keys = [F.coalesce(F.col(f"`{id_column}`").cast("long"), last), F.xxhash64(text)]
    texts = docs.select(keys[0].alias("id"), keys[1].alias("key"), text.alias("text"))
    every = materialize(find_fragments(texts, windows), "fragments")
    # stored on its own, so that the join can split an anchor that very many texts hold
    common = materialize(every.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram"),
                         "common-anchors")
    every = materialize(every.join(common, "gram"), "common-fragments")  # most anchors occur once
    copy = F.struct("id", "anchor", "start", "key", "n")
    contents = (every.groupBy("gram", "content")
                .agg(F.count(F.lit(1)).alias("copies"), F.min(copy).alias("first"), F.max(copy).alias("last")))
    place = lambda which: F.struct(f"{which}.id", f"{which}.anchor")
    again = place("last") != place("first") if windows.first_stays else F.col("copies") > 1
    contents = materialize(contents.withColumn("again", again).drop("copies"), "contents")
    rivals = contents.groupBy("gram").agg(F.sum(1 + F.col("again").cast("int")).alias("rivals")).where("rivals > 1")
    handed = contents.join(rivals, "gram")
    wanted = handed.select("gram", "content", "first.*", "rivals").union(
        handed.where("again").select("gram", F.col("content") + 1, "last.*", "rivals"))
    cut = materialize(cut_fragments(texts, wanted, windows), "cut-fragments")
    found = materialize(search(cut.where(F.col("rivals") <= windows.most_fragments)).union(
        search_one_by_one(cut.where(F.col("rivals") > windows.most_fragments), windows, item)), "repeated-windows")

    # stored too, so that the join can split a fragment that very many texts hold
    both = (found.withColumn("second", F.col("content") % 2 != 0).withColumn("content", F.col("content").bitwiseAND(-2))
            .groupBy("gram", "content").agg(F.first(F.when(~F.col("second"), F.col("spans")), True).alias("of_first"),
                                            F.first(F.when(F.col("second"), F.col("spans")), True).alias("of_others")))
    settled = materialize(contents.join(both, ["gram", "content"])
                          .select("gram", "content", "of_first", "of_others", place("first").alias("first")), "settled-fragments")
    is_first = F.struct("id", "anchor") == F.col("first")
    parts = (every.join(settled, ["gram", "content"])
             .withColumn("spans", F.when(is_first, F.col("of_first")).otherwise(F.col("of_others")))
             .where("spans is not null")
             .select("id", "key", F.expr(f"transform(spans, (x, i) -> start + x + if(i % 2 = 1, {windows.size - 1}, 0))")
                     .alias("part")))
    removed = parts.groupBy("id", "key").agg(F.flatten(F.collect_list("part")).alias("__removed"))
    keyed = docs.withColumns({"__id": keys[0], "__key": keys[1]})
    return (keyed.join(removed.withColumnsRenamed({"id": "__id", "key": "__key"}), ["__id", "__key"], "left")
            .drop("__id", "__key"))


def removed_tokens(removed: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Marks the removed tokens of texts of ``counts`` tokens."""
    values = np.asarray(removed.flatten()).astype(np.int64)
    row = np.repeat(np.arange(len(counts)), np.asarray(pa.compute.fill_null(pa.compute.list_value_length(removed), 0)))
    change = np.zeros(int(counts.sum()) + 1, np.int64)
    np.add.at(change, values + offsets(counts)[row], np.where(np.arange(len(values)) % 2, -1, 1))
    return np.cumsum(change[:-1]) > 0
