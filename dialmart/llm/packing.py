"""Packing documents into training sequences of a fixed window.

Lengths are rounded up to steps of the window.  All ways to fill the window
exactly with few lengths are listed, and non-negative least squares finds how
often to use each so that together they need the lengths the corpus has.  The
repeats are rounded, and the documents left over are packed greedily, largest
first.  Only the histogram of lengths reaches the driver; each task then looks
up its documents' places by their rank among the documents of their length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dialmart.llm.text import binaries, map_texts, offsets, ragged
from dialmart.llm.word_tokens import word_encoder
from dialmart.session import materialize

#: Lengths are counted in this many steps of the window.
STEPS = 256
#: Most pieces in a listed combination; the greedy rest may use more.
DEPTH = 3

PIECES = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
    T.StructField("doc_tokens", T.LongType()), T.StructField("steps", T.IntegerType()),
    T.StructField("task", T.IntegerType()), T.StructField("place", T.LongType())])


def cut_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, window: int,
               id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text and cut it into pieces of at most ``window`` ids.

    ``place`` numbers the pieces of one length in steps within one task.
    """
    source = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text"))
    step = -(-window // STEPS)

    def make():
        encoder = word_encoder(tokenizer_file, end_id)
        task = TaskContext.get().partitionId()
        seen = np.zeros(STEPS + 1, np.int64)

        def cut(rows: pa.RecordBatch, texts: pa.Array) -> list:
            ids, counts = encoder.encode(texts)
            parts = -(-counts // window)
            row = np.repeat(np.arange(len(counts)), parts)
            start = ragged(np.zeros(len(counts), np.int64), parts) * window
            length = np.minimum(counts[row] - start, window)
            steps = -(-length // step)
            order = np.argsort(steps, kind="stable")
            amount = np.bincount(steps, minlength=STEPS + 1)
            place = np.empty(len(steps), np.int64)
            place[order] = ragged(seen, amount)
            seen[:] += amount
            return [rows.column("id").take(pa.array(row)), pa.array(start), pa.array(length),
                    binaries(ids.astype("<u4"), length * 4), pa.array(counts[row]),
                    pa.array(steps.astype(np.int32)), pa.array(np.full(len(row), task, np.int32)), pa.array(place)]
        return cut

    return map_texts(source, "text", PIECES, make)


def combinations() -> np.ndarray:
    """All ways to write ``STEPS`` as a sum of at most ``DEPTH`` lengths,
    largest first, padded with zeros."""
    found = [(STEPS, 0, 0)]
    found += [(a, STEPS - a, 0) for a in range(-(-STEPS // 2), STEPS)]
    found += [(a, b, STEPS - a - b) for a in range(-(-STEPS // 3), STEPS - 1)
              for b in range(-(-(STEPS - a) // 2), min(a, STEPS - a - 1) + 1)]
    return np.array(found)


def solve_repeats(combos: np.ndarray, histogram: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Non-negative least squares: repeats of each combination that together
    come closest to the histogram, by accelerated projected gradient."""
    wanted = histogram.astype(float)
    wanted[0] = 0

    def needed(x: np.ndarray) -> np.ndarray:
        total = np.bincount(combos.ravel(), np.repeat(x, combos.shape[1]), len(wanted))
        total[0] = 0
        return total

    v = np.ones(len(combos))
    for _ in range(30):  # largest curvature, by power iteration
        v = needed(v)[combos].sum(1)
        size = np.linalg.norm(v)
        v /= size
    x = y = np.zeros(len(combos))
    t = 1.0
    for _ in range(rounds):
        gap = needed(y) - wanted
        gap[0] = 0
        new = np.maximum(y - gap[combos].sum(1) / size, 0)
        t, before = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
        y = new + (before - 1) / t * (new - x)
        x = new
    return x


def plan_sequences(histogram: np.ndarray) -> list[tuple[list[int], int]]:
    """Patterns of lengths in steps, each with its number of sequences, that use
    up the histogram exactly."""
    left = histogram.copy()
    plan = []

    def use(pattern: list[int], wanted: int) -> int:
        parts, times = np.unique(pattern, return_counts=True)
        repeats = int(min(wanted, (left[parts] // times).min()))
        if repeats > 0:
            left[parts] -= repeats * times
            plan.append((pattern, repeats))
        return repeats

    combos = combinations()
    repeats = np.rint(solve_repeats(combos, histogram)).astype(np.int64)
    for k in np.argsort(-repeats, kind="stable"):
        if not repeats[k]:
            break
        use([int(x) for x in combos[k] if x], int(repeats[k]))
    while left[1:].any():
        pattern, room, spare = [], STEPS, left.copy()
        while len(fitting := np.flatnonzero(spare[1:room + 1])):
            largest = int(fitting[-1]) + 1
            pattern.append(largest)
            spare[largest] -= 1
            room -= largest
        use(pattern, int(left.max()))
    return plan


def pack(pieces: DataFrame) -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset`` there.

    The pieces of a sequence fill it without gaps from offset 0, in the order
    of their lengths.  An empty table gives no rows.
    """
    counts = pieces.groupBy("steps", "task").agg(F.count(F.lit(1)).alias("n"))
    histogram = np.zeros(STEPS + 1, np.int64)
    for row in counts.groupBy("steps").agg(F.sum("n").alias("n")).collect():
        histogram[row.steps] = row.n
    lengths, bases, repeats, slots = [], [], [], []
    base = 0
    for pattern, times in plan_sequences(histogram):
        for slot, length in enumerate(pattern):
            lengths.append(length)
            bases.append(base)
            repeats.append(times)
            slots.append(slot)
        base += times
    order = np.argsort(lengths, kind="stable").astype(np.int64)
    bases, repeats, slots = (np.array(x, np.int64)[order] for x in (bases, repeats, slots))
    ends = offsets(repeats)  # where each run of places begins when all lengths' pieces lie end to end
    first_of = offsets(histogram)

    def place(batches):
        for batch in batches:
            steps, rank = (batch.column(c).to_numpy() for c in ("steps", "rank"))
            at = first_of[steps] + rank
            run = np.searchsorted(ends, at, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(bases[run] + at - ends[run]), pa.array(slots[run])],
                names=[*batch.schema.names, "sequence_id", "slot"])

    before = Window.partitionBy("steps").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("steps", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    earlier = materialize(earlier, "earlier-pieces")  # its size is then known, and the pieces stay where they are
    ranked = (pieces.join(earlier, ["steps", "task"])
              .withColumn("rank", F.col("place") + F.col("earlier")).drop("place", "earlier"))
    schema = (T.StructType(list(ranked.schema.fields)).add("sequence_id", T.LongType()).add("slot", T.LongType()))
    inside = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return (ranked.mapInArrow(place, schema)
            .withColumn("offset", F.coalesce(F.sum("length").over(inside), F.lit(0)))
            .drop("steps", "task", "rank", "slot"))


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, window: int = 4096,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack every whole text, closed by the end id, into sequences of ``window``.

    Returns one row per piece: ``id``, ``start``, ``length``, ``ids`` (little-endian
    unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset``.  Null and
    empty texts hold the end id alone; rows that share an id, or have none, are packed
    one by one.
    """
    return pack(encoded_pieces(docs, tokenizer_file, end_id, window, id_column, text_column))


def plan_packing(docs: DataFrame, tokenizer_file: str, end_id: int, window: int = 4096,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Where ``pack_documents`` puts every piece: its rows with the checksum
    ``ids_crc32`` in place of the ids, which are neither stored nor moved."""
    pieces = cut_pieces(docs, tokenizer_file, end_id, window, id_column, text_column)
    return pack(materialize(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces"))


def packed_sequences(docs: DataFrame, tokenizer_file: str, end_id: int, window: int = 4096,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The sequences themselves: ``sequence_id``, ``ids`` (little-endian
    unsigned 32-bit integers) and the ``documents`` in it, in order."""
    pieces = encoded_pieces(docs, tokenizer_file, end_id, window, id_column, text_column)
    parts = F.array_sort(F.collect_list(F.struct("offset", "id", "start", "length", "ids")))
    return (pack(pieces).groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.expr("aggregate(parts, cast('' as binary), (a, p) -> concat(a, p.ids))").alias("ids"),
                    F.expr("transform(parts, p -> struct(p.id, p.start, p.length))").alias("documents")))


def encoded_pieces(docs: DataFrame, *args) -> DataFrame:
    """The pieces, stored once: their numbers within a task hold for that run."""
    return materialize(cut_pieces(docs, *args), "pieces")
