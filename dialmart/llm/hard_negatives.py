"""Hard negatives: the rows most like an anchor that bear another label.

Vectors are turned by random rotations, and only the sign of each turned component is
kept, with how far the vector goes along its code and how much of it the code misses.
Bit counts between a row's code and the bit planes of a turned anchor estimate their
inner product, and the Cauchy-Schwarz inequality bounds what the missed part can
add.  Only rows whose interval reaches into a wanted range are scored, in integers,
so results are exact.

Anchors and rows are dealt into blocks, and each pair of blocks is one task's work.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialmart.session import materialize

#: Random rotations, each of which gives a bit per component.
ROTATIONS = 4
#: Bits kept of each component of a turned anchor.
PLANES = 6
#: Rows and anchors of one task.
ROW_BLOCK, ANCHOR_BLOCK = 32_768, 2048
#: Row codes compared with an anchor at once.
CHUNK = 8192


@dataclass(frozen=True)
class Mining:
    """How many positives and negatives are wanted, and the range of a negative's
    score in percent of the positive's, both ends included."""

    positives: int = 5
    negatives: int = 10
    least_percent: int = 30
    most_percent: int = 90


def rotations(size: int) -> np.ndarray:
    """A frame of ``ROTATIONS`` times ``size`` directions (and up to a multiple of
    64), whose transpose undoes it."""
    rng = np.random.default_rng(7)
    rows = -(-ROTATIONS * size // 64) * 64
    return np.linalg.qr(rng.standard_normal((rows, size)))[0]


class RowCodes:
    """Codes of rows: ``bits``, word by word, and for the vector x = ``along`` * u + rest, where u is
    the unit vector of the code, the length ``missed`` of the rest.  ``unit`` is
    the length of the code before it was made u."""

    def __init__(self, vectors: np.ndarray, frame: np.ndarray):
        x = vectors.astype(float)
        signs = x @ frame.T >= 0
        self.bits = np.ascontiguousarray(np.packbits(signs, axis=1, bitorder="little").view(np.uint64).T)
        code = (2.0 * signs - 1) @ frame
        self.unit = np.maximum(np.linalg.norm(code, axis=1), 1e-12)
        self.along = (code * x).sum(1) / self.unit
        self.length = np.linalg.norm(x, axis=1)
        self.missed = np.sqrt(np.maximum(self.length ** 2 - self.along ** 2, 0))


class AnchorPlanes:
    """A turned anchor as whole steps, bit plane by bit plane."""

    def __init__(self, vector: np.ndarray, frame: np.ndarray):
        x = vector.astype(float)
        turned = frame @ x
        self.length = float(np.linalg.norm(x))
        self.low = float(turned.min())
        self.step = max(float(turned.max()) - self.low, 1e-12) / ((1 << PLANES) - 1)
        steps = np.rint((turned - self.low) / self.step).astype(np.int64)
        self.error = float(np.abs(turned - self.low - steps * self.step).sum())
        self.total = float((self.low + steps * self.step).sum())
        self.planes = [np.packbits((steps >> k) & 1 == 1, bitorder="little").view(np.uint64) for k in range(PLANES)]

    def bounds(self, rows: RowCodes, part: slice) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest inner product each row can have with the anchor."""
        steps = np.zeros(rows.bits[0, part].shape, np.int32)
        ones = steps.copy()
        for place, bits in enumerate(rows.bits[:, part]):
            ones += np.bitwise_count(bits)
            for k, plane in enumerate(self.planes):
                steps += np.bitwise_count(bits & plane[place]).astype(np.int32) << k
        chosen = self.low * ones + self.step * steps  # sum of the anchor's components where the bits are set
        unit, along = rows.unit[part], rows.along[part]
        shadow = (2 * chosen - self.total) / unit  # of the anchor on the code
        slack = self.error / unit
        nearest = np.maximum(np.abs(shadow) - slack, 0)
        rest = rows.missed[part] * np.sqrt(np.maximum(self.length ** 2 - nearest ** 2, 0))
        reach = rest + np.abs(along) * slack + 1e-6 * self.length * rows.length[part] + 1e-6
        middle = along * shadow
        return middle - reach, middle + reach


def kth_largest(values: np.ndarray, k: int) -> float:
    return float(np.partition(values, len(values) - k)[len(values) - k]) if len(values) >= k else -np.inf


def best(anchor: np.ndarray, vectors: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray,
         where: np.ndarray, count: int, least: float = -np.inf, most: float = np.inf) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the first ``count`` rows of ``where`` with a score between
    ``least`` and ``most``, by falling score and rising id."""
    where = where[(high[where] >= least) & (low[where] <= most)]
    sure = where[(low[where] >= least) & (high[where] <= most)]
    where = where[high[where] >= kth_largest(low[sure], count)]
    scores = vectors[where] @ anchor
    fits = (scores >= least) & (scores <= most)
    where, scores = where[fits], scores[fits]
    order = np.lexsort((ids[where], -scores))[:count]
    return where[order], scores[order]


def quantised(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i8").reshape(rows, -1)


FOUND = "anchor long, anchor_id long, positive_id long, positive_score long, found_id long, score long"


def search_blocks(mining: Mining, for_negatives: bool):
    """The best rows of one block for each anchor of another: same-label rows, or for
    each known positive rows of other labels."""
    def search(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        is_anchor = np.asarray(group.column("is_anchor"))
        rows, anchors = group.filter(pa.array(~is_anchor)), group.filter(pa.array(is_anchor))
        out = [np.zeros((0, 6), np.int64)]
        if len(rows) and len(anchors):
            ids, labels = rows.column("id").to_numpy(), rows.column("label").to_numpy()
            vectors = quantised(rows.column("vector"), len(rows))
            frame = rotations(vectors.shape[1])
            codes = RowCodes(vectors, frame)
            known = anchors.column("positives").to_pylist()
            for key, anchor_id, label, anchor, positives in zip(
                    *(anchors.column(c).to_pylist() for c in ("key", "id", "label")),
                    quantised(anchors.column("vector"), len(anchors)), known):
                planes = AnchorPlanes(anchor, frame)
                parts = [planes.bounds(codes, slice(first, first + CHUNK)) for first in range(0, len(rows), CHUNK)]
                low, high = (np.concatenate(x) for x in zip(*parts))
                if for_negatives:
                    others = np.flatnonzero(labels != label)
                    for positive in positives or []:
                        score = positive["score"]
                        # the least and the greatest whole number in the range
                        ends = -(-mining.least_percent * score // 100), mining.most_percent * score // 100
                        where, scores = best(anchor, vectors, ids, low, high, others, mining.negatives, *ends)
                        out.append(np.stack([np.full(len(where), x) for x in (key, anchor_id, positive["id"], score)]
                                            + [ids[where], scores], 1))
                else:
                    alike = np.flatnonzero((labels == label) & (ids != anchor_id))
                    where, scores = best(anchor, vectors, ids, low, high, alike, mining.positives)
                    out.append(np.stack([np.full(len(where), x) for x in (key, anchor_id, 0, 0)] + [ids[where], scores], 1))
        found = np.concatenate(out)
        return pa.table({field.split()[0]: found[:, k] for k, field in enumerate(FOUND.split(", "))})

    return search


def first_of_all(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The first ``count`` rows of each group over all blocks, with their ``rank``.
    Spark drops all others before it shuffles them."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(rows: DataFrame, is_anchor: str, mining: Mining = Mining(), id_column: str = "vec_id",
                   vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Anchors are the rows where the SQL condition ``is_anchor`` holds.  Components are
    taken as floor(256 * x), and a score is an inner product of such vectors; the
    higher comes first, and the smaller id where scores tie.  An anchor's positives are the first
    rows of its label but itself.  For each, the first rows of other labels are returned whose
    score lies in the range that ``mining`` names.

    Rows take no part if their id, label or vector is null, the vector has another length than most or holds a null or a
    value that is not finite, or one beyond 2^20 (scores are 64-bit numbers).  Equal rows count once; rows that
    share an id alone are different rows, but not each other's positives.  Without anchors nothing is returned.
    """
    vector = F.col(f"`{vector_column}`").cast("array<double>")
    source = rows.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{label_column}`").cast("long").alias("label"),
                         vector.alias("vector"), F.coalesce(F.expr(is_anchor), F.lit(False)).alias("wanted"))
    sound = source.where("id is not null and label is not null and size(vector) > 0"
                         " and forall(vector, x -> x is not null and not isnan(x) and abs(x) <= 1048576)")
    size = sound.agg(F.mode(F.size("vector"))).first()[0]

    def quantise(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 4096):
                part = batch.slice(first, 4096)
                flat = np.floor(256 * np.asarray(part.column("vector").flatten())).astype("<i8").reshape(part.num_rows, -1)
                packed = pa.array([x.tobytes() for x in flat], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("label"), packed, part.column("wanted")],
                                                 names=["id", "label", "vector", "wanted"])

    fitting = sound.where(F.size("vector") == F.lit(size))
    whole = materialize(fitting.mapInArrow(quantise, "id long, label long, vector binary, wanted boolean").distinct(), "vectors")
    anchors = materialize(whole.where("wanted").select("id", "label", "vector", F.xxhash64("id", "label", "vector").alias("key")),
                          "anchors")
    row_blocks = max(-(-whole.count() // ROW_BLOCK), min(rows.sparkSession.sparkContext.defaultParallelism, 64))
    anchor_blocks = max(-(-anchors.count() // ANCHOR_BLOCK), 1)
    pair = lambda own, others, blocks, all_others: (
        F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).alias(own),
        F.explode(F.sequence(F.lit(0), F.lit(all_others - 1))).alias(others))
    listed = "array<struct<id: bigint, score: bigint>>"
    own, others = pair("row_block", "anchor_block", row_blocks, anchor_blocks)
    dealt = whole.select("id", "label", "vector", F.lit(0).cast("long").alias("key"), F.lit(None).cast(listed).alias("positives"),
                         F.lit(False).alias("is_anchor"), own).select("*", others)

    def search(asking: DataFrame, for_negatives: bool) -> DataFrame:
        own, others = pair("anchor_block", "row_block", anchor_blocks, row_blocks)
        asked = asking.select("id", "label", "vector", "key", "positives", F.lit(True).alias("is_anchor"), own).select("*", others)
        both = dealt.unionByName(asked.withColumn("row_block", F.col("row_block").cast("long")).withColumn(
            "anchor_block", F.col("anchor_block").cast("int")))
        return both.groupBy("row_block", "anchor_block").applyInArrow(search_blocks(mining, for_negatives), FOUND)

    alike = first_of_all(search(anchors.withColumn("positives", F.lit(None).cast(listed)), False), ["anchor"], mining.positives)
    positives = alike.groupBy(F.col("anchor").alias("key")).agg(
        F.collect_list(F.struct(F.col("found_id").alias("id"), "score")).alias("positives"))
    asking = materialize(anchors.join(positives, "key"), "positives")
    found = first_of_all(search(asking, True), ["anchor", "positive_id", "positive_score"], mining.negatives)
    return found.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("found_id").alias("negative_id"),
                        "positive_score", F.col("score").alias("negative_score"))
