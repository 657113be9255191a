"""Near-duplicate embeddings by a forest of random projection trees.

Each tree splits the vectors again and again, each node by a random direction of its
own at the median of its vectors; those near the border go to both sides.  Vectors are
then compared only within leaves, exactly, and links found there are united.

The trees are fitted on a bounded sample, and every vector is placed in them.  Beside
each sampled vector stands a made-up one of the least linked similarity.  They tell how
many close pairs a split would part: where no direction keeps enough of them together,
as in a dense group, the node stays whole and is compared block by block.  They also
tell how many trees are needed until next to no pair is missed.

Trees depend on how hard the close pairs are to part from the rest, not on the number
of vectors (five to ten on spread-out data).  Each vector crosses the network about
twice a tree.  Once the sample can't split leaves any further, they grow with the number
of vectors, and so does the time to compare each vector.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dialmart.llm.components import connected_components
from dialmart.llm.text import offsets
from dialmart.session import materialize

#: Vectors that the trees are fitted on.
SAMPLE_ROWS = 16_384
#: A node of fewer vectors, or of fewer sampled ones, is a leaf.
LEAF_ROWS, LEAF_SAMPLE = 1500, 16
#: Share of a node's vectors that go to both sides.
OVERLAP = 0.15
#: Share of the close pairs that a split must keep together, and directions tried for it.
LEAST_KEPT, TRIES = 0.85, 4
#: Share of the close pairs that may miss every common leaf, and trees at most.
MISSED, MOST_TREES = 0.002, 40
#: Vectors compared with as many others in one task.
BLOCK = 2048


@dataclass
class Tree:
    """Nodes in arrays: a vector goes left below ``high`` and right from ``low`` on, by its
    product with the node's direction.  A leaf has no ``left``; ``first`` numbers its leaves."""

    directions: np.ndarray
    low: np.ndarray
    high: np.ndarray
    left: np.ndarray
    first: int

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Vectors and the leaves that each is in."""
        rows, leaves, waiting = [], [], [(0, np.arange(len(vectors)))]
        while waiting:
            node, inside = waiting.pop()
            if not len(inside):
                continue
            if self.left[node] < 0:
                rows.append(inside)
                leaves.append(np.full(len(inside), self.first + node))
                continue
            along = vectors[inside] @ self.directions[node]
            waiting.append((self.left[node], inside[along < self.high[node]]))
            waiting.append((self.left[node] + 1, inside[along >= self.low[node]]))
        return np.concatenate(rows or [np.zeros(0, np.int64)]), np.concatenate(leaves or [np.zeros(0, np.int64)])


def unit(vectors: list | np.ndarray) -> np.ndarray:
    x = np.asarray(vectors, np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def neighbours(vectors: np.ndarray, cosine: float, rng: np.random.Generator) -> np.ndarray:
    """A made-up vector of that similarity beside each one.  Its other part lies
    along the difference to another vector, as in the data."""
    away = vectors[rng.permutation(len(vectors))] + 0.1 * rng.standard_normal(vectors.shape) / np.sqrt(vectors.shape[1])
    away -= (away * vectors).sum(1, keepdims=True) * vectors
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
    return cosine * vectors + np.sqrt(1 - cosine ** 2) * away


def grow_tree(sample: np.ndarray, close: np.ndarray, rows: int, first: int, rng: np.random.Generator) -> tuple[Tree, np.ndarray]:
    """A tree for ``rows`` vectors, and whether each sampled vector shares a leaf with
    its close one."""
    directions, low, high, left = [np.zeros(sample.shape[1])], [0.0], [0.0], [-1]
    together = np.zeros(len(sample), bool)
    waiting = [(0, np.arange(len(sample)), np.arange(len(sample)))]  # sampled vectors here, and pairs that are
    while waiting:
        node, inside, pairs = waiting.pop()
        best = (LEAST_KEPT, None)
        if len(inside) * rows > LEAF_ROWS * len(sample) and len(inside) >= 2 * LEAF_SAMPLE:
            for direction in rng.standard_normal((TRIES, sample.shape[1])):
                along = sample[inside] @ direction
                ends = np.quantile(along, [0.5 - OVERLAP / 2, 0.5 + OVERLAP / 2])
                one, other = sample[pairs] @ direction, close[pairs] @ direction
                sides = (one < ends[1]) & (other < ends[1]), (one >= ends[0]) & (other >= ends[0])
                kept = float((sides[0] | sides[1]).mean()) if len(pairs) else 1.0
                smaller = max((along < ends[1]).mean(), (along >= ends[0]).mean()) < 0.8  # ties may not part at all
                if kept >= best[0] and smaller:
                    best = (kept, (direction, ends, along, sides))
        if best[1] is None:
            together[pairs] = True
            continue
        direction, ends, along, sides = best[1]
        directions[node], low[node], high[node], left[node] = direction, ends[0], ends[1], len(left)
        for here, side in ((along < ends[1], sides[0]), (along >= ends[0], sides[1])):
            waiting.append((len(left), inside[here], pairs[side]))
            directions.append(np.zeros(sample.shape[1]))
            low.append(0.0)
            high.append(0.0)
            left.append(-1)
    return Tree(np.array(directions, np.float32), np.array(low), np.array(high), np.array(left), first), together


def fit_forest(sample: np.ndarray, rows: int, cosine: float) -> list[Tree]:
    """As many trees as it takes until the sampled close pairs share a leaf in one."""
    rng = np.random.default_rng(2)
    close = neighbours(sample, cosine, rng)
    trees, missed, first = [], np.ones(len(sample), bool), 0
    while missed.mean() > MISSED and len(trees) < MOST_TREES:
        tree, together = grow_tree(sample, close, rows, first, rng)
        trees.append(tree)
        first += len(tree.left)
        missed &= ~together
    return trees


def compare(left: np.ndarray, right: np.ndarray, same: bool, cosine: float):
    """Indices of linked pairs between two blocks, or within one, in portions."""
    for first in range(0, len(left), 512):
        found = left[first:first + 512] @ right.T >= cosine
        i, j = np.nonzero(found)
        i += first
        if same:
            i, j = i[i < j], j[i < j]
        for k in range(0, len(i), 1 << 18):
            yield i[k:k + (1 << 18)], j[k:k + (1 << 18)]


def link_leaf(group: pa.Table, cosine: float) -> pa.Table:
    """Links between two blocks of a leaf: for each vector the number of vectors
    linked here first, and the smallest vector that links in here reach."""
    leaf, one, other = (group.column(c)[0].as_py() for c in ("leaf", "one", "other"))
    ids, copies, block = (group.column(c).to_numpy() for c in ("id", "copies", "block"))
    flat = np.asarray(group.column("vector").combine_chunks().flatten(), np.float64)
    vectors = unit(flat.reshape(len(ids), -1))
    lists = group.column("leaves").combine_chunks()
    sizes = pa.compute.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    earlier = np.full((len(ids), int(sizes.max())), -1, np.int32)
    earlier[np.arange(earlier.shape[1]) < sizes[:, None]] = np.asarray(lists.flatten())
    earlier[earlier >= leaf] = -1
    used = (earlier >= 0).any(0)
    earlier = earlier[:, used]
    left, right = np.flatnonzero(block == one), np.flatnonzero(block == other)
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    pairs = []
    for i, j in compare(vectors[left], vectors[right], one == other, cosine):
        i, j = left[i], right[j]
        new = np.ones(len(i), bool)  # links of a pair count in its first common leaf
        for k in range(earlier.shape[1]):
            new &= ~((earlier[i, k][:, None] == earlier[j]) & (earlier[i, k] >= 0)[:, None]).any(1)
        np.add.at(links, i[new], copies[j[new]])
        np.add.at(links, j[new], copies[i[new]])
        pairs.append((i, j))
    changed = bool(pairs)
    while changed:  # the smallest index spreads along the links
        before = root.copy()
        for i, j in pairs:
            least = np.minimum(root[i], root[j])
            np.minimum.at(root, i, least)
            np.minimum.at(root, j, least)
        root = root[root]
        changed = bool((root != before).any())
    linked = (links > 0) | (root != np.arange(len(ids)))
    return pa.table({"id": ids[linked], "root": ids[root[linked]], "links": links[linked]})


def linked_vectors(rows: DataFrame, cosine: float = 0.9, id_column: str = "vec_id",
                   vector_column: str = "embedding") -> DataFrame:
    """Each vector's ``n_links`` (other vectors of at least that cosine) and
    ``component`` (the smallest id that links reach from it).

    Vectors that are null, all zero, hold a null or a value that is not finite,
    or differ in length from most, are linked with nothing.  Equal vectors are
    compared once and count one by one; rows that share an id and a vector count
    as two.  Rows without an id are linked with nothing.  An empty table gives no rows.
    """
    vector = F.col(f"`{vector_column}`")
    source = rows.select(F.col(f"`{id_column}`").cast("long").alias("id"), vector.alias("vector"))
    sound = F.expr("forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
                   " and exists(vector, x -> x != 0)")
    sizes = source.where(sound & F.col("id").isNotNull())
    size = sizes.agg(F.mode(F.size("vector"))).first()[0]
    valid = sizes.where(F.size("vector") == F.lit(size))
    distinct = materialize(valid.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")),
                           "vectors")
    sample = distinct.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE_ROWS).collect()
    alone = source.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    if not sample:
        return alone
    forest = fit_forest(unit([x.vector for x in sample]), distinct.count(), cosine)
    shared = rows.sparkSession.sparkContext.broadcast(forest)  # bounded by the sample

    def place(batches):
        for batch in batches:
            flat = np.asarray(batch.column("vector").flatten(), np.float64)
            if not batch.num_rows:
                continue
            vectors = unit(flat.reshape(batch.num_rows, -1)).astype(np.float32)
            row, leaf = (np.concatenate(x) for x in zip(*(tree.place(vectors) for tree in shared.value)))
            order = np.argsort(row, kind="stable")
            found = pa.ListArray.from_arrays(pa.array(offsets(np.bincount(row, minlength=batch.num_rows)), pa.int32()),
                                             pa.array(leaf[order].astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=[*batch.schema.names, "leaves"])

    placed = materialize(distinct.mapInArrow(place, T.StructType(
        [*distinct.schema.fields, T.StructField("leaves", T.ArrayType(T.IntegerType()))])), "leaves")
    crowd = (placed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").agg(F.count(F.lit(1)).alias("n"))
             .where("n > 1").select("leaf", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    # a crowded leaf is cut into blocks, and each pair of blocks is a group
    members = (placed.withColumn("leaf", F.explode("leaves")).join(crowd, "leaf")
               .withColumn("block", F.expr("cast(pmod(xxhash64(id, leaf), blocks) as int)"))
               .withColumn("with", F.explode(F.expr("sequence(0, blocks - 1)")))
               .withColumn("one", F.least("block", "with")).withColumn("other", F.greatest("block", "with"))
               .drop("with", "blocks"))
    found = materialize(members.groupBy("leaf", "one", "other").applyInArrow(
        lambda group: link_leaf(group, cosine), "id long, root long, links long"), "links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("id", "root"))
    result = (distinct.join(counts, "id", "left").join(components, "id", "left")
              .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                      F.coalesce("component", "id").alias("of")))
    keyed = source.withColumn("key", F.when(sound & F.col("id").isNotNull(), F.col("vector")))
    return (keyed.join(result.withColumnRenamed("vector", "key"), "key", "left")
            .select("id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("of", "id").alias("component")))
