"""The trie of conversations that begin alike, for sharing the work on common openings.

Each turn gets an id of fixed width, a digest of its role and text, and each
conversation is the string of its turns' ids.  The strings are sorted over the
cluster; tasks build an adaptive radix tree of each slice of neighbours and read off
its nodes at the depths where a turn ends.  Only nodes at the edges of a slice, those
above its first and last conversation, can have members elsewhere.  Their parts are
summed up in a second step, whose size depends on the number of slices.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialmart.llm.radix_tree import RadixTree
from dialmart.llm.text import offsets
from dialmart.session import materialize

#: Bytes in the id of a turn.
TURN_BYTES = 16
#: Conversations, and bytes of turn ids, in one tree at most (a longer conversation is alone).
SLICE_ROWS, SLICE_BYTES = 50_000, 32 << 20

#: Nodes within a slice are complete.  Those at its edges have a ``path``, which
#: numbers the edge, and their ``node`` and ``parent`` digests.
NODES = """path long, node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long,
    n_children long, n_leaves long, saved_tokens long, words long, ends binary, ends_sha256 string"""
NAMES = [field.split()[0] for field in NODES.split(",")]


def turn_strings(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """``conv_id``, ``key`` (the ids of its turns) and the ``words`` of each turn."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    slim = turns.where("conv_id is not null").select("conv_id", F.struct(
        "turn", digest.alias("id"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words")).alias("turn"))
    found = slim.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    if ids is not None:
        found = ids.where("conv_id is not null").select("conv_id").distinct().join(found, "conv_id", "left")
    return found.select("conv_id", F.expr("unhex(array_join(transform(turns, t -> hex(t.id)), ''))").alias("key"),
                        F.expr("transform(turns, t -> t.words)").alias("words")).select(
        "conv_id", F.coalesce("key", F.lit(b"")).alias("key"), F.coalesce("words", F.array().cast("array<int>")).alias("words"))


class Slice:
    """The trie nodes of neighbouring conversations, sorted by key and id."""

    def __init__(self, ids: list[int], keys: list[bytes], words: np.ndarray, sizes: np.ndarray):
        self.ids, self.keys, self.words, self.first_word = ids, keys, words, offsets(sizes)
        tree = RadixTree()
        for row, key in enumerate(keys):
            tree.add(key, row)
        self.depth, self.low, self.high, self.least, self.children, self.leaves, self.saved, self.parent, self.ends = (
            [] for _ in range(9))
        self.read(tree)

    def at_edge(self, low: int, high: int) -> bool:
        """Whether a node with these first and last members lies above either end."""
        return low == 0 or high == len(self.ids) - 1

    def read(self, tree: RadixTree) -> None:
        """Number the nodes from the leaves up.  What lies below a node at an edge is
        summed up to there and no further."""
        done, stack = [], [(tree.root, 0, False)]
        while stack:
            node, at, below_done = stack.pop()
            if not below_done:
                stack.append((node, at, True))
                stack.extend((child, at + len(child.path), False) for _, child in node.children)
                continue
            below = [done.pop() for _ in node.children]
            tops = [top for part in below for top in part[0]]
            low = min([part[1] for part in below] + node.ends[:1])
            high = max([part[2] for part in below] + node.ends[-1:])
            least = min([part[3] for part in below] + [self.ids[row] for row in node.ends[:1]])
            leaves, saved = (sum(part[k] for part in below) for k in (4, 5))
            start = at - len(node.path)
            lowest = start // TURN_BYTES + (node is not tree.root)
            for depth in range(at // TURN_BYTES, lowest - 1, -1):
                number, edge = len(self.depth), self.at_edge(low, high)
                for top in tops:
                    self.parent[top] = number
                if not edge:
                    leaves += not tops
                    saved += (high - low) * self.last_words(low, depth)
                inner = sum(not self.at_edge(self.low[top], self.high[top]) for top in tops) if edge else len(tops)
                for column, value in ((self.depth, depth), (self.low, low), (self.high, high), (self.least, least),
                                      (self.children, inner), (self.leaves, leaves), (self.saved, saved),
                                      (self.parent, -1), (self.ends, node.ends if depth * TURN_BYTES == at else [])):
                    column.append(value)
                tops = [number]
                if edge:
                    leaves = saved = 0
            done.append((tops, low, high, least, leaves, saved))

    def last_words(self, row: int, depth: int) -> int:
        return int(self.words[self.first_word[row] + depth - 1]) if depth else 0

    def digests(self, row: int) -> list[bytes]:
        """Digest of each prefix of a conversation, the empty one first."""
        running = xxhash.xxh3_128()
        out = [running.digest()]
        for at in range(0, len(self.keys[row]), TURN_BYTES):
            running.update(self.keys[row][at:at + TURN_BYTES])
            out.append(running.digest())
        return out

    def rows(self, number: int):
        """Rows of ``NODES``; ``number`` tells this slice's place among all."""
        last = len(self.ids) - 1
        of_first, of_last = self.digests(0), self.digests(last)
        name = lambda k: (of_first if self.low[k] == 0 else of_last)[self.depth[k]]
        for k, depth in enumerate(self.depth):
            low, high, parent = self.low[k], self.high[k], self.parent[k]
            ends = ",".join([str(self.ids[row]) for row in self.ends[k]]).encode()
            if not self.at_edge(low, high):
                known = not self.at_edge(self.low[parent], self.high[parent])
                yield (None, None, None if known else name(parent), depth, self.least[k],
                       self.least[parent] if known else None, high - low + 1, self.children[k], self.leaves[k],
                       self.saved[k], None, None, hashlib.sha256(ends).hexdigest())
                continue
            above = None if parent < 0 else name(parent)
            words = self.last_words(low, depth)
            yield (2 * number + (low > 0), name(k), above, depth, self.least[k], None, high - low + 1, self.children[k],
                   self.leaves[k], self.saved[k], words, ends or None, None)
            if low == 0 and high == last:  # above both ends: the second path only needs its name
                yield 2 * number + 1, name(k), above, depth, self.least[k], None, 0, 0, 0, 0, words, None, None


def slices(batches):
    """Cut sorted conversations into slices of bounded size."""
    ids, keys, words, sizes, held = [], [], [], [], 0
    for batch in batches:
        lists = batch.column("words")
        counts = np.asarray(pa.compute.list_value_length(lists)).astype(np.int64)
        flat, ends = np.asarray(lists.flatten()), offsets(counts)
        for row, (conversation, key) in enumerate(zip(batch.column("conv_id").to_pylist(), batch.column("key").to_pylist())):
            if ids and (len(ids) == SLICE_ROWS or held + len(key) > SLICE_BYTES):
                yield Slice(ids, keys, np.concatenate(words), np.array(sizes))
                ids, keys, words, sizes, held = [], [], [], [], 0
            ids.append(conversation)
            keys.append(key)
            words.append(flat[ends[row]:ends[row + 1]])
            sizes.append(counts[row])
            held += len(key)
    if ids:
        yield Slice(ids, keys, np.concatenate(words), np.array(sizes))


def read_nodes(batches):
    task, schema = TaskContext.get().partitionId() << 24, None
    types = [pa.binary() if kind == "binary" else pa.string() if kind == "string" else pa.int64()
             for kind in (field.split()[1] for field in NODES.split(","))]
    for number, part in enumerate(slices(batches)):
        waiting = []
        for row in part.rows(task + number):
            waiting.append(row)
            if len(waiting) == 20_000:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*waiting), types)], names=NAMES)
                waiting = []
        if waiting:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*waiting), types)], names=NAMES)


def hash_ends(batches):
    """Digest of each node's ends, which come piece by piece in order."""
    node, running = None, None
    for batch in batches:
        out = []
        for name, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
            if name == node:
                running.update(b"," + ends)
                continue
            if node is not None:
                out.append((node, running.hexdigest()))
            node, running = name, hashlib.sha256(ends)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], names=["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([running.hexdigest()])], names=["node", "ends_sha256"])


def join_edges(edges: DataFrame) -> DataFrame:
    """The nodes at the edges of slices, each once and with its sums over all slices."""
    nodes = edges.groupBy("node").agg(
        F.min("path").alias("owner"), F.first("parent").alias("parent"), F.first("depth").alias("depth"),
        F.first("words").alias("words"), F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")))
    below = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("more"))
    nodes = (nodes.join(below, "node", "left")
             .withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0))).drop("more")
             .withColumn("n_leaves", F.col("n_leaves") + (F.col("n_children") == 0).cast("long"))
             .withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words")))
    nodes = materialize(nodes, "edge-nodes")
    # each node adds its own part to all nodes above it, along one of its paths
    upwards = Window.partitionBy("path").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    mine = F.col("owner") == F.col("path")
    sums = (edges.select("path", "node", "depth")
            .join(nodes.select("node", "owner", "n_leaves", "saved_tokens"), "node")
            .select("node", *(F.sum(F.when(mine, F.col(c)).otherwise(0)).over(upwards).alias(c)
                              for c in ("n_leaves", "saved_tokens")))
            .groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))
    partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ends = (edges.where("ends is not null").select("node", "path", "ends").repartition(partitions, "node")
            .sortWithinPartitions("node", "path").mapInArrow(hash_ends, "node binary, ends_sha256 string"))
    return (nodes.drop("n_leaves", "saved_tokens", "owner", "words").join(sums, "node").join(ends, "node", "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest()))))


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row for each distinct opening of the conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, one row a turn; its other
    columns are ignored.  A conversation's turns are ordered by ``turn``, null first, and
    by their digest where that ties; repeated rows are turns of their own.  Null roles and
    texts are empty ones.  Rows without a ``conv_id`` are left out.  ``ids`` names
    conversations that count even if they have no turns.

    A node of depth d is an opening of d turns, from the root of depth 0 on:
    ``conv_id`` (the smallest of its members), ``depth``, ``parent_conv_id`` (null for the
    root), ``n_convs`` (its members), ``n_children``, ``n_leaves`` (nodes without children
    below it, itself included), ``saved_tokens`` (words of its and all lower nodes' last turns,
    times the members but one: what need not be read again) and ``ends_sha256`` (of
    the ids, in order and separated by commas, of the members that end here).
    Without any conversation there are no nodes.

    The ids of one conversation's turns (20 bytes a turn) are held by one task.
    """
    strings = materialize(turn_strings(turns, ids), "conversations")
    ordered = strings.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    nodes = materialize(ordered.mapInArrow(read_nodes, NODES), "trie-nodes")
    edges = materialize(join_edges(nodes.where("path is not null")), "edges")
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    parents = edges.select(F.col("node").alias("parent"), F.col("conv_id").alias("of_parent"))
    inner = nodes.where("path is null")
    return (inner.where("parent is null").select(*names)
            .unionByName(inner.where("parent is not null").join(parents, "parent")
                         .withColumn("parent_conv_id", F.col("of_parent")).select(*names))
            .unionByName(edges.join(parents, "parent", "left").withColumn("parent_conv_id", F.col("of_parent")).select(*names)))
