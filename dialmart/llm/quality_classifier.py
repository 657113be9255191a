"""A classifier of text quality: logistic regression on hashed word n-grams.

It is trained by follow-the-regularised-leader updates, one labelled text at a
time, on a bounded sample of the labelled texts; every text is then scored by
the sparse dot product of its n-grams' weights.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dialmart.llm.text import Words, append_columns, offsets, run_sums

#: Weights are kept by hash in a table of this many bits.
TABLE_BITS = 18
#: Labelled texts used at most; one task learns from them.
SAMPLE_ROWS = 10_000
PASSES = 3
#: Learning rate, its offset, and the weights of the two penalties.
ALPHA, BETA, L1, L2 = 5.0, 1.0, 0.2, 0.01

BASE = np.uint64(0x9E3779B97F4A7C15)


def word_form(word: bytes) -> int:
    """Hash of a word's form: its signs, and whether it is all in capitals."""
    text = word.decode("utf-8", "replace")
    return xxhash.xxh3_64_intdigest("".join(c for c in text if not c.isalpha()) + "A" * text.isupper(), 1)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Table places of each text's words, word forms and word pairs, and a
    constant: all places end to end, and each text's number of them.  All pairs
    of a word with itself share one place, so that stuttering texts show."""
    words = Words(texts)
    n, hashes = words.counts, words.hashes(xxhash.xxh3_64_intdigest)
    sizes = 3 * n + 1 - (n > 0)
    before = offsets(sizes)
    out = np.zeros(int(before[-1]), np.int64)
    row = np.repeat(np.arange(len(n)), n)
    at = before[row] + 1 + np.arange(len(hashes)) - np.repeat(offsets(n)[:-1], n)
    shift = np.uint64(64 - TABLE_BITS)
    out[at] = (hashes * BASE) >> shift
    out[at + n[row]] = (words.hashes(word_form) * BASE) >> shift
    pair = np.flatnonzero(row[1:] == row[:-1])
    both = np.where(words.codes[pair] == words.codes[pair + 1], np.uint64(1), hashes[pair] * BASE + hashes[pair + 1])
    out[at[pair] + 2 * n[row[pair]]] = (both * BASE) >> shift
    return out, sizes


def example(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A text's distinct places and their values, which have length 1."""
    distinct, times = np.unique(places, return_counts=True)
    return distinct, times / np.sqrt((times ** 2).sum())


class LeaderModel:
    """Logistic regression under follow-the-regularised-leader updates."""

    def __init__(self):
        self.sums = np.zeros(1 << TABLE_BITS)
        self.squares = np.zeros(1 << TABLE_BITS)

    def weights(self, places=slice(None)) -> np.ndarray:
        total, rate = self.sums[places], (BETA + np.sqrt(self.squares[places])) / ALPHA + L2
        return np.where(np.abs(total) <= L1, 0.0, (np.sign(total) * L1 - total) / rate)

    def update(self, places: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(places)
        slope = (1 / (1 + np.exp(-weights @ values)) - label) * values
        squares = self.squares[places]
        self.sums[places] += slope - (np.sqrt(squares + slope ** 2) - np.sqrt(squares)) / ALPHA * weights
        self.squares[places] = squares + slope ** 2


def sample_labels(labels: DataFrame, id_column: str, label_column: str) -> DataFrame:
    """At most ``SAMPLE_ROWS`` labelled ids, ``id`` and ``label``: the first by
    the hash of the id.  Rows without an id or a label are passed over."""
    at = F.xxhash64(id_column)
    return (labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
            .orderBy(at, id_column, label_column).limit(SAMPLE_ROWS)
            .select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")))


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        label_column: str = "quality") -> np.ndarray:
    """Weights learned from the documents of a bounded sample of the labels.
    Without any labelled document all weights are zero."""
    sample = sample_labels(labels, id_column, label_column)
    known = (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
             .join(F.broadcast(sample), "id"))  # bounded by SAMPLE_ROWS

    def places(texts: pa.Array) -> list:
        flat, sizes = features(texts)
        ends = offsets(sizes)
        return [pa.array([flat[a:b].astype(np.int32).tobytes() for a, b in zip(ends, ends[1:])], pa.binary())]

    rows = append_columns(known, "text", [T.StructField("places", T.BinaryType())], lambda: places)

    def train(batches):
        found = []
        for batch in batches:
            found += [(hash_, label, *example(np.frombuffer(x, np.int32))) for hash_, label, x in zip(
                *(batch.column(c).to_pylist() for c in ("at", "label", "places")))]
        if not found:
            return
        found.sort(key=lambda x: x[:2])
        model = LeaderModel()
        for epoch in range(PASSES):
            for i in np.random.default_rng(epoch).permutation(len(found)):
                _, label, where, values = found[i]
                model.update(where, values, label)
        yield pa.RecordBatch.from_arrays([pa.array([model.weights().astype(np.float32).tobytes()])], names=["w"])

    gathered = rows.select("places", "label", F.xxhash64("id", "text").alias("at")).repartition(1)
    trained = gathered.mapInArrow(train, "w binary").collect()
    return np.frombuffer(trained[0].w, np.float32) if trained else np.zeros(1 << TABLE_BITS, np.float32)


def score_texts(texts: pa.Array, weights: np.ndarray) -> list[pa.Array]:
    places, sizes = features(texts)
    row = np.repeat(np.arange(len(sizes)), sizes) << TABLE_BITS
    distinct, times = np.unique(row + places, return_counts=True)
    owner = distinct >> TABLE_BITS
    total = np.bincount(owner, times * weights[distinct & ((1 << TABLE_BITS) - 1)], len(sizes))
    length = np.sqrt(np.bincount(owner, times.astype(float) ** 2, len(sizes)))
    return [pa.array(1 / (1 + np.exp(-total / np.maximum(length, 1))))]


def score_quality(docs: DataFrame, weights: np.ndarray, text_column: str = "text") -> DataFrame:
    """Add ``score``, the likelihood (0 to 1) that a text is of good quality.
    Null and empty texts get the score of a text without words."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)  # 1 MB whatever the corpus
    return append_columns(docs, text_column, [T.StructField("score", T.DoubleType())],
                          lambda: partial(score_texts, weights=shared.value))
