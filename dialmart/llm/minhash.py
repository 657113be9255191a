"""Near-duplicate documents by b-bit MinHash.

Each document is the set of its runs of five words.  Documents that agree in a
whole band of MinHash minima become candidates; only the low bits of the minima
are kept beside, packed into a few words, and their bit counts, corrected for
chance agreement, tell how similar two candidates are likely to be.  Beside them
stand the parities of the set, dealt over many bits: two sets differ in no fewer
shingles than parities, which rules pairs out for certain.  The other likely pairs
are confirmed on the full sets.

Equal sets are handled once.  Within a band, documents are first compared with
one leader; only documents that leaders leave in different components are then
compared with each other, so a large group of copies costs a link a member.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dialmart.llm.components import connected_components
from dialmart.llm.text import Words, append_columns, binaries, offsets, run_sums
from dialmart.session import materialize

SHINGLE_WORDS = 5
#: Two sets are linked when their common part is this percentage of their union,
#: unless the caller names another.
LEAST_PERCENT = 80
#: Minima kept of each set, dealt over bands of equal length.
MINIMA = 120
#: Share of the pairs at the threshold that may agree in no whole band.
MISSED = 1e-6
#: Leaders that a document is compared with, the likeliest of its bands.
LEADERS = 3
#: Orders in which bands choose leaders; a large group has a few in each.
ORDERS = 3
#: Parities kept of each set, a power of two.
PARITIES = 1024

BASE = np.uint64(0x9E3779B97F4A7C15)
MIXERS = np.random.default_rng(20).integers(1 << 62, size=(2, MINIMA), dtype=np.uint64) | np.uint64(1)


def band_rows(least_percent: int) -> int:
    """Minima in a band: as many as leave no more than ``MISSED`` pairs of that
    similarity without a common band."""
    fitting = [n for n in range(1, MINIMA + 1) if MINIMA % n == 0
               and (1 - (least_percent / 100) ** n) ** (MINIMA // n) <= MISSED]
    return max(fitting, default=1)


def least_likely(least_percent: int) -> float:
    """Likely similarity from which a pair is confirmed: five deviations of the
    estimate below the threshold."""
    agree = (1 + 3 * least_percent / 100) / 4
    return least_percent / 100 - 5 * 4 / 3 * (agree * (1 - agree) / MINIMA) ** 0.5


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles, hashed, in ascending order: all sets end
    to end, and their sizes.  A text of fewer words is one shingle."""
    words = Words(pc.ascii_lower(texts))
    hashes = words.hashes(xxhash.xxh3_64_intdigest)
    counts = words.counts
    long = np.repeat(np.minimum(counts, SHINGLE_WORDS), counts)  # words in the shingle from here
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(hashes))
    rolled, padded = np.full(len(hashes), np.uint64(1)), np.concatenate([hashes, np.zeros(SHINGLE_WORDS, np.uint64)])
    for k in range(SHINGLE_WORDS):
        rolled = np.where(k < long, rolled * BASE + padded[k:k + len(hashes)], rolled)
    whole = left >= long
    keys = np.empty(int(whole.sum()), [("row", np.int32), ("hash", np.uint64)])
    keys["row"] = np.repeat(np.arange(len(counts)), counts)[whole]
    keys["hash"] = rolled[whole] ^ (rolled[whole] >> np.uint64(29))
    order = np.lexsort((keys["hash"], keys["row"]))
    keys = keys[order]
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    keys = keys[first]
    return keys["hash"].copy(), np.bincount(keys["row"], minlength=len(counts)).astype(np.int64)


def parities(sets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each set, whether the number of its shingles dealt to each of the
    ``PARITIES`` places is odd, packed into words."""
    places = (sets * BASE) >> np.uint64(65 - PARITIES.bit_length())
    words = np.zeros((len(sizes), PARITIES // 64), np.uint64)
    at = np.repeat(np.arange(len(sizes)), sizes) * words.shape[1] + (places >> np.uint64(6)).astype(np.int64)
    np.bitwise_xor.at(words.reshape(-1), at, np.uint64(1) << (places & np.uint64(63)))
    return words


def sketch(texts: pa.Array, rows: int) -> list[pa.Array]:
    """Size, key and bands (of ``rows`` minima) of each text's set, and its packed
    bits: the low bits of its minima in four words, then its parities."""
    sets, sizes = shingle_sets(texts)
    ends = offsets(sizes)
    keys = [xxhash.xxh3_128_digest(sets[a:b]) for a, b in zip(ends, ends[1:])]
    filled = np.flatnonzero(sizes)
    minima = np.zeros((len(sizes), MINIMA), np.uint64)
    if len(filled):
        for k, (a, b) in enumerate(MIXERS.T):
            minima[filled, k] = np.minimum.reduceat((sets * a + b) >> np.uint64(20), ends[:-1][filled])
    bands = np.arange(1, MINIMA // rows + 1, dtype=np.uint64) * np.ones((len(sizes), 1), np.uint64)
    for k in range(rows):
        bands = (bands ^ minima[:, k::rows]) * BASE
        bands ^= bands >> np.uint64(32)
    half = MINIMA // 2
    places = np.arange(half, dtype=np.uint64)
    packed = [(((minima[:, part] >> np.uint64(bit)) & np.uint64(1)) << places).sum(1, dtype=np.uint64)
              for bit in (0, 1) for part in (slice(None, half), slice(half, None))]
    fixed = lambda x: pa.ListArray.from_arrays(
        pa.array(np.arange(0, x.size + 1, x.shape[1]), pa.int32()), pa.array(x.ravel().view(np.int64)))
    return [pa.array(sizes), pa.array(keys, pa.binary()), fixed(np.ascontiguousarray(bands)),
            fixed(np.hstack([np.stack(packed, 1), parities(sets, sizes)]))]


def likely_similarity(a: str, b: str) -> Column:
    """Estimate from the low two bits of the minima: the share that agrees,
    less the quarter of the others that agrees by chance."""
    differ = reduce(lambda x, y: x + y, (F.expr(
        f"bit_count(({a}[{k}] ^ {b}[{k}]) | ({a}[{k + 2}] ^ {b}[{k + 2}]))") for k in (0, 1)))
    return 1 - differ / MINIMA * 4 / 3


def may_link(a: str, b: str, least_percent: int) -> Column:
    """Whether two sketched sets, each with ``bits`` and ``n_shingles``, can be
    similar enough: their parities allow it, and their minima make it likely."""
    differ = reduce(lambda x, y: x + y, (
        F.expr(f"bit_count({a}.bits[{k}] ^ {b}.bits[{k}])") for k in range(4, 4 + PARITIES // 64)))
    both = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    return ((100 + least_percent) * differ <= (100 - least_percent) * both) & (
        likely_similarity(f"{a}.bits", f"{b}.bits") >= least_likely(least_percent))


def similar(texts_a: pa.Array, texts_b: pa.Array, least_percent: int) -> np.ndarray:
    """Whether the full sets of each pair of texts are similar enough."""
    both = pa.concat_arrays([texts_a, texts_b]).dictionary_encode()
    sets, sizes = shingle_sets(both.dictionary)
    ends, codes = offsets(sizes), both.indices.to_numpy()
    out = np.zeros(len(texts_a), bool)
    for i, (a, b) in enumerate(zip(codes[:len(out)], codes[len(out):])):
        common = len(np.intersect1d(sets[ends[a]:ends[a + 1]], sets[ends[b]:ends[b + 1]], assume_unique=True))
        out[i] = 100 * common >= least_percent * (sizes[a] + sizes[b] - common)
    return out


def confirm(pairs: DataFrame, texts: DataFrame, least_percent: int) -> DataFrame:
    """Those of the pairs ``a, b`` that are similar enough."""
    def check(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                yield part.select(["a", "b"]).filter(pa.array(
                    similar(part.column("text_a"), part.column("text_b"), least_percent)))

    joined = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
              .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"))
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(check, pairs.schema)


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Each row's ``id``, ``n_shingles`` and ``component``, the smallest id that
    links of similar texts reach from it.

    Texts are similar when their sets' common part is at least ``least_percent`` of
    the union.

    Null and empty texts, and texts of white space, have no shingles and are
    linked with nothing.  Rows that share an id are linked by their texts alone.
    Rows without an id have no component.  An empty table gives no rows.
    """
    return group_texts(docs, id_column, text_column, least_percent).select("id", "n_shingles", F.col("leader.id").alias("component"))


def keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> list[Column]:
    """A row's id and a hash of its text, which tell it from all that differ in either."""
    return [F.col(f"`{id_column}`").cast("long"), F.xxhash64(F.coalesce(F.col(f"`{text_column}`"), F.lit("")))]


def group_texts(docs: DataFrame, id_column: str, text_column: str, least_percent: int) -> DataFrame:
    """``id``, ``key`` (the text's hash), ``n_shingles`` and ``leader``, the smallest id and key that links reach."""
    row_id, key = keyed_texts(docs, id_column, text_column)
    source = docs.select(row_id.alias("id"), key.alias("key"), F.coalesce(F.col(f"`{text_column}`"), F.lit("")).alias("text"))
    sketches = materialize(append_columns(source, "text", [
        T.StructField("n_shingles", T.LongType()), T.StructField("set_key", T.BinaryType()),
        T.StructField("bands", T.ArrayType(T.LongType())), T.StructField("bits", T.ArrayType(T.LongType()))],
        lambda: partial(sketch, rows=band_rows(least_percent))).drop("text"), "sketches")

    # one numbered node for each distinct set
    filled = sketches.where("n_shingles > 0 and id is not null")
    nodes = filled.groupBy("set_key").agg(
        F.min(F.struct("id", "key")).alias("of"), F.first("n_shingles").alias("n_shingles"),
        F.first("bands").alias("bands"), F.first("bits").alias("bits"))
    nodes = materialize(nodes.withColumn("id", F.monotonically_increasing_id()), "nodes")
    banded = nodes.select("id", F.posexplode("bands").alias("place", "band"))
    order = F.xxhash64("id", F.col("place") % ORDERS)
    led = materialize(banded.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min_by("id", order).alias("b"))
                      .where("n > 1").drop("n"), "leaders")  # on its own, so that the join can split large bands
    shared = materialize(banded.drop("place").join(led, "band"), "bands")  # only bands with company
    bits = nodes.select("id", "n_shingles", "bits")

    def likely(pairs: DataFrame) -> DataFrame:
        return (pairs.join(bits.select(F.col("id").alias("a"), F.struct("n_shingles", "bits").alias("x")), "a")
                .join(bits.select(F.col("id").alias("b"), F.struct("n_shingles", "bits").alias("y")), "b")
                .where(may_link("x", "y", least_percent))
                .select("a", "b", likely_similarity("x.bits", "y.bits").alias("likely")))

    likeliest = F.slice(F.sort_array(F.collect_set(F.struct("likely", "b")), asc=False), 1, LEADERS)
    pairs = (likely(shared.where("id != b").select(F.col("id").alias("a"), "b").distinct())
             .groupBy("a").agg(likeliest.alias("best"))  # one candidate a band at most
             .select("a", F.explode("best.b").alias("b")))
    wanted = nodes.select(F.col("id").alias("node"), "of.*").join(
        shared.select(F.col("id").alias("node")).distinct(), "node", "left_semi")
    texts = materialize(source.join(wanted, ["id", "key"]).select(F.col("node").alias("id"), "text").dropDuplicates(["id"]), "texts")
    links = materialize(confirm(pairs, texts, least_percent), "confirmed")

    # documents of a band that its leaders left apart
    components = materialize(connected_components(links), "components")
    placed = (shared.select("id", "band").join(components, "id", "left")
              .withColumn("component", F.coalesce("component", "id")))
    apart = (placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("band"))
    open_bands = materialize(placed.join(apart, "band").join(bits, "id"), "open-bands")
    x, y = open_bands.alias("x"), open_bands.alias("y")
    rest = (x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.component") < F.col("y.component"))
                   & may_link("x", "y", least_percent))
            .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct())
    more = materialize(confirm(rest, texts, least_percent), "confirmed")
    if more.head(1):
        components = materialize(connected_components(links.union(more)), "components")

    linked = components.join(nodes.select("id", "set_key", "of"), "id")
    leaders = materialize(linked.groupBy("component").agg(F.min("of").alias("leader")), "component-leaders")
    led = linked.join(leaders, "component").select("set_key", "leader")
    placed = (nodes.select("set_key", "of").join(led, "set_key", "left")
              .select("set_key", F.coalesce("leader", "of").alias("leader")))
    own = F.when(F.col("id").isNotNull(), F.coalesce("leader", F.struct("id", "key")))
    return sketches.select("id", "key", "n_shingles", "set_key").join(placed, "set_key", "left").select(
        "id", "key", "n_shingles", own.alias("leader"))


def one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                least_percent: int = LEAST_PERCENT) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each component the row with
    the smallest id stays, and once if it repeats.  Rows that share an id but have
    texts that are not similar all stay, and so do rows without an id.  A null text
    is an empty one here, and an empty table stays empty."""
    found = group_texts(docs, id_column, text_column, least_percent).where("id is not null")
    counted = found.groupBy(F.col("id").alias("__id"), F.col("key").alias("__key")).agg(
        F.first(F.col("leader") == F.struct("id", "key")).alias("__leads"), F.count(F.lit(1)).alias("__rows"))
    named = materialize(counted.where("not __leads or __rows > 1"), "duplicates")
    keyed = docs.withColumns(dict(zip(("__id", "__key"), keyed_texts(docs, id_column, text_column))))
    once = keyed.join(named.select("__id", "__key"), ["__id", "__key"], "left_anti")
    again = keyed.join(named.where("__leads").select("__id", "__key"), ["__id", "__key"], "left_semi")
    return once.unionByName(again.dropDuplicates(["__id", "__key"])).drop("__id", "__key")
