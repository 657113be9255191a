"""Connected components of a graph that is given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialmart.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest reachable id) for every linked id.

    ``links`` has two columns of ids, in any order and with repeats.  Links are
    drawn towards the smallest neighbour until each component is a star, in a
    number of rounds that grows with the logarithm of its size.  Sums and joins
    on ids do all the work, so a hub with very many links is split over tasks.
    """
    a, b = (F.col(c) for c in links.columns)
    links = materialize(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(),
                        "links")
    before = None
    while (now := fingerprint(links)) != before:
        before = now
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        larger = materialize(larger, "links")
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u")
        links = materialize(
            smaller.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(least.select("u", "m")).distinct(), "links")
    roots = links.select(F.col("v").alias("id")).distinct()
    return links.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        roots.select("id", F.col("id").alias("component")))


def fingerprint(links: DataFrame) -> tuple:
    """Changes when the set of links does."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
