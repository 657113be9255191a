"""Call length quantiles from sketches that can be merged.

A sketch holds a bounded sample of a cell's call lengths of one day.  Merging the
sketches of several days is as exact as one sketch over all of them, so a period's
quantiles need neither the contacts nor a sort of them.  The rank of a reported
value is off by no more than ``RANK_ERROR`` of the calls, with 99 % confidence.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of a sketch; the error shrinks about in proportion to it.
SKETCH_SIZE = 800
RANK_ERROR = 0.005


def daily_sketches(contacts: DataFrame, keys: list[str], length: str = "duration",
                   time: str = "loaded_at") -> DataFrame:
    """One row per combination of ``keys`` and ``day``: ``lengths``, the sketch of its call lengths.

    Rows without a length are left out.  Sketches are merged inside each task first,
    so a cell may hold any share of the calls.
    """
    return (contacts.where(F.col(length).isNotNull())
            .groupBy(*keys, F.to_date(time).alias("day"))
            .agg(F.kll_sketch_agg_bigint(length, F.lit(SKETCH_SIZE)).alias("lengths")))


def merged_quantiles(sketches: DataFrame, keys: list[str], first_day: dt.date | None = None,
                     last_day: dt.date | None = None) -> DataFrame:
    """Calls, median and 90th percentile of their length per combination of ``keys``,
    from the first to the last day, both included; all days unless given."""
    if first_day:
        sketches = sketches.where(F.col("day") >= F.lit(first_day))
    if last_day:
        sketches = sketches.where(F.col("day") <= F.lit(last_day))
    merged = sketches.groupBy(*keys).agg(F.kll_merge_agg_bigint("lengths", F.lit(SKETCH_SIZE)).alias("lengths"))
    quantile = lambda share: F.kll_sketch_get_quantile_bigint("lengths", F.lit(share))
    return merged.select(*keys, F.kll_sketch_get_n_bigint("lengths").alias("calls"),
                         quantile(0.5).alias("median_duration"), quantile(0.9).alias("p90_duration"))
