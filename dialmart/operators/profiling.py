"""Profiles of the contact table, each an aggregation returning a DataFrame.

Only aggregated rows ever reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialmart.functions.rounding import round_ratio


def profile_nulls(df: DataFrame) -> DataFrame:
    """(column_name, null_count) for each column holding at least one NULL."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(c).cast("long").alias("null_count"))
                      for c in df.columns])
    return (counts.select(F.inline(pairs))
            .filter(F.col("null_count") > 0))


def profile_outliers(df: DataFrame, column: str = "age", low: int = 18,
                     high: int = 100) -> DataFrame:
    """Rows whose value lies below ``low`` or above ``high`` (NULL not counted)."""
    c = F.col(column)
    return df.agg(F.count_if((c < low) | (c > high)).alias("outlier_count"))


def profile_value_counts(df: DataFrame, column: str = "y") -> DataFrame:
    """(value, n) for each distinct non-NULL value."""
    return (df.filter(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("n")))


def profile_range(df: DataFrame, column: str = "age") -> DataFrame:
    return df.agg(F.min(column).alias(f"min_{column}"), F.max(column).alias(f"max_{column}"))


def profile_distinct(df: DataFrame, column: str = "campaign",
                     alias: str = "distinct_campaigns") -> DataFrame:
    """Exact number of distinct non-NULL values."""
    return df.agg(F.count_distinct(F.col(column)).alias(alias))


def approx_profile_distinct(df: DataFrame, columns: tuple[str, ...] = ("contact_id", "client_id"),
                            rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-NULL counts (HyperLogLog++) in one pass.

    ``rsd`` is the relative standard deviation of the sketch; 0.01 keeps the
    estimate well within a few percent of the exact count.
    """
    agg = df.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(c).cast("long").alias("approx_distinct"))
                      for c in columns])
    return agg.select(F.inline(pairs))


def profile_summary(df: DataFrame, outcome: str = "y") -> DataFrame:
    """Row count, conversion percentage and mean age and duration.

    Rounded to nearest, exact halves to even: the percentage to 2 decimals,
    the means to 1 decimal.  NULL when there is nothing to divide.
    """
    sums = df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col(outcome) == "yes").alias("_yes"),
        F.sum("age").alias("_age_sum"), F.count("age").alias("_age_n"),
        F.sum("duration").alias("_dur_sum"), F.count("duration").alias("_dur_n"),
    )
    return sums.select(
        "total_rows",
        round_ratio(F.col("_yes") * 100, F.col("total_rows"), 2, "even").alias("conversion_rate_pct"),
        round_ratio(F.col("_age_sum"), F.col("_age_n"), 1, "even").alias("avg_age"),
        round_ratio(F.col("_dur_sum"), F.col("_dur_n"), 1, "even").alias("avg_duration"),
    )


def preview_rows(df: DataFrame, n: int = 1,
                 order: tuple[str, ...] = ("contact_id", "loaded_at")) -> DataFrame:
    """The first ``n`` rows in a fixed order (a per-partition top-n, then a
    merge of those few rows)."""
    return df.orderBy(*order).limit(n)
