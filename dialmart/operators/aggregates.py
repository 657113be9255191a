"""Aggregations of contact rows into campaign cells and customer segments.

Campaign cells are aggregated in two levels.  The first level groups by the
cell keys *and* the attempt count and keeps only additive sums; the second
level folds those partial rows into one row per cell.  The distinct attempt
count then becomes a plain count of first-level rows, so no group ever has to
hold a set of values, both levels combine map-side (a hot cell is reduced in
every task before the shuffle), and the first level is exactly the state a
streaming job needs to keep (see ``dialmart.streaming``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialmart.functions.campaigns import with_campaign_features
from dialmart.functions.rounding import round_ratio
from dialmart.functions.scores import (
    effectiveness_rating, estimated_roi, profitability_score,
    segment_classification, strategy_recommendation,
)
from dialmart.schema import CELL_KEYS, SEGMENT_KEYS

# Additive measures kept per (cell, attempt count).
PARTIAL_SUMS = ["rows", "conversions", "succ_dur_sum", "succ_dur_n",
                "dur_sum", "dur_n"]

CAMPAIGN_METRIC_COLUMNS = CELL_KEYS + [
    "total_contacts", "successful_conversions", "conversion_rate",
    "avg_successful_duration", "avg_total_duration", "unique_campaigns",
    "avg_campaign_number", "estimated_roi", "effectiveness_rating",
]


def campaign_partials(contacts: DataFrame, outcome: str = "subscription") -> DataFrame:
    """First level: additive sums per campaign cell and attempt count."""
    featured = with_campaign_features(contacts, outcome)
    return (featured.groupBy(*CELL_KEYS, "campaign").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("is_conversion").alias("conversions"),
        F.sum("successful_duration").alias("succ_dur_sum"),
        F.count("successful_duration").alias("succ_dur_n"),
        F.sum("duration").alias("dur_sum"),
        F.count("duration").alias("dur_n"),
    ))


def cell_totals(partials: DataFrame) -> DataFrame:
    """Second level: one row per cell with all sums needed by the metrics."""
    return partials.groupBy(*CELL_KEYS).agg(
        F.sum("rows").alias("total_contacts"),
        F.sum("conversions").alias("successful_conversions"),
        F.sum("succ_dur_sum").alias("succ_dur_sum"),
        F.sum("succ_dur_n").alias("succ_dur_n"),
        F.sum("dur_sum").alias("dur_sum"),
        F.sum("dur_n").alias("dur_n"),
        F.count("campaign").alias("unique_campaigns"),
        F.sum(F.col("campaign") * F.when(F.col("campaign").isNotNull(), F.col("rows")))
         .alias("campaign_sum"),
        F.sum(F.when(F.col("campaign").isNotNull(), F.col("rows"))).alias("campaign_n"),
    )


def _mean(total: str, count: str):
    return F.try_divide(F.col(total).cast("double"), F.col(count).cast("double"))


def campaign_metrics_from_totals(totals: DataFrame) -> DataFrame:
    """Rates, averages, estimated return and rating of each cell."""
    return (totals
            .withColumns({
                "conversion_rate": round_ratio(F.col("successful_conversions") * 100,
                                               F.col("total_contacts")),
                "avg_successful_duration": _mean("succ_dur_sum", "succ_dur_n"),
                "avg_total_duration": _mean("dur_sum", "dur_n"),
                "avg_campaign_number": _mean("campaign_sum", "campaign_n"),
                "estimated_roi": estimated_roi("successful_conversions",
                                               "total_contacts", "succ_dur_sum",
                                               "succ_dur_n"),
            })
            .withColumn("effectiveness_rating", effectiveness_rating())
            .select(*CAMPAIGN_METRIC_COLUMNS))


def campaign_metrics_from_partials(partials: DataFrame) -> DataFrame:
    return campaign_metrics_from_totals(cell_totals(partials))


def segment_totals(segmented: DataFrame) -> DataFrame:
    """One row per segment with its counts and the sums behind its means."""
    return segmented.groupBy(*SEGMENT_KEYS).agg(
        F.count(F.lit(1)).alias("segment_size"),
        F.avg("age").alias("avg_age"),
        F.count_if(F.col("subscription") == "yes").alias("conversions_in_segment"),
        F.count_if(F.col("job_segment") == "professional").alias("professional_count"),
        F.count_if(F.col("education_segment") == "higher_education")
         .alias("higher_education_count"),
        F.count_if(F.col("financial_risk") == "low_risk").alias("low_risk_count"),
        F.sum("duration").alias("dur_sum"),
        F.count("duration").alias("dur_n"),
        F.count_if(F.col("contact") == "cellular").alias("mobile_contacts"),
        F.count_if(F.col("contact") == "telephone").alias("phone_contacts"),
    )


def segment_scores(totals: DataFrame) -> DataFrame:
    """Rate, mean duration, class, profitability and strategy of each segment."""
    return (totals
            .withColumns({
                "segment_conversion_rate": round_ratio(
                    F.col("conversions_in_segment") * 100, F.col("segment_size")),
                "avg_contact_duration": _mean("dur_sum", "dur_n"),
            })
            .withColumns({
                "segment_classification": segment_classification(),
                "profitability_score": profitability_score(
                    "segment_conversion_rate", "segment_size", "dur_sum", "dur_n",
                    "professional_count"),
            })
            .withColumn("strategy_recommendation", strategy_recommendation()))
