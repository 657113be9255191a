"""The mart's models, each a pure function from DataFrames to a DataFrame.

    staged contacts --flag--> valid contacts --segments--> customer_segments
                                    |                        |        |
                                    +--> campaign_metrics    |        |
                                              |              |        |
                                              +---> marketing_kpis <--+
                                                    segment_dimension <--+
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from dialmart.functions.scores import segment_effectiveness, target_segment
from dialmart.functions.segments import with_segments
from dialmart.operators.aggregates import (
    campaign_metrics_from_partials, campaign_partials, segment_scores,
    segment_totals,
)
from dialmart.operators.matrix import MATRIX_CELL_COLUMNS, number_matrix
from dialmart.operators.staging import stamp_audit, valid_contacts
from dialmart.schema import CELL_KEYS, SEGMENT_KEYS
from dialmart.sources.catalog import publish_files, publish_table, table_location
from dialmart.sources.rules import Rule

SEGMENT_DIMENSION_SOURCE = "customer_segments_dimension"
MARKETING_KPIS_SOURCE = "marketing_kpis_fact"

SEGMENT_DIMENSION_COLUMNS = ["segment_id", *SEGMENT_KEYS,
    "segment_size", "avg_age", "conversions_in_segment", "segment_conversion_rate",
    "professional_count", "higher_education_count", "low_risk_count",
    "avg_contact_duration", "mobile_contacts", "phone_contacts",
    "segment_classification", "profitability_score", "strategy_recommendation",
    "_loaded_at", "_source",
]

MARKETING_KPI_COLUMNS = ["kpi_id", *SEGMENT_KEYS, *CELL_KEYS,
    "total_contacts", "successful_conversions", "conversion_rate", "estimated_roi",
    "effectiveness_rating", "target_segment", "segment_effectiveness",
    "avg_successful_duration", "avg_total_duration", "_loaded_at", "_source",
]


def customer_segments(staged: DataFrame, rules: list[Rule]) -> DataFrame:
    """Valid staged contacts with the seven segment labels (no shuffle)."""
    return with_segments(valid_contacts(staged, rules))


def campaign_metrics(valid: DataFrame) -> DataFrame:
    """One row per campaign cell present in the valid contacts."""
    return campaign_metrics_from_partials(campaign_partials(valid))


def segment_table(segmented: DataFrame) -> DataFrame:
    """Per-segment measures and scores, before numbering."""
    return segment_scores(segment_totals(segmented))


def with_segment_id(segments: DataFrame) -> DataFrame:
    """Number segments 1..n in ascending order of the seven labels.

    A window without partitions runs in one task, which is safe here: there
    are at most 3*4*3*3*3 = 324 label combinations.
    """
    order = Window.orderBy(*[F.col(k).asc_nulls_first() for k in SEGMENT_KEYS])
    return segments.withColumn("segment_id", F.row_number().over(order).cast("long"))


def segment_dimension(segmented: DataFrame,
                      loaded_at: dt.datetime | None = None) -> DataFrame:
    """The scored, classified segment dimension with audit columns."""
    dim = with_segment_id(segment_table(segmented))
    return stamp_audit(dim, SEGMENT_DIMENSION_SOURCE, loaded_at).select(
        *SEGMENT_DIMENSION_COLUMNS)


def with_pair_labels(pairs: DataFrame) -> DataFrame:
    return pairs.withColumns({"target_segment": target_segment(),
                              "segment_effectiveness": segment_effectiveness()})


def marketing_kpis(segmented: DataFrame, cells: DataFrame,
                   loaded_at: dt.datetime | None = None) -> DataFrame:
    """The contact-by-cell KPI fact, numbered by ``kpi_id``.

    Cell measures repeat on every contact row and must not be summed.
    """
    contacts = segmented.select("age", "job", "contact_id", "loaded_at", *SEGMENT_KEYS)
    pairs = with_pair_labels(number_matrix(contacts, cells))
    return stamp_audit(pairs, MARKETING_KPIS_SOURCE, loaded_at).select(
        *MARKETING_KPI_COLUMNS)


def publish_marketing_kpis(segmented: DataFrame, cells: DataFrame, namespace: str,
                           loaded_at: dt.datetime | None = None) -> DataFrame:
    """``marketing_kpis`` published as ``<namespace>.marketing_kpis``, read back.

    Tasks write the files themselves where they can reach the namespace's storage;
    elsewhere Spark writes the same rows, which takes longer.
    """
    spark = segmented.sparkSession
    try:
        from dialmart.operators.matrix_files import write_numbered_matrix
        from dialmart.sources.stores import open_store
        open_store(table_location(spark, namespace, "marketing_kpis"))
    except (ImportError, OSError, ValueError):
        return publish_table(spark, marketing_kpis(segmented, cells, loaded_at), namespace, "marketing_kpis")

    def describe(pairs: DataFrame) -> DataFrame:
        stamped = stamp_audit(with_pair_labels(pairs), MARKETING_KPIS_SOURCE, loaded_at)
        return stamped.select(*set(pairs.columns) & {"_kind", "_cell"}, *MARKETING_KPI_COLUMNS[1:])

    columns = describe(segmented.select(*SEGMENT_KEYS).crossJoin(cells)).schema.fields
    schema = StructType([StructField("kpi_id", LongType()), *columns])

    def write(folder: str) -> None:
        if not write_numbered_matrix(segmented, SEGMENT_KEYS, cells, MATRIX_CELL_COLUMNS, describe, folder):
            spark.createDataFrame([], schema).write.mode("append").parquet(folder)

    return publish_files(spark, write, schema, namespace, "marketing_kpis")
