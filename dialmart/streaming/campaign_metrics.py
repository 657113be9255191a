"""Campaign cell metrics maintained while contact rows arrive.

The stream keeps, in Spark's checkpointed state store, the additive partial
sums per (campaign cell, attempt count) that the batch job computes in its
first aggregation level.  Those groups are few and bounded by the labels and
the accepted attempt counts, so every micro-batch emits the complete partial
table, and ``foreachBatch`` folds it into the cell metrics and stores them under
the micro-batch's number; readers take the last.  Because the state only ever adds rows, every delivered row
counts once whatever its arrival order, and a restart from the checkpoint
neither loses nor double counts rows; a replayed micro-batch writes the same
small result again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dialmart.operators.aggregates import campaign_metrics_from_partials, campaign_partials
from dialmart.operators.staging import stage_contacts_wide, valid_contacts
from dialmart.schema import RAW_CONTACT_SCHEMA
from dialmart.sources.rules import Rule
from dialmart.streaming import FILES_PER_TRIGGER


def contact_stream(spark: SparkSession, folder: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Contact rows as Parquet files land in ``folder`` (oldest first)."""
    return (spark.readStream.schema(RAW_CONTACT_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(folder))


def start_campaign_metrics_stream(contacts: DataFrame, rules: list[Rule], output: str,
                                  checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream; after each micro-batch ``output`` holds the metrics of
    every row received so far."""
    partials = campaign_partials(valid_contacts(stage_contacts_wide(contacts), rules))

    def store(batch: DataFrame, batch_id: int) -> None:
        (campaign_metrics_from_partials(batch).coalesce(1).write.mode("overwrite")
         .parquet(os.path.join(output, "metrics", f"micro_batch={batch_id}")))

    writer = (partials.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(store))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def live_metrics(spark: SparkSession, output: str) -> DataFrame:
    """The metrics after the last micro-batch."""
    stored = spark.read.parquet(os.path.join(output, "metrics"))
    last = stored.agg(F.max("micro_batch")).first()[0]
    return stored.where(F.col("micro_batch").eqNullSafe(F.lit(last))).drop("micro_batch")
