"""Outcomes of contacts kept up to date while contacts and corrections both arrive.

Both streams are folded into one state for each contact: its latest row, and the best
correction of the outcome and of the call length so far.  Nothing ever leaves the
state, so a correction may come long before its contact or long after it.  Every
micro-batch publishes the contacts that changed; readers take each contact's last.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dialmart.operators.versions import latest_versions
from dialmart.schema import CORRECTIONS_SCHEMA
from dialmart.streaming import FILES_PER_TRIGGER

OUTCOMES = ("contact_id bigint, loaded_at timestamp, y string, duration bigint, corrected_y string, "
            "corrected_duration bigint")
#: Longest call that a correction may state, in seconds.
LONGEST_CALL = 4918


def correction_stream(spark: SparkSession, folder: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Corrections as Parquet files land in ``folder`` (oldest first)."""
    return (spark.readStream.schema(CORRECTIONS_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(folder))


def corrected(contacts: DataFrame, corrections: DataFrame) -> DataFrame:
    """Current outcome of each contact and what its corrections make of it."""
    order = ["batch_id", "delivered_at", "correction_id"]
    row = F.struct("loaded_at", "y", "duration")
    of_y = F.when(F.col("y").isin("yes", "no"), F.struct(*order, "y"))
    of_duration = F.when(F.col("duration").between(0, LONGEST_CALL), F.struct(*order, "duration"))
    both = contacts.select("contact_id", row.alias("row")).unionByName(
        corrections.select("contact_id", of_y.alias("of_y"), of_duration.alias("of_duration")), allowMissingColumns=True)
    return (both.where("contact_id is not null").groupBy("contact_id")
            .agg(F.max("row").alias("row"), F.max("of_y").alias("of_y"), F.max("of_duration").alias("of_duration"))
            .where("row is not null")
            .select("contact_id", "row.*", F.coalesce("of_y.y", "row.y").alias("corrected_y"),
                    F.coalesce("of_duration.duration", "row.duration").alias("corrected_duration")))


def start_outcome_stream(contacts: DataFrame, corrections: DataFrame, output: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start the stream; ``output`` gets the contacts that each micro-batch changed."""
    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(output, "outcomes", f"micro_batch={batch_id}"))

    writer = (corrected(contacts, corrections).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(store))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def live_outcomes(spark: SparkSession, output: str) -> DataFrame:
    """Every contact that has arrived, with its outcome after the last micro-batch."""
    stored = spark.read.schema(f"{OUTCOMES}, micro_batch bigint").parquet(os.path.join(output, "outcomes"))
    return latest_versions(stored, "contact_id", "micro_batch").drop("micro_batch")
