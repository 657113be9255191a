"""Parsing contact file lines continuously as they are received.

Each micro-batch parses all its lines exactly as the batch ingest does, and
stores them with the time of their receipt, beside the receipts it has seen.
Readers take the lines of each file's earliest receipt, so a file received again
adds nothing, also when the earlier receipt arrives last.

Spark's checkpoint replays an unfinished micro-batch with the same number and
rows, and the replay overwrites its own partition, so a restart produces no
duplicates.  The receipts grow with the number of files, not lines.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dialmart.schema import CONTACT_FIELDS_SCHEMA, LANDING_SCHEMA
from dialmart.sources.landing import parse_counted_lines, parsed_rows, quarantined_rows
from dialmart.streaming import FILES_PER_TRIGGER

BATCH = "micro_batch"
RECEIPTS = "file_name string, received_at timestamp"
LINES = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_number", T.LongType()),
    T.StructField("line", T.StringType()), T.StructField("received_at", T.TimestampType()),
    *CONTACT_FIELDS_SCHEMA.fields, T.StructField("reason", T.StringType())])


def line_stream(spark: SparkSession, folder: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Received lines as Parquet files land in ``folder`` (oldest first)."""
    return (spark.readStream.schema(LANDING_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(folder))


def _write(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(BATCH).parquet(path))


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read what the stream has written under ``path``, or nothing yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


def start_ingest_stream(lines: DataFrame, output: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start the stream; parsed lines and receipts go under ``output``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        number = F.lit(batch_id).cast("long").alias(BATCH)
        _write(parse_counted_lines(batch, "received_at").select("*", number), os.path.join(output, "lines"))
        _write(batch.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
               .select("*", number), os.path.join(output, "receipts"))

    writer = (lines.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(handle))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ingested(spark: SparkSession, output: str) -> tuple[DataFrame, DataFrame]:
    """Parsed rows and quarantine of the lines received so far."""
    receipts = _read(spark, os.path.join(output, "receipts"), RECEIPTS)
    first = receipts.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    lines = _read(spark, os.path.join(output, "lines"), LINES).join(
        first, ["file_name", "received_at"], "left_semi")
    return parsed_rows(lines), quarantined_rows(lines)
