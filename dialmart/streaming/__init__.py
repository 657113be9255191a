"""Incremental versions of the campaign cell metrics and the file ingest,
built on Structured Streaming with checkpointed progress.

A file is known by its path: new rows must come in new files, and a file that is
replaced under its old name is not read again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from dialmart.sources.catalog import table_location

#: Files that one micro-batch takes at most.
FILES_PER_TRIGGER = 200


def stream_home(spark: SparkSession, namespace: str, name: str, source: str) -> str:
    """The folder that holds a stream's results and its checkpoint together, the
    same for every run over one source."""
    return table_location(spark, namespace, f"{name}-{uuid.uuid5(uuid.NAMESPACE_URL, source).hex}")
