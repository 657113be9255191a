"""Session settings the jobs rely on."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Taken from the running context (``spark.checkpoint.dir``).  Only when the
    session names none, a folder beside the catalog's warehouse is used,
    which on a cluster lives on the same shared storage as the tables.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = os.path.join(warehouse, "_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint folder for one run's own state."""
    return os.path.join(checkpoint_dir(spark), f"{purpose}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, purpose: str, by: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    With ``by``, rows are stored apart by that column, and a filter on it reads only
    its own; large values are split over several files and small ones share a task.

    Cuts the lineage like ``checkpoint()`` but computes the rows in a single
    job (a checkpoint of an unpersisted plan computes it twice), and the
    result survives the loss of any executor.
    """
    path = scratch_dir(df.sparkSession, purpose)
    if by is None:
        df.write.parquet(path)
        return df.sparkSession.read.parquet(path)
    df.hint("rebalance", F.col(by)).write.partitionBy(by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
