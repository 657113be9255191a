"""Publishing DataFrames as catalog views and tables.

Each version of a table is stored as Parquet in a folder of its own inside the
namespace's folder, so readers never meet a table that is half written.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def ensure_namespace(spark: SparkSession, namespace: str) -> str:
    """Create ``namespace`` when missing and return its storage location."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(namespace)}")
    rows = spark.sql(f"DESCRIBE DATABASE {_quote(namespace)}").collect()
    info = {r[0]: r[1] for r in rows}
    return info.get("Location") or info.get("location")


def table_location(spark: SparkSession, namespace: str, table: str) -> str:
    return os.path.join(ensure_namespace(spark, namespace), table)


def publish_table(spark: SparkSession, df: DataFrame, namespace: str, table: str) -> DataFrame:
    """Store ``df`` as ``namespace.table``, fully replacing earlier content.

    The rows go to a new folder first.  When they are complete, the table is pointed to
    it in one step, so that readers always find either the old or the new rows, and a
    run that fails half way changes nothing.  Only when the columns differ from
    those of the old table is that dropped first.
    The namespace is created when missing.  Returns the table read back.
    """
    return publish_files(spark, df.write.parquet, df.schema, namespace, table)


def publish_files(spark: SparkSession, write: Callable[[str], object], schema: StructType, namespace: str,
                  table: str) -> DataFrame:
    """``publish_table`` for rows that ``write`` stores as Parquet in the folder it is given."""
    name = f"{_quote(namespace)}.`{table}`"
    folder = table_location(spark, namespace, f"{table}__{uuid.uuid4().hex}")
    write(folder)
    location = folder.replace("'", "\\'")
    columns = lambda of: [(f.name, f.dataType.simpleString()) for f in of.fields]
    known = spark.catalog.tableExists(f"{namespace}.{table}")
    if known and columns(spark.table(f"{namespace}.{table}").schema) == columns(schema):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")
    return spark.table(f"{namespace}.{table}")


def publish_view(spark: SparkSession, namespace: str, name: str, select_sql: str) -> DataFrame:
    """Expose ``select_sql`` as ``namespace.name`` to all sessions, without storing rows.

    The view keeps the SQL text, which Spark analyzes again on every read, so
    each read lists and reads the underlying table or files as they are at
    that moment.  Creating it again under the same name replaces it.
    """
    ensure_namespace(spark, namespace)
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(namespace)}.`{name}` AS {select_sql}")
    return spark.table(f"{namespace}.{name}")


def path_relation(path: str, fmt: str = "parquet") -> str:
    """SQL name of the files at ``path``, for use in a FROM clause."""
    return f"{fmt}.`{path}`"
