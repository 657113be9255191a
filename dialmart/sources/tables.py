"""Reading the mart's input tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dialmart.schema import RAW_CONTACT_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet under ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def file_pattern(tables_dir: str, name: str) -> str:
    """A pattern for streams, which take a folder of files or a pattern but not
    the name of a single file."""
    return table_path(tables_dir, name)[:-1] + "[t]"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def conform(df: DataFrame, schema: T.StructType, what: str = "input") -> DataFrame:
    """Select ``schema``'s columns in order, failing on a missing column or a
    column whose stored type differs.  Nothing is cast: a type mismatch is an
    error, never a silent conversion."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in stored]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")
    wrong = [f"{f.name} is {stored[f.name].simpleString()}, expected "
             f"{f.dataType.simpleString()}"
             for f in schema.fields if stored[f.name] != f.dataType]
    if wrong:
        raise TypeError(f"{what} has columns of the wrong type: {'; '.join(wrong)}")
    return df.select(*[f.name for f in schema.fields])


def scan_contacts(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Read the raw contact table with its declared schema, exactly as stored.

    ``source`` is a catalog table name, or a path to files of format ``fmt``
    (Parquet by default; CSV files with a header row are read with the
    declared schema).  Values are not trimmed, recased, filtered or cast.
    """
    is_path = "/" in source or ":" in source
    if not is_path and spark.catalog.tableExists(source):
        df = spark.table(source)
    elif fmt == "csv":
        df = spark.read.schema(RAW_CONTACT_SCHEMA).option("header", True).option("mode", "FAILFAST").csv(source)
    else:
        df = spark.read.format(fmt).load(source)
    return conform(df, RAW_CONTACT_SCHEMA, what=f"contact table {source}")
