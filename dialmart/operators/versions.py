"""Current versions of contact records.

The feed re-sends records (exact repeats) and later corrects them (same
contact_id, later loaded_at).  The current version of a record is its row
with the latest loaded_at; rows sharing contact_id and loaded_at are copies.

``latest_versions`` computes that in one aggregation.  Few records are sent again, so
the rows are dealt over tasks by key first: combining them before as well would sort
every whole row once more and remove next to none.

``upsert_batches`` keeps the same result as load batches arrive.  A merge
appends the batches' latest rows to the table's changes and then lists the batches
in its commit log, which is the commit point.  Readers take the latest version
of each key from the committed changes, so a late batch never undoes a newer
row, a batch applied twice changes nothing, and a stopped run goes on with the
first batch that is not listed.

``compact_rows`` stores the latest rows as one version.  Later reads start from it and
open only the changes committed since.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialmart.sources.catalog import ensure_namespace


def latest_versions(rows: DataFrame, key: str = "contact_id",
                    version: str = "loaded_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``."""
    others = [c for c in rows.columns if c != key]
    latest = (rows.repartition(key).groupBy(key)
              .agg(F.max_by(F.struct(*others), F.col(version)).alias("_row")))
    return latest.select(key, "_row.*").select(*rows.columns)


def version_history(rows: DataFrame, key: str = "contact_id", time: str = "loaded_at",
                    batch: str = "batch_id") -> DataFrame:
    """Every version of each key with the time it was valid.

    A delivery that repeats the one before it starts no version.  The rows are dealt
    over tasks once, by key, and read in order of time by windows, which can spill;
    copies of a delivery follow each other there and count once.
    """
    content = [c for c in rows.columns if c not in (key, time, batch)]
    in_order = Window.partitionBy(key).orderBy(time)
    deliveries = (rows.drop(batch).withColumn("_earlier", F.lag(F.struct(time)).over(in_order))
                  .where(~F.col("_earlier").eqNullSafe(F.struct(time))).drop("_earlier"))
    started = (deliveries.withColumn("_before", F.lag(F.struct(*content)).over(in_order))
               .where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(F.struct(*content))))
    return started.select(
        key, F.row_number().over(in_order).cast("long").alias("version"), *content,
        F.col(time).alias("valid_from"), F.lead(time).over(in_order).alias("valid_to"))


def condensed(rows: DataFrame, keep: list[str], key: str = "contact_id", time: str = "loaded_at",
              batch: str = "batch_id") -> DataFrame:
    """``rows`` with the columns ``keep`` and, for all others, a checksum of 128 bits, which
    tells ``version_history`` whether they changed without carrying them along."""
    named = [key, time, batch, *keep]
    # a checksum passes over NULLs, so each value comes with a mark whether it is one
    rest = [x for c in rows.columns if c not in named for x in (F.col(c), F.col(c).isNull())]
    return rows.select(*named, F.xxhash64(F.lit(1), *rest).alias("_rest"), F.xxhash64(F.lit(2), *rest).alias("_rest_too"))


COMMITS = ("seq bigint, source string, batch bigint, rows bigint, content decimal(38,0), "
           "change string")


COMPACTIONS = "seq bigint, change string"
#: Names the rows of a compacted version, beside those of single batches.
COMPACTED = "all"
#: Rows of a batch that one task stores, about.
ROWS_PER_FILE = 500_000


def _log(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """All entries of a log of the keyed table, repeated ones included."""
    try:
        return spark.read.schema(schema).parquet(os.path.join(root, name))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def _table_root(spark: SparkSession, namespace: str, table: str, source: str) -> str:
    """The folder of the keyed table that holds the rows from ``source``."""
    name = f"{table}-{uuid.uuid5(uuid.NAMESPACE_URL, source).hex}"
    return os.path.join(ensure_namespace(spark, namespace), name)


def current_rows(spark: SparkSession, root: str, schema, key: str, version: str) -> DataFrame:
    """The keyed table as committed so far under ``root``."""
    base = _log(spark, root, "compactions", COMPACTIONS).orderBy(F.desc("seq")).first()
    committed = _log(spark, root, "commits", COMMITS).where(F.col("seq") > (base.seq if base else 0))
    part = F.concat(F.lit("b"), F.coalesce(F.col("batch").cast("string"), F.lit("")))
    wanted = committed.select("change", part.alias("_part")).distinct()
    if base:
        wanted = wanted.union(spark.createDataFrame([(base.change, COMPACTED)], wanted.schema))
    folder = os.path.join(root, "changes")
    used = [os.path.join(folder, f"change={r.change}") for r in wanted.select("change").distinct().collect()]
    if not used:
        return spark.createDataFrame([], schema)
    changes = (spark.read.schema(f"{_columns(schema)}, change string, _part string")
               .option("basePath", folder).parquet(*used))
    mine = changes.join(wanted, ["change", "_part"], "left_semi")
    return latest_versions(mine.select(*schema.names), key, version)


def compact_rows(spark: SparkSession, namespace: str, schema, source: str = "",
                 table: str = "current_contacts", key: str = "contact_id",
                 version: str = "loaded_at") -> DataFrame:
    """Store the keyed table's latest rows as one version, and return them read back.

    The version counts once it is listed, so a run that stops before changes nothing.
    Batches committed meanwhile are kept.  The commit log stays whole, so that batches
    merged before are still known.  A table without commits is left as it is.
    """
    root = _table_root(spark, namespace, table, source)
    seq = _log(spark, root, "commits", COMMITS).agg(F.max("seq")).first()[0]
    if seq is not None:
        change = uuid.uuid4().hex
        (current_rows(spark, root, schema, key, version).withColumn("_part", F.lit(COMPACTED))
         .write.partitionBy("_part").parquet(os.path.join(root, "changes", f"change={change}")))
        (spark.createDataFrame([(seq, change)], COMPACTIONS).coalesce(1)
         .write.mode("append").parquet(os.path.join(root, "compactions")))
    return current_rows(spark, root, schema, key, version)


def _columns(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _latest_by_batch(incoming: DataFrame, sizes: dict, key: str, version: str, batch: str) -> DataFrame:
    """The latest row of each key in each of the batches in ``sizes`` (batch: rows), with ``_part``.

    Rows are dealt over tasks once, for both the grouping and the files: a batch goes to
    few tasks, a large one to more.
    """
    wanted = incoming.sparkSession.createDataFrame(
        [(number, -(-rows // ROWS_PER_FILE)) for number, rows in sizes.items()], "_wanted bigint, _shares bigint")
    part = F.concat(F.lit("b"), F.coalesce(F.col(batch).cast("string"), F.lit("")))
    dealt = (incoming.join(F.broadcast(wanted), F.col(batch).eqNullSafe(F.col("_wanted")))
             .withColumns({"_part": part, "_share": F.pmod(F.xxhash64(key), F.col("_shares"))})
             .repartition("_part", "_share"))
    others = [c for c in incoming.columns if c not in (key, batch)]
    return (dealt.groupBy("_part", "_share", batch, key).agg(F.max_by(F.struct(*others), F.col(version)).alias("_row"))
            .select(key, batch, "_row.*", "_part").select(*incoming.columns, "_part"))


def upsert_batches(incoming: DataFrame, namespace: str, source: str = "",
                   table: str = "current_contacts", key: str = "contact_id",
                   version: str = "loaded_at", batch: str = "batch_id") -> DataFrame:
    """Merge the batches of ``incoming`` into the keyed table of ``namespace``.

    Batches are numbered in ascending order, late ones included, and committed together
    when their rows are stored.  A
    committed batch is merged again when its rows differ from those last merged,
    whatever their order; rows merged before stay.  ``source`` names where the rows
    come from; each source has a keyed table of its own.  Returns the keyed table
    after the last commit.
    """
    spark = incoming.sparkSession
    root = _table_root(spark, namespace, table, source)
    last = latest_versions(_log(spark, root, "commits", COMMITS), "batch", "seq").collect()  # one row for each load batch
    known = {r.batch: (r.rows, r.content) for r in last}
    seq = max((r.seq for r in last), default=0)
    content = F.sum(F.xxhash64(*incoming.columns).cast("decimal(20,0)")).cast("decimal(38,0)")
    batches = incoming.groupBy(batch).agg(F.count(F.lit(1)), content).collect()
    pending = sorted((r for r in batches if known.get(r[0]) != (r[1], r[2])),
                     key=lambda r: (r[0] is not None, r[0]))
    if pending:
        change = uuid.uuid4().hex
        (_latest_by_batch(incoming, {r[0]: r[1] for r in pending}, key, version, batch)
         .write.partitionBy("_part").parquet(os.path.join(root, "changes", f"change={change}")))
        commits = [(number, source, *row, change) for number, row in enumerate(pending, seq + 1)]
        spark.createDataFrame(commits, COMMITS).coalesce(1).write.mode("append").parquet(os.path.join(root, "commits"))
    return current_rows(spark, root, incoming.schema, key, version)


def late_deliveries(corrections: DataFrame) -> DataFrame:
    """Rows of each correction batch, how many of them were delivered after a
    later batch's rows for the same contact, and their mean delay since the call.

    The first delivery of each contact in each batch is found first, so the
    comparison handles one row for each contact and batch, however often a
    contact is sent again.
    """
    by_batch = corrections.groupBy("contact_id", "batch_id").agg(F.min("delivered_at").alias("first"))
    # latest batch first, so that the window grows row by row
    later = Window.partitionBy("contact_id").orderBy(F.desc("batch_id")).rowsBetween(Window.unboundedPreceding, -1)
    overtaken = (by_batch.where("contact_id is not null and batch_id is not null")
                 .select("contact_id", "batch_id", F.min("first").over(later).alias("overtaken_at")))
    day = F.to_date(F.to_utc_timestamp("delivered_at", F.current_timezone()))
    return (corrections.join(overtaken, ["contact_id", "batch_id"], "left")
            .groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("total_rows"),
                 F.count_if(F.col("delivered_at") > F.col("overtaken_at")).alias("late_rows"),
                 F.avg(F.datediff(day, "call_date")).alias("avg_days_after_call")))
