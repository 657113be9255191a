"""Loading and publishing: schema checks, full replacement, views."""

import pytest
from pyspark.sql import functions as F

from dialmart.sources.catalog import publish_table, publish_view
from dialmart.sources.contacts import load_contacts
from dialmart.sources.tables import conform
from dialmart.schema import RAW_CONTACT_SCHEMA
from tests import rows


def test_load_replaces_and_keeps_repeats(spark):
    raw = rows.contacts(spark, [{}, {}, {"age": None}])
    first = load_contacts(spark, raw.union(raw), "load_test", "contacts")
    assert first.count() == 6
    second = load_contacts(spark, raw, "load_test", "contacts")
    assert second.count() == 3
    assert second.columns == [f.name for f in RAW_CONTACT_SCHEMA.fields]


def test_missing_column_fails_and_keeps_old_table(spark):
    raw = rows.contacts(spark, [{}, {}])
    load_contacts(spark, raw, "load_test2", "contacts")
    with pytest.raises(ValueError):
        load_contacts(spark, raw.drop("loan"), "load_test2", "contacts")
    assert spark.table("load_test2.contacts").count() == 2


def test_wrong_type_is_an_error(spark):
    raw = rows.contacts(spark, [{}]).withColumn("age", F.col("age").cast("int"))
    with pytest.raises(TypeError):
        conform(raw, RAW_CONTACT_SCHEMA)


def test_view_reads_current_content(spark, tmp_path):
    from dialmart.operators.staging import staged_view_sql
    from dialmart.sources.catalog import path_relation
    path = str(tmp_path / "contacts")
    rows.contacts(spark, [{}, {"age": 12}]).write.parquet(path)
    view = publish_view(spark, "view_test", "contacts_view", staged_view_sql(path_relation(path)))
    assert view.count() == 1 and "subscription" in view.columns
    rows.contacts(spark, [{"age": 70}]).write.mode("append").parquet(path)
    assert spark.newSession().table("view_test.contacts_view").count() == 2
    publish_view(spark, "view_test", "contacts_view",
                 staged_view_sql(path_relation(path)) + " AND age >= 50")
    assert spark.newSession().table("view_test.contacts_view").count() == 1


def test_publish_table_replaces(spark):
    df = spark.range(5)
    publish_table(spark, df, "publish_test", "t")
    assert publish_table(spark, df.limit(2), "publish_test", "t").count() == 2


def test_scan_reads_tables_paths_and_delimited_files(spark, tmp_path):
    from dialmart.sources.tables import scan_contacts
    raw = rows.contacts(spark, [{}, {"job": " admin. "}])
    parquet_path = str(tmp_path / "p")
    raw.write.parquet(parquet_path)
    assert sorted(scan_contacts(spark, parquet_path).collect()) == sorted(raw.collect())
    csv_path = str(tmp_path / "c")
    raw.write.option("header", True).csv(csv_path)
    got = scan_contacts(spark, csv_path, fmt="csv")
    assert got.schema == RAW_CONTACT_SCHEMA and got.count() == 2


def test_a_failed_write_leaves_the_old_table(spark):
    publish_table(spark, spark.range(5), "publish_failed", "t")
    with pytest.raises(Exception):
        publish_table(spark, spark.range(9).select(F.raise_error(F.lit("broken")).alias("id")), "publish_failed", "t")
    assert spark.table("publish_failed.t").count() == 5


def test_a_table_can_be_read_while_it_is_replaced(spark):
    from threading import Event, Thread
    frame = lambda n: spark.range(n).withColumn("of", F.lit(n))
    publish_table(spark, frame(5), "switching", "numbers")
    done, seen, errors = Event(), set(), []

    def read():
        while not done.is_set():
            try:
                found = spark.table("switching.numbers").collect()
                seen.add((len(found), *{r.of for r in found}))
            except Exception as error:
                errors.append(error)

    reader = Thread(target=read)
    reader.start()
    for n in (6, 7, 8, 9):
        assert publish_table(spark, frame(n), "switching", "numbers").count() == n
    done.set()
    reader.join()
    assert not errors and seen <= {(n, n) for n in range(5, 10)}
    changed = publish_table(spark, spark.range(2).withColumnRenamed("id", "other"), "switching", "numbers")
    assert changed.columns == ["other"] and changed.count() == 2
