"""Current record versions: batch dedupe and the batch-by-batch upsert."""

import datetime as dt
import os

from pyspark.sql import functions as F

from dialmart.operators import versions
from dialmart.operators.versions import compact_rows, condensed, late_deliveries, latest_versions, upsert_batches, version_history
from tests import rows


def _deliveries(spark):
    t = dt.datetime(2025, 1, 1)
    d = dt.timedelta(days=1)
    data = [
        {"contact_id": 1, "batch_id": 1, "loaded_at": t, "y": "no"},
        {"contact_id": 1, "batch_id": 1, "loaded_at": t, "y": "no"},          # exact repeat
        {"contact_id": 1, "batch_id": 3, "loaded_at": t + 2 * d, "y": "yes"},  # correction
        {"contact_id": 2, "batch_id": 2, "loaded_at": t + d, "duration": 10},
        {"contact_id": 2, "batch_id": 4, "loaded_at": t + 3 * d, "duration": 99},
        {"contact_id": 3, "batch_id": 4, "loaded_at": t + 3 * d, "age": None},
        {"contact_id": 2, "batch_id": 5, "loaded_at": t, "duration": 1},       # late, older
    ]
    return rows.contacts(spark, data)


def _as_set(df):
    return {tuple(r) for r in df.collect()}


def test_latest_versions(spark):
    got = {r.contact_id: r for r in latest_versions(_deliveries(spark)).collect()}
    assert got[1].y == "yes" and got[2].duration == 99 and got[3].age is None
    assert len(got) == 3


def test_latest_versions_sort_no_rows_before_the_shuffle(spark):
    plan = latest_versions(_deliveries(spark))._jdf.queryExecution().executedPlan().toString()
    before_shuffle = plan.split("Exchange hashpartitioning")
    assert len(before_shuffle) == 2 and "Aggregate" not in before_shuffle[1] and "Sort" not in before_shuffle[1]


def test_upsert_commits_batch_by_batch_and_goes_on_after_a_stop(spark, monkeypatch):
    data = _deliveries(spark)
    first = upsert_batches(data.filter(F.col("batch_id") <= 2), "upsert_test")
    assert {r.contact_id for r in first.collect()} == {1, 2}
    assert _as_set(upsert_batches(data, "upsert_test")) == _as_set(latest_versions(data))
    # a part of the known rows alone changes nothing that is newer
    again = upsert_batches(data.filter(F.col("batch_id") == 3), "upsert_test")
    assert _as_set(again) == _as_set(latest_versions(data))


def test_new_rows_of_a_known_batch_are_merged(spark):
    data = _deliveries(spark)
    half = data.filter("contact_id = 1")
    assert _as_set(upsert_batches(half, "upsert_grown")) == _as_set(latest_versions(half))
    assert _as_set(upsert_batches(data, "upsert_grown")) == _as_set(latest_versions(data))


def test_sources_have_tables_of_their_own(spark):
    data = _deliveries(spark)
    upsert_batches(data, "upsert_sources", "one")
    other = data.filter("contact_id <> 1").withColumn("duration", F.lit(5).cast("long"))
    assert _as_set(upsert_batches(other, "upsert_sources", "two")) == _as_set(latest_versions(other))
    assert _as_set(upsert_batches(data, "upsert_sources", "one")) == _as_set(latest_versions(data))


def test_history_keeps_changes_back_and_skips_repeats(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    data = [{"contact_id": 1, "loaded_at": day(n), "batch_id": b, "job": job, "euribor3m": rate}
            for n, b, job, rate in [(1, 9, "student", None), (2, 1, "student", None),  # a repeat
                                    (3, 2, "Student", None), (4, 3, "student", None),
                                    (5, 4, "student", float("nan")), (6, 5, "student", float("nan"))]]
    got = version_history(rows.contacts(spark, data + data[3:4])).orderBy("version").collect()
    assert [(r.version, r.job, r.valid_from.day, r.valid_to and r.valid_to.day) for r in got] == [
        (1, "student", 1, 3), (2, "Student", 3, 4), (3, "student", 4, 5), (4, "student", 5, None)]


def _exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_history_deals_rows_over_tasks_once(spark):
    assert _exchanges(version_history(_deliveries(spark))) == 1


def test_condensed_rows_have_the_same_history(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    told = [{"job": "student", "marital": None}, {"job": None, "marital": "student"},  # moved to another column
            {"job": None, "marital": "student"}, {"job": None, "marital": "student", "euribor3m": float("nan")},
            {"job": None, "marital": "student", "euribor3m": float("nan"), "y": "yes"}]
    data = rows.contacts(spark, [{"contact_id": 1, "loaded_at": day(n), "batch_id": n, **r} for n, r in enumerate(told, 1)])
    known = ["contact_id", "version", "y", "valid_from", "valid_to"]
    got = version_history(condensed(data, ["y"]))
    assert len(got.columns) == 7 and got.count() == 4
    assert _as_set(got.select(*known)) == _as_set(version_history(data).select(*known))


def test_merge_deals_rows_over_tasks_once(spark, monkeypatch):
    monkeypatch.setattr(versions, "ROWS_PER_FILE", 1)  # every batch is shared
    data = _deliveries(spark)
    merged = versions._latest_by_batch(data, {1: 2, 4: 2}, "contact_id", "loaded_at", "batch_id")
    assert _exchanges(merged) == 1
    assert sorted((r.batch_id, r.contact_id, r._part) for r in merged.collect()) == [(1, 1, "b1"), (4, 2, "b4"), (4, 3, "b4")]


def test_late_deliveries(spark):
    day = lambda n: dt.datetime(2025, 1, n, 12)
    rows_ = [(1, 10, dt.date(2025, 1, 1), day(5)),   # after batch 11 for the same contact
             (1, 10, None, day(2)),                  # before it
             (1, 11, dt.date(2025, 1, 1), day(3)),
             (1, 12, dt.date(2025, 1, 8), day(3)),   # as early as batch 11, and before its call
             (2, 10, dt.date(2025, 1, 1), day(9)), (None, 11, None, day(9)), (None, 13, None, day(1))]
    got = late_deliveries(spark.createDataFrame(
        rows_, "contact_id long, batch_id long, call_date date, delivered_at timestamp"))
    assert {tuple(r) for r in got.collect()} == {(10, 3, 1, 6.0), (11, 2, 0, 2.0), (12, 1, 0, -5.0), (13, 1, 0, None)}


def test_a_resent_batch_with_other_rows_is_merged(spark):
    data = _deliveries(spark).where("contact_id = 1 and batch_id = 1").distinct()
    upsert_batches(data, "upsert_resent")
    resent = data.withColumn("contact_id", F.lit(3).cast("long"))  # as many rows, as late
    assert {r.contact_id for r in upsert_batches(resent, "upsert_resent").collect()} == {1, 3}
    assert {r.contact_id for r in upsert_batches(resent.repartition(3), "upsert_resent").collect()} == {1, 3}


def test_compacted_rows_stand_for_all_changes_before(spark):
    data = _deliveries(spark)
    early, late = data.filter("batch_id <= 3"), data.filter("batch_id > 3")
    assert compact_rows(spark, "upsert_compacted", data.schema).isEmpty()  # nothing merged yet
    upsert_batches(early, "upsert_compacted")
    assert _as_set(compact_rows(spark, "upsert_compacted", data.schema)) == _as_set(latest_versions(early))
    # later batches, one of them with an older row, and known ones go on from there
    assert _as_set(upsert_batches(late, "upsert_compacted")) == _as_set(latest_versions(data))
    assert _as_set(upsert_batches(early, "upsert_compacted")) == _as_set(latest_versions(data))
    compacted = compact_rows(spark, "upsert_compacted", data.schema)
    assert _as_set(compacted) == _as_set(latest_versions(data))
    assert len({os.path.dirname(f) for f in compacted.inputFiles() if "/changes/" in f}) == 1


def test_a_compaction_that_was_not_listed_changes_nothing(spark):
    data = _deliveries(spark)
    upsert_batches(data, "upsert_stopped")
    root = versions._table_root(spark, "upsert_stopped", "current_contacts", "")
    newer = data.withColumns({"loaded_at": F.col("loaded_at") + F.expr("interval 1 year"), "y": F.lit("maybe")})
    (newer.withColumn("_part", F.lit(versions.COMPACTED)).write.partitionBy("_part")
     .parquet(os.path.join(root, "changes", "change=unlisted")))
    assert _as_set(upsert_batches(data, "upsert_stopped")) == _as_set(latest_versions(data))
    assert _as_set(compact_rows(spark, "upsert_stopped", data.schema)) == _as_set(latest_versions(data))
