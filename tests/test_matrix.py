"""The gapless pair id equals a global row number computed by brute force."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dialmart.operators.matrix import number_matrix, rank_rows

ORDER = ["age", "job", "campaign_type", "contact_id", "loaded_at",
         "contact_method", "season", "day_category"]


def _contacts(spark, n, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        age = rnd.choice([30, 30, 30, 41, 55])           # one hot age
        job = rnd.choice(["admin.", "admin.", "services", None])
        cid = rnd.randint(1, n // 2)
        ts = f"2025-01-0{rnd.randint(1, 3)} 00:00:00"
        rows.append((age, job, cid, ts))
    rows += rows[:5]                                      # exact copies
    return (spark.createDataFrame(rows, "age bigint, job string, contact_id bigint, t string")
            .withColumn("loaded_at", F.to_timestamp("t")).drop("t"))


def _cells(spark):
    rows = [(ct, cm, s, d) for ct in ["aggressive", "first_contact", "persistent"]
            for cm in ["mobile", "phone"] for s in ["summer", "winter"] for d in ["weekend"]]
    rows = rows[:-3]                                      # uneven campaign types
    return spark.createDataFrame(rows, "campaign_type string, contact_method string, "
                                       "season string, day_category string")


@pytest.mark.parametrize("seed", [1, 2])
def test_pair_id_equals_global_row_number(spark, seed):
    contacts = _contacts(spark, 300, seed)
    cells = _cells(spark)
    got = number_matrix(contacts, cells, cell_columns=["campaign_type", "contact_method",
                                                       "season", "day_category"],
                        rows_per_task=500)
    brute = contacts.crossJoin(cells).withColumn(
        "kpi_id", F.row_number().over(Window.orderBy(*ORDER)).cast("long"))
    cols = ["kpi_id", *ORDER]
    assert sorted(map(tuple, got.select(*cols).collect()), key=lambda r: r[0]) == \
        sorted(map(tuple, brute.select(*cols).collect()), key=lambda r: r[0])


def test_rank_is_gapless_whatever_the_partitioning(spark):
    contacts = _contacts(spark, 200, 3)
    order = ["age", "job", "contact_id", "loaded_at"]
    for parts in (1, 3, 16):
        ranked, _, n, _ = rank_rows(contacts.repartition(5), order, parts)
        got = sorted((r["_first"], r["_copies"]) for r in ranked.collect())
        assert n == contacts.count() == sum(c for _, c in got)
        position = 1
        for first, copies in got:
            assert first == position
            position += copies


def test_hot_group_of_copies_is_spread(spark):
    hot = [(33, "admin.", 7, "2025-01-01 00:00:00")] * 400
    rest = [(30 + i % 5, "services", i, "2025-01-02 00:00:00") for i in range(50)]
    contacts = (spark.createDataFrame(hot + rest, "age bigint, job string, contact_id bigint, "
                                                  "t string")
                .withColumn("loaded_at", F.to_timestamp("t")).drop("t"))
    cells = _cells(spark)
    got = number_matrix(contacts, cells, cell_columns=["campaign_type", "contact_method",
                                                       "season", "day_category"],
                        rows_per_task=300)
    assert got.rdd.getNumPartitions() > 1
    sizes = got.rdd.glom().map(len).collect()
    assert max(sizes) < 0.5 * sum(sizes)
    brute = contacts.crossJoin(cells).withColumn(
        "kpi_id", F.row_number().over(Window.orderBy(*ORDER)).cast("long"))
    cols = ["kpi_id", *ORDER]
    assert sorted(map(tuple, got.select(*cols).collect())) == \
        sorted(map(tuple, brute.select(*cols).collect()))


def test_published_fact_equals_the_numbered_matrix(spark):
    from dialmart.functions.segments import with_segments
    from dialmart.operators.staging import stage_contacts_wide
    from dialmart.plans import models
    from tests.rows import contacts
    rows = [{"contact_id": i % 40, "age": 20 + i % 3 * 20, "job": ["admin.", "retired"][i % 2], "campaign": 1 + i % 5,
             "contact": ["cellular", "telephone"][i % 3 % 2], "y": ["no", "yes"][i % 4 == 0]} for i in range(60)]
    seg = with_segments(stage_contacts_wide(contacts(spark, rows + [rows[0]] * 50)))
    cells = models.campaign_metrics(seg)
    at = dt.datetime(2025, 1, 1)
    for chosen in (seg, seg.limit(0)):
        got = models.publish_marketing_kpis(chosen, cells, "matrix_test", at)
        want = models.marketing_kpis(chosen, cells, at)
        assert got.dtypes == want.dtypes
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    files = spark.table("matrix_test.marketing_kpis").inputFiles()
    assert all("/part-" in f for f in files)
