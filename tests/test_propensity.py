"""Subscription scores: order and level on contacts that were held out."""

from pyspark.sql import functions as F

from dialmart.operators import propensity
from dialmart.operators.propensity import subscription_scores
from dialmart.plans import jobs
from tests import rows
from tests.conftest import tables_dir


def test_scores_rank_held_out_contacts(spark):
    found = jobs.subscription_propensity(spark, tables_dir("sf0.01")).where("held_out").collect()
    yes = [r.score for r in found if r.converted]
    no = [r.score for r in found if not r.converted]
    wins = sum((a > b) + (a == b) / 2 for a in yes for b in no[::10])
    assert wins / (len(yes) * len(no[::10])) > 0.65
    assert abs(sum(yes + no) / len(found) - len(yes) / len(found)) < 0.03


def invented(spark, outcomes):
    return rows.contacts(spark, [{"y": y, "job": None, "euribor3m": None, "nr_employed": float("nan")}
                                 for y in outcomes]).withColumnRenamed("y", "subscription")


def test_scores_without_history_or_with_one_outcome(spark):
    score = lambda data, held: [r.score for r in subscription_scores(data, held).collect()]
    assert score(invented(spark, ["yes", None]), F.lit(True)) == [0.5, 0.5]
    assert score(invented(spark, []), F.lit(False)) == []
    for outcome, expected in (("no", 0.0), ("yes", 1.0)):
        assert score(invented(spark, [outcome] * 3), F.col("contact_id") == 1) == [expected] * 3


def test_learning_is_dealt_by_number_of_contacts(spark, monkeypatch):
    monkeypatch.setattr(propensity, "LEARNED_AT_ONCE", 10)
    assert propensity._dealt(spark.range(1001).coalesce(1), 1001).rdd.getNumPartitions() == 101
