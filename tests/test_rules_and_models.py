"""Per-row rules at their boundaries, and the models on hand-checked rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dialmart.functions import campaigns, scores, segments
from dialmart.operators.staging import flag_quality, stage_contacts, stage_contacts_wide
from dialmart.plans import models
from dialmart.sources.rules import collect_rules
from tests import rows


def _labels(spark, values, fn, typ="bigint"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_age_segment_bounds(spark):
    got = _labels(spark, [29, 30, 50, 51, None, -3, 140], segments.age_segment)
    assert got == ["young", "middle_aged", "middle_aged", "senior", None, "young", "senior"]


def test_groups_match_exactly(spark):
    assert _labels(spark, ["admin.", "admin", "Admin.", None, "services", "retired"],
                   segments.job_segment, "string") == [
        "professional", "other", "other", "other", "service_worker", "non_working"]
    assert _labels(spark, [None, "basic.4y", "basic.6y", "university.degree"],
                   segments.education_segment, "string") == [
        "basic_education", "basic_education", "secondary_education", "higher_education"]
    assert _labels(spark, [None, "divorced", "married", "unknown"],
                   segments.marital_segment, "string") == ["other", "single", "married", "other"]
    assert _labels(spark, [None, "cellular", "telephone", "email"],
                   campaigns.contact_method, "string") == ["other", "mobile", "phone", "other"]
    assert _labels(spark, [None, "MAR", "mar", "dec", "aug", "nov"],
                   campaigns.season, "string") == [
        "winter", "winter", "spring", "winter", "summer", "autumn"]
    assert _labels(spark, [None, "sat", "wed", "thu"], campaigns.day_category, "string") == [
        "weekend", "weekend", "weekday_start", "weekday_end"]


def test_campaign_type_bounds(spark):
    assert _labels(spark, [1, 2, 3, 4, 10, 11, 0, -1, None], campaigns.campaign_type) == [
        "first_contact", "follow_up", "follow_up", "persistent", "persistent",
        "aggressive", "aggressive", "aggressive", "aggressive"]


def test_financial_risk_with_nulls(spark):
    df = spark.createDataFrame(
        [(None, "no", "no"), (None, "yes", "no"), ("no", "yes", "no"), ("unknown", "yes", "no"),
         ("no", "no", "no"), ("no", "yes", "yes"), ("yes", "yes", "no")],
        "d string, h string, l string")
    got = [r[0] for r in df.select(segments.financial_risk("d", "h", "l")).collect()]
    assert got == ["high_risk", "medium_risk", "low_risk", "medium_risk", "high_risk",
                   "high_risk", "high_risk"]


def test_conversion_features(spark):
    df = spark.createDataFrame([("yes", 10), ("Yes", 20), (None, 30), ("1", 40)],
                               "y string, duration bigint")
    got = df.select(campaigns.is_conversion("y"), campaigns.successful_duration("y")).collect()
    assert [tuple(r) for r in got] == [(1, 10), (0, None), (0, None), (0, None)]


@pytest.mark.parametrize("rate, roi, label", [
    (15.0, 0.01, "excellent"), (15.0, 0.0, "good"), (10.0, -99.99, "good"),
    (10.0, -100.0, "fair"), (15.0, None, "fair"), (5.0, 1.0, "fair"), (4.99, 1.0, "poor")])
def test_effectiveness_rating(spark, rate, roi, label):
    df = spark.createDataFrame([(rate, roi)], "r double, v double")
    assert df.select(scores.effectiveness_rating("r", "v")).first()[0] == label


@pytest.mark.parametrize("rate, size, label", [
    (15.0, 100, "premium"), (15.0, 99, "high_value"), (10.0, 50, "high_value"),
    (10.0, 49, "medium_value"), (5.0, 1, "medium_value"), (4.99, 1000, "low_value")])
def test_segment_classification(spark, rate, size, label):
    df = spark.createDataFrame([(rate, size)], "r double, s bigint")
    assert df.select(scores.segment_classification("r", "s")).first()[0] == label


def test_pair_labels_are_strict_where_declared(spark):
    df = spark.createDataFrame(
        [("young_professional", "high", 10.0), ("senior_conservative", "medium", 5.0),
         ("vulnerable", "low", 3.0), ("vulnerable", "low", 2.0), ("x", "high", 9.99)],
        "s string, p string, r double")
    got = df.select(scores.target_segment("s", "r"), scores.segment_effectiveness("p", "r"))
    assert [tuple(r) for r in got.collect()] == [
        ("standard", "excellent_match"), ("standard", "good_match"),
        ("standard", "acceptable_match"), ("avoid_contact", "acceptable_match"),
        ("standard", "poor_match")]


def test_rate_rounds_exact_half_up(spark):
    from dialmart.functions.rounding import round_ratio
    df = spark.createDataFrame([(3749, 25000)], "c bigint, n bigint")
    rate = df.select(round_ratio(F.col("c") * 100, F.col("n"))).first()[0]
    assert rate == 15.0
    label = df.select(scores.effectiveness_rating(
        round_ratio(F.col("c") * 100, F.col("n")), F.lit(1.0))).first()[0]
    assert label == "excellent"


def test_staging_keeps_adults_only(spark):
    raw = rows.contacts(spark, [{"age": 17}, {"age": None}, {"age": 18}, {"age": 120}])
    assert [r.age for r in stage_contacts(raw).collect()] == [18, 120]
    wide = stage_contacts_wide(raw)
    assert "subscription" in wide.columns and "y" not in wide.columns


def test_flag_takes_first_defect(spark):
    rules = collect_rules(rows.rules_frame(spark))
    raw = rows.contacts(spark, [
        {}, {"job": None, "age": 99}, {"age": 99, "contact": "email"},
        {"contact": "email"}, {"y": "Yes"}, {"duration": -1}, {"campaign": 57},
        {"emp_var_rate": None}, {"marital": " married"}])
    flags = [r[0] for r in flag_quality(stage_contacts_wide(raw), rules)
             .orderBy("contact_id").select("data_quality_flag").collect()]
    assert flags == ["valid", "missing_value", "out_of_range", "invalid_category",
                     "invalid_category", "out_of_range", "out_of_range", "valid",
                     "invalid_category"]


GOLDEN = [
    dict(age=29, job="admin.", marital="single", education="university.degree",
         housing="yes", contact="cellular", month="mar", day_of_week="mon", duration=200,
         campaign=1, y="yes"),
    dict(age=25, job="technician", marital="divorced", education="professional.course",
         contact="cellular", month="may", day_of_week="wed", duration=100, campaign=1),
    dict(age=51, job="management", education="university.degree", contact="telephone",
         month="jul", day_of_week="thu", duration=300, campaign=2, y="yes"),
    dict(age=50, job="unemployed", education="basic.4y", housing="no", contact="telephone",
         month="aug", day_of_week="fri", duration=60, campaign=3),
    dict(age=30, job="technician", marital="unknown", education="university.degree",
         default_credit="unknown", contact="telephone", month="jun", day_of_week="thu",
         duration=90, campaign=3),
    dict(age=40, job="housemaid", marital="single", education="high.school", loan="yes",
         month="dec", day_of_week="tue", duration=0, campaign=11),
    dict(age=17, job="student", marital="single", education="basic.9y", housing="no",
         month="sep", day_of_week="mon", duration=50, campaign=4, y="yes"),
    dict(age=96, job="retired", education="basic.6y", month="oct", day_of_week="fri",
         duration=400, campaign=10, y="yes"),
]


@pytest.fixture()
def golden(spark):
    rules = collect_rules(rows.rules_frame(spark))
    staged = stage_contacts_wide(rows.contacts(spark, GOLDEN))
    return staged, rules


def test_golden_segments(golden):
    staged, rules = golden
    seg = models.customer_segments(staged, rules)
    got = {r.contact_id: (r.customer_segment, r.contact_priority, r.financial_risk)
           for r in seg.collect()}
    assert got == {
        1: ("young_professional", "high", "low_risk"),
        2: ("young_professional", "high", "low_risk"),
        3: ("senior_conservative", "medium", "low_risk"),
        4: ("vulnerable", "low", "high_risk"),
        5: ("educated_professional", "high", "medium_risk"),
        6: ("general", "medium", "high_risk"),
    }


def test_golden_cells(golden):
    from dialmart.operators.staging import valid_contacts
    staged, rules = golden
    cells = {tuple(r[:4]): tuple(r[4:]) for r in
             models.campaign_metrics(valid_contacts(staged, rules)).collect()}
    assert cells[("first_contact", "mobile", "spring", "weekday_start")] == (
        2, 1, 50.0, 200.0, 150.0, 1, 1.0, 110.0, "excellent")
    follow = cells[("follow_up", "phone", "summer", "weekday_end")]
    assert follow[:6] == (3, 1, 33.33, 300.0, 150.0, 2)
    assert follow[6] == pytest.approx(8 / 3) and follow[7:] == (115.0, "excellent")
    assert cells[("aggressive", "mobile", "winter", "weekday_start")] == (
        1, 0, 0.0, None, 0.0, 1, 11.0, None, "poor")


def test_golden_dimension_and_fact(golden):
    staged, rules = golden
    seg = models.customer_segments(staged, rules)
    run_at = dt.datetime(2025, 1, 1)
    dim = models.segment_dimension(seg, run_at).orderBy("segment_id").collect()
    assert [(r.segment_id, r.customer_segment, r.segment_size, r.segment_conversion_rate,
             r.profitability_score, r.segment_classification, r.strategy_recommendation)
            for r in dim] == [
        (1, "educated_professional", 1, 0.0, 1.0, "low_value", "reduce_effort"),
        (2, "general", 1, 0.0, 0.0, "low_value", "reduce_effort"),
        (3, "senior_conservative", 1, 100.0, 43.1, "medium_value", "optimize_approach"),
        (4, "vulnerable", 1, 0.0, 0.6, "low_value", "reduce_effort"),
        (5, "young_professional", 2, 50.0, 21.7, "medium_value", "optimize_approach"),
    ]
    assert {r._loaded_at for r in dim} == {run_at}
    from dialmart.operators.staging import valid_contacts
    cells = models.campaign_metrics(valid_contacts(staged, rules))
    fact = models.marketing_kpis(seg, cells, run_at).orderBy("kpi_id").collect()
    assert [r.kpi_id for r in fact] == list(range(1, 19))
    assert [r.campaign_type for r in fact[:3]] == ["aggressive", "first_contact", "follow_up"]
    from collections import Counter
    assert Counter(r.target_segment for r in fact) == {
        "high_potential": 4, "stable_customer": 2, "avoid_contact": 1, "standard": 11}
    assert fact[12].target_segment == "avoid_contact"
    assert Counter(r.segment_effectiveness for r in fact) == {
        "excellent_match": 6, "good_match": 4, "acceptable_match": 2, "poor_match": 6}


def test_empty_input_keeps_schema(spark):
    rules = collect_rules(rows.rules_frame(spark))
    staged = stage_contacts_wide(rows.contacts(spark, [{"age": 10}]))
    seg = models.customer_segments(staged, rules)
    assert seg.count() == 0 and "contact_priority" in seg.columns
    assert models.segment_dimension(seg).count() == 0
    from dialmart.operators.staging import valid_contacts
    cells = models.campaign_metrics(valid_contacts(staged, rules))
    assert cells.count() == 0 and "effectiveness_rating" in cells.columns
    assert models.marketing_kpis(seg, cells).count() == 0
