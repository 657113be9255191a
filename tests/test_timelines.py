"""Time lines that one key shares out over tasks, restarts of the outcome stream, and
reports on rows made for the test."""

import datetime as dt
from bisect import bisect_right
from random import Random

import pytest
from pyspark.sql import functions as F

from dialmart.operators.outcomes import correction_delays, month_end_conversion
from dialmart.operators.timelines import busiest_period, running, state_at
from dialmart.plans import jobs
from dialmart.sources.rules import collect_rules
from dialmart.streaming.campaign_metrics import contact_stream
from dialmart.streaming.outcomes import correction_stream, live_outcomes, start_outcome_stream
from tests import rows

DAY = dt.timedelta(days=1)
START = dt.datetime(2025, 1, 1)


@pytest.fixture
def many_parts(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_a_hot_key_is_carried_over_from_task_to_task(spark, many_parts):
    rng = Random(3)
    data = [(1 if n % 3 else n, n, rng.randint(0, 9), rng.choice([None, None, None, n])) for n in range(600)]
    frame = spark.createDataFrame(data, "k int, at int, n long, last int").repartition(7)
    found = {(r.k, r.at): (r.n, r.last) for r in running(frame, "k", ["at"], ("n",), ("last",)).collect()}
    total, last = {}, {}
    for k, at, n, value in data:
        total[k] = total.get(k, 0) + n
        last[k] = value if value is not None else last.get(k)
        assert found[k, at] == (total[k], last[k])
    assert len(found) == 600


def test_events_find_the_state_of_their_time(spark, many_parts):
    rng = Random(5)
    starts = {k: sorted(rng.sample(range(1000), 80 if k == 1 else 3)) for k in (1, 2, 3)}
    states = spark.createDataFrame([(k, at, f"{k}-{at}") for k, found in starts.items() for at in found] + [(None, 0, "of none")],
                                   "k long, since int, what string")
    events = [(n, rng.choice([1, 1, 1, 2, 4, None]), rng.randint(0, 1000)) for n in range(500)]
    found = state_at(spark.createDataFrame(events, "e long, k long, at int"), "at", "e", states, "since", "k").collect()
    before = lambda k, at: starts.get(k, [])[:bisect_right(starts.get(k, []), at)][-1:]
    assert sorted((r.e, r.what) for r in found) == [
        (e, f"{k}-{before(k, at)[0]}" if before(k, at) else None) for e, k, at in events]


def test_busiest_period_of_a_hot_client(spark, many_parts):
    rng = Random(8)
    times = {c: [START + DAY * rng.randint(0, 400) + dt.timedelta(hours=rng.choice([0, 12])) for _ in range(n)]
             for c, n in ((1, 700), (2, 1), (3, 40))}
    times[4] = [START, START + 30 * DAY]  # exactly the period apart
    frame = spark.createDataFrame([(c, t) for c, found in times.items() for t in found], "c int, t timestamp")
    for r in busiest_period(frame, "c", "t", 30).collect():
        best = max((sum(s <= t < s + 30 * DAY for t in times[r.c]), START - s, s) for s in times[r.c])
        assert (r.contacts, r.most, r.period_start) == (len(times[r.c]), best[0], best[2])


def test_contacts_not_followed_long_enough_are_allowed_for(spark):
    contacts = rows.contacts(spark, [{"contact_id": n, "loaded_at": START + DAY * d} for n, d in
                                     ((1, 0), (2, 0), (3, 8), (4, 9), (5, 30), (6, 5), (6, 7))])
    fixes = spark.createDataFrame([(1, START + 2 * DAY), (1, START + 9 * DAY), (3, START + 10 * DAY), (6, START + 4 * DAY),
                                   (99, START + 10 * DAY)], "contact_id long, delivered_at timestamp")
    # contact 4 is followed for one day, contact 2 for ten; contact 5 came after the last correction
    assert [tuple(r) for r in correction_delays(contacts, fixes).orderBy("days").collect()] == [
        (0, 5, 1, pytest.approx(0.2)), (2, 3, 2, pytest.approx(1 - 0.8 / 3))]
    assert correction_delays(contacts, fixes.where("contact_id < 0")).count() == 0


def test_months_without_deliveries_repeat_the_state_before(spark):
    month = lambda m: dt.datetime(2025, m, 3)
    contacts = rows.contacts(spark, [
        {"contact_id": 1, "loaded_at": month(1)}, {"contact_id": 1, "loaded_at": month(3), "y": "yes"},
        {"contact_id": 1, "loaded_at": month(4), "y": "Yes"},  # invalid: hides the rows before
        {"contact_id": 2, "loaded_at": month(4)}, {"contact_id": 2, "loaded_at": month(4)}])
    found = month_end_conversion(contacts, collect_rules(rows.rules_frame(spark))).orderBy("month").collect()
    assert [(r.month.month, r.contacts, r.conversions, r.conversion_rate) for r in found] == [
        (1, 1, 0, 0.0), (2, 1, 0, 0.0), (3, 1, 1, 100.0), (4, 1, 0, 0.0)]


def test_restated_rates_take_the_last_correction_of_known_contacts(spark, tmp_path):
    rows.contacts(spark, [{"contact_id": n} for n in (1, 2, 3, 4)]).write.parquet(str(tmp_path / "bank_contacts.parquet"))
    rows.rules_frame(spark).write.parquet(str(tmp_path / "quality_rules.parquet"))
    fixes = [(1, 1, 7, "no", START), (2, 1, 7, "yes", START), (3, 1, 6, "no", START + DAY),  # ties in batch and time: the last id
             (4, 2, 7, "yes", START), (5, 2, 7, "no", START + DAY), (6, 2, 9, None, START), (7, 99, 7, "yes", START)]
    spark.createDataFrame([(i, c, b, None, None, y, t) for i, c, b, y, t in fixes],
                          "correction_id long, contact_id long, batch_id long, call_date date, duration long, y string, delivered_at timestamp"
                          ).write.parquet(str(tmp_path / "contact_corrections.parquet"))
    assert [tuple(r)[1:] for r in jobs.conversion_restatement(spark, str(tmp_path)).collect()] == [(4, 0, 1, 1, 0.0, 25.0)]


def test_outcomes_are_restated_while_rows_arrive(spark, tmp_path):
    contacts, fixes, home = (str(tmp_path / name) for name in ("contacts", "corrections", "home"))

    def arrive(new_contacts, new_fixes):
        if new_contacts:
            rows.contacts(spark, new_contacts).write.mode("append").parquet(contacts)
        spark.createDataFrame([(i, c, b, None, d, y, START) for i, c, b, d, y in new_fixes],
                              "correction_id long, contact_id long, batch_id long, call_date date, duration long, y string, delivered_at timestamp"
                              ).write.mode("append").parquet(fixes)
        start_outcome_stream(contact_stream(spark, contacts), correction_stream(spark, fixes), home, f"{home}/checkpoint").awaitTermination()
        return {r.contact_id: (r.y, r.corrected_y, r.corrected_duration) for r in live_outcomes(spark, home).collect()}

    assert arrive([{"contact_id": 1}], [(1, 2, 5, 30, "yes"), (2, 1, 5, -1, "Yes")]) == {1: ("no", "no", 100)}
    # contact 2 arrives after its correction; contact 1 gets one in a later run
    assert arrive([{"contact_id": 2}], [(3, 1, 4, 9, "yes")]) == {1: ("no", "yes", 9), 2: ("no", "yes", 30)}
    assert arrive([], [(4, 1, 3, 8, "no")]) == {1: ("no", "yes", 9), 2: ("no", "yes", 30)}
