"""Quantiles from merged sketches, against sorted call lengths."""

import datetime as dt
from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from dialmart.operators.call_lengths import RANK_ERROR, daily_sketches, merged_quantiles
from dialmart.plans import jobs
from dialmart.schema import CELL_KEYS
from tests.conftest import tables_dir


def _close(lengths: list[int], value: int, share: float) -> bool:
    """Whether the value's ranks reach within the stated error of the share."""
    low, high = (find(lengths, value) / len(lengths) for find in (bisect_left, bisect_right))
    slack = RANK_ERROR + 1 / len(lengths)
    return low - slack <= share <= high + slack


def test_merged_days_are_as_exact_as_stated(spark):
    # one cell with most calls, many days, ties, and calls without a length
    calls = spark.range(60_000).select(
        F.when(F.col("id") % 10 < 8, "hot").otherwise("cold").alias("cell"),
        F.when(F.col("id") % 97 > 0, F.pmod(F.xxhash64("id"), F.lit(3000)) * (F.col("id") % 3)).alias("duration"),
        F.timestamp_seconds(F.col("id") * 600).alias("loaded_at"))
    sketches = daily_sketches(calls, ["cell"]).cache()
    for first, last in [(None, None), (dt.date(1970, 2, 1), dt.date(1970, 3, 31))]:
        period = calls.where(F.to_date("loaded_at").between(first, last)) if first else calls
        lengths = {r.cell: sorted(r.d) for r in period.groupBy("cell").agg(F.collect_list("duration").alias("d")).collect()}
        got = merged_quantiles(sketches, ["cell"], first, last).collect()
        assert {r.cell: r.calls for r in got} == {c: len(d) for c, d in lengths.items()}
        assert all(_close(lengths[r.cell], r.median_duration, 0.5) and _close(lengths[r.cell], r.p90_duration, 0.9) for r in got)


def test_a_cell_without_lengths_has_no_row(spark):
    calls = spark.createDataFrame([("a", None, dt.datetime(2025, 1, 1)), (None, 7, None)],
                                  "cell string, duration long, loaded_at timestamp")
    assert [tuple(r) for r in merged_quantiles(daily_sketches(calls, ["cell"]), ["cell"]).collect()] == [(None, 1, 7, 7)]


def test_job_counts_every_call_of_each_cell(spark):
    tables = tables_dir("sf0.001")
    got = jobs.call_length_quantiles(spark, tables, "call_lengths")
    cells = jobs.cells(spark, tables)
    assert got.columns == [*CELL_KEYS, "calls", "median_duration", "p90_duration"]
    assert got.join(cells, CELL_KEYS).where("calls = total_contacts").count() == got.count() == cells.count()
