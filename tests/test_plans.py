"""Physical plans: no Python in the hot path, filters and columns reach the
scan, the fact broadcasts its bounded side and never gathers into one task."""

import os

from dialmart.operators.staging import stage_contacts
from dialmart.plans import jobs, models
from tests.conftest import tables_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_pushes_filter_and_prunes_columns(spark):
    d = tables_dir("sf0.001")
    raw = spark.read.parquet(os.path.join(d, "bank_contacts.parquet"))
    plan = _plan(stage_contacts(raw))
    assert "PushedFilters: [IsNotNull(age), GreaterThanOrEqual(age,18)]" in plan
    assert "ReadSchema: struct<age:bigint,job:string,marital:string,education:string,y:string>" in plan


def test_no_python_evaluation(spark):
    d = tables_dir("sf0.001")
    for df in (jobs.cells(spark, d), jobs.quality_report(spark, d),
               jobs.quarantine_contact_lines(spark, d), jobs.dedupe_contacts(spark, d),
               jobs.segment_demographics(spark, d), jobs.flag_summary(spark, d)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_cell_aggregation_combines_map_side(spark):
    plan = _plan(jobs.cells(spark, tables_dir("sf0.001")))
    assert plan.count("HashAggregate") >= 4      # partial and final, two levels
    assert "Expand" not in plan                  # no distinct-aggregate rewrite


def test_fact_expands_contacts_without_joins_or_single_partitions(spark):
    d = tables_dir("sf0.001")
    seg = jobs.segmented(spark, d)
    fact = models.marketing_kpis(seg, models.campaign_metrics(seg))
    plan = _plan(fact)
    assert "Generate inline" in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "SinglePartition" not in plan
