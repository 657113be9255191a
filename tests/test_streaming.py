"""Streams give the batch result and survive a restart from their checkpoint."""

import os

from pyspark.sql import functions as F

from dialmart.operators.staging import stage_contacts_wide, valid_contacts
from dialmart.plans import models
from dialmart.sources.landing import parse_lines, parsed_rows, quarantined_rows
from dialmart.sources.rules import collect_rules
from dialmart.streaming.campaign_metrics import contact_stream, live_metrics, start_campaign_metrics_stream
from dialmart.streaming.ingest import ingested, line_stream, start_ingest_stream
from tests import rows
from tests.compare import normalise
from tests.test_landing import LINES


def _drop(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_campaign_stream_restarts_without_double_counting(spark, tmp_path):
    rules = collect_rules(rows.rules_frame(spark))
    data = rows.contacts(spark, [
        {"campaign": c, "y": y, "month": m, "duration": 10 * c}
        for c, y, m in [(1, "yes", "may"), (2, "no", "jun"), (2, "yes", "jun"),
                        (5, "no", "dec"), (1, "no", "may"), (12, "yes", "oct")]]
        + [{"age": 10}, {"contact": "email"}])
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    _drop(data.filter("contact_id <= 3"), landing)
    start_campaign_metrics_stream(contact_stream(spark, landing), rules, out,
                                  ckpt).awaitTermination()
    first = live_metrics(spark, out).count()
    assert first >= 1
    _drop(data.filter("contact_id > 3"), landing)
    # A new query over the same checkpoint picks up only the new file.
    start_campaign_metrics_stream(contact_stream(spark, landing), rules, out,
                                  ckpt).awaitTermination()
    got = live_metrics(spark, out)
    want = models.campaign_metrics(valid_contacts(stage_contacts_wide(data), rules))
    assert normalise(got.collect()) == normalise(want.collect())


def test_ingest_stream_matches_batch_and_ignores_re_receipts(spark, tmp_path):
    from dialmart.schema import LANDING_SCHEMA
    lines = spark.createDataFrame([(i, *r) for i, r in enumerate(LINES)], LANDING_SCHEMA)
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    first_day = lines.filter(F.col("received_at") < "2025-03-02")
    _drop(lines.subtract(first_day), landing)  # the later receipts arrive first
    start_ingest_stream(line_stream(spark, landing), out, ckpt).awaitTermination()
    _drop(first_day, landing)
    start_ingest_stream(line_stream(spark, landing), out, ckpt).awaitTermination()
    parsed, quarantine = ingested(spark, out)
    want = parsed_rows(parse_lines(lines))
    assert normalise(parsed.collect()) == normalise(want.collect())
    assert parsed.filter("file_name = 'b.csv'").count() == 1
    want_bad = quarantined_rows(parse_lines(lines))
    assert normalise(quarantine.collect()) == normalise(want_bad.collect())
    assert os.path.isdir(os.path.join(out, "receipts"))


def test_stream_jobs_resume_where_they_stopped(spark, tmp_path):
    from dialmart.plans import jobs
    from dialmart.schema import LANDING_SCHEMA
    tables = tmp_path / "tables"
    lines = spark.createDataFrame([(i, *r) for i, r in enumerate(LINES)], LANDING_SCHEMA)
    data = rows.contacts(spark, [{"campaign": k % 3 + 1} for k in range(9)])
    rows.rules_frame(spark).write.parquet(str(tables / "quality_rules.parquet"))
    for part in ("% 2 = 0", "% 2 = 1", None):
        if part:  # half of the files, then the rest, then nothing new
            _drop(data.filter(f"contact_id {part}"), str(tables / "bank_contacts.parquet"))
            _drop(lines.filter(f"line_id {part}"), str(tables / "landing_lines.parquet"))
        metrics = jobs.stream_campaign_metrics(spark, str(tables), "stream_jobs").collect()
        parsed = jobs.stream_ingest_contacts(spark, str(tables), "stream_jobs").collect()
    assert normalise(metrics) == normalise(jobs.cells(spark, str(tables)).collect())
    assert normalise(parsed) == normalise(parsed_rows(parse_lines(lines)).collect())
