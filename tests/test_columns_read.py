"""Reports carry along only the contact columns that they use."""

import pytest

from dialmart.plans import jobs
from dialmart.schema import CORRECTIONS_SCHEMA
from tests.rows import contacts, rules_frame


@pytest.mark.parametrize("name", ["month_end_conversion", "channel_effect", "conversion_restatement", "client_overview"])
def test_unused_columns_are_not_read(spark, tmp_path, capsys, name):
    contacts(spark, [{}, {"y": "yes"}]).write.parquet(f"{tmp_path}/bank_contacts.parquet")
    rules_frame(spark).write.parquet(f"{tmp_path}/quality_rules.parquet")
    spark.createDataFrame([], CORRECTIONS_SCHEMA).write.parquet(f"{tmp_path}/contact_corrections.parquet")
    report = getattr(jobs, name)(spark, str(tmp_path))
    assert report.count() == (1 if name != "client_overview" else report.select("client_id").distinct().count())
    capsys.readouterr()
    report.explain()
    assert "euribor3m" not in capsys.readouterr().out
