"""Every job with a SQL statement of its result agrees with DuckDB, on the
smallest table set and on the set with NULLs, repeated rows and keys."""

import os

import pytest

from dialmart.plans import expected_sql as sql
from dialmart.plans import jobs
from tests.compare import assert_same_rows
from tests.conftest import duck_for, tables_dir

CASES = {
    "is_conversion": (jobs.is_conversion, sql.IS_CONVERSION_SQL),
    "successful_duration": (jobs.successful_duration, sql.SUCCESSFUL_DURATION_SQL),
    "campaign_type": (jobs.campaign_type, sql.CAMPAIGN_TYPE_SQL),
    "contact_method": (jobs.contact_method, sql.CONTACT_METHOD_SQL),
    "season": (jobs.season, sql.SEASON_SQL),
    "day_category": (jobs.day_category, sql.DAY_CATEGORY_SQL),
    "age_segment": (jobs.age_segment, sql.AGE_SEGMENT_SQL),
    "job_segment": (jobs.job_segment, sql.JOB_SEGMENT_SQL),
    "education_segment": (jobs.education_segment, sql.EDUCATION_SEGMENT_SQL),
    "marital_segment": (jobs.marital_segment, sql.MARITAL_SEGMENT_SQL),
    "financial_risk": (jobs.financial_risk, sql.FINANCIAL_RISK_SQL),
    "customer_segment": (jobs.customer_segment, sql.CUSTOMER_SEGMENT_SQL),
    "contact_priority": (jobs.contact_priority, sql.CONTACT_PRIORITY_SQL),
    "scan_contacts": (jobs.scan_contacts, sql.SCAN_CONTACTS_SQL),
    "stage_contacts": (jobs.stage_contacts, sql.STAGE_CONTACTS_SQL),
    "stage_contacts_wide": (jobs.stage_contacts_wide, sql.STAGE_CONTACTS_WIDE_SQL),
    "flag_quality": (jobs.flag_quality, sql.FLAG_QUALITY_SQL),
    "flag_summary": (jobs.flag_summary, sql.FLAG_SUMMARY_SQL),
    "valid_contacts": (jobs.valid_contacts, sql.VALID_CONTACTS_SQL),
    "customer_segments": (jobs.customer_segments, sql.CUSTOMER_SEGMENTS_SQL),
    "campaign_conversion": (jobs.campaign_conversion, sql.CAMPAIGN_CONVERSION_SQL),
    "campaign_durations": (jobs.campaign_durations, sql.CAMPAIGN_DURATIONS_SQL),
    "campaign_attempts": (jobs.campaign_attempts, sql.CAMPAIGN_ATTEMPTS_SQL),
    "estimated_roi": (jobs.estimated_roi, sql.ESTIMATED_ROI_SQL),
    "effectiveness_rating": (jobs.effectiveness_rating, sql.EFFECTIVENESS_RATING_SQL),
    "campaign_metrics_cells": (jobs.cells, sql.CAMPAIGN_METRICS_SQL),
    "segment_demographics": (jobs.segment_demographics, sql.SEGMENT_DEMOGRAPHICS_SQL),
    "segment_conversion": (jobs.segment_conversion, sql.SEGMENT_CONVERSION_SQL),
    "segment_composition": (jobs.segment_composition, sql.SEGMENT_COMPOSITION_SQL),
    "segment_channels": (jobs.segment_channels, sql.SEGMENT_CHANNELS_SQL),
    "segment_classification": (jobs.segment_classification, sql.SEGMENT_CLASSIFICATION_SQL),
    "profitability_score": (jobs.profitability_score, sql.PROFITABILITY_SCORE_SQL),
    "strategy_recommendation": (jobs.strategy_recommendation,
                                sql.STRATEGY_RECOMMENDATION_SQL),
    "segment_id": (jobs.segment_id, sql.SEGMENT_ID_SQL),
    "contact_campaign_matrix": (jobs.contact_campaign_matrix,
                                sql.CONTACT_CAMPAIGN_MATRIX_SQL),
    "target_segment": (jobs.target_segment, sql.TARGET_SEGMENT_SQL),
    "segment_effectiveness": (jobs.segment_effectiveness, sql.SEGMENT_EFFECTIVENESS_SQL),
    "kpi_id": (jobs.kpi_id, sql.KPI_ID_SQL),
    "check_not_null": (jobs.check_not_null, sql.CHECK_NOT_NULL_SQL),
    "check_accepted_values": (jobs.check_accepted_values, sql.CHECK_ACCEPTED_VALUES_SQL),
    "check_accepted_range": (jobs.check_accepted_range, sql.CHECK_ACCEPTED_RANGE_SQL),
    "check_unique": (jobs.check_unique, sql.CHECK_UNIQUE_SQL),
    "quality_report": (jobs.quality_report, sql.QUALITY_REPORT_SQL),
    "profile_nulls": (jobs.profile_nulls, sql.PROFILE_NULLS_SQL),
    "profile_outliers": (jobs.profile_outliers, sql.PROFILE_OUTLIERS_SQL),
    "profile_value_counts": (jobs.profile_value_counts, sql.PROFILE_VALUE_COUNTS_SQL),
    "profile_range": (jobs.profile_range, sql.PROFILE_RANGE_SQL),
    "profile_distinct": (jobs.profile_distinct, sql.PROFILE_DISTINCT_SQL),
    "profile_summary": (jobs.profile_summary, sql.PROFILE_SUMMARY_SQL),
    "preview_rows": (jobs.preview_rows, sql.PREVIEW_ROWS_SQL),
    "ingest_contact_files": (jobs.ingest_contact_files, sql.INGEST_CONTACT_FILES_SQL),
    "quarantine_contact_lines": (jobs.quarantine_contact_lines,
                                 sql.QUARANTINE_CONTACT_LINES_SQL),
    "quarantine_summary": (jobs.quarantine_summary, sql.QUARANTINE_SUMMARY_SQL),
    "conversion_by_attempt": (jobs.conversion_by_attempt, sql.CONVERSION_BY_ATTEMPT_SQL),
    "dedupe_contacts": (jobs.dedupe_contacts, sql.DEDUPE_CONTACTS_SQL),
    "contact_history": (jobs.contact_history, sql.CONTACT_HISTORY_SQL),
    "contact_state_at_correction": (jobs.contact_state_at_correction, sql.CONTACT_STATE_AT_CORRECTION_SQL),
    "correction_delay_curve": (jobs.correction_delay_curve, sql.CORRECTION_DELAY_CURVE_SQL),
    "contact_pressure": (jobs.contact_pressure, sql.CONTACT_PRESSURE_SQL),
    "stream_corrected_outcomes": (jobs.stream_corrected_outcomes, sql.STREAM_CORRECTED_OUTCOMES_SQL),
    "month_end_conversion": (jobs.month_end_conversion, sql.MONTH_END_CONVERSION_SQL),
    "channel_effect": (jobs.channel_effect, sql.CHANNEL_EFFECT_SQL),
    "client_overview": (jobs.client_overview, sql.CLIENT_OVERVIEW_SQL),
    "segment_cell_conversion": (jobs.segment_cell_conversion,
                                sql.SEGMENT_CELL_CONVERSION_SQL),
    "load_with_profile": (jobs.load_with_profile, sql.LOAD_WITH_PROFILE_SQL),
    "run_data_tests": (jobs.run_data_tests, sql.RUN_DATA_TESTS_SQL),
    "rules_failing_together": (jobs.rules_failing_together, sql.RULES_FAILING_TOGETHER_SQL),
    "store_failures": (jobs.store_failures, sql.STORE_FAILURES_SQL),
    "refresh_mart": (jobs.refresh_mart, sql.REFRESH_MART_SQL),
    "upsert_contacts": (
        lambda spark, d: jobs.upsert_contacts(
            spark, d, namespace="upsert_" + os.path.basename(d).replace(".", "_")),
        sql.UPSERT_CONTACTS_SQL),
    "load_contacts": (jobs.load_contacts, sql.LOAD_CONTACTS_SQL),
    "publish_view": (jobs.publish_view, sql.PUBLISH_VIEW_SQL),
    "publish_table": (jobs.publish_table, sql.PUBLISH_TABLE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, folder, name):
    job, query = CASES[name]
    d = tables_dir(folder)
    assert_same_rows(job(spark, d), duck_for(d).sql(query))
