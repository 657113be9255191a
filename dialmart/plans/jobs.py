"""Runnable jobs.  Each takes a SparkSession and the folder holding the raw
tables (``bank_contacts``, ``quality_rules``, ``landing_lines`` as Parquet)
and returns the job's result as a DataFrame.

Jobs that publish tables write them into the session's catalog under a
namespace (``marketing_dev`` unless given) and return the table read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialmart.functions import campaigns as camp
from dialmart.functions import segments as seg
from dialmart.functions.segments import with_segments
from dialmart.operators import profiling, quality
from dialmart.operators.matrix import contact_campaign_matrix as pair_cells
from dialmart.operators.staging import (
    flag_quality as add_flag, flag_summary as summarize_flags,
    stage_contacts as narrow_stage, stage_contacts_wide as wide_stage, stamp_audit,
    valid_contacts as keep_valid,
)
from dialmart.plans import models
from dialmart.schema import CELL_KEYS, CORRECTIONS_SCHEMA, RAW_CONTACT_SCHEMA, RAW_FIELDS, ROW_ID, SEGMENT_KEYS
from dialmart.sources.catalog import publish_table as store_table
from dialmart.sources.catalog import publish_view as expose_view
from dialmart.sources.contacts import load_contacts as load_raw
from dialmart.sources.rules import RAW_BINDINGS, Rule, collect_rules
from dialmart.sources.tables import conform, file_pattern, read_table
from dialmart.streaming import stream_home

DEV_NAMESPACE = "marketing_dev"
RAW_NAMESPACE = "bank_marketing"
STREAM_NAMESPACE = "marketing_stream"


# ---------------------------------------------------------------- inputs

def contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw contact table under its declared schema."""
    return conform(read_table(spark, tables_dir, "bank_contacts"), RAW_CONTACT_SCHEMA,
                   "bank_contacts")


def corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrections of contacts as call agents sent them."""
    return conform(read_table(spark, tables_dir, "contact_corrections"), CORRECTIONS_SCHEMA, "contact_corrections")


def rules(spark: SparkSession, tables_dir: str) -> list[Rule]:
    return collect_rules(read_table(spark, tables_dir, "quality_rules"))


def staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wide_stage(contacts(spark, tables_dir))


def valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keep_valid(staged(spark, tables_dir), rules(spark, tables_dir))


def segmented(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_segments(valid(spark, tables_dir))


def cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.campaign_metrics(valid(spark, tables_dir))


# ------------------------------------------------------- per-contact rules

def _per_contact(spark: SparkSession, tables_dir: str, inputs: list[str],
                 name: str, rule) -> DataFrame:
    return contacts(spark, tables_dir).select(*ROW_ID, *inputs, rule.alias(name))


def age_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_contact(spark, tables_dir, ["age"], "age_segment", seg.age_segment())


def job_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_contact(spark, tables_dir, ["job"], "job_segment", seg.job_segment())


def education_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_contact(spark, tables_dir, ["education"], "education_segment",
                        seg.education_segment())


def marital_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_contact(spark, tables_dir, ["marital"], "marital_segment",
                        seg.marital_segment())


def financial_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_contact(spark, tables_dir, ["default_credit", "housing", "loan"],
                        "financial_risk", seg.financial_risk())


def customer_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (with_segments(contacts(spark, tables_dir))
            .select(*ROW_ID, "customer_segment"))


def contact_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (with_segments(contacts(spark, tables_dir))
            .select(*ROW_ID, "contact_priority"))


def is_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_contact(spark, tables_dir, ["y"], "is_conversion", camp.is_conversion("y"))


def successful_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_contact(spark, tables_dir, ["y", "duration"], "successful_duration",
                        camp.successful_duration("y"))


def campaign_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_contact(spark, tables_dir, ["campaign"], "campaign_type", camp.campaign_type())


def contact_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_contact(spark, tables_dir, ["contact"], "contact_method",
                        camp.contact_method())


def season(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_contact(spark, tables_dir, ["month"], "season", camp.season())


def day_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_contact(spark, tables_dir, ["day_of_week"], "day_category",
                        camp.day_category())


# ----------------------------------------------------------------- staging

def scan_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contacts(spark, tables_dir)


def stage_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return narrow_stage(contacts(spark, tables_dir))


def stage_contacts_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged(spark, tables_dir)


def flag_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (add_flag(staged(spark, tables_dir), rules(spark, tables_dir))
            .select(*ROW_ID, "data_quality_flag"))


def flag_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summarize_flags(staged(spark, tables_dir), rules(spark, tables_dir))


def valid_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid(spark, tables_dir)


def stamp_audit_job(spark: SparkSession, tables_dir: str, source: str = "stg_bank_marketing",
                    loaded_at: dt.datetime | None = None) -> DataFrame:
    return stamp_audit(narrow_stage(contacts(spark, tables_dir)), source, loaded_at)


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segmented(spark, tables_dir)


# ---------------------------------------------------------- campaign cells

def _cells_with(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    return cells(spark, tables_dir).select(*CELL_KEYS, *columns)


def campaign_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cells_with(spark, tables_dir,
                       ["total_contacts", "successful_conversions", "conversion_rate"])


def campaign_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cells_with(spark, tables_dir,
                       ["avg_successful_duration", "avg_total_duration"])


def campaign_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cells_with(spark, tables_dir, ["unique_campaigns", "avg_campaign_number"])


def estimated_roi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cells_with(spark, tables_dir, ["successful_conversions", "avg_successful_duration",
                                           "total_contacts", "estimated_roi"])


def effectiveness_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cells_with(spark, tables_dir,
                       ["conversion_rate", "estimated_roi", "effectiveness_rating"])


def approx_unique_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct attempt counts per cell (HyperLogLog++, one level)."""
    featured = camp.with_campaign_features(valid(spark, tables_dir))
    return featured.groupBy(*CELL_KEYS).agg(
        F.approx_count_distinct("campaign", 0.01).cast("long").alias("approx_unique_campaigns"))


def campaign_metrics(spark: SparkSession, tables_dir: str,
                     namespace: str = DEV_NAMESPACE) -> DataFrame:
    """Campaign cell table, published as ``<namespace>.campaign_metrics``."""
    return store_table(spark, cells(spark, tables_dir), namespace, "campaign_metrics")


# ---------------------------------------------------------------- segments

def _segments_with(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    return models.segment_table(segmented(spark, tables_dir)).select(*SEGMENT_KEYS, *columns)


def segment_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _segments_with(spark, tables_dir, ["segment_size", "avg_age"])


def segment_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _segments_with(spark, tables_dir,
                          ["conversions_in_segment", "segment_conversion_rate"])


def segment_composition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _segments_with(spark, tables_dir, ["professional_count", "higher_education_count",
                                              "low_risk_count"])


def segment_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _segments_with(spark, tables_dir, ["avg_contact_duration", "mobile_contacts",
                                              "phone_contacts"])


def segment_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _segments_with(spark, tables_dir, ["segment_conversion_rate", "segment_size",
                                              "segment_classification"])


def profitability_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _segments_with(spark, tables_dir, ["profitability_score"])


def strategy_recommendation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _segments_with(spark, tables_dir, ["segment_classification",
                                              "strategy_recommendation"])


def segment_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (models.with_segment_id(
        segmented(spark, tables_dir).select(*SEGMENT_KEYS).distinct())
        .select("segment_id", *SEGMENT_KEYS))


def segment_dimension(spark: SparkSession, tables_dir: str,
                      loaded_at: dt.datetime | None = None,
                      namespace: str = DEV_NAMESPACE) -> DataFrame:
    """Segment dimension, published as ``<namespace>.segment_dimension``."""
    dim = models.segment_dimension(segmented(spark, tables_dir), loaded_at)
    return store_table(spark, dim, namespace, "segment_dimension")


# ------------------------------------------------------------------ matrix

def _matrix(spark: SparkSession, tables_dir: str, contact_columns: list[str]) -> DataFrame:
    return pair_cells(segmented(spark, tables_dir).select(*contact_columns),
                      cells(spark, tables_dir))


def contact_campaign_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = [*ROW_ID, "age_segment", "job_segment", "education_segment", "marital_segment",
            "financial_risk", "customer_segment", "contact_priority"]
    return _matrix(spark, tables_dir, cols)


def target_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (models.with_pair_labels(_matrix(spark, tables_dir, [*ROW_ID, "customer_segment",
                                                                "contact_priority"]))
            .select(*ROW_ID, "customer_segment", *CELL_KEYS, "conversion_rate",
                    "target_segment"))


def segment_effectiveness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (models.with_pair_labels(_matrix(spark, tables_dir, [*ROW_ID, "customer_segment",
                                                                "contact_priority"]))
            .select(*ROW_ID, "contact_priority", *CELL_KEYS, "conversion_rate",
                    "segment_effectiveness"))


def _segmented_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segmented contacts written once, so the cells and the pair numbering
    both read them instead of re-validating the raw rows."""
    from dialmart.session import materialize
    used = [*ROW_ID, "age", "job", "contact", "month", "day_of_week", "duration", "campaign", "subscription", *SEGMENT_KEYS]
    return materialize(segmented(spark, tables_dir).select(*used), "segmented-contacts")


def kpi_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    from dialmart.operators.matrix import number_matrix
    seg_rows = _segmented_once(spark, tables_dir)
    return (number_matrix(seg_rows.select("age", "job", *ROW_ID),
                          models.campaign_metrics(seg_rows), cell_columns=list(CELL_KEYS))
            .select("kpi_id", *ROW_ID, *CELL_KEYS))


def marketing_kpis(spark: SparkSession, tables_dir: str,
                   loaded_at: dt.datetime | None = None,
                   namespace: str = DEV_NAMESPACE) -> DataFrame:
    """KPI fact, published as ``<namespace>.marketing_kpis``."""
    seg_rows = _segmented_once(spark, tables_dir)
    return models.publish_marketing_kpis(seg_rows, models.campaign_metrics(seg_rows), namespace, loaded_at)


# ------------------------------------------------------------ data tests

def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_not_null(contacts(spark, tables_dir), rules(spark, tables_dir),
                                  RAW_BINDINGS, ROW_ID)


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_accepted_values(contacts(spark, tables_dir),
                                         rules(spark, tables_dir), RAW_BINDINGS)


def check_accepted_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_accepted_range(contacts(spark, tables_dir),
                                        rules(spark, tables_dir), RAW_BINDINGS, ROW_ID)


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_unique(contacts(spark, tables_dir), rules(spark, tables_dir),
                                RAW_BINDINGS)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quality_report(contacts(spark, tables_dir), rules(spark, tables_dir),
                                  RAW_BINDINGS)


def rules_failing_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of declared rules that fail on the same contact rows, to find common causes."""
    return quality.rules_failing_together(contacts(spark, tables_dir), rules(spark, tables_dir), RAW_BINDINGS)


def store_failures(spark: SparkSession, tables_dir: str,
                   namespace: str = DEV_NAMESPACE + "_raw_test_failures") -> DataFrame:
    return quality.store_failures(contacts(spark, tables_dir), rules(spark, tables_dir),
                                  RAW_BINDINGS, namespace, ROW_ID)


# --------------------------------------------------------------- profiles

def profile_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.profile_nulls(contacts(spark, tables_dir))


def profile_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.profile_outliers(contacts(spark, tables_dir))


def profile_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.profile_value_counts(contacts(spark, tables_dir))


def profile_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.profile_range(contacts(spark, tables_dir))


def profile_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.profile_distinct(contacts(spark, tables_dir))


def profile_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.profile_summary(contacts(spark, tables_dir))


def approx_profile_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.approx_profile_distinct(contacts(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    return profiling.preview_rows(contacts(spark, tables_dir), n)


# ------------------------------------------------------ loading, publishing

def load_contacts(spark: SparkSession, tables_dir: str, namespace: str = RAW_NAMESPACE,
                  table: str = "bank_marketing") -> DataFrame:
    return load_raw(spark, contacts(spark, tables_dir), namespace, table)


def publish_view(spark: SparkSession, tables_dir: str,
                 name: str = "staged_contacts", namespace: str = DEV_NAMESPACE) -> DataFrame:
    """Staged contacts as a view over the raw table's files."""
    from dialmart.operators.staging import staged_view_sql
    from dialmart.sources.catalog import path_relation
    from dialmart.sources.tables import table_path
    relation = path_relation(table_path(tables_dir, "bank_contacts"))
    return expose_view(spark, namespace, name, staged_view_sql(relation))


def publish_table(spark: SparkSession, tables_dir: str, namespace: str = DEV_NAMESPACE,
                  table: str = "customer_segments") -> DataFrame:
    return store_table(spark, segmented(spark, tables_dir), namespace, table)


# ------------------------------------------------------- delivered files

def landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    from dialmart.schema import LANDING_SCHEMA
    return conform(read_table(spark, tables_dir, "landing_lines"), LANDING_SCHEMA,
                   "landing_lines")


def ingest_contact_files(spark: SparkSession, tables_dir: str,
                         namespace: str = RAW_NAMESPACE) -> DataFrame:
    """Parse received contact files into the table of typed rows; lines that fail
    go to a quarantine table beside it."""
    from dialmart.sources.landing import ingest_contact_files as ingest
    parsed, _ = ingest(landing_lines(spark, tables_dir), namespace)
    return parsed


def quarantine_contact_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received lines that fail to parse, with the reason."""
    from dialmart.sources.landing import parse_lines, quarantined_rows
    return quarantined_rows(parse_lines(landing_lines(spark, tables_dir)))


# ---------------------------------------------------------- versioning

def dedupe_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version of every contact record."""
    from dialmart.operators.versions import latest_versions
    return latest_versions(contacts(spark, tables_dir))


def upsert_contacts(spark: SparkSession, tables_dir: str,
                    namespace: str = RAW_NAMESPACE) -> DataFrame:
    """Merge contact batches in batch order into the keyed table of current contacts."""
    from dialmart.operators.versions import upsert_batches
    return upsert_batches(contacts(spark, tables_dir), namespace, source=tables_dir)


def compact_contacts(spark: SparkSession, tables_dir: str,
                     namespace: str = RAW_NAMESPACE) -> DataFrame:
    """Merge new contact batches, then store the current contacts as one version, so that
    later reads and merges do not go through all earlier deliveries."""
    from dialmart.operators.versions import compact_rows
    upsert_contacts(spark, tables_dir, namespace)
    return compact_rows(spark, namespace, RAW_CONTACT_SCHEMA, source=tables_dir)


def contact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each contact record with the time it was valid."""
    from dialmart.operators.versions import version_history
    return version_history(contacts(spark, tables_dir))


def client_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts, channels and subscriptions of each client, with the segment and
    priority of the client's latest contact.

    Every measure combines inside each task, so the placeholder client of
    unidentified prospects may hold any share of the contacts.
    """
    from dialmart.operators.versions import latest_versions
    used = [*ROW_ID, "client_id", "age", "job", "marital", "education", "default_credit", "housing", "loan", "contact", "y"]
    current = with_segments(latest_versions(contacts(spark, tables_dir).select(*used))).where("client_id is not null")
    latest = F.struct("loaded_at", "contact_id")
    return (current.groupBy("client_id")
            .agg(F.count(F.lit(1)).alias("contacts"),
                 F.count_if(F.col("y") == "yes").alias("conversions"),
                 F.count_if(F.col("contact") == "cellular").alias("mobile_contacts"),
                 F.count_if(F.col("contact") == "telephone").alias("phone_contacts"),
                 F.max("loaded_at").alias("last_loaded_at"),
                 F.max_by("customer_segment", latest).alias("customer_segment"),
                 F.max_by("contact_priority", latest).alias("contact_priority")))


def subscription_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each valid contact is to subscribe, judged before the call.

    Every fifth contact id is held out from learning, to measure the scores.
    """
    from dialmart.operators.propensity import subscription_scores
    from dialmart.operators.versions import latest_versions
    current = keep_valid(wide_stage(latest_versions(contacts(spark, tables_dir))), rules(spark, tables_dir))
    return subscription_scores(current, F.col("contact_id") % 5 == 0)


def late_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrections per batch that a later batch overtook, and the delay since the call."""
    from dialmart.operators.versions import late_deliveries as overtaken
    return overtaken(read_table(spark, tables_dir, "contact_corrections"))


def contact_state_at_correction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the contact record said when each correction of it arrived."""
    from dialmart.operators.timelines import state_at
    from dialmart.operators.versions import condensed, version_history
    known = version_history(condensed(contacts(spark, tables_dir), ["y", "duration"])).select(
        "contact_id", "version", "valid_from", F.col("y").alias("known_y"), F.col("duration").alias("known_duration"))
    arrived = corrections(spark, tables_dir).select(
        "correction_id", "contact_id", "delivered_at", F.col("y").alias("new_y"), F.col("duration").alias("new_duration"))
    return state_at(arrived, "delivered_at", "correction_id", known, "valid_from", "contact_id").select(
        "correction_id", "contact_id", "delivered_at", "new_y", "new_duration", "version", "valid_from", "known_y", "known_duration")


def correction_delay_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of contacts corrected within a number of days of loading."""
    from dialmart.operators.outcomes import correction_delays
    return correction_delays(contacts(spark, tables_dir), corrections(spark, tables_dir))


#: Days within which a client's contacts are counted together.
PRESSURE_DAYS = 30


def contact_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most contacts of each client within any 30 days, and since when."""
    from dialmart.operators.timelines import busiest_period
    first = contacts(spark, tables_dir).groupBy("contact_id").agg(
        F.max_by("client_id", "loaded_at").alias("client_id"), F.min("loaded_at").alias("at"))
    busiest = busiest_period(first.where("client_id is not null"), "client_id", "at", PRESSURE_DAYS)
    return busiest.withColumnRenamed("most", f"most_in_{PRESSURE_DAYS}_days")


def month_end_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each segment's conversion rate as it stood at every month's end."""
    from dialmart.operators.outcomes import month_end_conversion as at_month_ends
    return at_month_ends(contacts(spark, tables_dir), rules(spark, tables_dir))


def channel_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much better mobile calls convert than phone calls among comparable contacts."""
    from dialmart.operators.outcomes import channel_effect as compare_channels
    from dialmart.operators.versions import latest_versions
    used = contacts(spark, tables_dir).select(*ROW_ID, *RAW_FIELDS)
    return compare_channels(keep_valid(wide_stage(latest_versions(used)), rules(spark, tables_dir)))


def call_length_quantiles(spark: SparkSession, tables_dir: str, namespace: str = DEV_NAMESPACE,
                          first_day: dt.date | None = None, last_day: dt.date | None = None) -> DataFrame:
    """Median and 90th percentile of call length per campaign cell over the days asked for.

    The sketches of each cell and day are stored as ``call_length_sketches``, from which
    any other period can be answered without reading the contacts again."""
    from dialmart.functions.campaigns import with_campaign_features
    from dialmart.operators.call_lengths import daily_sketches, merged_quantiles
    daily = daily_sketches(with_campaign_features(valid(spark, tables_dir)), CELL_KEYS)
    stored = store_table(spark, daily, namespace, "call_length_sketches")
    return merged_quantiles(stored, CELL_KEYS, first_day, last_day)


def repair_contacts(spark: SparkSession, tables_dir: str, namespace: str = DEV_NAMESPACE) -> DataFrame:
    """Contacts with misspelt categories put right, stored as ``repaired_contacts``; the
    replacements are listed in ``category_repairs`` beside it."""
    from dialmart.operators.repairs import list_repairs, repair_categories
    raw, declared = contacts(spark, tables_dir), rules(spark, tables_dir)
    store_table(spark, list_repairs(raw, declared), namespace, "category_repairs")
    return store_table(spark, repair_categories(raw, declared), namespace, "repaired_contacts")


def conversion_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each segment's conversion rate as first loaded and after agents' corrections."""
    from dialmart.functions.rounding import round_ratio
    from dialmart.operators.versions import latest_versions
    used = contacts(spark, tables_dir).select(*ROW_ID, *RAW_FIELDS)
    current = keep_valid(wide_stage(latest_versions(used)), rules(spark, tables_dir))
    corrected = (read_table(spark, tables_dir, "contact_corrections").where(F.col("y").isin("yes", "no"))
                 .groupBy("contact_id")
                 .agg(F.max_by("y", F.struct("batch_id", "delivered_at", "correction_id")).alias("corrected")))
    outcome = F.coalesce("corrected", "subscription")
    rate = lambda name: round_ratio(F.col(name) * 100, F.col("contacts"))
    return (with_segments(current).join(corrected, "contact_id", "left").groupBy("customer_segment")
            .agg(F.count(F.lit(1)).alias("contacts"),
                 F.count_if(F.col("subscription") == "yes").alias("reported_conversions"),
                 F.count_if(outcome == "yes").alias("corrected_conversions"),
                 F.count_if(~outcome.eqNullSafe(F.col("subscription"))).alias("changed_contacts"))
            .withColumns({"reported_rate": rate("reported_conversions"),
                          "corrected_rate": rate("corrected_conversions")}))


# ------------------------------------------------------------ streaming

def stream_campaign_metrics(spark: SparkSession, tables_dir: str,
                            namespace: str = STREAM_NAMESPACE) -> DataFrame:
    """Campaign metrics of all contact files so far; only new files are read."""
    from dialmart.streaming import campaign_metrics as live
    home = stream_home(spark, namespace, "campaign_metrics", tables_dir)
    live.start_campaign_metrics_stream(
        live.contact_stream(spark, file_pattern(tables_dir, "bank_contacts")), rules(spark, tables_dir),
        home, f"{home}/checkpoint").awaitTermination()
    return live.live_metrics(spark, home)


def stream_ingest_contacts(spark: SparkSession, tables_dir: str,
                           namespace: str = STREAM_NAMESPACE) -> DataFrame:
    """Contact rows of all received lines so far; only new files are parsed."""
    from dialmart.streaming import ingest as live
    home = stream_home(spark, namespace, "contact_lines", tables_dir)
    live.start_ingest_stream(live.line_stream(spark, file_pattern(tables_dir, "landing_lines")),
                             home, f"{home}/checkpoint").awaitTermination()
    return live.ingested(spark, home)[0]


def stream_corrected_outcomes(spark: SparkSession, tables_dir: str,
                              namespace: str = STREAM_NAMESPACE) -> DataFrame:
    """Outcomes of all contacts and corrections so far; only new files are read."""
    from dialmart.streaming import outcomes as live
    from dialmart.streaming.campaign_metrics import contact_stream
    home = stream_home(spark, namespace, "corrected_outcomes", tables_dir)
    live.start_outcome_stream(
        contact_stream(spark, file_pattern(tables_dir, "bank_contacts")),
        live.correction_stream(spark, file_pattern(tables_dir, "contact_corrections")),
        home, f"{home}/checkpoint").awaitTermination()
    return live.live_outcomes(spark, home)


# ---------------------------------------------------------- whole runs

def load_with_profile(spark: SparkSession, tables_dir: str,
                      namespace: str = RAW_NAMESPACE) -> DataFrame:
    """Profile, load and summarize the raw contacts."""
    from dialmart.plans.mart import load_with_profile as run
    return run(spark, contacts(spark, tables_dir), namespace)


def run_data_tests(spark: SparkSession, tables_dir: str,
                   namespace: str = DEV_NAMESPACE + "_test_failures") -> DataFrame:
    """Declared data tests on the staged contacts, failures stored per rule."""
    from dialmart.plans.mart import run_data_tests as run
    return run(staged(spark, tables_dir), rules(spark, tables_dir), namespace)


def refresh_mart(spark: SparkSession, tables_dir: str, namespace: str = DEV_NAMESPACE,
                 loaded_at: dt.datetime | None = None) -> DataFrame:
    """Full mart refresh into ``namespace`` (raw table in ``<namespace>_raw``)."""
    from dialmart.plans.mart import RefreshNamespaces, refresh_mart as run
    spaces = RefreshNamespaces(raw=namespace + "_raw", mart=namespace,
                               test_failures=namespace + "_test_failures")
    return run(spark, contacts(spark, tables_dir), rules(spark, tables_dir), spaces, loaded_at)


# ------------------------------------------------------- added reports

def segment_cell_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measured conversion of each customer segment within each campaign cell.

    The KPI fact repeats cell-level rates on every contact; this report gives
    the rate actually observed for a segment in a cell, beside the cell's
    overall rate.  At most 5 segments x 144 cells rows.
    """
    from pyspark.sql import Window
    from dialmart.functions.campaigns import with_campaign_features
    from dialmart.functions.rounding import round_ratio
    featured = with_campaign_features(segmented(spark, tables_dir))
    per_pair = featured.groupBy("customer_segment", *CELL_KEYS).agg(
        F.count(F.lit(1)).alias("contacts"), F.sum("is_conversion").alias("conversions"))
    cell = Window.partitionBy(*CELL_KEYS)
    return per_pair.select(
        "customer_segment", *CELL_KEYS, "contacts", "conversions",
        round_ratio(F.col("conversions") * 100, F.col("contacts")).alias("conversion_rate"),
        round_ratio(F.sum("conversions").over(cell) * 100,
                    F.sum("contacts").over(cell)).alias("cell_conversion_rate"))


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined lines of the delivered files per file and reason."""
    from dialmart.sources.landing import parse_lines, quarantined_rows
    return (quarantined_rows(parse_lines(landing_lines(spark, tables_dir)))
            .groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("line_count")))


def conversion_by_attempt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts, conversions and conversion rate per exact attempt count of
    the valid contacts, with the attempt band it falls in: the curve behind
    the campaign_type bands.  One row per attempt count present."""
    from dialmart.functions.campaigns import campaign_type as band
    from dialmart.functions.rounding import round_ratio
    return (valid(spark, tables_dir)
            .groupBy("campaign")
            .agg(F.count(F.lit(1)).alias("contacts"),
                 F.count_if(F.col("subscription") == "yes").alias("conversions"))
            .select("campaign", band().alias("campaign_type"), "contacts", "conversions",
                    round_ratio(F.col("conversions") * 100, F.col("contacts"))
                    .alias("conversion_rate")))
