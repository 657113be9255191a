"""DuckDB SQL stating what the jobs in ``dialmart.plans.jobs`` return.

Each constant is a DuckDB query over the raw tables registered as views under
their own names (``bank_contacts``, ``quality_rules``, ``landing_lines``).
They state what each job returns in plain SQL and serve as independent
checks of the Spark implementation.  Rounding uses exact integer arithmetic,
as the jobs do, so ties are decided the same way.
"""

from __future__ import annotations

from dialmart.schema import ECONOMIC_FIELDS, RAW_FIELDS

_IDS = "contact_id, loaded_at"


def _round_away(num: str, den: str, digits: int) -> str:
    """SQL for num/den rounded to ``digits`` decimals, halves away from zero."""
    scale = 10 ** digits
    n = f"(CAST({num} AS HUGEINT) * {scale})"
    d = f"CAST({den} AS HUGEINT)"
    q = f"((2 * abs({n}) + {d}) // (2 * {d}))"
    return (f"(CASE WHEN {d} > 0 THEN CAST(CASE WHEN {n} < 0 THEN -{q} ELSE {q} END AS DOUBLE)"
            f" / {float(scale)} END)")


def _round_even(num: str, den: str, digits: int) -> str:
    """SQL for num/den rounded to ``digits`` decimals, halves to even."""
    scale = 10 ** digits
    n = f"(CAST({num} AS HUGEINT) * {scale})"
    d = f"CAST({den} AS HUGEINT)"
    q0 = f"(abs({n}) // {d})"
    r2 = f"(2 * (abs({n}) - {q0} * {d}))"
    q = f"({q0} + CASE WHEN {r2} > {d} OR ({r2} = {d} AND {q0} % 2 = 1) THEN 1 ELSE 0 END)"
    return (f"(CASE WHEN {d} > 0 THEN CAST(CASE WHEN {n} < 0 THEN -{q} ELSE {q} END AS DOUBLE)"
            f" / {float(scale)} END)")


# Per-row labels, as SQL CASE expressions over the raw column names.
AGE_SEGMENT = """CASE WHEN age < 30 THEN 'young' WHEN age BETWEEN 30 AND 50 THEN 'middle_aged'
    WHEN age > 50 THEN 'senior' END"""
JOB_SEGMENT = """CASE WHEN job IN ('admin.', 'management', 'technician') THEN 'professional'
    WHEN job IN ('services', 'blue-collar', 'entrepreneur') THEN 'service_worker'
    WHEN job IN ('retired', 'student', 'unemployed') THEN 'non_working' ELSE 'other' END"""
EDUCATION_SEGMENT = """CASE WHEN education IN ('university.degree', 'professional.course')
    THEN 'higher_education' WHEN education IN ('high.school', 'basic.9y', 'basic.6y')
    THEN 'secondary_education' ELSE 'basic_education' END"""
MARITAL_SEGMENT = """CASE WHEN marital = 'married' THEN 'married'
    WHEN marital IN ('single', 'divorced') THEN 'single' ELSE 'other' END"""
FINANCIAL_RISK = """CASE WHEN default_credit = 'yes' OR housing = 'no' OR loan = 'yes' THEN 'high_risk'
    WHEN default_credit = 'no' AND housing = 'yes' AND loan = 'no' THEN 'low_risk'
    ELSE 'medium_risk' END"""
CUSTOMER_SEGMENT = """CASE WHEN age_segment = 'young' AND job_segment = 'professional'
    THEN 'young_professional'
    WHEN age_segment = 'senior' AND financial_risk = 'low_risk' THEN 'senior_conservative'
    WHEN job_segment = 'non_working' AND financial_risk = 'high_risk' THEN 'vulnerable'
    WHEN education_segment = 'higher_education' AND job_segment = 'professional'
    THEN 'educated_professional' ELSE 'general' END"""
CONTACT_PRIORITY = """CASE WHEN customer_segment IN ('young_professional', 'educated_professional')
    THEN 'high' WHEN customer_segment = 'senior_conservative' THEN 'medium'
    WHEN customer_segment = 'vulnerable' THEN 'low' ELSE 'medium' END"""
CAMPAIGN_TYPE = """CASE WHEN campaign = 1 THEN 'first_contact'
    WHEN campaign BETWEEN 2 AND 3 THEN 'follow_up'
    WHEN campaign BETWEEN 4 AND 10 THEN 'persistent' ELSE 'aggressive' END"""
CONTACT_METHOD = """CASE WHEN contact = 'cellular' THEN 'mobile'
    WHEN contact = 'telephone' THEN 'phone' ELSE 'other' END"""
SEASON = """CASE WHEN month IN ('mar', 'apr', 'may') THEN 'spring'
    WHEN month IN ('jun', 'jul', 'aug') THEN 'summer'
    WHEN month IN ('sep', 'oct', 'nov') THEN 'autumn' ELSE 'winter' END"""
DAY_CATEGORY = """CASE WHEN day_of_week IN ('mon', 'tue', 'wed') THEN 'weekday_start'
    WHEN day_of_week IN ('thu', 'fri') THEN 'weekday_end' ELSE 'weekend' END"""

SEGMENTED_LABELS = f"""SELECT *, {CONTACT_PRIORITY} AS contact_priority FROM (
  SELECT *, {CUSTOMER_SEGMENT} AS customer_segment FROM (
    SELECT *, {AGE_SEGMENT} AS age_segment, {JOB_SEGMENT} AS job_segment,
      {EDUCATION_SEGMENT} AS education_segment, {MARITAL_SEGMENT} AS marital_segment,
      {FINANCIAL_RISK} AS financial_risk FROM {{source}}))"""

_STAGED_SELECT = ", ".join(
    ["contact_id", "client_id"] + [("y AS subscription" if f == "y" else f) for f in RAW_FIELDS]
    + ECONOMIC_FIELDS + ["batch_id", "loaded_at"])
_STAGED_COLUMNS = _STAGED_SELECT.replace("y AS subscription", "subscription")
_STAGED_FIELDS = ["subscription" if f == "y" else f for f in RAW_FIELDS]


def _field_struct(f: str) -> str:
    name = "y" if f == "subscription" else f
    if f in ("age", "duration", "campaign", "pdays", "previous"):
        return f"{{'column_name': '{name}', 'sval': NULL::VARCHAR, 'nval': {f}}}"
    return f"{{'column_name': '{name}', 'sval': {f}, 'nval': NULL::BIGINT}}"


# Staged rows with their data-quality flag.  Fields are unpivoted and matched
# with the declared rules by column name; the outcome binds to rules on y.
FLAGGED_CTE = f"""
staged AS (SELECT {_STAGED_SELECT} FROM bank_contacts WHERE age >= 18),
staged_r AS (SELECT row_number() OVER () AS _rid, * FROM staged),
fields AS (
  SELECT _rid, f.column_name AS column_name, f.sval AS sval, f.nval AS nval FROM (
    SELECT _rid, unnest([{", ".join(_field_struct(f) for f in _STAGED_FIELDS)}]) AS f
    FROM staged_r)),
range_bad AS (
  SELECT DISTINCT fl._rid FROM fields fl JOIN quality_rules r
    ON r.rule_kind = 'accepted_range' AND r.column_name = fl.column_name
  WHERE fl.nval IS NOT NULL AND ((r.min_value IS NOT NULL AND fl.nval < r.min_value)
     OR (r.max_value IS NOT NULL AND fl.nval > r.max_value))),
values_bad AS (
  SELECT DISTINCT fl._rid FROM fields fl JOIN quality_rules r
    ON r.rule_kind = 'accepted_values' AND r.column_name = fl.column_name
  WHERE fl.sval IS NOT NULL AND r.accepted_values IS NOT NULL
    AND NOT list_contains(r.accepted_values, fl.sval)),
flagged AS (
  SELECT s.*, CASE
      WHEN {" OR ".join(f"{f} IS NULL" for f in _STAGED_FIELDS)} THEN 'missing_value'
      WHEN s._rid IN (SELECT _rid FROM range_bad) THEN 'out_of_range'
      WHEN s._rid IN (SELECT _rid FROM values_bad) THEN 'invalid_category'
      ELSE 'valid' END AS data_quality_flag
  FROM staged_r s),
valid AS (SELECT {_STAGED_COLUMNS} FROM flagged WHERE data_quality_flag = 'valid'),
segmented AS ({SEGMENTED_LABELS.format(source="valid")})"""

CELLS_CTE = f"""
featured AS (
  SELECT *, CASE WHEN subscription = 'yes' THEN 1 ELSE 0 END AS is_conversion,
    CASE WHEN subscription = 'yes' THEN duration END AS successful_duration,
    {CAMPAIGN_TYPE} AS campaign_type, {CONTACT_METHOD} AS contact_method,
    {SEASON} AS season, {DAY_CATEGORY} AS day_category
  FROM valid),
cell_sums AS (
  SELECT campaign_type, contact_method, season, day_category,
    count(*) AS total_contacts, sum(is_conversion) AS successful_conversions,
    sum(successful_duration) AS s_sum, count(successful_duration) AS s_n,
    avg(successful_duration) AS avg_successful_duration,
    avg(duration) AS avg_total_duration,
    count(DISTINCT campaign) AS unique_campaigns, avg(campaign) AS avg_campaign_number
  FROM featured GROUP BY ALL),
cells_r AS (
  SELECT *, {_round_away("successful_conversions * 100", "total_contacts", 2)} AS conversion_rate,
    CASE WHEN s_n > 0 THEN {_round_away(
        "s_n * (successful_conversions * 10000 - total_contacts * 500) + 10 * s_sum", "s_n", 0)}
        / 100.0 END AS estimated_roi
  FROM cell_sums),
cells AS (
  SELECT campaign_type, contact_method, season, day_category,
    CAST(total_contacts AS BIGINT) AS total_contacts,
    CAST(successful_conversions AS BIGINT) AS successful_conversions,
    conversion_rate, avg_successful_duration, avg_total_duration,
    CAST(unique_campaigns AS BIGINT) AS unique_campaigns, avg_campaign_number, estimated_roi,
    CASE WHEN conversion_rate >= 15 AND estimated_roi > 0 THEN 'excellent'
      WHEN conversion_rate >= 10 AND estimated_roi > -100 THEN 'good'
      WHEN conversion_rate >= 5 THEN 'fair' ELSE 'poor' END AS effectiveness_rating
  FROM cells_r)"""

_SEG_KEYS = ("customer_segment, age_segment, job_segment, education_segment, "
             "marital_segment, financial_risk, contact_priority")

SEGMENTS_CTE = f"""
seg_sums AS (
  SELECT {_SEG_KEYS}, count(*) AS segment_size, avg(age) AS avg_age,
    count(*) FILTER (WHERE subscription = 'yes') AS conversions_in_segment,
    count(*) FILTER (WHERE job_segment = 'professional') AS professional_count,
    count(*) FILTER (WHERE education_segment = 'higher_education') AS higher_education_count,
    count(*) FILTER (WHERE financial_risk = 'low_risk') AS low_risk_count,
    avg(duration) AS avg_contact_duration, sum(duration) AS d_sum, count(duration) AS d_n,
    count(*) FILTER (WHERE contact = 'cellular') AS mobile_contacts,
    count(*) FILTER (WHERE contact = 'telephone') AS phone_contacts
  FROM segmented GROUP BY ALL),
seg_rate AS (
  SELECT *, {_round_away("conversions_in_segment * 100", "segment_size", 2)}
    AS segment_conversion_rate FROM seg_sums),
segments AS (
  SELECT {_SEG_KEYS}, CAST(segment_size AS BIGINT) AS segment_size, avg_age,
    CAST(conversions_in_segment AS BIGINT) AS conversions_in_segment, segment_conversion_rate,
    CAST(professional_count AS BIGINT) AS professional_count,
    CAST(higher_education_count AS BIGINT) AS higher_education_count,
    CAST(low_risk_count AS BIGINT) AS low_risk_count, avg_contact_duration,
    CAST(mobile_contacts AS BIGINT) AS mobile_contacts,
    CAST(phone_contacts AS BIGINT) AS phone_contacts,
    CASE WHEN segment_conversion_rate >= 15 AND segment_size >= 100 THEN 'premium'
      WHEN segment_conversion_rate >= 10 AND segment_size >= 50 THEN 'high_value'
      WHEN segment_conversion_rate >= 5 THEN 'medium_value' ELSE 'low_value' END
      AS segment_classification,
    CASE WHEN d_n > 0 THEN {_round_away(
        "d_n * (4 * CAST(round(segment_conversion_rate * 100) AS HUGEINT) + segment_size"
        " + 100 * professional_count) + 10 * d_sum", "10 * d_n", 0)} / 100.0
      END AS profitability_score
  FROM seg_rate),
segments_s AS (
  SELECT *, CASE segment_classification WHEN 'premium' THEN 'increase_investment'
      WHEN 'high_value' THEN 'maintain_focus' WHEN 'medium_value' THEN 'optimize_approach'
      ELSE 'reduce_effort' END AS strategy_recommendation,
    row_number() OVER (ORDER BY {", ".join(k + " NULLS FIRST" for k in _SEG_KEYS.split(", "))})
      AS segment_id
  FROM segments)"""


def _per_contact(inputs: str, label: str, expr: str) -> str:
    return f"SELECT {_IDS}, {inputs}, {expr} AS {label} FROM bank_contacts"


AGE_SEGMENT_SQL = _per_contact("age", "age_segment", AGE_SEGMENT)
JOB_SEGMENT_SQL = _per_contact("job", "job_segment", JOB_SEGMENT)
EDUCATION_SEGMENT_SQL = _per_contact("education", "education_segment", EDUCATION_SEGMENT)
MARITAL_SEGMENT_SQL = _per_contact("marital", "marital_segment", MARITAL_SEGMENT)
FINANCIAL_RISK_SQL = _per_contact("default_credit, housing, loan", "financial_risk",
                                  FINANCIAL_RISK)
CUSTOMER_SEGMENT_SQL = (f"SELECT {_IDS}, customer_segment FROM "
                        f"({SEGMENTED_LABELS.format(source='bank_contacts')})")
CONTACT_PRIORITY_SQL = (f"SELECT {_IDS}, contact_priority FROM "
                        f"({SEGMENTED_LABELS.format(source='bank_contacts')})")
IS_CONVERSION_SQL = _per_contact("y", "is_conversion",
                                 "CAST(CASE WHEN y = 'yes' THEN 1 ELSE 0 END AS BIGINT)")
SUCCESSFUL_DURATION_SQL = _per_contact("y, duration", "successful_duration",
                                       "CASE WHEN y = 'yes' THEN duration END")
CAMPAIGN_TYPE_SQL = _per_contact("campaign", "campaign_type", CAMPAIGN_TYPE)
CONTACT_METHOD_SQL = _per_contact("contact", "contact_method", CONTACT_METHOD)
SEASON_SQL = _per_contact("month", "season", SEASON)
DAY_CATEGORY_SQL = _per_contact("day_of_week", "day_category", DAY_CATEGORY)

SCAN_CONTACTS_SQL = "SELECT * FROM bank_contacts"
LOAD_CONTACTS_SQL = SCAN_CONTACTS_SQL
STAGE_CONTACTS_SQL = ("SELECT age, job, marital, education, y AS subscription "
                      "FROM bank_contacts WHERE age >= 18")
STAGE_CONTACTS_WIDE_SQL = f"SELECT {_STAGED_SELECT} FROM bank_contacts WHERE age >= 18"
PUBLISH_VIEW_SQL = STAGE_CONTACTS_WIDE_SQL
FLAG_QUALITY_SQL = f"WITH {FLAGGED_CTE} SELECT {_IDS}, data_quality_flag FROM flagged"
FLAG_SUMMARY_SQL = (f"WITH {FLAGGED_CTE} SELECT data_quality_flag, "
                    f"CAST(count(*) AS BIGINT) AS row_count FROM flagged GROUP BY ALL")
VALID_CONTACTS_SQL = f"WITH {FLAGGED_CTE} SELECT * FROM valid"
CUSTOMER_SEGMENTS_SQL = f"WITH {FLAGGED_CTE} SELECT * FROM segmented"
PUBLISH_TABLE_SQL = CUSTOMER_SEGMENTS_SQL

_CELL_KEYS = "campaign_type, contact_method, season, day_category"
CAMPAIGN_METRICS_SQL = f"WITH {FLAGGED_CTE}, {CELLS_CTE} SELECT * FROM cells"
CAMPAIGN_CONVERSION_SQL = (f"WITH {FLAGGED_CTE}, {CELLS_CTE} SELECT {_CELL_KEYS}, "
                           "total_contacts, successful_conversions, conversion_rate FROM cells")
CAMPAIGN_DURATIONS_SQL = (f"WITH {FLAGGED_CTE}, {CELLS_CTE} SELECT {_CELL_KEYS}, "
                          "avg_successful_duration, avg_total_duration FROM cells")
CAMPAIGN_ATTEMPTS_SQL = (f"WITH {FLAGGED_CTE}, {CELLS_CTE} SELECT {_CELL_KEYS}, "
                         "unique_campaigns, avg_campaign_number FROM cells")
ESTIMATED_ROI_SQL = (f"WITH {FLAGGED_CTE}, {CELLS_CTE} SELECT {_CELL_KEYS}, "
                     "successful_conversions, avg_successful_duration, total_contacts, "
                     "estimated_roi FROM cells")
EFFECTIVENESS_RATING_SQL = (f"WITH {FLAGGED_CTE}, {CELLS_CTE} SELECT {_CELL_KEYS}, "
                            "conversion_rate, estimated_roi, effectiveness_rating FROM cells")

_SEG = f"WITH {FLAGGED_CTE}, {SEGMENTS_CTE} SELECT {_SEG_KEYS}"
SEGMENT_DEMOGRAPHICS_SQL = f"{_SEG}, segment_size, avg_age FROM segments_s"
SEGMENT_CONVERSION_SQL = (f"{_SEG}, conversions_in_segment, segment_conversion_rate "
                          "FROM segments_s")
SEGMENT_COMPOSITION_SQL = (f"{_SEG}, professional_count, higher_education_count, "
                           "low_risk_count FROM segments_s")
SEGMENT_CHANNELS_SQL = (f"{_SEG}, avg_contact_duration, mobile_contacts, phone_contacts "
                        "FROM segments_s")
SEGMENT_CLASSIFICATION_SQL = (f"{_SEG}, segment_conversion_rate, segment_size, "
                              "segment_classification FROM segments_s")
PROFITABILITY_SCORE_SQL = f"{_SEG}, profitability_score FROM segments_s"
STRATEGY_RECOMMENDATION_SQL = (f"{_SEG}, segment_classification, strategy_recommendation "
                               "FROM segments_s")
SEGMENT_ID_SQL = (f"WITH {FLAGGED_CTE}, {SEGMENTS_CTE} SELECT CAST(segment_id AS BIGINT) "
                  f"AS segment_id, {_SEG_KEYS} FROM segments_s")

# Segment dimension without its two audit columns, which carry the run time.
SEGMENT_DIMENSION_MEASURES_SQL = (
    f"WITH {FLAGGED_CTE}, {SEGMENTS_CTE} SELECT CAST(segment_id AS BIGINT) AS segment_id, "
    f"{_SEG_KEYS}, segment_size, avg_age, conversions_in_segment, segment_conversion_rate, "
    "professional_count, higher_education_count, low_risk_count, avg_contact_duration, "
    "mobile_contacts, phone_contacts, segment_classification, profitability_score, "
    "strategy_recommendation FROM segments_s")

_PAIR_LABELS = """CASE WHEN s.customer_segment = 'young_professional' AND c.conversion_rate > 10
      THEN 'high_potential'
    WHEN s.customer_segment = 'senior_conservative' AND c.conversion_rate > 5
      THEN 'stable_customer'
    WHEN s.customer_segment = 'vulnerable' AND c.conversion_rate < 3 THEN 'avoid_contact'
    ELSE 'standard' END AS target_segment,
  CASE WHEN s.contact_priority = 'high' AND c.conversion_rate >= 10 THEN 'excellent_match'
    WHEN s.contact_priority = 'medium' AND c.conversion_rate >= 5 THEN 'good_match'
    WHEN s.contact_priority = 'low' AND c.conversion_rate >= 2 THEN 'acceptable_match'
    ELSE 'poor_match' END AS segment_effectiveness"""

_MATRIX = f"WITH {FLAGGED_CTE}, {CELLS_CTE} SELECT"
CONTACT_CAMPAIGN_MATRIX_SQL = f"""{_MATRIX} s.contact_id, s.loaded_at, s.age_segment,
  s.job_segment, s.education_segment, s.marital_segment, s.financial_risk,
  s.customer_segment, s.contact_priority, c.campaign_type, c.contact_method, c.season,
  c.day_category, c.total_contacts, c.successful_conversions, c.conversion_rate,
  c.avg_successful_duration, c.avg_total_duration, c.estimated_roi, c.effectiveness_rating
FROM segmented s CROSS JOIN cells c"""
TARGET_SEGMENT_SQL = f"""{_MATRIX} contact_id, loaded_at, customer_segment, {_CELL_KEYS},
  conversion_rate, target_segment FROM (SELECT s.contact_id, s.loaded_at,
  s.customer_segment, c.campaign_type, c.contact_method, c.season, c.day_category,
  c.conversion_rate, {_PAIR_LABELS} FROM segmented s CROSS JOIN cells c)"""
SEGMENT_EFFECTIVENESS_SQL = f"""{_MATRIX} contact_id, loaded_at, contact_priority, {_CELL_KEYS},
  conversion_rate, segment_effectiveness FROM (SELECT s.contact_id, s.loaded_at,
  s.contact_priority, c.campaign_type, c.contact_method, c.season, c.day_category,
  c.conversion_rate, {_PAIR_LABELS} FROM segmented s CROSS JOIN cells c)"""
_KPI_ORDER = ("s.age NULLS FIRST, s.job NULLS FIRST, c.campaign_type NULLS FIRST, "
              "s.contact_id NULLS FIRST, s.loaded_at NULLS FIRST, c.contact_method NULLS FIRST, "
              "c.season NULLS FIRST, c.day_category NULLS FIRST")
KPI_ID_SQL = f"""{_MATRIX} CAST(row_number() OVER (ORDER BY {_KPI_ORDER}) AS BIGINT) AS kpi_id,
  s.contact_id, s.loaded_at, c.campaign_type, c.contact_method, c.season, c.day_category
FROM segmented s CROSS JOIN cells c"""

# KPI fact without its two audit columns, which carry the run time.
MARKETING_KPIS_MEASURES_SQL = f"""{_MATRIX}
  CAST(row_number() OVER (ORDER BY {_KPI_ORDER}) AS BIGINT) AS kpi_id,
  s.customer_segment, s.age_segment, s.job_segment, s.education_segment, s.marital_segment,
  s.financial_risk, s.contact_priority, c.campaign_type, c.contact_method, c.season,
  c.day_category, c.total_contacts, c.successful_conversions, c.conversion_rate,
  c.estimated_roi, c.effectiveness_rating, {_PAIR_LABELS}, c.avg_successful_duration,
  c.avg_total_duration
FROM segmented s CROSS JOIN cells c"""

APPROX_UNIQUE_CAMPAIGNS_EXACT_SQL = (f"WITH {FLAGGED_CTE}, {CELLS_CTE} SELECT {_CELL_KEYS}, "
                                     "unique_campaigns AS approx_unique_campaigns FROM cells")

# ---------------------------------------------------------------- data tests

_RAW_FIELD_STRUCTS = ", ".join(
    (f"{{'column_name': '{c}', 'sval': CAST({c} AS VARCHAR), 'nval': "
     + (f"CAST({c} AS BIGINT)" if c in ("contact_id", "client_id", "age", "duration",
                                          "campaign", "pdays", "previous", "batch_id")
        else "NULL::BIGINT") + "}")
    for c in ["contact_id", "client_id", *RAW_FIELDS, *ECONOMIC_FIELDS, "batch_id"])

RAW_FIELDS_CTE = f"""
raw_fields AS (
  SELECT contact_id AS row_contact_id, loaded_at AS row_loaded_at,
    f.column_name AS column_name, f.sval AS sval, f.nval AS nval, f.sval IS NULL AS is_null
  FROM (SELECT contact_id, loaded_at, unnest([{_RAW_FIELD_STRUCTS}]) AS f FROM bank_contacts)),
raw_failures AS (
  SELECT r.rule_id, r.rule_kind, r.column_name, x.row_contact_id AS contact_id,
    x.row_loaded_at AS loaded_at, x.sval, x.nval
  FROM raw_fields x JOIN quality_rules r ON r.column_name = x.column_name
  WHERE (r.rule_kind = 'not_null' AND x.is_null)
     OR (r.rule_kind = 'accepted_range' AND x.nval IS NOT NULL
         AND ((r.min_value IS NOT NULL AND x.nval < r.min_value)
           OR (r.max_value IS NOT NULL AND x.nval > r.max_value)))
     OR (r.rule_kind = 'accepted_values' AND x.sval IS NOT NULL
         AND r.accepted_values IS NOT NULL AND NOT list_contains(r.accepted_values, x.sval))),
unique_failures AS (
  SELECT r.rule_id, r.column_name, x.nval AS value, count(*) AS n_records
  FROM raw_fields x JOIN quality_rules r ON r.column_name = x.column_name
  WHERE r.rule_kind = 'unique' AND x.sval IS NOT NULL
  GROUP BY r.rule_id, r.column_name, x.nval HAVING count(*) > 1)"""

CHECK_NOT_NULL_SQL = (f"WITH {RAW_FIELDS_CTE} SELECT rule_id, column_name, contact_id, "
                      "loaded_at FROM raw_failures WHERE rule_kind = 'not_null'")
CHECK_ACCEPTED_RANGE_SQL = (f"WITH {RAW_FIELDS_CTE} SELECT rule_id, column_name, contact_id, "
                            "loaded_at, nval AS value FROM raw_failures "
                            "WHERE rule_kind = 'accepted_range'")
CHECK_ACCEPTED_VALUES_SQL = (f"WITH {RAW_FIELDS_CTE} SELECT rule_id, column_name, sval AS value,"
                             " CAST(count(*) AS BIGINT) AS n_records FROM raw_failures "
                             "WHERE rule_kind = 'accepted_values' GROUP BY ALL")
CHECK_UNIQUE_SQL = (f"WITH {RAW_FIELDS_CTE} SELECT rule_id, column_name, value, "
                    "CAST(n_records AS BIGINT) AS n_records FROM unique_failures")
QUALITY_REPORT_SQL = f"""WITH {RAW_FIELDS_CTE},
present AS (SELECT DISTINCT column_name FROM raw_fields),
counted AS (
  SELECT rule_id,
    CASE WHEN any_value(rule_kind) = 'accepted_values' THEN count(DISTINCT sval)
         ELSE count(*) END AS failures, count(*) AS failing_rows
  FROM raw_failures GROUP BY rule_id
  UNION ALL
  SELECT rule_id, count(*), sum(n_records) FROM unique_failures GROUP BY rule_id),
report AS (
  SELECT r.rule_id, r.rule_kind, r.column_name,
    CASE WHEN p.column_name IS NOT NULL THEN CAST(coalesce(c.failures, 0) AS BIGINT) END
      AS failures,
    CASE WHEN p.column_name IS NOT NULL THEN CAST(coalesce(c.failing_rows, 0) AS BIGINT) END
      AS failing_rows, r.warn_after, r.error_after
  FROM quality_rules r LEFT JOIN present p ON p.column_name = r.column_name
  LEFT JOIN counted c ON c.rule_id = r.rule_id)
SELECT rule_id, rule_kind, column_name, failures, failing_rows,
  CASE WHEN failures IS NULL THEN 'skipped' WHEN failures > error_after THEN 'error'
    WHEN failures > warn_after THEN 'warn' ELSE 'pass' END AS status
FROM report"""
STORE_FAILURES_SQL = f"""WITH {RAW_FIELDS_CTE},
present AS (SELECT DISTINCT column_name FROM raw_fields),
stored AS (
  SELECT rule_id, count(*) AS n FROM raw_failures WHERE rule_kind <> 'accepted_values'
  GROUP BY rule_id
  UNION ALL
  SELECT rule_id, count(DISTINCT sval) FROM raw_failures WHERE rule_kind = 'accepted_values'
  GROUP BY rule_id
  UNION ALL
  SELECT rule_id, count(*) FROM unique_failures GROUP BY rule_id)
SELECT r.rule_id, CAST(coalesce(s.n, 0) AS BIGINT) AS stored_rows
FROM quality_rules r JOIN present p ON p.column_name = r.column_name
LEFT JOIN stored s ON s.rule_id = r.rule_id"""

# ---------------------------------------------------------------- profiles

PROFILE_OUTLIERS_SQL = ("SELECT CAST(count(*) FILTER (WHERE age < 18 OR age > 100) AS BIGINT) "
                        "AS outlier_count FROM bank_contacts")
PROFILE_VALUE_COUNTS_SQL = ("SELECT y AS value, CAST(count(*) AS BIGINT) AS n FROM bank_contacts "
                            "WHERE y IS NOT NULL GROUP BY y")
PROFILE_RANGE_SQL = "SELECT min(age) AS min_age, max(age) AS max_age FROM bank_contacts"
PROFILE_DISTINCT_SQL = ("SELECT CAST(count(DISTINCT campaign) AS BIGINT) AS distinct_campaigns "
                        "FROM bank_contacts")
PROFILE_NULLS_SQL = f"""WITH {RAW_FIELDS_CTE.split("raw_failures AS")[0].rstrip().rstrip(",")}
SELECT column_name, CAST(count(*) AS BIGINT) AS null_count FROM (
  SELECT column_name FROM raw_fields WHERE is_null
  UNION ALL SELECT 'loaded_at' FROM bank_contacts WHERE loaded_at IS NULL)
GROUP BY column_name"""
PROFILE_SUMMARY_SQL = f"""SELECT CAST(count(*) AS BIGINT) AS total_rows,
  {_round_even("count(*) FILTER (WHERE y = 'yes') * 100", "count(*)", 2)} AS conversion_rate_pct,
  {_round_even("sum(age)", "count(age)", 1)} AS avg_age,
  {_round_even("sum(duration)", "count(duration)", 1)} AS avg_duration
FROM bank_contacts"""
LOAD_WITH_PROFILE_SQL = PROFILE_SUMMARY_SQL
PREVIEW_ROWS_SQL = ("SELECT * FROM bank_contacts ORDER BY contact_id NULLS FIRST, "
                    "loaded_at NULLS FIRST LIMIT 1")
APPROX_PROFILE_DISTINCT_EXACT_SQL = """SELECT 'contact_id' AS column_name,
  CAST(count(DISTINCT contact_id) AS BIGINT) AS approx_distinct FROM bank_contacts
UNION ALL SELECT 'client_id', CAST(count(DISTINCT client_id) AS BIGINT) FROM bank_contacts"""

# ------------------------------------------------------------ versioning

DEDUPE_CONTACTS_SQL = """SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) AS _rn
  FROM bank_contacts) WHERE _rn = 1"""
UPSERT_CONTACTS_SQL = DEDUPE_CONTACTS_SQL

_CONTENT = ", ".join(["client_id", *RAW_FIELDS, *ECONOMIC_FIELDS])
CONTACT_HISTORY_SQL = f"""WITH deliveries AS (
  SELECT DISTINCT ON (contact_id, loaded_at) *, row({_CONTENT}) AS content FROM bank_contacts),
compared AS (
  SELECT *, lag(content) OVER w AS earlier, row_number() OVER w AS nth FROM deliveries
  WINDOW w AS (PARTITION BY contact_id ORDER BY loaded_at))
SELECT contact_id, row_number() OVER w AS version, {_CONTENT}, loaded_at AS valid_from,
  lead(loaded_at) OVER w AS valid_to
FROM compared WHERE nth = 1 OR content IS DISTINCT FROM earlier
WINDOW w AS (PARTITION BY contact_id ORDER BY loaded_at)"""

CLIENT_OVERVIEW_SQL = f"""WITH latest AS ({DEDUPE_CONTACTS_SQL}),
grouped AS (SELECT *, {AGE_SEGMENT} AS age_segment, {JOB_SEGMENT} AS job_segment,
  {EDUCATION_SEGMENT} AS education_segment, {FINANCIAL_RISK} AS financial_risk FROM latest),
labelled AS (SELECT *, {CUSTOMER_SEGMENT} AS customer_segment FROM grouped),
ranked AS (SELECT *, {CONTACT_PRIORITY} AS contact_priority, row_number() OVER (
  PARTITION BY client_id ORDER BY loaded_at DESC, contact_id DESC) AS nth
  FROM labelled WHERE client_id IS NOT NULL)
SELECT client_id, count(*) AS contacts, count(*) FILTER (y = 'yes') AS conversions,
  count(*) FILTER (contact = 'cellular') AS mobile_contacts,
  count(*) FILTER (contact = 'telephone') AS phone_contacts, max(loaded_at) AS last_loaded_at,
  max(customer_segment) FILTER (nth = 1) AS customer_segment,
  max(contact_priority) FILTER (nth = 1) AS contact_priority
FROM ranked GROUP BY client_id"""

# ------------------------------------------------------- delivered files

_NUMERIC = ("age", "duration", "campaign", "pdays", "previous")


def _field(i: int) -> str:
    return f"v[{i + 1}]"


# Lines of each file's earliest receipt, split on semicolons preceded by an
# even number of double quotes, with one pair of enclosing quotes removed and
# empty fields as NULL.
CONTACT_LINES_CTE = """
firsts AS (SELECT file_name, min(received_at) AS first_at FROM landing_lines GROUP BY file_name),
counted AS (
  SELECT l.file_name, l.line_number, l.line,
    CASE WHEN right(l.line, 1) = chr(13) THEN left(l.line, length(l.line) - 1)
         ELSE l.line END AS body
  FROM landing_lines l JOIN firsts f
    ON f.file_name = l.file_name AND f.first_at = l.received_at
  WHERE l.line_number <> 1),
data AS (SELECT * FROM counted WHERE body <> ''),
seps AS (
  SELECT *, [0] || list_filter(range(1, length(body) + 1), lambda i: substr(body, i, 1) = ';'
      AND (length(substr(body, 1, i - 1))
           - length(replace(substr(body, 1, i - 1), '"', ''))) % 2 = 0)
    || [length(body) + 1] AS bounds
  FROM data),
split AS (
  SELECT file_name, line_number, line,
    list_transform(range(1, len(bounds)),
      lambda k: substr(body, bounds[k] + 1, bounds[k + 1] - bounds[k] - 1)) AS raw
  FROM seps),
unquoted AS (
  SELECT file_name, line_number, line, len(raw) AS n_fields,
    list_transform(raw, lambda f: nullif(CASE WHEN length(f) >= 2 AND left(f, 1) = '"'
        AND right(f, 1) = '"' THEN substr(f, 2, length(f) - 2) ELSE f END, '')) AS v
  FROM split),
judged AS (
  SELECT *, CASE WHEN n_fields <> 16 THEN 'field_count'
    WHEN """ + " OR ".join(
    f"({_field(i)} IS NOT NULL AND NOT (regexp_full_match({_field(i)}, '-?[0-9]+') "
    f"AND TRY_CAST({_field(i)} AS BIGINT) IS NOT NULL))"
    for i, n in enumerate(RAW_FIELDS) if n in _NUMERIC) + """ THEN 'bad_number'
    END AS reason
  FROM unquoted)"""

INGEST_CONTACT_FILES_SQL = ("WITH " + CONTACT_LINES_CTE + " SELECT file_name, line_number, "
                            + ", ".join(
                                (f"CAST({_field(i)} AS BIGINT) AS {n}" if n in _NUMERIC
                                 else f"{_field(i)} AS {n}")
                                for i, n in enumerate(RAW_FIELDS))
                            + " FROM judged WHERE reason IS NULL")
QUARANTINE_CONTACT_LINES_SQL = ("WITH " + CONTACT_LINES_CTE + " SELECT file_name, line_number, "
                                "line, reason FROM judged WHERE reason IS NOT NULL")

RUN_DATA_TESTS_SQL = f"""WITH {FLAGGED_CTE},
staged_fields AS (
  SELECT contact_id AS row_contact_id, loaded_at AS row_loaded_at,
    f.column_name AS column_name, f.sval AS sval, f.nval AS nval, f.sval IS NULL AS is_null
  FROM (SELECT contact_id, loaded_at, unnest([{_RAW_FIELD_STRUCTS.replace(
      "'y', 'sval': CAST(y AS VARCHAR)", "'y', 'sval': CAST(subscription AS VARCHAR)")}]) AS f
    FROM staged)),
failures AS (
  SELECT r.rule_id, r.rule_kind, x.sval
  FROM staged_fields x JOIN quality_rules r ON r.column_name = x.column_name
  WHERE (r.rule_kind = 'not_null' AND x.is_null)
     OR (r.rule_kind = 'accepted_range' AND x.nval IS NOT NULL
         AND ((r.min_value IS NOT NULL AND x.nval < r.min_value)
           OR (r.max_value IS NOT NULL AND x.nval > r.max_value)))
     OR (r.rule_kind = 'accepted_values' AND x.sval IS NOT NULL
         AND r.accepted_values IS NOT NULL AND NOT list_contains(r.accepted_values, x.sval))),
uniq AS (
  SELECT r.rule_id, x.sval, count(*) AS n
  FROM staged_fields x JOIN quality_rules r ON r.column_name = x.column_name
  WHERE r.rule_kind = 'unique' AND x.sval IS NOT NULL
  GROUP BY r.rule_id, x.sval HAVING count(*) > 1),
present AS (SELECT DISTINCT column_name FROM staged_fields),
counted AS (
  SELECT rule_id, CASE WHEN any_value(rule_kind) = 'accepted_values'
      THEN count(DISTINCT sval) ELSE count(*) END AS failures, count(*) AS failing_rows
  FROM failures GROUP BY rule_id
  UNION ALL SELECT rule_id, count(*), sum(n) FROM uniq GROUP BY rule_id),
report AS (
  SELECT r.rule_id, r.rule_kind, r.column_name,
    CASE WHEN p.column_name IS NOT NULL THEN CAST(coalesce(c.failures, 0) AS BIGINT) END
      AS failures,
    CASE WHEN p.column_name IS NOT NULL THEN CAST(coalesce(c.failing_rows, 0) AS BIGINT) END
      AS failing_rows, r.warn_after, r.error_after
  FROM quality_rules r LEFT JOIN present p ON p.column_name = r.column_name
  LEFT JOIN counted c ON c.rule_id = r.rule_id)
SELECT rule_id, rule_kind, column_name, failures, failing_rows,
  CASE WHEN failures IS NULL THEN 'skipped' WHEN failures > error_after THEN 'error'
    WHEN failures > warn_after THEN 'warn' ELSE 'pass' END AS status
FROM report"""

REFRESH_MART_SQL = f"""WITH {FLAGGED_CTE}, {CELLS_CTE}, {SEGMENTS_CTE}
SELECT 'contacts' AS relation, CAST(count(*) AS BIGINT) AS row_count FROM bank_contacts
UNION ALL SELECT 'staged_contacts', CAST(count(*) AS BIGINT) FROM staged
UNION ALL SELECT 'customer_segments', CAST(count(*) AS BIGINT) FROM segmented
UNION ALL SELECT 'campaign_metrics', CAST(count(*) AS BIGINT) FROM cells
UNION ALL SELECT 'segment_dimension', CAST(count(*) AS BIGINT) FROM segments_s
UNION ALL SELECT 'marketing_kpis',
  CAST((SELECT count(*) FROM segmented) * (SELECT count(*) FROM cells) AS BIGINT)"""

SEGMENT_CELL_CONVERSION_SQL = f"""WITH {FLAGGED_CTE},
pairs AS (
  SELECT customer_segment, {CAMPAIGN_TYPE} AS campaign_type, {CONTACT_METHOD} AS contact_method,
    {SEASON} AS season, {DAY_CATEGORY} AS day_category,
    CASE WHEN subscription = 'yes' THEN 1 ELSE 0 END AS is_conversion
  FROM segmented),
per_pair AS (
  SELECT customer_segment, campaign_type, contact_method, season, day_category,
    count(*) AS contacts, sum(is_conversion) AS conversions
  FROM pairs GROUP BY ALL),
with_cell AS (
  SELECT *, sum(contacts) OVER (PARTITION BY campaign_type, contact_method, season, day_category)
      AS cell_contacts,
    sum(conversions) OVER (PARTITION BY campaign_type, contact_method, season, day_category)
      AS cell_conversions
  FROM per_pair)
SELECT customer_segment, campaign_type, contact_method, season, day_category,
  CAST(contacts AS BIGINT) AS contacts, CAST(conversions AS BIGINT) AS conversions,
  {_round_away("conversions * 100", "contacts", 2)} AS conversion_rate,
  {_round_away("cell_conversions * 100", "cell_contacts", 2)} AS cell_conversion_rate
FROM with_cell"""

QUARANTINE_SUMMARY_SQL = ("WITH " + CONTACT_LINES_CTE + " SELECT file_name, reason, "
                          "CAST(count(*) AS BIGINT) AS line_count FROM judged "
                          "WHERE reason IS NOT NULL GROUP BY ALL")

CONVERSION_BY_ATTEMPT_SQL = f"""WITH {FLAGGED_CTE},
per_attempt AS (
  SELECT campaign, count(*) AS contacts,
    count(*) FILTER (WHERE subscription = 'yes') AS conversions
  FROM valid GROUP BY campaign)
SELECT campaign, {CAMPAIGN_TYPE} AS campaign_type, CAST(contacts AS BIGINT) AS contacts,
  CAST(conversions AS BIGINT) AS conversions,
  {_round_away("conversions * 100", "contacts", 2)} AS conversion_rate
FROM per_attempt"""


CONTACT_STATE_AT_CORRECTION_SQL = f"""WITH history AS ({CONTACT_HISTORY_SQL})
SELECT c.correction_id, c.contact_id, c.delivered_at, c.y AS new_y, c.duration AS new_duration,
       h.version, h.valid_from, h.y AS known_y, h.duration AS known_duration
FROM contact_corrections c LEFT JOIN history h
  ON h.contact_id = c.contact_id AND h.valid_from <= c.delivered_at
 AND (h.valid_to IS NULL OR c.delivered_at < h.valid_to)"""

CORRECTION_DELAY_CURVE_SQL = """WITH first_fix AS (
  SELECT contact_id, min(delivered_at) AS fixed FROM contact_corrections GROUP BY contact_id),
followed AS (
  SELECT contact_id, fixed, loaded, coalesce(fixed, (SELECT max(delivered_at) FROM contact_corrections)) AS until
  FROM (SELECT contact_id, min(loaded_at) AS loaded FROM bank_contacts GROUP BY contact_id) LEFT JOIN first_fix USING (contact_id)),
delays AS (
  SELECT fixed, greatest(epoch_us(until) - epoch_us(loaded), 0) // 86400000000 AS days
  FROM followed WHERE fixed IS NOT NULL OR loaded <= until),
by_day AS (
  SELECT d.days, (SELECT count(*) FROM delays x WHERE x.days >= d.days) AS at_risk, count(fixed) AS corrected
  FROM delays d GROUP BY d.days HAVING count(fixed) > 0)
SELECT days, at_risk, corrected, 1 - (SELECT product(1 - x.corrected / x.at_risk) FROM by_day x WHERE x.days <= b.days) AS corrected_share
FROM by_day b"""

CONTACT_PRESSURE_SQL = """WITH firsts AS (
  SELECT arg_max(struct_pack(c := client_id), loaded_at).c AS client_id, min(loaded_at) AS moment FROM bank_contacts GROUP BY contact_id),
periods AS (
  SELECT client_id, moment, count(*) OVER (PARTITION BY client_id ORDER BY epoch_us(moment)
         RANGE BETWEEN CURRENT ROW AND 2591999999999 FOLLOWING) AS n
  FROM firsts WHERE client_id IS NOT NULL)
SELECT client_id, count(*) AS contacts, max(n) AS most_in_30_days,
       min(moment) FILTER (n = most) AS period_start
FROM (SELECT *, max(n) OVER (PARTITION BY client_id) AS most FROM periods) GROUP BY client_id"""

STREAM_CORRECTED_OUTCOMES_SQL = f"""WITH best AS (
  SELECT contact_id,
         max(struct_pack(b := batch_id, d := delivered_at, i := correction_id, v := y)) FILTER (y IN ('yes', 'no')) AS y_fix,
         max(struct_pack(b := batch_id, d := delivered_at, i := correction_id, v := duration))
           FILTER (duration BETWEEN 0 AND 4918) AS duration_fix
  FROM contact_corrections GROUP BY contact_id)
SELECT contact_id, loaded_at, y, duration, coalesce(y_fix.v, y) AS corrected_y, coalesce(duration_fix.v, duration) AS corrected_duration
FROM ({DEDUPE_CONTACTS_SQL}) LEFT JOIN best USING (contact_id)"""

MONTH_END_CONVERSION_SQL = f"""WITH {FLAGGED_CTE},
good AS (SELECT DISTINCT contact_id, loaded_at, customer_segment, subscription FROM segmented),
months AS (SELECT unnest(generate_series((SELECT date_trunc('month', min(loaded_at)) FROM bank_contacts),
                                         (SELECT date_trunc('month', max(loaded_at)) FROM bank_contacts), INTERVAL 1 MONTH)) AS m),
state AS (SELECT m, contact_id, max(loaded_at) AS loaded_at
          FROM months JOIN bank_contacts ON loaded_at < m + INTERVAL 1 MONTH GROUP BY m, contact_id),
counted AS (SELECT CAST(m AS DATE) AS month, customer_segment, count(*) AS contacts,
                   count(*) FILTER (subscription = 'yes') AS conversions
            FROM state JOIN good USING (contact_id, loaded_at) GROUP BY 1, 2)
SELECT *, (conversions * 20000 + contacts) // (2 * contacts) / 100 AS conversion_rate FROM counted"""

CHANNEL_EFFECT_SQL = f"""WITH {FLAGGED_CTE},
latest AS (SELECT contact_id, max(loaded_at) AS loaded_at FROM bank_contacts GROUP BY contact_id),
used AS (SELECT DISTINCT s.*, {CAMPAIGN_TYPE} AS band
         FROM segmented s JOIN latest USING (contact_id, loaded_at)),
groups AS (SELECT customer_segment,
    count(*) FILTER (contact = 'cellular')::DOUBLE AS n1, count(*) FILTER (contact = 'telephone')::DOUBLE AS n0,
    count(*) FILTER (contact = 'cellular' AND subscription = 'yes')::DOUBLE AS a,
    count(*) FILTER (contact = 'telephone' AND subscription = 'yes')::DOUBLE AS c
  FROM used GROUP BY customer_segment, age_segment, job_segment, education_segment, marital_segment, financial_risk, band, month, poutcome),
sums AS (SELECT customer_segment, sum(CASE WHEN n1 * n0 > 0 THEN n1 + n0 ELSE 0 END)::BIGINT AS compared_contacts,
    nullif(sum(n1 * n0 / (n1 + n0)), 0) AS w, sum((a * n0 - c * n1) / (n1 + n0)) AS dw,
    sum((n1 * n1 * c - n0 * n0 * a + n1 * n0 * (n0 - n1) / 2) / (n1 + n0) ** 2) AS p,
    sum((a * (n0 - c) + c * (n1 - a)) / (2 * (n1 + n0))) AS q FROM groups GROUP BY customer_segment),
parts AS (SELECT *, dw / w AS d, 1.96 * sqrt(greatest(dw / w * p + q, 0)) / w AS e FROM sums)
SELECT customer_segment, compared_contacts, 100 * d AS effect, 100 * (d - e) AS low, 100 * (d + e) AS high FROM parts"""

RULES_FAILING_TOGETHER_SQL = f"""WITH {RAW_FIELDS_CTE},
failed AS (SELECT contact_id, loaded_at, rule_id, count(*) AS copies FROM raw_failures GROUP BY ALL),
shares AS (SELECT rule_id, sum(copies) / (SELECT count(*) FROM bank_contacts) AS share FROM failed GROUP BY rule_id),
beside AS (
  SELECT a.rule_id AS a, b.rule_id AS b, c.rule_id AS rule_id, sum(c.copies) AS n
  FROM failed a JOIN failed b USING (contact_id, loaded_at) JOIN failed c USING (contact_id, loaded_at)
  WHERE a.rule_id < b.rule_id GROUP BY ALL),
always AS (SELECT * FROM beside QUALIFY n = max(n) OVER (PARTITION BY a, b)),
sets AS (SELECT DISTINCT list(rule_id ORDER BY rule_id) AS rule_ids, max(n) AS n FROM always GROUP BY a, b)
SELECT rule_ids, CAST(n AS BIGINT) AS failing_rows,
       (SELECT count(*) FROM bank_contacts) * (SELECT product(share) FROM shares WHERE list_contains(rule_ids, rule_id)) AS expected_rows
FROM sets"""
