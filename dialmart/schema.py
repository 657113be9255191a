"""Fixed schemas and key lists of the contact mart."""

from __future__ import annotations

from pyspark.sql import types as T

# The sixteen fields of a contact record, in feed order.  ``default_credit``
# is the field the delivered files call ``default``.
RAW_FIELDS = [
    "age", "job", "marital", "education", "default_credit", "housing", "loan",
    "contact", "month", "day_of_week", "duration", "campaign", "pdays",
    "previous", "poutcome", "y",
]

# Header names of the sixteen fields in the delivered semicolon files.
FILE_HEADER_FIELDS = [
    "age", "job", "marital", "education", "default", "housing", "loan",
    "contact", "month", "day_of_week", "duration", "campaign", "pdays",
    "previous", "poutcome", "y",
]

NUMERIC_FIELDS = ["age", "duration", "campaign", "pdays", "previous"]

ECONOMIC_FIELDS = [
    "emp_var_rate", "cons_price_idx", "cons_conf_idx", "euribor3m", "nr_employed",
]


def _field_type(name: str) -> T.DataType:
    return T.LongType() if name in NUMERIC_FIELDS else T.StringType()


# Contact record fields only: the sixteen raw fields in file order.
CONTACT_FIELDS_SCHEMA = T.StructType(
    [T.StructField(n, _field_type(n), True) for n in RAW_FIELDS]
)

# The stored raw contact table: ids, the sixteen fields, the economic context
# the feed attaches, and the load batch.  Every field is nullable so that
# violations can be loaded and then reported by the data tests.
RAW_CONTACT_SCHEMA = T.StructType(
    [T.StructField("contact_id", T.LongType(), True),
     T.StructField("client_id", T.LongType(), True)]
    + list(CONTACT_FIELDS_SCHEMA.fields)
    + [T.StructField(n, T.DoubleType(), True) for n in ECONOMIC_FIELDS]
    + [T.StructField("batch_id", T.LongType(), True),
       T.StructField("loaded_at", T.TimestampType(), True)]
)

RAW_COLUMNS = [f.name for f in RAW_CONTACT_SCHEMA.fields]

# Staging renames the outcome ``y`` to ``subscription``.
OUTCOME = "y"
SUBSCRIPTION = "subscription"
STAGED_COLUMNS = [SUBSCRIPTION if c == OUTCOME else c for c in RAW_COLUMNS]

# Identity of one delivered contact row.  Rows equal on both are copies.
ROW_ID = ["contact_id", "loaded_at"]

# A campaign cell.
CELL_KEYS = ["campaign_type", "contact_method", "season", "day_category"]

# A customer segment, in the order the dimension sorts and numbers them.
SEGMENT_KEYS = [
    "customer_segment", "age_segment", "job_segment", "education_segment",
    "marital_segment", "financial_risk", "contact_priority",
]

# Segment labels in the order they are added to a contact row.
SEGMENT_COLUMNS = [
    "age_segment", "job_segment", "education_segment", "marital_segment",
    "financial_risk", "customer_segment", "contact_priority",
]

QUALITY_RULES_SCHEMA = T.StructType([
    T.StructField("rule_id", T.LongType(), True),
    T.StructField("relation", T.StringType(), True),
    T.StructField("rule_kind", T.StringType(), True),
    T.StructField("column_name", T.StringType(), True),
    T.StructField("accepted_values", T.ArrayType(T.StringType(), True), True),
    T.StructField("min_value", T.LongType(), True),
    T.StructField("max_value", T.LongType(), True),
    T.StructField("warn_after", T.LongType(), True),
    T.StructField("error_after", T.LongType(), True),
])

LANDING_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), True),
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_number", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
    T.StructField("received_at", T.TimestampType(), True),
])

CORRECTIONS_SCHEMA = T.StructType([
    T.StructField("correction_id", T.LongType()), T.StructField("contact_id", T.LongType()),
    T.StructField("batch_id", T.LongType()), T.StructField("call_date", T.DateType()),
    T.StructField("duration", T.LongType()), T.StructField("y", T.StringType()),
    T.StructField("delivered_at", T.TimestampType())])
