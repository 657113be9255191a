"""Small contact tables built by the tests themselves."""

from __future__ import annotations

import datetime as dt

from dialmart.schema import RAW_CONTACT_SCHEMA

BASE = {
    "client_id": 1, "age": 40, "job": "admin.", "marital": "married",
    "education": "university.degree", "default_credit": "no", "housing": "yes", "loan": "no",
    "contact": "cellular", "month": "may", "day_of_week": "mon", "duration": 100,
    "campaign": 1, "pdays": -1, "previous": 0, "poutcome": "nonexistent", "y": "no",
    "emp_var_rate": 1.1, "cons_price_idx": 93.9, "cons_conf_idx": -36.4, "euribor3m": 4.8,
    "nr_employed": 5191.0, "batch_id": 20250001,
    "loaded_at": dt.datetime(2025, 1, 1, 8, 0, 0),
}


def contacts(spark, rows: list[dict]):
    """Raw contact rows: each dict overrides the defaults above."""
    full = []
    for i, r in enumerate(rows):
        row = dict(BASE, contact_id=i + 1)
        row.update(r)
        full.append(tuple(row[f.name] for f in RAW_CONTACT_SCHEMA.fields))
    return spark.createDataFrame(full, RAW_CONTACT_SCHEMA)


# The declared rules of the contact relation, as the rule table states them.
RULES = [
    (101, "contacts", "not_null", "age", None, None, None, 10, 100),
    (108, "contacts", "accepted_range", "age", None, 18, 95, 10, 100),
    (122, "contacts", "accepted_values", "job",
     ["admin.", "blue-collar", "entrepreneur", "housemaid", "management", "retired",
      "self-employed", "services", "student", "technician", "unemployed", "unknown"], None, None,
     10, 100),
    (136, "contacts", "accepted_values", "marital", ["divorced", "married", "single", "unknown"],
     None, None, 10, 100),
    (150, "contacts", "accepted_values", "education",
     ["basic.4y", "basic.6y", "basic.9y", "high.school", "illiterate", "professional.course",
      "university.degree", "unknown"], None, None, 10, 100),
    (164, "contacts", "accepted_values", "default_credit", ["no", "yes", "unknown"], None, None,
     10, 100),
    (178, "contacts", "accepted_values", "housing", ["no", "yes", "unknown"], None, None, 10, 100),
    (192, "contacts", "accepted_values", "loan", ["no", "yes", "unknown"], None, None, 10, 100),
    (206, "contacts", "accepted_values", "contact", ["cellular", "telephone"], None, None, 10, 100),
    (220, "contacts", "accepted_values", "month",
     ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"],
     None, None, 10, 100),
    (234, "contacts", "accepted_values", "day_of_week", ["mon", "tue", "wed", "thu", "fri"],
     None, None, 10, 100),
    (248, "contacts", "accepted_range", "duration", None, 0, 4918, 10, 100),
    (262, "contacts", "accepted_range", "campaign", None, 1, 56, 10, 100),
    (283, "contacts", "accepted_range", "previous", None, 0, 275, 10, 100),
    (297, "contacts", "accepted_values", "poutcome", ["failure", "nonexistent", "success"],
     None, None, 10, 100),
    (346, "contacts", "accepted_values", "y", ["no", "yes"], None, None, 10, 100),
    (360, "contacts", "unique", "contact_id", None, None, None, 10, 100),
    (367, "contacts", "not_null", "credit_score", None, None, None, 10, 100),
]


def rules_frame(spark):
    from dialmart.schema import QUALITY_RULES_SCHEMA
    return spark.createDataFrame(RULES, QUALITY_RULES_SCHEMA)
