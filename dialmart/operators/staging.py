"""Staging: adult contacts, the data-quality flag and the audit stamp."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialmart.schema import OUTCOME, RAW_COLUMNS, RAW_FIELDS, SUBSCRIPTION
from dialmart.sources.rules import STAGED_BINDINGS, Rule, bind

# The sixteen contact fields under their staged names.
STAGED_FIELDS = [SUBSCRIPTION if c == OUTCOME else c for c in RAW_FIELDS]

FLAGS = ("missing_value", "out_of_range", "invalid_category", "valid")


def stage_contacts(contacts: DataFrame) -> DataFrame:
    """Narrow staging: adults only, five columns, ``y`` as subscription.

    ``age >= 18`` drops NULL ages and is pushed into the Parquet scan.
    """
    return (contacts.filter(F.col("age") >= 18)
            .select("age", "job", "marital", "education",
                    F.col(OUTCOME).alias(SUBSCRIPTION)))


def stage_contacts_wide(contacts: DataFrame) -> DataFrame:
    """Wide staging: adults only, every column kept, ``y`` as subscription."""
    return (contacts.filter(F.col("age") >= 18)
            .withColumnRenamed(OUTCOME, SUBSCRIPTION))


def staged_view_sql(relation: str) -> str:
    """Wide staging as SQL over a table name or path relation, for a view."""
    cols = ", ".join(f"`{OUTCOME}` AS `{SUBSCRIPTION}`" if c == OUTCOME else f"`{c}`"
                     for c in RAW_COLUMNS)
    return f"SELECT {cols} FROM {relation} WHERE age >= 18"


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def out_of_range_condition(staged_columns: list[str], rules: list[Rule]) -> Column:
    """True when a contact field breaks an accepted-range rule (NULL passes)."""
    conds = []
    for rule in rules:
        if rule.kind != "accepted_range":
            continue
        name = bind(rule, staged_columns, STAGED_BINDINGS)
        if name is None or name not in STAGED_FIELDS:
            continue
        c = F.col(name)
        if rule.min_value is not None:
            conds.append(F.coalesce(c < rule.min_value, F.lit(False)))
        if rule.max_value is not None:
            conds.append(F.coalesce(c > rule.max_value, F.lit(False)))
    return _any(conds)


def invalid_category_condition(staged_columns: list[str], rules: list[Rule]) -> Column:
    """True when a contact field lies outside an accepted-values list."""
    conds = []
    for rule in rules:
        if rule.kind != "accepted_values" or rule.accepted_values is None:
            continue
        name = bind(rule, staged_columns, STAGED_BINDINGS)
        if name is None or name not in STAGED_FIELDS:
            continue
        c = F.col(name)
        conds.append(F.coalesce(~c.isin(list(rule.accepted_values)), F.lit(False)))
    return _any(conds)


def quality_flag(staged_columns: list[str], rules: list[Rule]) -> Column:
    """First defect of a staged row, or ``valid``.

    Looks only at the sixteen contact fields: a NULL in any of them, then an
    accepted-range rule, then an accepted-values rule.
    """
    missing = _any([F.col(c).isNull() for c in STAGED_FIELDS])
    return (F.when(missing, "missing_value")
            .when(out_of_range_condition(staged_columns, rules), "out_of_range")
            .when(invalid_category_condition(staged_columns, rules), "invalid_category")
            .otherwise("valid"))


def flag_quality(staged: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``data_quality_flag`` to staged rows.

    A caller that already carries its own flag keeps it.
    """
    if "data_quality_flag" in staged.columns:
        return staged
    return staged.withColumn("data_quality_flag", quality_flag(staged.columns, rules))


def valid_contacts(staged: DataFrame, rules: list[Rule]) -> DataFrame:
    """Staged rows whose flag is ``valid``, with the staged columns only."""
    columns = [c for c in staged.columns if c != "data_quality_flag"]
    return (flag_quality(staged, rules)
            .filter(F.col("data_quality_flag") == "valid")
            .select(*columns))


def flag_summary(staged: DataFrame, rules: list[Rule]) -> DataFrame:
    """Staged row count per data-quality flag (map-side combined)."""
    return (flag_quality(staged, rules)
            .groupBy("data_quality_flag")
            .agg(F.count(F.lit(1)).alias("row_count")))


def stamp_audit(df: DataFrame, source: str,
                loaded_at: dt.datetime | None = None) -> DataFrame:
    """Append ``_loaded_at`` (the run timestamp) and a constant ``_source``.

    Without an explicit timestamp Spark's ``current_timestamp()`` is used,
    which is fixed once per query, so every row carries the same value.
    """
    ts = F.lit(loaded_at).cast("timestamp") if loaded_at is not None else F.current_timestamp()
    return df.withColumns({"_loaded_at": ts, "_source": F.lit(source)})
