"""Declared column rules.

Rules are configuration: a few dozen rows describing not-null, accepted-value,
accepted-range and uniqueness tests.  They are read once on the driver and
turned into Column predicates, so every rule is evaluated inside the same scan
of the data rather than by joining data rows to rule rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from dialmart.schema import QUALITY_RULES_SCHEMA
from dialmart.sources.tables import conform

RULE_KINDS = ("not_null", "accepted_values", "accepted_range", "unique")


@dataclass(frozen=True)
class Rule:
    rule_id: int
    relation: str
    kind: str
    column: str
    accepted_values: tuple[str, ...] | None
    min_value: int | None
    max_value: int | None
    warn_after: int
    error_after: int


def collect_rules(rules_df: DataFrame) -> list[Rule]:
    """Read the rule rows, which are configuration, to the driver."""
    rows = conform(rules_df, QUALITY_RULES_SCHEMA, "rule table").collect()
    rules = []
    for r in rows:
        values = r["accepted_values"]
        rules.append(Rule(
            rule_id=r["rule_id"], relation=r["relation"], kind=r["rule_kind"],
            column=r["column_name"],
            accepted_values=tuple(values) if values is not None else None,
            min_value=r["min_value"], max_value=r["max_value"],
            warn_after=r["warn_after"], error_after=r["error_after"],
        ))
    return sorted(rules, key=lambda x: x.rule_id)


# How rule column names map onto the columns of each relation.  The delivered
# files call the credit-default flag ``default``; staging renames the outcome
# ``y`` to ``subscription``.
RAW_BINDINGS = {"default": "default_credit"}
STAGED_BINDINGS = {"default": "default_credit", "y": "subscription"}


def bind(rule: Rule, columns: list[str], bindings: dict[str, str]) -> str | None:
    """The relation column a rule tests, or None when the relation lacks it."""
    name = bindings.get(rule.column, rule.column)
    return name if name in columns else None
