"""Putting misspelt categories right by the accepted values of the declared rules.

Only values outside their list are compared, each with the few values of the list and
in place, so that a repair costs no shuffle.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialmart.sources.rules import RAW_BINDINGS, Rule, bind


def accepted_lists(columns: list[str], rules: list[Rule]) -> dict[str, list[str]]:
    """Accepted values of each column; lists of several rules are taken together."""
    found: dict[str, list[str]] = {}
    for rule in rules:
        name = bind(rule, columns, RAW_BINDINGS)
        if rule.kind == "accepted_values" and rule.accepted_values is not None and name:
            found[name] = sorted({*found.get(name, []), *(v for v in rule.accepted_values if v is not None)})
    return found


def nearest_accepted(column: str, accepted: list[str]) -> Column:
    """The value of the list that a field was meant to hold, or the field as it is.

    White space at the ends and the case of A to Z don't matter.  A value is taken when
    at most a third of it has to change and no other is as near.
    """
    text = F.translate(F.btrim(F.col(column), F.lit(" \t\n\r")), ascii_uppercase, ascii_lowercase)
    folded = {v: v.translate(str.maketrans(ascii_uppercase, ascii_lowercase)) for v in accepted}
    most = max((len(v) // 3 for v in accepted), default=0)
    near = F.array_sort(F.filter(F.array(*(
        F.struct(F.levenshtein(text, F.lit(folded[v]), most).alias("edits"), F.lit(v).alias("value"), F.lit(len(v) // 3).alias("most"))
        for v in accepted)), lambda x: x["edits"] >= 0))
    alone = lambda found: (F.size(found) == 1) | (F.try_element_at(found, F.lit(2))["edits"] > found[0]["edits"])
    # an array of one list, so that the list is made once
    chosen = F.transform(F.array(near), lambda found: F.when(
        (F.size(found) > 0) & alone(found) & (F.try_element_at(found, F.lit(1))["edits"] <= F.try_element_at(found, F.lit(1))["most"]),
        F.try_element_at(found, F.lit(1))["value"]))[0]
    return F.when(~F.col(column).isin(accepted), F.coalesce(chosen, column)).otherwise(F.col(column))


def repair_categories(contacts: DataFrame, rules: list[Rule]) -> DataFrame:
    """Contacts with misspelt categories put right, and ``repairs``, the number of
    fields replaced.  NULLs and accepted values never change."""
    fixed = {c: nearest_accepted(c, values) for c, values in accepted_lists(contacts.columns, rules).items() if values}
    both = contacts.select("*", *(new.alias(f"_new_{c}") for c, new in fixed.items()))
    changed = [(~F.col(c).eqNullSafe(F.col(f"_new_{c}"))).cast("long") for c in fixed]
    return both.select(*(F.col(f"_new_{c}").alias(c) if c in fixed else F.col(c) for c in contacts.columns),
                       reduce(lambda a, b: a + b, changed, F.lit(0).cast("long")).alias("repairs"))


def list_repairs(contacts: DataFrame, rules: list[Rule]) -> DataFrame:
    """The replacements for review: ``column_name``, ``old_value``, ``new_value``, ``row_count``."""
    fixed = {c: nearest_accepted(c, values) for c, values in accepted_lists(contacts.columns, rules).items() if values}
    if not fixed:
        return contacts.sparkSession.createDataFrame([], "column_name string, old_value string, new_value string, row_count long")
    pairs = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old_value"), new.alias("new_value"))
                      for c, new in fixed.items()))
    return (contacts.select(F.inline(pairs)).where("old_value <> new_value")
            .groupBy("column_name", "old_value", "new_value").agg(F.count(F.lit(1)).alias("row_count")))
