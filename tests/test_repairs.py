"""Repaired categories against comparing every value letter by letter."""

import os

import pytest

from dialmart.operators.repairs import list_repairs, repair_categories
from dialmart.plans import jobs
from dialmart.sources.rules import collect_rules
from tests import rows
from tests.conftest import tables_dir


def edits(a: str, b: str) -> int:
    before = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
        before = row
    return before[-1]


def fold(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def plain_repair(value, accepted):
    if value is None or value in accepted:
        return value
    text = fold(value.strip(" \t\n\r"))
    found = sorted((edits(text, fold(v)), v) for v in accepted)
    alone = len(found) == 1 or found[1][0] > found[0][0]
    return found[0][1] if alone and 3 * found[0][0] <= len(found[0][1]) else value


def test_fields_get_the_nearest_value(spark):
    # made up for the test: misspelt and foreign categories
    jobs_ = ["admin", " Admin.\t", "blue collar", "technicien", "studnt", "retiré", "unemployd", "employed", "", None, "admin.", "x" * 2000]
    months = ["MAY", "ma", "jun ", "ju", "juli", "sept", "März", "dec", None, "mai", "jan ", "jln"]
    data = rows.contacts(spark, [{"job": j, "month": m} for j, m in zip(jobs_, months)])
    rules = collect_rules(rows.rules_frame(spark))
    lists = {r.column: r.accepted_values for r in rules if r.accepted_values}
    wanted = {(n, plain_repair(j, lists["job"]), plain_repair(m, lists["month"])) for n, (j, m) in enumerate(zip(jobs_, months), 1)}
    fixed = repair_categories(data, rules)
    found = fixed.collect()
    assert {(r.contact_id, r.job, r.month) for r in found} == wanted
    assert [r.repairs for r in sorted(found)] == [(j != r.job) + (m != r.month) for j, m, r in zip(jobs_, months, sorted(found))]
    assert repair_categories(fixed.drop("repairs"), rules).where("repairs > 0").count() == 0
    assert sum(r.row_count for r in list_repairs(data, rules).collect()) == sum(r.repairs for r in found) > 6


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repairs_of_whole_tables(spark, folder):
    tables = tables_dir(folder)
    raw = spark.read.parquet(os.path.join(tables, "bank_contacts.parquet"))
    lists = {r.column: r.accepted_values for r in jobs.rules(spark, tables) if r.accepted_values}
    names = [c for c in raw.columns if c in lists]
    wanted = sorted(str([plain_repair(r[c], lists[c]) for c in names]) for r in raw.collect())
    assert sorted(str([r[c] for c in names]) for r in jobs.repair_contacts(spark, tables, "repairs_" + folder.replace(".", "_")).collect()) == wanted
