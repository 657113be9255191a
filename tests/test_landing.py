"""Parsing delivered files: invented lines covering every odd case, checked
against their SQL statement and against hand-written expectations."""

import datetime as dt
import os

import pytest

from dialmart.plans import expected_sql as sql
from dialmart.schema import LANDING_SCHEMA
from dialmart.sources.landing import parse_lines, parsed_rows, quarantined_rows
from tests.compare import assert_same_rows
from tests.conftest import duck_for

GOOD = '40;"admin.";"married";"university.degree";"no";"yes";"no";"cellular";"may";"mon";120;2;-1;0;"nonexistent";"no"'
HEADER = '﻿"age";"job";"marital";"education";"default";"housing";"loan";"contact";"month";"day_of_week";"duration";"campaign";"pdays";"previous";"poutcome";"y"'
T0 = dt.datetime(2025, 3, 1, 6, 0)
T1 = dt.datetime(2025, 3, 2, 6, 0)

# Invented file lines for the test, one per odd case.
LINES = [
    ("a.csv", 1, HEADER, T0),
    ("a.csv", 2, GOOD, T0),
    ("a.csv", 3, GOOD + "\r", T0),
    ("a.csv", 4, "", T0),
    ("a.csv", 5, "\r", T0),
    ("a.csv", 6, GOOD.replace('"admin."', '"adm;in."'), T0),
    ("a.csv", 7, GOOD + ';""', T0),
    ("a.csv", 8, GOOD.replace(";120;", ";NA;"), T0),
    ("a.csv", 9, GOOD.replace("40;", "4O;", 1), T0),
    ("a.csv", 10, GOOD.replace(";120;", ";;"), T0),
    ("a.csv", 11, GOOD.replace(";120;", ";99999999999999999999;"), T0),
    ("a.csv", 12, GOOD.replace('"married"', '" Married "'), T0),
    ("a.csv", 13, GOOD[: len(GOOD) // 2], T0),
    ("a.csv", 14, GOOD.replace(";120;", ";-5;"), T0),
    ("a.csv", 15, GOOD + "\r\r", T0),
    ("a.csv", 16, "   ", T0),
    ("b.csv", 1, HEADER, T0),
    ("b.csv", 2, GOOD.replace('"no"', '"yes"', 1), T0),
    # b.csv received again a day later: its lines must not count twice.
    ("b.csv", 1, HEADER, T1),
    ("b.csv", 2, GOOD.replace('"no"', '"yes"', 1), T1),
    ("b.csv", 3, GOOD, T1),
]


@pytest.fixture()
def lines(spark):
    rows = [(i, f, n, text, t) for i, (f, n, text, t) in enumerate(LINES)]
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def test_outcome_of_each_line(lines):
    parsed = parse_lines(lines)
    ok = {(r.file_name, r.line_number) for r in parsed_rows(parsed).collect()}
    bad = {(r.file_name, r.line_number): r.reason for r in quarantined_rows(parsed).collect()}
    assert ok == {("a.csv", 2), ("a.csv", 3), ("a.csv", 6), ("a.csv", 10), ("a.csv", 12),
                  ("a.csv", 14), ("a.csv", 15), ("b.csv", 2)}
    assert bad == {("a.csv", 7): "field_count",
                   ("a.csv", 8): "bad_number", ("a.csv", 9): "bad_number",
                   ("a.csv", 11): "bad_number", ("a.csv", 13): "field_count",
                   ("a.csv", 16): "field_count"}


def test_values_kept_as_received(lines):
    got = {r.line_number: r for r in parsed_rows(parse_lines(lines))
           .filter("file_name = 'a.csv'").collect()}
    assert got[2].job == "admin." and got[2].age == 40 and got[2].default_credit == "no"
    assert got[3].y == "no"
    assert got[6].job == "adm;in."
    assert got[10].duration is None
    assert got[12].marital == " Married "
    assert got[14].duration == -5
    # Only one trailing carriage return is dropped; the other stays in y.
    assert got[15].y == '"no"\r'



def test_parse_matches_sql(spark, lines, tmp_path):
    folder = str(tmp_path)
    lines.write.parquet(os.path.join(folder, "landing_lines.parquet"))
    for t in ("bank_contacts", "quality_rules", "contact_corrections"):
        spark.createDataFrame([], "x int").write.parquet(os.path.join(folder, f"{t}.parquet"))
    con = duck_for(folder)
    parsed = parse_lines(lines)
    assert_same_rows(parsed_rows(parsed), con.sql(sql.INGEST_CONTACT_FILES_SQL))
    assert_same_rows(quarantined_rows(parsed), con.sql(sql.QUARANTINE_CONTACT_LINES_SQL))
