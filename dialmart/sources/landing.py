"""Parsing delivered semicolon-delimited contact files.

Each received line is one row of ``landing_lines``.  A file counts once: if
a file name was received more than once, only the lines of its earliest
receipt are used.  Line 1 of a file is its header; blank lines are skipped.
Every other line either parses into the sixteen typed contact fields or is
set aside with a reason, never both.

Parsing is pure column arithmetic: a regular expression splits a line on the
semicolons that are outside double quotes, so it runs inside Spark's
generated code and scales with the number of lines, not files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialmart.schema import NUMERIC_FIELDS, RAW_FIELDS
from dialmart.session import materialize
from dialmart.sources.catalog import publish_table

N_FIELDS = len(RAW_FIELDS)

# A semicolon followed by an even number of double quotes up to the end of
# the text.  Applied to the *reversed* line it finds the semicolons preceded
# by an even number of quotes in the original, i.e. those outside quotes.
_SEPARATOR_OUTSIDE_QUOTES = ';(?=(?:[^"]*+"[^"]*+")*+[^"]*+\\z)'
_INTEGER = "^-?[0-9]+$"

PARSED_COLUMNS = ["file_name", "line_number", *RAW_FIELDS]
QUARANTINE_COLUMNS = ["file_name", "line_number", "line", "reason"]


def first_receipts(lines: DataFrame) -> DataFrame:
    """Lines of each file's earliest receipt only.

    The receipts, one small row per file, are stored first.  Spark then knows their
    size: it broadcasts them while they are small, and the lines stay where they
    are; beyond that it joins by shuffle and splits a very large file.
    """
    first = materialize(lines.groupBy(F.col("file_name").alias("_file"))
                        .agg(F.min("received_at").alias("_first")), "first-receipts")
    cond = (lines["file_name"] == first["_file"]) & (lines["received_at"] == first["_first"])
    return lines.join(first, cond, "left_semi")


def _body(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\\r\\z", "")


def split_outside_quotes(text: Column) -> Column:
    """Split on ``;`` outside double quotes, keeping empty fields."""
    reversed_parts = F.split(F.reverse(text), _SEPARATOR_OUTSIDE_QUOTES, -1)
    return F.transform(F.reverse(reversed_parts), lambda p: F.reverse(p))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse counted data lines.

    Returns file_name, line_number, line, the sixteen typed fields (NULL when
    the line fails) and ``reason``: NULL for a parsed line, ``field_count``
    when the line does not give exactly sixteen fields, else ``bad_number``
    when a non-empty numeric field is not an optional minus sign and digits
    that fit a bigint.
    """
    return parse_counted_lines(first_receipts(lines))


def parse_counted_lines(lines: DataFrame, *kept: str) -> DataFrame:
    """``parse_lines`` for lines already restricted to first receipts, with the
    ``kept`` columns beside."""
    counted = lines.filter(F.col("line_number") != 1)
    body = _body(F.col("line"))
    data = (counted.filter(body != "")
            .withColumn("_fields", split_outside_quotes(body)))
    values = {}
    for i, name in enumerate(RAW_FIELDS):
        raw = F.col("_fields")[i]
        quoted = (F.length(raw) >= 2) & raw.startswith('"') & raw.endswith('"')
        text = F.when(quoted, raw.substr(F.lit(2), F.length(raw) - 2)).otherwise(raw)
        values[name] = F.when(text != "", text)
    bad_numbers = [
        values[n].isNotNull() & (~values[n].rlike(_INTEGER) | values[n].try_cast("long").isNull())
        for n in NUMERIC_FIELDS
    ]
    any_bad = F.lit(False)
    for b in bad_numbers:
        any_bad = any_bad | F.coalesce(b, F.lit(False))
    reason = (F.when(F.size("_fields") != N_FIELDS, "field_count")
              .when(any_bad, "bad_number"))
    typed = {n: (values[n].try_cast("long") if n in NUMERIC_FIELDS else values[n])
             for n in RAW_FIELDS}
    return (data.withColumn("reason", reason)
            .select("file_name", "line_number", "line", *kept,
                    *[F.when(F.col("reason").isNull(), typed[n]).alias(n) for n in RAW_FIELDS],
                    "reason"))


def parsed_rows(parsed: DataFrame) -> DataFrame:
    """Typed contact rows of the lines that parse; the file's ``default``
    field is named default_credit."""
    return (parsed.filter(F.col("reason").isNull())
            .select("file_name", "line_number", *RAW_FIELDS))


def quarantined_rows(parsed: DataFrame) -> DataFrame:
    """Lines that fail to parse, unchanged, with the reason."""
    return parsed.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def ingest_contact_files(lines: DataFrame, namespace: str, contacts: str = "contact_file_rows",
                         quarantine: str = "contact_file_quarantine") -> tuple[DataFrame, DataFrame]:
    """Parse received lines into a typed table of contact rows and a table of the
    lines that fail, both in ``namespace``, and return them read back."""
    spark = lines.sparkSession
    parsed = materialize(parse_lines(lines), "parsed-lines")
    return (publish_table(spark, parsed_rows(parsed), namespace, contacts),
            publish_table(spark, quarantined_rows(parsed), namespace, quarantine))
