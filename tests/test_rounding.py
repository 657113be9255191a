"""Exact rounding against Python's exact fractions."""

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dialmart.functions.rounding import round_ratio


def _exact_rounding(n: int, d: int, digits: int, half: str) -> float:
    scaled = Fraction(n, d) * 10**digits
    sign = -1 if scaled < 0 else 1
    mag = abs(scaled)
    q, rest = divmod(mag.numerator, mag.denominator)
    frac = Fraction(rest, mag.denominator)
    if frac > Fraction(1, 2) or (frac == Fraction(1, 2) and (half == "away" or q % 2 == 1)):
        q += 1
    return float(sign * q) / 10**digits


def _spark_round(spark, pairs, digits, half):
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    return [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), digits, half)).collect()]


def test_ties(spark):
    pairs = [(1005, 1000), (-1005, 1000), (2999, 200), (1, 8), (3, 8), (0, 5), (1, 0)]
    assert _spark_round(spark, pairs, 2, "away") == [1.01, -1.01, 15.0, 0.13, 0.38, 0.0, None]
    assert _spark_round(spark, pairs, 2, "even") == [1.0, -1.0, 15.0, 0.12, 0.38, 0.0, None]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**9)),
                min_size=1, max_size=40))
def test_matches_exact_fractions(spark, pairs):
    for digits in (0, 1, 2):
        for half in ("away", "even"):
            got = _spark_round(spark, pairs, digits, half)
            assert got == [_exact_rounding(n, d, digits, half) for n, d in pairs]
