"""Exact decimal rounding of ratios of integers.

Rates and scores in the mart are defined as the *exact* value of an expression
rounded to a fixed number of decimals.  Rounding a double can land on the
wrong side of a tie (``round(1.005, 2)``), so these helpers take the numerator
and denominator as integer-valued Columns and round with exact decimal(38, 0)
arithmetic.  The result is the double nearest to the rounded decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(38,0)"


def _floor_div(x: Column, y: Column) -> Column:
    """Integer quotient of non-negative ``x`` by positive ``y``, exactly."""
    return ((x - F.pmod(x, y)) / y).cast("long")


def round_ratio(numerator: Column, denominator: Column, digits: int = 2,
                half: str = "away") -> Column:
    """Round ``numerator / denominator`` to ``digits`` decimals.

    ``half`` is ``"away"`` (halves away from zero) or ``"even"`` (halves to
    the even neighbour).  NULL when either input is NULL or the denominator is
    zero.  The denominator must not be negative.
    """
    scale = 10 ** digits
    num = numerator.cast(_EXACT) * F.lit(scale).cast(_EXACT)
    den = denominator.cast(_EXACT)
    mag = F.abs(num)
    if half == "away":
        q = _floor_div(mag * 2 + den, den * 2)
    elif half == "even":
        q0 = _floor_div(mag, den)
        twice_rest = (mag - q0.cast(_EXACT) * den) * 2
        up = (twice_rest > den) | ((twice_rest == den) & (F.pmod(q0, F.lit(2)) == 1))
        q = q0 + F.when(up, F.lit(1)).otherwise(F.lit(0))
    else:
        raise ValueError(f"unknown rounding mode {half!r}")
    signed = F.when(num < 0, -q).otherwise(q)
    return F.when(den > 0, signed.cast("double") / F.lit(float(scale)))
