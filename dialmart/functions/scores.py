"""Scores and labels computed after aggregation.

Rates passed to the labels are the already *rounded* percentages, as the
published tables show them.  Money-like scores are computed exactly from the
integer sums behind their averages (see ``rounding``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dialmart.functions.rounding import round_ratio

_EXACT = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def estimated_roi(conversions: Column | str, total_contacts: Column | str,
                  successful_duration_sum: Column | str,
                  successful_duration_count: Column | str) -> Column:
    """round2(conversions*100 + avg_successful_duration*0.1 - contacts*5).

    An amount, not a ratio.  The average is ``sum / count`` of the successful
    durations, so the value is computed exactly as
    ``(count*(10000*conv - 500*contacts) + 10*sum) / count`` hundredths.
    NULL when the cell has no successful duration, i.e. no conversion.
    """
    c = _col(conversions).cast(_EXACT)
    t = _col(total_contacts).cast(_EXACT)
    s = _col(successful_duration_sum).cast(_EXACT)
    n = _col(successful_duration_count).cast(_EXACT)
    hundredths_num = n * (c * 10000 - t * 500) + s * 10
    return F.when(n > 0, round_ratio(hundredths_num, n, digits=0) / F.lit(100.0))


def profitability_score(rate: Column | str, segment_size: Column | str,
                        duration_sum: Column | str, duration_count: Column | str,
                        professional_count: Column | str) -> Column:
    """round2(rate*0.4 + size*0.001 + avg_duration*0.01 + professionals*0.1).

    ``rate`` is the rounded conversion percentage (a multiple of 0.01); the
    average duration is ``sum / count``.  In hundredths the score is
    ``(count*(4*rate100 + size + 100*professionals) + 10*sum) / (10*count)``.
    """
    r100 = F.round(_col(rate) * 100).cast(_EXACT)
    size = _col(segment_size).cast(_EXACT)
    s = _col(duration_sum).cast(_EXACT)
    n = _col(duration_count).cast(_EXACT)
    p = _col(professional_count).cast(_EXACT)
    num = n * (r100 * 4 + size + p * 100) + s * 10
    return F.when(n > 0, round_ratio(num, n * 10, digits=0) / F.lit(100.0))


def effectiveness_rating(rate: Column | str = "conversion_rate",
                         roi: Column | str = "estimated_roi") -> Column:
    """excellent, good, fair or poor; a NULL return fails the return tests."""
    r, v = _col(rate), _col(roi)
    return (F.when((r >= 15) & F.coalesce(v > 0, F.lit(False)), "excellent")
            .when((r >= 10) & F.coalesce(v > -100, F.lit(False)), "good")
            .when(r >= 5, "fair")
            .otherwise("poor"))


def segment_classification(rate: Column | str = "segment_conversion_rate",
                           size: Column | str = "segment_size") -> Column:
    r, s = _col(rate), _col(size)
    return (F.when((r >= 15) & (s >= 100), "premium")
            .when((r >= 10) & (s >= 50), "high_value")
            .when(r >= 5, "medium_value")
            .otherwise("low_value"))


def strategy_recommendation(cls: Column | str = "segment_classification") -> Column:
    c = _col(cls)
    return (F.when(c == "premium", "increase_investment")
            .when(c == "high_value", "maintain_focus")
            .when(c == "medium_value", "optimize_approach")
            .otherwise("reduce_effort"))


def target_segment(segment: Column | str = "customer_segment",
                   rate: Column | str = "conversion_rate") -> Column:
    """Targeting label of a contact for a cell; the rate bounds are strict."""
    s, r = _col(segment), _col(rate)
    return (F.when((s == "young_professional") & (r > 10), "high_potential")
            .when((s == "senior_conservative") & (r > 5), "stable_customer")
            .when((s == "vulnerable") & (r < 3), "avoid_contact")
            .otherwise("standard"))


def segment_effectiveness(priority: Column | str = "contact_priority",
                          rate: Column | str = "conversion_rate") -> Column:
    p, r = _col(priority), _col(rate)
    return (F.when((p == "high") & (r >= 10), "excellent_match")
            .when((p == "medium") & (r >= 5), "good_match")
            .when((p == "low") & (r >= 2), "acceptable_match")
            .otherwise("poor_match"))
