"""Customer segmentation rules: one label per contact row.

Each rule is an ordered list of conditions where the first match wins.
String matching is exact (case, white space and accents count) and a NULL
input satisfies no condition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Occupation groups of the job field.
PROFESSIONAL_JOBS = ["admin.", "management", "technician"]
SERVICE_JOBS = ["services", "blue-collar", "entrepreneur"]
NON_WORKING_JOBS = ["retired", "student", "unemployed"]

# Education groups of the education field.
HIGHER_EDUCATION = ["university.degree", "professional.course"]
SECONDARY_EDUCATION = ["high.school", "basic.9y", "basic.6y"]

# Marital statuses counted as single.
SINGLE_STATUSES = ["single", "divorced"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_segment(age: Column | str = "age") -> Column:
    """Below 30 young, 30 to 50 middle_aged, above 50 senior; NULL stays NULL."""
    a = _col(age)
    return (F.when(a < 30, "young")
            .when(a.between(30, 50), "middle_aged")
            .when(a > 50, "senior"))


def job_segment(job: Column | str = "job") -> Column:
    j = _col(job)
    return (F.when(j.isin(PROFESSIONAL_JOBS), "professional")
            .when(j.isin(SERVICE_JOBS), "service_worker")
            .when(j.isin(NON_WORKING_JOBS), "non_working")
            .otherwise("other"))


def education_segment(education: Column | str = "education") -> Column:
    e = _col(education)
    return (F.when(e.isin(HIGHER_EDUCATION), "higher_education")
            .when(e.isin(SECONDARY_EDUCATION), "secondary_education")
            .otherwise("basic_education"))


def marital_segment(marital: Column | str = "marital") -> Column:
    m = _col(marital)
    return (F.when(m == "married", "married")
            .when(m.isin(SINGLE_STATUSES), "single")
            .otherwise("other"))


def financial_risk(default_credit: Column | str = "default_credit",
                   housing: Column | str = "housing",
                   loan: Column | str = "loan") -> Column:
    """High risk on a default, on *no* housing loan, or on a personal loan."""
    d, h, l = _col(default_credit), _col(housing), _col(loan)
    high = (F.coalesce(d == "yes", F.lit(False))
            | F.coalesce(h == "no", F.lit(False))
            | F.coalesce(l == "yes", F.lit(False)))
    low = (d == "no") & (h == "yes") & (l == "no")
    return (F.when(high, "high_risk")
            .when(F.coalesce(low, F.lit(False)), "low_risk")
            .otherwise("medium_risk"))


def customer_segment(age_seg: Column | str = "age_segment",
                     job_seg: Column | str = "job_segment",
                     education_seg: Column | str = "education_segment",
                     risk: Column | str = "financial_risk") -> Column:
    a, j, e, r = _col(age_seg), _col(job_seg), _col(education_seg), _col(risk)
    return (F.when((a == "young") & (j == "professional"), "young_professional")
            .when((a == "senior") & (r == "low_risk"), "senior_conservative")
            .when((j == "non_working") & (r == "high_risk"), "vulnerable")
            .when((e == "higher_education") & (j == "professional"),
                  "educated_professional")
            .otherwise("general"))


def contact_priority(segment: Column | str = "customer_segment") -> Column:
    s = _col(segment)
    return (F.when(s.isin("young_professional", "educated_professional"), "high")
            .when(s == "senior_conservative", "medium")
            .when(s == "vulnerable", "low")
            .otherwise("medium"))


def with_segments(contacts: DataFrame) -> DataFrame:
    """Append the seven segment labels to staged contact rows.

    Three chained projections, because the combined segment reads the four
    base labels and the priority reads the combined segment.  Catalyst
    collapses them into one projection; no shuffle is involved.
    """
    return (contacts
            .withColumns({
                "age_segment": age_segment(),
                "job_segment": job_segment(),
                "education_segment": education_segment(),
                "marital_segment": marital_segment(),
                "financial_risk": financial_risk(),
            })
            .withColumn("customer_segment", customer_segment())
            .withColumn("contact_priority", contact_priority()))
