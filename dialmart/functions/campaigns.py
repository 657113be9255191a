"""Campaign features of a contact row: conversion, attempt band, channel,
season and part of the week.  Matching is exact; NULL matches nothing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Months of each season; every other month value is winter.
SPRING_MONTHS = ["mar", "apr", "may"]
SUMMER_MONTHS = ["jun", "jul", "aug"]
AUTUMN_MONTHS = ["sep", "oct", "nov"]

# Weekdays at the start and the end of the working week.
WEEK_START_DAYS = ["mon", "tue", "wed"]
WEEK_END_DAYS = ["thu", "fri"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_conversion(outcome: Column | str = "subscription") -> Column:
    """1 when the outcome is exactly ``yes``, else 0 (NULL included)."""
    return F.when(_col(outcome) == "yes", F.lit(1)).otherwise(F.lit(0)).cast("long")


def successful_duration(outcome: Column | str = "subscription",
                        duration: Column | str = "duration") -> Column:
    """The call duration of a converted contact, else NULL."""
    return F.when(_col(outcome) == "yes", _col(duration))


def campaign_type(campaign: Column | str = "campaign") -> Column:
    """Attempt-count band: 1, 2-3, 4-10, anything else (NULL included)."""
    c = _col(campaign)
    return (F.when(c == 1, "first_contact")
            .when(c.between(2, 3), "follow_up")
            .when(c.between(4, 10), "persistent")
            .otherwise("aggressive"))


def contact_method(contact: Column | str = "contact") -> Column:
    c = _col(contact)
    return (F.when(c == "cellular", "mobile")
            .when(c == "telephone", "phone")
            .otherwise("other"))


def season(month: Column | str = "month") -> Column:
    m = _col(month)
    return (F.when(m.isin(SPRING_MONTHS), "spring")
            .when(m.isin(SUMMER_MONTHS), "summer")
            .when(m.isin(AUTUMN_MONTHS), "autumn")
            .otherwise("winter"))


def day_category(day_of_week: Column | str = "day_of_week") -> Column:
    d = _col(day_of_week)
    return (F.when(d.isin(WEEK_START_DAYS), "weekday_start")
            .when(d.isin(WEEK_END_DAYS), "weekday_end")
            .otherwise("weekend"))


def with_campaign_features(contacts: DataFrame,
                           outcome: str = "subscription") -> DataFrame:
    """Append the six campaign features to contact rows (one projection)."""
    return contacts.withColumns({
        "is_conversion": is_conversion(outcome),
        "successful_duration": successful_duration(outcome),
        "campaign_type": campaign_type(),
        "contact_method": contact_method(),
        "season": season(),
        "day_category": day_category(),
    })
