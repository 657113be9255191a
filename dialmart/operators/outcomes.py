"""Reports on how outcomes develop: corrections over time, month ends and channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialmart.functions.campaigns import with_campaign_features
from dialmart.functions.rounding import round_ratio
from dialmart.functions.segments import with_segments
from dialmart.operators.staging import flag_quality
from dialmart.operators.timelines import DAY_MICROS
from dialmart.schema import OUTCOME, SUBSCRIPTION
from dialmart.sources.rules import Rule


def correction_delays(contacts: DataFrame, corrections: DataFrame) -> DataFrame:
    """Share of contacts corrected within a number of days of loading (``days``,
    ``at_risk``, ``corrected``, ``corrected_share``).

    A contact that was not corrected yet counts for as long as it has been followed,
    up to the latest correction of all (the product-limit estimate).
    """
    end = corrections.agg(F.max("delivered_at")).first()[0]
    first = corrections.groupBy("contact_id").agg(F.min("delivered_at").alias("corrected_at"))
    followed = (contacts.groupBy("contact_id").agg(F.min("loaded_at").alias("from")).join(first, "contact_id", "left")
                .withColumn("to", F.coalesce("corrected_at", F.lit(end).cast("timestamp")))
                .where(F.col("corrected_at").isNotNull() | (F.col("from") <= F.col("to"))))
    days = F.greatest(F.unix_micros("to") - F.unix_micros("from"), F.lit(0)) / F.lit(DAY_MICROS)
    by_day = followed.groupBy(F.floor(days).alias("days")).agg(
        F.count(F.lit(1)).alias("contacts"), F.count("corrected_at").alias("corrected"))
    # one row a day from here on
    later = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = by_day.withColumn("at_risk", F.sum("contacts").over(later)).where("corrected > 0")
    return at_risk.select("days", "at_risk", "corrected", (1 - F.product(
        1 - F.col("corrected") / F.col("at_risk")).over(earlier)).alias("corrected_share"))


def month_end_conversion(contacts: DataFrame, rules: list[Rule]) -> DataFrame:
    """Each segment's contacts, conversions and rate at the end of every month (UTC).

    A contact's latest row of a month counts from then until the next month with a row
    of it, so each row adds to one month and is taken off at another, and the months
    are summed up at the end: no contact is repeated month by month.
    """
    month = F.trunc(F.to_utc_timestamp("loaded_at", F.current_timezone()), "month")
    # each row is judged first, so that only its segment and outcome are carried along
    judged = with_segments(flag_quality(contacts.withColumnRenamed(OUTCOME, SUBSCRIPTION), rules))
    counts = (F.col("age") >= 18) & (F.col("data_quality_flag") == "valid")
    state = F.struct(counts.alias("counts"), "customer_segment", (F.col(SUBSCRIPTION) == "yes").cast("long").alias("won"))
    counted = (judged.groupBy("contact_id", month.alias("_from"))
               .agg(F.max_by(state, "loaded_at").alias("_row")).select("contact_id", "_from", "_row.*")
               .withColumn("_until", F.lead("_from").over(Window.partitionBy("contact_id").orderBy("_from"))).where("counts"))
    changes = (counted.select("customer_segment", F.expr(
        "inline(array(struct(_from as month, 1L as contacts, won as conversions), struct(_until as month, -1L as contacts, -won as conversions)))"))
        .where("month is not null").groupBy("customer_segment", "month").agg(
            F.sum("contacts").alias("contacts"), F.sum("conversions").alias("conversions")))
    first, last = contacts.agg(F.min(month), F.max(month)).first()
    if first is None:
        first = last = "1970-01-01"
    every = changes.select("customer_segment").distinct().select("customer_segment", F.explode(F.sequence(
        F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 month"))).alias("month"))
    so_far = Window.partitionBy("customer_segment").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (every.join(changes, ["customer_segment", "month"], "left")
            .select("month", "customer_segment", *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c)
                                                   for c in ("contacts", "conversions")))
            .where("contacts > 0")
            .withColumn("conversion_rate", round_ratio(F.col("conversions") * 100, F.col("contacts"))))


#: Contacts alike in these are compared with each other.
COMPARABLE = ("age_segment", "job_segment", "education_segment", "marital_segment", "financial_risk", "campaign_type",
              "month", "poutcome")


def channel_effect(valid: DataFrame) -> DataFrame:
    """By how many percentage points mobile calls convert better than phone calls in
    each segment, with a 95 % interval.

    The difference is taken within groups of comparable contacts and averaged with the
    weights of Mantel and Haenszel; the interval uses Sato's variance.
    """
    featured = with_segments(with_campaign_features(valid)).where(F.col("contact_method").isin("mobile", "phone"))
    mobile, phone, won = F.col("contact_method") == "mobile", F.col("contact_method") == "phone", F.col("is_conversion") == 1
    groups = featured.groupBy("customer_segment", *COMPARABLE).agg(
        *(F.count_if(c).cast("double").alias(name)
          for name, c in (("n1", mobile), ("n0", phone), ("a", mobile & won), ("c", phone & won))))
    terms = {"compared": "if(n1 > 0 and n0 > 0, n1 + n0, 0)", "w": "n1 * n0 / (n1 + n0)", "d": "(a * n0 - c * n1) / (n1 + n0)",
             "p": "(n1 * n1 * c - n0 * n0 * a + n1 * n0 * (n0 - n1) / 2) / ((n1 + n0) * (n1 + n0))",
             "q": "(a * (n0 - c) + c * (n1 - a)) / (2 * (n1 + n0))"}
    sums = (groups.groupBy("customer_segment").agg(*(F.sum(F.expr(x)).alias(name) for name, x in terms.items()))
            .withColumn("w", F.expr("nullif(w, 0)")).withColumn("d", F.col("d") / F.col("w"))
            .withColumn("e", F.expr("1.96d * sqrt(greatest(d * p + q, 0)) / w")))
    return sums.select("customer_segment", F.col("compared").cast("long").alias("compared_contacts"), (100 * F.col("d")).alias("effect"),
                       (100 * (F.col("d") - F.col("e"))).alias("low"), (100 * (F.col("d") + F.col("e"))).alias("high"))
