"""How likely a contact is to subscribe, learned from past calls.

Only what is known before the call takes part: who the contact is, how earlier
campaigns went, when and how the contact is called, and the state of the economy.
The call's length and outcome, ids and load columns do not.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialmart.schema import ECONOMIC_FIELDS
from dialmart.session import materialize

LABELS = ["job", "marital", "education", "default_credit", "housing", "loan", "contact",
          "month", "day_of_week", "poutcome"]
#: Width of the hashed feature space; the labels and bands below have about 100 values.
FEATURES = 1 << 12
#: Contacts whose features a task holds while learning, about 300 bytes each.
LEARNED_AT_ONCE = 500_000
#: Score of every contact when there is no past call to learn from.
UNKNOWN = 0.5


def known_before_call() -> dict[str, Column]:
    """Features by name.  Counts become bands, so that their effect need not be
    linear; a missing economic figure counts as zero beside a mark that it is missing."""
    bands = {
        "age_band": F.floor(F.col("age") / 5),
        "attempts": F.least("campaign", F.lit(10)),
        "earlier_contacts": F.least("previous", F.lit(5)),
        "weeks_since_contact": F.when(F.col("pdays") >= 0, F.least(F.floor(F.col("pdays") / 7), F.lit(8))),
    }
    figures = {c: F.nanvl(c, F.lit(None).cast("double")) for c in ECONOMIC_FIELDS}
    return ({c: F.col(c) for c in LABELS}
            | {name: band.cast("string") for name, band in bands.items()}
            | {name: F.coalesce(figure, F.lit(0.0)) for name, figure in figures.items()}
            | {f"{name}_missing": figure.isNull() for name, figure in figures.items()})


def _dealt(past: DataFrame, rows: int) -> DataFrame:
    """The contacts to learn from, over enough tasks: stored, they take few bytes, so that one
    task would read far more of them than it can hold as features."""
    return past.repartition(max(-(-rows // LEARNED_AT_ONCE), past.sparkSession.sparkContext.defaultParallelism))


def subscription_scores(contacts: DataFrame, held_out: Column, outcome: str = "subscription") -> DataFrame:
    """``contact_id``, ``held_out``, ``converted`` and ``score`` (0 to 1) of every contact.

    Held-out contacts are scored by a model that has not seen them.
    """
    features = known_before_call()
    prepared = materialize(contacts.select(
        "contact_id", held_out.alias("held_out"),
        F.coalesce((F.col(outcome) == "yes").cast("long"), F.lit(0)).alias("converted"),
        *[feature.alias(f"before_{name}") for name, feature in features.items()]), "propensity")
    past = prepared.where("not held_out")
    known = past.count()
    if not known:
        return prepared.select("contact_id", "held_out", "converted", F.lit(UNKNOWN).alias("score"))
    model = Pipeline(stages=[
        FeatureHasher(inputCols=[f"before_{name}" for name in features], outputCol="features", numFeatures=FEATURES),
        LogisticRegression(labelCol="converted", regParam=1e-4, maxIter=50),
    ]).fit(_dealt(past, known))
    return model.transform(prepared).select(
        "contact_id", "held_out", "converted", vector_to_array("probability")[1].alias("score"))
