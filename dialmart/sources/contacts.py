"""Loading the raw contact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialmart.schema import RAW_CONTACT_SCHEMA
from dialmart.sources.catalog import publish_table
from dialmart.sources.tables import conform

DEFAULT_NAMESPACE = "bank_marketing"
DEFAULT_TABLE = "bank_marketing"


def load_contacts(spark: SparkSession, contacts: DataFrame,
                  namespace: str = DEFAULT_NAMESPACE,
                  table: str = DEFAULT_TABLE) -> DataFrame:
    """Replace ``namespace.table`` with every input row under the raw schema.

    The schema is checked before anything is written, so a missing or
    mistyped column fails the load and leaves the earlier table in place.
    Values are stored unchanged.  Rerunning the load after a stop rewrites
    the whole table, so it always ends equal to its input.
    """
    rows = conform(contacts, RAW_CONTACT_SCHEMA, what="contacts to load")
    return publish_table(spark, rows, namespace, table)
