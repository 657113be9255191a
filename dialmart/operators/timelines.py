"""Looking up and counting along the time line of each key.

Rows are dealt over tasks by key and time, so that one key with very many rows is
shared by tasks that each hold a stretch of its time.  What a later stretch needs to
know of the earlier ones, one small row for each stretch, is carried over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialmart.session import materialize

DAY_MICROS = 24 * 3600 * 1_000_000


def running(rows: DataFrame, key: str, order: list[str], sums: tuple[str, ...] = (),
            lasts: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` with the columns ``sums`` summed up, and ``lasts`` filled with their last
    value that is not NULL, over all rows of the key up to each in ``order``."""
    placed = materialize(rows.repartitionByRange(key, *order).withColumn("_part", F.spark_partition_id()), "timeline")
    # only the last key of a partition can go on in the next: one row for each partition
    open_keys = placed.groupBy("_part").agg(F.max(key).alias(key)).select(key).distinct()
    known = lambda c: F.when(F.col(c).isNotNull(), F.struct(*order))
    totals = (placed.join(F.broadcast(open_keys), key, "left_semi").groupBy(key, "_part")
              .agg(*(F.sum(c).alias(c) for c in sums), *(F.max_by(c, known(c)).alias(c) for c in lasts)))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(key, "_part", *(F.sum(c).over(before).alias(f"_{c}") for c in sums),
                            *(F.last(c, ignorenulls=True).over(before).alias(f"_{c}") for c in lasts))
    inside = Window.partitionBy(key, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    here = {**{c: F.sum(c).over(inside) for c in sums}, **{c: F.last(c, ignorenulls=True).over(inside) for c in lasts}}
    counted = placed.withColumns(here).join(F.broadcast(carried), [key, "_part"], "left")
    return (counted.withColumns({**{c: F.col(c) + F.coalesce(f"_{c}", F.lit(0)) for c in sums},
                                 **{c: F.coalesce(c, f"_{c}") for c in lasts}})
            .select(*rows.columns))


def state_at(events: DataFrame, time: str, event_id: str, states: DataFrame, start: str, key: str) -> DataFrame:
    """Each event with the state of its key that had started last by then: the columns
    of both, the state's being NULL where none had.  A state that starts at the very
    moment of the event counts."""
    content = [c for c in states.columns if c != key]
    state_type = states.select(F.struct(*content).alias("s")).schema["s"].dataType
    others = [c for c in events.columns if c != key]
    event_type = events.select(F.struct(*others).alias("e")).schema["e"].dataType
    line = (states.where(F.col(key).isNotNull())
            .select(key, F.col(start).alias("_at"), F.lit(0).alias("_kind"), F.lit(0).cast("long").alias("_tie"),
                    F.lit(None).cast(event_type).alias("_event"), F.struct(*content).alias("_state"))
            .unionByName(events.select(
                key, F.col(time).alias("_at"), F.lit(1).alias("_kind"), F.col(event_id).alias("_tie"),
                F.struct(*others).alias("_event"), F.lit(None).cast(state_type).alias("_state"))))
    found = running(line, key, ["_at", "_kind", "_tie"], lasts=("_state",))
    return found.where("_kind = 1").select(key, "_event.*", "_state.*")


def busiest_period(times: DataFrame, key: str, time: str, days: int) -> DataFrame:
    """For each key its number of rows (``contacts``), the most of them within ``days``
    days from one of them on (``most``), and when the first such period began
    (``period_start``).  A row exactly that many days later is outside."""
    at = F.unix_micros(time)
    moments = times.groupBy(key, at.alias("at")).agg(F.count(F.lit(1)).alias("n"))
    # rows before the end of a period, less those before its start
    edges = F.expr(f"""inline(array(struct(at as _at, 1 as _kind, n as n, cast(null as bigint) as origin),
                                    struct(at as _at, 0 as _kind, 0L as n, at as origin),
                                    struct(at + {days * DAY_MICROS} as _at, 0 as _kind, 0L as n, at as origin)))""")
    counted = running(moments.select(key, edges), key, ["_at", "_kind"], sums=("n",)).where("origin is not null")
    periods = counted.groupBy(key, "origin").agg((F.max("n") - F.min("n")).alias("within"), F.max("n").alias("so_far"))
    return (periods.groupBy(key).agg(F.max("so_far").alias("contacts"), F.max(F.struct("within", -F.col("origin"))).alias("best"))
            .select(key, "contacts", F.col("best.within").alias("most"), F.timestamp_micros(-F.col("best.col2")).alias("period_start")))
