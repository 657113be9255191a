"""The contact-by-campaign-cell matrix and its gapless row id.

The KPI fact pairs every segmented contact row with every campaign cell.  A
cell is a combination of four labels with 4, 3, 4 and 3 possible values, so
there are at most 144 cells whatever the data size.  The cells are therefore
read once (after a size check) and attached to every contact row as a literal
array that is exploded in place: no join, and the matrix is linear in the
contacts, each row fanning out into at most 144.  The contact rows are dealt
round-robin over enough tasks that each writes a bounded number of pairs.

Numbering the pairs in a global sort order would normally need a window
without partitions, which sends every row through one task.  Because the
matrix is a product, the id can instead be computed from its two inputs:

    kpi_id = O*M + n*P + (r - j)*m + (k - 1)*t + j

where, for a contact row in block (age, job), ``O`` counts contact rows in
earlier blocks, ``n`` is the block's size, ``r`` the row's position inside its
block, ``t`` the number of identical copies of the row and ``j`` its index
among them (copies tie on every sort key, so their pairs with one cell are
adjacent); and for a cell, ``M`` counts all cells, ``P`` the cells with an
earlier campaign_type, ``m`` the cells sharing its campaign_type and ``k`` its
position among them.  Only the contact side needs a global rank.  Copies are
first collapsed into one row with a count, then the distinct rows are ranked
with a range-partitioned sort (which splits a hot block across tasks) and a
small table of per-partition totals turns positions into global ranks;
copies are expanded again in chunks spread over tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dialmart.schema import CELL_KEYS
from dialmart.session import checkpoint_dir, materialize

# Largest possible number of campaign cells (4 x 3 x 4 x 3 labels).
MAX_CELLS = 144

# Cell columns carried into the matrix (all but the attempt-count measures).
MATRIX_CELL_COLUMNS = CELL_KEYS + [
    "total_contacts", "successful_conversions", "conversion_rate",
    "avg_successful_duration", "avg_total_duration", "estimated_roi",
    "effectiveness_rating",
]

# Numbers attached to each cell for the pair id (M, P, m, k above).
CELL_NUMBER_FIELDS = ("_cells_total", "_cells_before", "_cells_lead", "_cell_pos")

# Largest block table (one row per distinct age and job) that is broadcast.
MAX_BROADCAST_BLOCKS = 1_000_000

# Largest growth of one task's rows by the plain matrix (rows out per row in).
FANOUT_PER_TASK = 16

# Target size of one output task of the matrix, in rows.
PAIR_ROWS_PER_TASK = 4_000_000


def collect_cells(cells: DataFrame, columns: list[str]) -> tuple[list, T.StructType]:
    """The cell rows (at most ``MAX_CELLS``) and their schema."""
    chosen = cells.select(*columns)
    rows = chosen.limit(MAX_CELLS + 1).collect()
    if len(rows) > MAX_CELLS:
        raise ValueError(f"more than {MAX_CELLS} campaign cells: keys are not cell labels")
    return rows, chosen.schema


def _sql_literal(value, dtype: T.DataType) -> str:
    """A value as a typed Spark SQL literal."""
    if value is None:
        return f"CAST(NULL AS {dtype.simpleString()})"
    if isinstance(dtype, T.StringType):
        escaped = str(value).replace("\\", "\\\\").replace("'", "\\'")
        return f"'{escaped}'"
    if isinstance(dtype, T.DoubleType):
        return f"CAST('{float(value)!r}' AS DOUBLE)"
    if isinstance(dtype, T.IntegralType):
        return f"CAST({int(value)} AS {dtype.simpleString()})"
    raise TypeError(f"no literal form for {dtype.simpleString()}")


def _cells_array(rows: list, schema: T.StructType,
                 numbers: list[dict] | None = None) -> Column:
    """The cells as one literal array of structs, typed even when empty.

    Written as one SQL expression so the whole array is parsed in one call.
    """
    fields = [(f.name, f.dataType) for f in schema.fields]
    if numbers is not None:
        fields += [(n, T.LongType()) for n in CELL_NUMBER_FIELDS]
    struct_type = T.StructType([T.StructField(n, t, True) for n, t in fields])
    items = []
    for i, row in enumerate(rows):
        values = {**row.asDict(), **(numbers[i] if numbers is not None else {})}
        args = ", ".join(f"'{n}', {_sql_literal(values[n], t)}" for n, t in fields)
        items.append(f"named_struct({args})")
    array_type = T.ArrayType(struct_type).simpleString()
    return F.expr(f"CAST(array({', '.join(items)}) AS {array_type})")


def contact_campaign_matrix(contacts: DataFrame, cells: DataFrame,
                            cell_columns: list[str] | None = None) -> DataFrame:
    """Pair every contact row with every cell.

    Each contact row is expanded in place with the (at most 144) cells; the
    only shuffle is a round-robin deal of the contact rows that keeps each
    task's output bounded.
    """
    rows, schema = collect_cells(cells, cell_columns or MATRIX_CELL_COLUMNS)
    # An input partition grows by the number of cells; deal the contacts over
    # proportionally more tasks so one task writes at most about
    # FANOUT_PER_TASK input partitions' worth of rows.
    if len(rows) > FANOUT_PER_TASK:
        splits = math.ceil(len(rows) / FANOUT_PER_TASK)
        contacts = contacts.repartition(contacts.rdd.getNumPartitions() * splits)
    return contacts.select("*", F.inline(_cells_array(rows, schema)))


def _label_key(value) -> tuple[int, bytes]:
    """Sort key of a label as Spark orders strings: NULL first, then bytes."""
    return (0, b"") if value is None else (1, str(value).encode("utf-8"))


def cell_numbers(rows: list, lead: str, rest: list[str]) -> list[dict]:
    """Per cell: all cells (M), cells with an earlier lead label (P), cells
    with the same lead label (m) and its 1-based position among those (k)."""
    order = sorted(range(len(rows)),
                   key=lambda i: [_label_key(rows[i][lead])]
                   + [_label_key(rows[i][c]) for c in rest])
    leads = [_label_key(rows[i][lead]) for i in range(len(rows))]
    numbers: list[dict] = [{} for _ in rows]
    before, position, previous = 0, 0, None
    for i in order:
        if previous is not None and leads[i] != previous:
            before += position
            position = 0
        position += 1
        previous = leads[i]
        numbers[i] = {"_cells_total": len(rows), "_cells_before": before,
                      "_cells_lead": leads.count(leads[i]), "_cell_pos": position}
    return numbers


def rank_rows(df: DataFrame, order: list[str], partitions: int | None = None,
              block_keys: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame, int, int]:
    """Collapse identical rows and rank them in ascending ``order`` (NULLs
    first), weighted by their number of copies.

    Returns one row per distinct input row with ``_copies`` (how many input
    rows it stands for) and ``_first`` (1-based position of its first copy
    among all input rows); one row per block of rows that are equal in
    ``block_keys``, the leading columns of ``order``, with its ``_block_start`` (rows before it) and
    ``_block_size``; the number of input rows; and the largest number of copies of one row.

    Copies are counted by an aggregation that combines map-side, so even a
    group of copies holding a large share of the rows costs one number.  The
    distinct rows are range-partitioned on the full key (a hot key prefix is
    split across tasks) and sorted; each row's position in its partition is
    taken in the same stage and written once to the shared checkpoint folder.
    Copies before a row within its partition are then summed partition by
    partition, and a small table of per-partition totals (one row per
    partition) turns those into global positions.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    positioned = (distinct.repartitionByRange(n_parts, *order)
                  .sortWithinPartitions(*order)
                  .withColumn("_part", F.spark_partition_id())
                  .withColumn("_pos", F.monotonically_increasing_id()
                              - F.shiftleft(F.col("_part").cast("long"), 33)))
    positioned = materialize(positioned, "ranked-rows")
    sizes = sorted((r[0], r[1], r[2]) for r in positioned.groupBy("_part")
                   .agg(F.sum("_copies"), F.max("_copies")).collect())
    starts, total = [], 0
    for part, size, _ in sizes:
        starts.append((part, total))
        total += size
    offsets = spark.createDataFrame(starts or [(0, 0)], "_part int, _start bigint")
    earlier = Window.partitionBy("_part").orderBy("_pos").rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = (positioned
              .withColumn("_before", F.coalesce(F.sum("_copies").over(earlier), F.lit(0)))
              .join(F.broadcast(offsets), "_part")
              .withColumn("_first", F.col("_start") + F.col("_before") + 1)
              .drop("_part", "_pos", "_start", "_before"))
    # blocks need no second ranking: their sums per partition, in order, place them
    pieces = positioned.groupBy("_part", *block_keys).agg(F.sum("_copies").alias("_size"), F.min("_pos").alias("_pos"))
    before = F.coalesce(F.sum("_size").over(earlier), F.lit(0))
    blocks = (pieces.withColumn("_before", before).join(F.broadcast(offsets), "_part")
              .groupBy(*[F.col(k).alias(f"_block_{k}") for k in block_keys])
              .agg(F.min(F.col("_start") + F.col("_before")).alias("_block_start"), F.sum("_size").alias("_block_size")))
    return ranked, blocks, total, max((m for _, _, m in sizes), default=0)


def locate_contacts(contacts: DataFrame, n_cells: int, block_keys: tuple[str, ...],
                    tie_keys: tuple[str, ...], rows_per_task: int) -> DataFrame:
    """Every contact row with its ``_copy`` number and the numbers of the contact side
    of the pair id, dealt over tasks of about ``rows_per_task`` pairs each."""
    spark = contacts.sparkSession
    order = [*block_keys, *tie_keys]
    ranked, blocks, n_contacts, most_copies = rank_rows(contacts, order, block_keys=block_keys)
    blocks = materialize(blocks, "matrix-blocks")
    # One row per (age, job) present; broadcast only below a checked size,
    # otherwise a shuffle join whose skewed partitions adaptive execution splits.
    if blocks.count() <= MAX_BROADCAST_BLOCKS:
        blocks = F.broadcast(blocks)
    on = [F.col(k).eqNullSafe(F.col(f"_block_{k}")) for k in block_keys]
    located = ranked.join(blocks, on).drop(*[f"_block_{k}" for k in block_keys])

    # Copies come back as rows of their own.  A large group of copies is cut
    # into chunks of at most ``chunk`` rows first.  The distinct rows (or
    # chunks) are then dealt round-robin over the tasks that expand them, so
    # every task writes about the same number of pairs, at most about
    # ``rows_per_task`` once there are enough tasks.
    chunk = max(1, rows_per_task // n_cells)
    spread = max(math.ceil(n_contacts * n_cells / rows_per_task),
                 int(spark.conf.get("spark.sql.shuffle.partitions")))
    if most_copies > chunk:
        located = located.withColumn("_chunk", F.explode(F.sequence(
            F.lit(0).cast("long"), F.floor((F.col("_copies") - 1) / chunk).cast("long"))))
        first_copy = F.col("_chunk") * chunk + 1
        last_copy = F.least((F.col("_chunk") + 1) * chunk, F.col("_copies"))
    else:
        first_copy, last_copy = F.lit(1).cast("long"), F.col("_copies")
    return (located.repartition(spread)
            .withColumn("_copy", F.explode(F.sequence(first_copy, last_copy))).drop("_chunk"))


def number_matrix(contacts: DataFrame, cells: DataFrame,
                  block_keys: tuple[str, ...] = ("age", "job"),
                  tie_keys: tuple[str, ...] = ("contact_id", "loaded_at"),
                  cell_lead: str = "campaign_type",
                  cell_rest: tuple[str, ...] = ("contact_method", "season", "day_category"),
                  cell_columns: list[str] | None = None,
                  rows_per_task: int = PAIR_ROWS_PER_TASK) -> DataFrame:
    """The matrix with ``kpi_id``: 1..N*M in ascending order of the contact's
    ``block_keys``, the cell's ``cell_lead``, the contact's ``tie_keys`` and
    the cell's ``cell_rest``.  Rows tied on all of them are identical, so their
    consecutive ids are interchangeable."""
    cols = list(dict.fromkeys((cell_columns or MATRIX_CELL_COLUMNS)
                              + [cell_lead, *cell_rest]))
    cell_rows, cell_schema = collect_cells(cells, cols)
    cell_array = _cells_array(cell_rows, cell_schema,
                              cell_numbers(cell_rows, cell_lead, list(cell_rest)))
    located = locate_contacts(contacts, max(len(cell_rows), 1), block_keys, tie_keys, rows_per_task)

    pairs = located.select("*", F.inline(cell_array))
    in_block_first = F.col("_first") - F.col("_block_start")
    kpi_id = (F.col("_block_start") * F.col("_cells_total")
              + F.col("_block_size") * F.col("_cells_before")
              + (in_block_first - 1) * F.col("_cells_lead")
              + (F.col("_cell_pos") - 1) * F.col("_copies") + F.col("_copy"))
    return (pairs.withColumn("kpi_id", kpi_id.cast("long"))
            .drop("_first", "_block_start", "_block_size", "_copies", "_copy",
                  "_cells_total", "_cells_lead", "_cell_pos", "_cells_before"))
