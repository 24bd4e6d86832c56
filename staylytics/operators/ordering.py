"""Ordered outputs: capped top-n lists, exact global ranks, and size-checked broadcasts.

* ``top_n`` keeps the first ``n`` rows of an order.  Catalyst turns ``orderBy().limit(n)`` into
  a per-partition top-n with a final merge (``TakeOrderedAndProject``), so only ``n`` rows per
  partition ever move; the rank is then numbered over those ``n`` rows.
* ``ranked`` numbers *every* row 1, 2, 3 ... in a total order without a single-partition window:
  rows are range-partitioned and sorted, materialised once in the shared checkpoint folder so
  the numbering and the per-partition counts see the same partitions, and each row's rank is
  its position inside its partition plus the number of rows in earlier partitions (a table with
  one row per partition, broadcast).
* ``running`` numbers and totals the rows of each group in order, however large a group is, and
  ``carried`` fills its gaps with the last value before them.
* ``by_key`` deals rows out by a key in tasks of bounded size.
* ``small`` and ``KeyScope`` broadcast only frames that pass a row-count check; larger ones
  join by shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylytics.session import shared_dir

# Upper bound for broadcasting a catalogue-like table (rows).
BROADCAST_ROW_LIMIT = 200_000
ROWS_AT_ONCE = 500_000  # joined or gathered by one task

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in its lower 33 bits


def top_n(df: DataFrame, n: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``rank`` column (ties broken by ``order``)."""
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def ranked(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Every row of ``df`` with its exact 1-based position in ``order`` (a total order)."""
    spark = df.sparkSession
    shared_dir(spark)  # ensures the checkpoint folder is configured
    rid = "__row_id"
    pid = "__part"
    sorted_rows = df.orderBy(*order).withColumn(rid, F.monotonically_increasing_id())
    sorted_rows = sorted_rows.checkpoint(eager=True)
    sorted_rows = sorted_rows.withColumn(pid, F.shiftright(F.col(rid), _LOCAL_BITS))
    counts = sorted_rows.groupBy(pid).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        pid,
        (F.sum("__n").over(Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1))).alias("__offset"),
    )
    local = F.col(rid) - F.shiftleft(F.col(pid), _LOCAL_BITS)
    out = sorted_rows.join(F.broadcast(offsets), pid, "left").withColumn(
        rank_col, (F.coalesce(F.col("__offset"), F.lit(0)) + local + F.lit(1)).cast("bigint")
    )
    return out.drop(rid, pid, "__offset")


def running(df: DataFrame, key: str, order: list[Column], amount: str) -> DataFrame:
    """Each row's ``position`` (from 1) and ``total`` of ``amount`` so far among the rows of its ``key``.

    Rows are range-partitioned by key and ``order`` (a total order within a key), so a key with
    very many rows spreads over several partitions.  Windows run inside a partition; what a key
    gathered in earlier partitions is added from one small row per key and partition.
    """
    shared_dir(df.sparkSession)  # ensures the checkpoint folder is configured
    part = "__part"
    rows = df.orderBy(key, *order).withColumn(part, F.spark_partition_id()).checkpoint(eager=True)
    earlier = Window.partitionBy(key).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(part, key).agg(F.count(F.lit(1)).alias("__n"), F.sum(amount).alias("__sum")).select(
        part, key, F.sum("__n").over(earlier).alias("__n"), F.sum("__sum").over(earlier).alias("__sum"))
    so_far = Window.partitionBy(part, key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = rows.withColumn("position", F.row_number().over(Window.partitionBy(part, key).orderBy(*order))).withColumn(
        "total", F.sum(amount).over(so_far))
    return local.join(before, [part, key]).withColumns({
        "position": F.col("position") + F.coalesce("__n", F.lit(0)),
        "total": F.col("total") + F.coalesce("__sum", F.lit(0)),
    }).drop(part, "__n", "__sum")


def carried(df: DataFrame, key: str, order: list[Column], columns: list[str]) -> DataFrame:
    """Each row with null ``columns`` filled from the last earlier row of its ``key`` that has a value.

    ``order`` is a total order within a key.  Rows are spread like those of ``running``: what a key
    last held in earlier partitions comes from one small row per key and partition.
    """
    shared_dir(df.sparkSession)  # ensures the checkpoint folder is configured
    part, place = "__part", "__place"
    rows = df.orderBy(key, *order).withColumn(place, F.monotonically_increasing_id()).checkpoint(eager=True)
    rows = rows.withColumn(part, F.shiftright(place, _LOCAL_BITS))
    earlier = Window.partitionBy(key).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy(part, key).orderBy(place).rowsBetween(Window.unboundedPreceding, 0)
    held = lambda c: F.max(F.when(F.col(c).isNotNull(), F.struct(F.col(place), F.col(c).alias("value"))))
    before = rows.groupBy(part, key).agg(*[held(c).alias(f"__{c}") for c in columns]).select(
        part, key, *[F.last(f"__{c}", ignorenulls=True).over(earlier).alias(f"__{c}") for c in columns])
    local = rows.withColumns({c: F.last(c, ignorenulls=True).over(so_far) for c in columns}).join(before, [part, key])
    return local.withColumns({c: F.coalesce(F.col(c), F.col(f"__{c}.value")) for c in columns}).drop(part, place, *[f"__{c}" for c in columns])


def small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast-hint ``df`` only when it holds at most ``max_rows`` rows.

    Used for catalogues (room types, services, payment methods, rooms) and for the key sets of
    accepted command outcomes.  The check reads at most
    ``max_rows + 1`` rows; a larger table is returned unhinted and joins by shuffle.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def by_key(df: DataFrame, key: str, rows_at_once: int = ROWS_AT_ONCE) -> DataFrame:
    """``df`` partitioned by ``key`` for joins and sums, in tasks of about ``rows_at_once`` rows at most.

    Adaptive execution merges partitions until there are about as many as cores, so a task's memory would grow with the
    table.  Where that is too much for a task, the number of partitions is fixed.  ``df`` is counted for that, so it should
    be cheap to read.
    """
    spark = df.sparkSession
    tasks = -(-df.count() // rows_at_once)
    if tasks <= spark.sparkContext.defaultParallelism:
        return df.repartition(key)
    return df.repartition(max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), key)


class KeyScope:
    """Restricts large tables to the keys a (usually small) frame of requests names.

    ``frame`` is materialised once in the shared folder (use ``scope.frame`` downstream), and
    one size check of it decides for all its keys: when it holds at most ``max_rows``
    rows, every key set drawn from it is broadcast and a lookup becomes a broadcast semi join,
    so the large table is only scanned and filtered, never shuffled.  Otherwise the semi joins
    shuffle like any join.  Key sets drawn from rows found by unique keys (``bounded=True``)
    inherit the bound.
    """

    def __init__(self, frame: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT):
        shared_dir(frame.sparkSession)
        # evaluated once: the key sets and the caller's joins all read the materialised rows
        self.frame = frame.checkpoint(eager=True)
        self.is_small = self.frame.limit(max_rows + 1).count() <= max_rows

    def keys(self, col: str, as_name: str | None = None, source: DataFrame | None = None,
             bounded: bool = True) -> DataFrame:
        name = as_name or col
        src = self.frame if source is None else source
        k = src.select(F.col(col).alias(name)).where(F.col(name).isNotNull()).distinct()
        return F.broadcast(k) if (self.is_small and bounded) else k

    def restrict(self, table: DataFrame, col: str, table_col: str | None = None, source: DataFrame | None = None,
                 bounded: bool = True) -> DataFrame:
        """Rows of ``table`` whose ``table_col`` is among the ``col`` values of the frame."""
        tc = table_col or col
        keys = self.keys(col, tc, source, bounded)
        if self.is_small and bounded:
            return table.join(keys, tc, "left_semi")
        return by_key(table, tc).join(keys, tc).select(*table.columns)  # a semi join would move ahead of the partitioning
