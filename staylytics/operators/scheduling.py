"""Greedy conflict resolution of room requests, distributed and exact.

Rule: per room, requests are taken in ``(arrival, request_id)`` order; a request is accepted
when it arrives on or after the departure of the last accepted one.  Because an accepted stay
always departs after it arrives, the accepted requests form a chain: the room's first request,
then its *successor* (the first request arriving on or after its departure), then that one's
successor, and so on.

1. **Successors** are an as-of lookup.  Requests are placed in (room, date bucket) partitions; a
   running ``last(ignorenulls)`` window over each partition, in descending date order, finds the
   first request at or after each departure inside the bucket.  When the bucket holds none, the
   first request of the next non-empty later bucket comes from a table with one row per
   (room, bucket).  A room with a huge share of requests is thereby split across its buckets.
2. **The chain from each room's first request** is found by pointer doubling: with ``J`` the
   successor map, the reached set ``S`` grows as ``S ∪ J(S)`` while ``J`` becomes ``J∘J``, so
   ``log2`` of the longest chain rounds of joins suffice.  Each round's tables are checkpointed
   in the shared folder to keep plans short.

No group of requests is ever collected into one row, task or the driver.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylytics.session import shared_dir

BUCKET_DAYS = 32


def _bucket(col: str, days: int):
    return F.floor(F.datediff(F.col(col), F.lit(date(1970, 1, 1))) / days).cast("bigint")


def successors(candidates: DataFrame, bucket_days: int = BUCKET_DAYS) -> DataFrame:
    """Per request: ``next_id``, the first request of the same room (by arrival, request_id)
    arriving on or after its departure, or null.  Input: request_id, room_id, arrival, departure."""
    c = candidates.select("request_id", "room_id", "arrival", "departure")
    targets = c.select("room_id", _bucket("arrival", bucket_days).alias("bucket"), F.col("arrival").alias("d"),
                       F.lit(1).alias("kind"), F.col("request_id").alias("target"),
                       F.lit(None).cast("bigint").alias("probe"))
    probes = c.select("room_id", _bucket("departure", bucket_days).alias("bucket"), F.col("departure").alias("d"),
                      F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("target"),
                      F.col("request_id").alias("probe"))
    # descending (date, kind, target): at one date targets precede probes, the smallest id last
    inside = Window.partitionBy("room_id", "bucket").orderBy(
        F.col("d").desc(), F.col("kind").desc(), F.col("target").desc_nulls_last()
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = (
        targets.unionByName(probes)
        .withColumn("local_next", F.last("target", ignorenulls=True).over(inside))
        .where(F.col("kind") == 0)
        .select("room_id", "bucket", "probe", "local_next")
    )
    firsts = targets.groupBy("room_id", "bucket").agg(F.min(F.struct("d", "target")).getField("target").alias("first"))
    probe_buckets = probes.select("room_id", "bucket").distinct()
    # first request of the nearest strictly later bucket: at equal bucket the probe row comes first
    later = Window.partitionBy("room_id").orderBy(F.col("bucket").desc(), F.col("kind").asc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carry = (
        firsts.select("room_id", "bucket", F.lit(1).alias("kind"), "first")
        .unionByName(probe_buckets.select("room_id", "bucket", F.lit(0).alias("kind"),
                                          F.lit(None).cast("bigint").alias("first")))
        .withColumn("later_first", F.last("first", ignorenulls=True).over(later))
        .where(F.col("kind") == 0)
        .select("room_id", "bucket", "later_first")
    )
    return local.join(carry, ["room_id", "bucket"], "left").select(
        F.col("probe").alias("request_id"), F.coalesce("local_next", "later_first").alias("next_id"))


def greedy_room_schedule(candidates: DataFrame, bucket_days: int = BUCKET_DAYS) -> DataFrame:
    """Accepted request ids (column ``request_id``) of the greedy per-room rule."""
    spark = candidates.sparkSession
    shared_dir(spark)
    # evaluate the (possibly long) lineage of the candidates once
    candidates = candidates.select("request_id", "room_id", "arrival", "departure").checkpoint(eager=True)
    jump = successors(candidates, bucket_days).where(F.col("next_id").isNotNull()).checkpoint(eager=True)
    reached = candidates.groupBy("room_id").agg(
        F.min(F.struct("arrival", "request_id")).getField("request_id").alias("request_id")
    ).select("request_id").checkpoint(eager=True)
    while not jump.isEmpty():
        step = reached.join(jump, "request_id", "inner").select(F.col("next_id").alias("request_id"))
        reached = reached.unionByName(step).distinct().checkpoint(eager=True)
        jump = jump.alias("a").join(jump.alias("b"), F.col("a.next_id") == F.col("b.request_id"), "inner").select(
            F.col("a.request_id").alias("request_id"), F.col("b.next_id").alias("next_id")).checkpoint(eager=True)
    return reached
