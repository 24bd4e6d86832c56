"""Positions and running totals when one key's rows spread over several partitions."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import functions as F

from staylytics.operators.ordering import running


def test_hot_key_is_totalled_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(2000).select(F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(7).alias("key"), "id",
                                        (F.col("id") % 13 - 5).cast("decimal(18,2)").alias("amount"))
        got = running(rows, "key", [F.col("id").desc()], "amount").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    hot = sorted((r for r in got if r["key"] == 7), key=lambda r: r["position"])
    assert len(got) == 2000 and [r["position"] for r in hot] == list(range(1, 1801))
    assert [r["id"] for r in hot] == sorted((r["id"] for r in hot), reverse=True)
    assert [r["total"] for r in hot] == list(accumulate(r["amount"] for r in hot))
    assert all(r["position"] == 1 and r["total"] == r["amount"] for r in got if r["key"] != 7)
