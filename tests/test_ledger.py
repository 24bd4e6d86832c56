"""What settles what, late desk events, and helpers that work across partition borders."""

from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from staylytics.operators.ordering import carried
from staylytics.plans import finance, streams
from staylytics.sources.schemas import SCHEMAS
from staylytics.sources.sinks import by_partition
from staylytics.sources.tables import read_table
from staylytics.streaming.checkout_stream import UnpaidCheckoutSink, start_unpaid_checkout_stream
from tests.conftest import data_dir


@pytest.fixture()
def spread(spark):
    """Keep small partitions apart, as large ones are."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


def test_values_are_carried_over_partition_borders(spark, spread):
    draw = random.Random(4)
    rows = [(1 if k % 3 else k, k, draw.choice([None] * 700 + [k]), draw.choice([None, f"v{k}"])) for k in range(6000)]
    found = {r["at"]: (r["rare"], r["often"]) for r in carried(
        spark.createDataFrame(rows, "key long, at long, rare long, often string").repartition(7), "key", [F.col("at")], ["rare", "often"]).collect()}
    last: dict[int, list] = {}
    for key, at, *values in rows:
        last[key] = [new if new is not None else old for new, old in zip(values, last.get(key, [None, None]))]
        assert found[at] == tuple(last[key])
    assert len(found) == len(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_allocations_add_up_to_claims_and_money(spark, spread, folder):
    parts = finance.payment_allocation(spark, data_dir(folder)).toPandas()
    entries = finance.guest_statements(spark, data_dir(folder)).where("amount <> 0").toPandas()
    assert (parts["amount"] > 0).all()
    for side, sign in (("claim", 1), ("money", -1)):
        sums = parts.dropna(subset=[f"{side}_id"]).groupby([f"{side}_entry", f"{side}_id"])["amount"].sum()
        expected = entries[entries["amount"] * sign > 0].set_index(["entry", "entry_id"])["amount"] * sign
        assert sums.to_dict() == expected.to_dict()
    assert not set(parts[parts["money_id"].isna()]["customer_id"]) & set(parts[parts["claim_id"].isna()]["customer_id"])


def test_revenue_is_the_same_at_every_level(spark):
    cube = finance.revenue_cube(spark, data_dir("sf0.001"))
    totals = {r["total"] for r in cube.groupBy("by_month", "by_room_type", "by_source").agg(F.sum("revenue").alias("total")).collect()}
    assert len(totals) == 1 and totals.pop() > Decimal(0)


def test_late_events_withdraw_a_reported_checkout(spark, scratch):
    day = lambda d: f"TIMESTAMP_NTZ '2024-12-{d:02} 10:00:00'"
    # made-up desk events: event, time, step, stay, invoice
    event = lambda i, d, step, stay, invoice="NULL": spark.sql(
        f"SELECT {i}L event_id, {day(d)} ts, 1L workflow_id, '{step}' step, NULL booking_id, {stay} assignment_id, {invoice} invoice_id, '{{}}' payload"
    ).select(*[F.col(c).cast(SCHEMAS["workflow_events"][c].dataType) for c in SCHEMAS["workflow_events"].fieldNames()])
    sink = UnpaidCheckoutSink(scratch, buckets=3)
    found = lambda: {r["event_id"]: (r["invoice_id"], r["finding"]) for r in sink.findings(spark).collect()}
    assert found() == {}
    sink(event(10, 9, " CheckOut ", "7L").union(event(11, 9, "checkout", "NULL")), 0)
    assert found() == {10: (None, "no_charge"), 11: (None, "no_charge")}
    sink(event(12, 5, "room_charge", "7L", "70L").union(event(13, 10, "payment", "NULL", "70L")), 1)  # paid after leaving
    assert found() == {10: (70, "no_payment"), 11: (None, "no_charge")}
    paid = event(14, 8, "payment", "NULL", "70L")
    sink(paid.union(paid), 2)
    assert found() == {11: (None, "no_charge")}
    sink(event(15, 7, "room_charge", "7L", "71L"), 3)  # the stay's own invoice is another one
    sink(event(15, 7, "room_charge", "7L", "71L"), 3)  # replayed
    assert found() == {10: (71, "no_payment"), 11: (None, "no_charge")}


def test_unpaid_checkouts_do_not_depend_on_the_order_of_arrival(spark, scratch):
    events = read_table(spark, data_dir("sf0.001"), "workflow_events")
    expected = streams.stream_unpaid_checkouts(spark, data_dir("sf0.001"))
    for part in range(3):
        events.where(F.pmod(F.xxhash64("event_id"), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        start_unpaid_checkout_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()  # goes on where it stopped
    found = UnpaidCheckoutSink(f"{scratch}/out").findings(spark)
    assert expected.count() > 0 and expected.exceptAll(found).count() == found.exceptAll(expected).count() == 0


def test_a_large_partition_is_written_by_several_tasks(spark, spread):
    rows = spark.range(4000).select("id", F.when(F.col("id") < 3000, 0).otherwise(F.col("id") % 5).alias("bucket"))
    dealt = by_partition(rows, "bucket", rows_per_task=500).withColumn("task", F.spark_partition_id()).select("bucket", "task").distinct().collect()
    tasks = Counter(r["bucket"] for r in dealt)
    assert tasks[0] > 2 and all(n == 1 for bucket, n in tasks.items() if bucket)
