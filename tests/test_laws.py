"""Invariants, exact ranking, brute-force pair checks, streams and sinks."""

from __future__ import annotations

import datetime as dt
import functools
import glob
import os
import random

import pandas as pd
from pyspark.sql import functions as F

from staylytics.operators import billing, ordering
from staylytics.operators.ordering import ranked
from staylytics.plans import commands as command_jobs
from staylytics.plans import finance, storage, streams
from staylytics.sources.schemas import SCHEMAS
from staylytics.sources.tables import read_table
from staylytics.streaming.request_stream import RequestIntakeSink, start_request_intake_stream
from staylytics.streaming.workflow_stream import start_workflow_status_stream, workflow_status_table
from tests.conftest import data_dir
from tests.helpers import assert_same, duckdb_over
from staylytics.operators.workflow import WORKFLOW_STATUS_SQL
from staylytics.streaming.checkout_stream import UNPAID_CHECKOUTS_SQL
from staylytics.streaming.request_stream import REQUEST_COUNTS_SQL


def test_ranked_numbers_every_row_in_order(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.choice([None, rnd.randint(0, 50)])) for i in range(5000)]
    df = spark.createDataFrame(rows, "id bigint, v bigint").repartition(13)
    got = ranked(df, [F.col("v").desc_nulls_last(), F.col("id").desc()]).toPandas()
    expected = pd.DataFrame(rows, columns=["id", "v"]).sort_values(["v", "id"], ascending=False, na_position="last")
    assert list(got.sort_values("rank")["id"]) == list(expected["id"])
    assert sorted(got["rank"]) == list(range(1, 5001))


def test_totals_of_many_lines_are_summed_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(billing, "by_key", functools.partial(ordering.by_key, rows_at_once=50))
    lines = spark.range(2000).selectExpr("id % 500 AS invoice_id", "id AS line_no", "'room' AS kind", "cast(1 AS decimal(18,2)) AS amount")
    some = spark.range(400).selectExpr("id AS invoice_id")
    totals = billing.line_totals(lines.union(lines), some)
    assert totals.rdd.getNumPartitions() == 80
    assert sorted((r["invoice_id"], int(r["room_total"])) for r in totals.collect()) == [(i, 4) for i in range(400)]


def test_tables_named_by_many_requests_are_looked_up_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(ordering, "by_key", functools.partial(ordering.by_key, rows_at_once=50), raising=False)
    scope = ordering.KeyScope(spark.range(0, 1000, 2).selectExpr("id AS booking_id").union(spark.sql("SELECT 2L")), max_rows=10)
    found = scope.restrict(spark.range(1000).selectExpr("id * 3 AS v", "id AS booking_id"), "booking_id")
    assert found.rdd.getNumPartitions() == 20
    assert sorted(map(tuple, found.collect())) == [(3 * i, i) for i in range(0, 1000, 2)]


def test_summary_laws(spark):
    base = data_dir("sf0.001")
    s = finance.invoice_summary(spark, base)
    assert s.where(F.col("amount_due") != F.col("amount_paid") + F.col("balance")).count() == 0
    kpi = finance.invoice_kpis(spark, base).first()
    months = finance.revenue_by_month(spark, base).agg(F.sum("amount_due")).first()[0]
    dated = s.where(F.col("issued_at").isNotNull()).agg(F.sum("amount_due")).first()[0]
    assert months == dated and kpi["total_due"] >= dated
    report = finance.revenue_report(spark, base, 2024)
    assert report.where(F.col("billed") != F.col("collected") + F.col("outstanding")).count() == 0


def test_free_rooms_never_exceed_total(spark):
    from staylytics.plans import rooms
    df = rooms.free_rooms_by_night(spark, data_dir("sf0.001"))
    assert df.where(F.col("free_rooms") > F.col("total_rooms")).count() == 0
    assert df.select("night").distinct().count() == 30


def test_commands_account_for_every_request(spark, scratch):
    base = data_dir("odd")
    out = command_jobs.create_customers(spark, base, out_dir=f"{scratch}/c")
    distinct = read_table(spark, base, "requests").where(F.col("command") == "create_customer") \
        .select("request_id").distinct().count()
    assert out.count() == distinct
    appended = spark.read.parquet(f"{scratch}/c/customers_appended").count()
    rejected = spark.read.parquet(f"{scratch}/c/rejected").count()
    assert appended + rejected == distinct


def test_write_batch_retry_is_idempotent(spark, scratch):
    base = data_dir("odd")
    target = f"{scratch}/batches"
    first = storage.write_batch(spark, base, target).count()
    again = storage.write_batch(spark, base, target)
    assert again.count() == first == again.select("request_id").distinct().count()


def test_json_roundtrip_is_lossless(spark, scratch):
    base = data_dir("odd")
    back = storage.json_roundtrip(spark, base, f"{scratch}/json")
    src = read_table(spark, base, "workflow_events")
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_load_hotel_tables_accounts_for_every_row(spark, scratch):
    stats = storage.load_hotel_tables(spark, data_dir("odd"), out_dir=f"{scratch}/load")
    bad = stats.where(F.col("rows_read") != F.col("duplicates_dropped") + F.col("rows_quarantined")
                      + F.col("rows_written"))
    assert stats.count() == 13 and bad.count() == 0
    first = sorted(map(tuple, stats.collect()))
    again = storage.load_hotel_tables(spark, data_dir("odd"), out_dir=f"{scratch}/load")
    assert sorted(map(tuple, again.collect())) == first


def _split_into_files(spark, base, table, folder, parts, seed):
    """Write a table as several files in a shuffled order (late rows in later files)."""
    df = read_table(spark, base, table).withColumn("_r", F.rand(seed))
    for i in range(parts):
        chunk = df.where((F.col("_r") >= i / parts) & (F.col("_r") < (i + 1) / parts)).drop("_r")
        chunk.coalesce(1).write.mode("overwrite").parquet(f"{folder}/_tmp{i}")
        (src,) = glob.glob(f"{folder}/_tmp{i}/part-*.parquet")
        os.rename(src, f"{folder}/{table}-{i:03d}.parquet")


def test_workflow_stream_equals_batch_across_restart(spark, scratch):
    base = data_dir("odd")
    src = f"{scratch}/src"
    os.makedirs(src)
    _split_into_files(spark, base, "workflow_events", src, 6, 11)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    # first run sees only some files, then stops; the restart resumes from the checkpoint
    q = start_workflow_status_stream(spark, src, out, ckpt, max_files_per_trigger=1,
                                     file_glob="workflow_events-00[0-2].parquet")
    q.awaitTermination()
    q = start_workflow_status_stream(spark, src, out, ckpt, max_files_per_trigger=2,
                                     file_glob="workflow_events-*.parquet")
    q.awaitTermination()
    assert_same(workflow_status_table(spark, out).toPandas(), duckdb_over(base).execute(WORKFLOW_STATUS_SQL).df())


def test_request_stream_counts_each_request_once_across_restart(spark, scratch):
    base = data_dir("odd")
    src = f"{scratch}/src"
    os.makedirs(src)
    _split_into_files(spark, base, "requests", src, 5, 5)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    q = start_request_intake_stream(spark, src, out, ckpt, max_files_per_trigger=1, file_glob="requests-00[0-1].parquet")
    q.awaitTermination()
    q = start_request_intake_stream(spark, src, out, ckpt, max_files_per_trigger=1, file_glob="requests-*.parquet")
    q.awaitTermination()
    assert_same(RequestIntakeSink(out).counts(spark).toPandas(), duckdb_over(base).execute(REQUEST_COUNTS_SQL).df())


def test_streams_read_tables_stored_as_folders(spark, scratch):
    base = data_dir("odd")
    for table in ("workflow_events", "requests"):
        read_table(spark, base, table).repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    for job, rows in ((streams.stream_workflow_status, WORKFLOW_STATUS_SQL), (streams.stream_request_intake, REQUEST_COUNTS_SQL),
                      (streams.stream_unpaid_checkouts, UNPAID_CHECKOUTS_SQL)):
        assert_same(job(spark, scratch).toPandas(), duckdb_over(base).execute(rows).df())


def test_streams_without_files_give_empty_tables(spark, scratch):
    for job, table in ((streams.stream_workflow_status, "workflow_events"), (streams.stream_request_intake, "requests")):
        os.makedirs(f"{scratch}/{table}.parquet")
        assert job(spark, scratch).count() == 0


def _greedy(rows):
    accepted, last = set(), {}
    for rid, room, arr, dep in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        if room not in last or arr >= last[room]:
            accepted.add(rid)
            last[room] = dep
    return accepted


def test_room_schedule_matches_sequential_greedy(spark):
    from staylytics.operators.scheduling import greedy_room_schedule
    rnd = random.Random(21)
    rows = []
    for rid in range(1, 1500):
        room = 1 if rnd.random() < 0.4 else rnd.randint(2, 30)  # room 1 is a hot key
        arr = dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 400))
        rows.append((rid, room, arr, arr + dt.timedelta(days=rnd.choice([1, 1, 2, 3, 7, 45]))))
    df = spark.createDataFrame(rows, "request_id bigint, room_id bigint, arrival date, departure date")
    got = {r["request_id"] for r in greedy_room_schedule(df, bucket_days=16).collect()}
    assert got == _greedy(rows)


def test_updates_merge_into_the_current_table(spark, scratch):
    from staylytics.operators.commands import apply_updates
    base = data_dir("sf0.001")
    out = command_jobs.check_in(spark, base, out_dir=f"{scratch}/in")
    accepted = out.where(F.col("outcome") == "accepted")
    updates = spark.read.parquet(f"{scratch}/in/assignments_updates")
    assert updates.count() == accepted.count()
    before = read_table(spark, base, "assignments")
    merged = apply_updates(before, updates, "assignment_id")
    assert merged.count() == before.count()
    stamped = merged.join(accepted.select("assignment_id", F.col("checked_in_at").alias("_t")), "assignment_id")
    assert stamped.where((F.col("status") != "checked_in") | (F.col("checked_in_at") != F.col("_t"))).count() == 0
    untouched = merged.join(accepted, "assignment_id", "left_anti").exceptAll(
        before.join(accepted, "assignment_id", "left_anti"))
    assert untouched.count() == 0
