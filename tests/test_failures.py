"""Streams and writers that stop midway, fail to read, or meet absurd form values."""

from __future__ import annotations

import json
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from staylytics.operators import commands
from staylytics.plans import guests
from staylytics.sources.sinks import RunWriter, committed_rows, read_if_written
from staylytics.sources.tables import HotelTables
from staylytics.streaming.request_stream import RequestIntakeSink
from tests.conftest import data_dir


def test_replay_after_a_stop_between_the_two_writes_completes_the_counts(spark, scratch):
    requests = HotelTables(spark, data_dir("sf0.001")).requests
    RequestIntakeSink(f"{scratch}/whole")(requests, 0)
    stopped = RequestIntakeSink(f"{scratch}/stopped")
    requests.distinct().write.partitionBy("batch_id").parquet(stopped.requests_path)  # stored, but not counted yet
    stopped(requests, 0)
    expected = RequestIntakeSink(f"{scratch}/whole").counts(spark)
    assert expected.exceptAll(stopped.counts(spark)).count() == 0
    assert stopped.counts(spark).agg(F.sum("requests")).first()[0] == requests.distinct().count()


def test_only_a_missing_table_counts_as_never_written(spark, scratch):
    assert read_if_written(spark, f"{scratch}/nothing", "a int") is None
    os.makedirs(f"{scratch}/broken")
    with open(f"{scratch}/broken/part-0.parquet", "w") as f:
        f.write("made up for the test: no Parquet file")
    with pytest.raises(Exception):
        read_if_written(spark, f"{scratch}/broken", "a int").collect()


def test_huge_booking_values_give_one_outcome_each(spark):
    # made-up form values
    base = {"code": "", "customer_id": "1", "source_id": "1", "staff_id": "1", "arrival": "2024-12-10", "departure": "2024-12-12",
            "note": "", "room_type_id": "1", "adults": "1", "children": "0", "rate": "100", "discount": "0"}
    odd = [{}, {"adults": "9223372036854775807", "children": "1"}, {"rate": "9999999999999999"}, {"discount": "9999999999999999"},
           {"adults": "-9223372036854775808", "children": "-9223372036854775808"}]
    rows = [(n, 1, datetime(2024, 12, 1), "x", ["role_LeTan"], "create_booking", json.dumps({**base, **o})) for n, o in enumerate(odd)]
    t = HotelTables(spark, data_dir("sf0.001"))
    requests = spark.createDataFrame(rows, t.requests.schema)
    out = {r["request_id"]: r for r in commands.create_bookings(requests, t.customers, t.room_types, t.bookings, t.booking_lines).collect()}
    assert sorted(out) == [0, 1, 2, 3, 4]
    assert out[0]["outcome"] == "accepted" and out[1]["reason"] == "over_capacity" and out[2]["quote"] is None and out[3]["quote"] == 0


def test_audit_table_grows_only_by_new_requests_and_uncommitted_runs_stay_unseen(spark, scratch):
    first = guests.audit_trail(spark, data_dir("sf0.001"), f"{scratch}/audit").count()
    assert guests.audit_trail(spark, data_dir("sf0.001"), f"{scratch}/audit").count() == first
    table = spark.range(2)
    runs = [RunWriter(spark, f"{scratch}/run{k}") for k in range(2)]
    for run in runs:
        run.write("rows", spark.range(3))
    runs[0].commit()
    assert committed_rows(table, [r.run_dir for r in runs], "rows").count() == 5
