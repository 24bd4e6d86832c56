"""The daily desk runner on a small made-up input: effects of one day are visible the next."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal as D

from staylytics.plans.desk_batches import apply_desk_requests
from staylytics.sources.schemas import SCHEMAS


def _write(spark, base, table, rows):
    cols = SCHEMAS[table].fieldNames()
    spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], SCHEMAS[table]) \
        .coalesce(1).write.parquet(f"{base}/{table}.parquet")


def test_days_apply_in_order_and_rerun_skips_committed_days(spark, scratch):
    base = f"{scratch}/tables"
    # a made-up hotel: one guest, one standard room, no bookings yet
    _write(spark, base, "customers", [{"customer_id": 1, "full_name": "Guest One"}])
    _write(spark, base, "rooms", [{"room_id": 1, "room_code": "R1", "room_type_id": 1}])
    _write(spark, base, "room_types", [{"room_type_id": 1, "room_type_name": "Standard", "max_guests": 2,
                                        "list_price": D("600000")}])
    _write(spark, base, "payment_methods", [{"method_id": 1, "method_name": "Cash", "is_cash": True,
                                             "requires_txn_code": False}])
    _write(spark, base, "services", [{"service_id": 1, "service_name": "Breakfast", "list_price": D("100000")}])
    for table in ("bookings", "booking_lines", "assignments", "invoices", "invoice_lines", "payments",
                  "workflow_events"):
        _write(spark, base, table, [])
    t0 = dt.datetime(2024, 12, 1, 9, 0)
    made_up = [
        (1, 20241201, "create_customer", {"full_name": " New Guest ", "phone": "0900000000"}),
        (2, 20241201, "create_booking", {"code": "T1", "customer_id": "1", "arrival": "2024-12-10",
                                         "departure": "2024-12-12", "room_type_id": "1", "adults": "1"}),
        (3, 20241202, "assign_room", {"line_id": "2", "room_id": "1"}),
        (4, 20241202, "check_in", {"assignment_id": "3", "at": ""}),
        (5, 20241202, "create_invoice", {"booking_id": "2"}),
    ]
    _write(spark, base, "requests", [
        {"request_id": rid, "batch_id": batch, "requested_at": t0 + dt.timedelta(days=rid // 3, minutes=rid),
         "user_name": "desk01", "roles": ["role_letan"], "command": cmd, "payload": json.dumps(p)}
        for rid, batch, cmd, p in made_up])
    out = f"{scratch}/run"
    first = {r["request_id"]: (r["command"], r["outcome"], r["reason"], r["batch_id"])
             for r in apply_desk_requests(spark, base, out).collect()}
    assert first == {
        1: ("create_customer", "accepted", None, 20241201),
        2: ("create_booking", "accepted", None, 20241201),
        3: ("assign_room", "accepted", None, 20241202),
        4: ("check_in", "accepted", None, 20241202),
        5: ("create_invoice", "accepted", None, 20241202),
    }
    again = {r["request_id"]: (r["command"], r["outcome"], r["reason"], r["batch_id"])
             for r in apply_desk_requests(spark, base, out).collect()}
    assert again == first
