"""Hand-worked cases on small rows built by the tests, including odd rows (nulls, copies)."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from staylytics.operators import billing, catalog, commands, customers, search, stays, workflow
from staylytics.sources.schemas import SCHEMAS

T0 = dt.datetime(2024, 1, 10, 9, 0)


def frame(spark, table, rows):
    """Rows as dicts; missing columns are null."""
    cols = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], SCHEMAS[table])


def requests(spark, command, payloads, start_id=1):
    """Desk requests made up for the tests: one desk user, one day, the given form payloads."""
    return frame(spark, "requests", [
        {"request_id": start_id + i, "batch_id": 20241201, "requested_at": T0 + dt.timedelta(minutes=i),
         "user_name": "desk01", "roles": ["role_letan"], "command": command, "payload": json.dumps(p)}
        for i, p in enumerate(payloads)])


def test_booking_quotes_discount_once_per_stay_and_clamp(spark):
    bookings = frame(spark, "bookings", [
        {"booking_id": 1, "booking_code": "A", "customer_id": 1, "arrival": dt.date(2024, 1, 1),
         "departure": dt.date(2024, 1, 4)},
        {"booking_id": 2, "booking_code": "B", "customer_id": 1, "arrival": dt.date(2024, 1, 1),
         "departure": dt.date(2024, 1, 2)},
        {"booking_id": 3, "booking_code": "C", "customer_id": 1, "arrival": dt.date(2024, 1, 5),
         "departure": dt.date(2024, 1, 5)},
    ])
    lines = frame(spark, "booking_lines", [
        {"line_id": 1, "booking_id": 1, "room_type_id": 3, "adults": 2, "nightly_rate": D("950000"),
         "discount": D("100000")},
        {"line_id": 2, "booking_id": 2, "room_type_id": 1, "adults": 1, "nightly_rate": D("600000"),
         "discount": D("700000")},
        {"line_id": 3, "booking_id": 3, "room_type_id": 99, "adults": 1},
    ])
    types = frame(spark, "room_types", [{"room_type_id": 3, "room_type_name": "Deluxe"}])
    got = {r["line_id"]: r for r in billing.booking_quotes(lines, bookings, types).collect()}
    assert got[1]["quote"] == D("2750000.00")
    assert got[2]["quote"] == D("0.00")
    assert got[3]["nights"] == 0 and got[3]["quote"] == D("0.00") and got[3]["expected_charge"] is None
    assert got[3]["rate"] == D("600000.00")  # unknown type: floor price


def summary_rows(spark, balances):
    rows = [(i + 1, f"INV{i}", None, T0 - dt.timedelta(days=i), D(0), D(0), D(0), D(0),
             None if b is None else D(b), "unpaid") for i, b in enumerate(balances)]
    schema = ("invoice_id bigint, invoice_no string, booking_code string, issued_at timestamp_ntz, "
              "room_total decimal(18,2), service_total decimal(18,2), amount_due decimal(18,2), "
              "amount_paid decimal(18,2), balance decimal(18,2), status string")
    return spark.createDataFrame(rows, schema)


def test_open_debts_keeps_only_positive_balances(spark):
    got = billing.open_debts(summary_rows(spark, [None, 0, -5, 10])).collect()
    assert [(r["invoice_id"], r["rank"]) for r in got] == [(4, 1)]


def test_suggested_payment_floors_and_defaults(spark):
    got = {r["invoice_id"]: r["suggested"] for r in billing.suggested_payments(summary_rows(spark, [-5, 250000, None])).collect()}
    assert got == {1: D("0.00"), 2: D("250000.00"), 3: D("100000.00")}


def test_invoice_summary_does_not_multiply_lines_by_payments(spark):
    inv = frame(spark, "invoices", [{"invoice_id": 1, "invoice_no": "I1", "booking_id": 9, "issued_at": T0}])
    lines = frame(spark, "invoice_lines", [
        {"invoice_id": 1, "line_no": 1, "assignment_id": 1, "kind": "room", "quantity": 1, "amount": D(100)},
        {"invoice_id": 1, "line_no": 2, "assignment_id": 1, "kind": " Service ", "quantity": 1, "amount": D(50)},
        {"invoice_id": 1, "line_no": 2, "assignment_id": 1, "kind": " Service ", "quantity": 1, "amount": D(50)},
    ])
    pays = frame(spark, "payments", [
        {"payment_id": 1, "invoice_id": 1, "method_id": 1, "amount": D(30), "paid_at": T0},
        {"payment_id": 2, "invoice_id": 1, "method_id": 1, "amount": D(30), "paid_at": T0},
        {"payment_id": 2, "invoice_id": 1, "method_id": 1, "amount": D(30), "paid_at": T0},
    ])
    books = frame(spark, "bookings", [])
    (r,) = billing.invoice_summary(inv, lines, pays, books).collect()
    assert (r["amount_due"], r["amount_paid"], r["balance"], r["status"]) == (D("150.00"), D("60.00"), D("90.00"),
                                                                              "partial")
    assert r["booking_code"] is None


def test_revenue_report_counts_collections_in_issue_month(spark):
    inv = frame(spark, "invoices", [{"invoice_id": 1, "invoice_no": "I1", "booking_id": 1,
                                     "issued_at": dt.datetime(2024, 1, 31, 23, 0)}])
    lines = frame(spark, "invoice_lines", [{"invoice_id": 1, "line_no": 1, "assignment_id": 1, "kind": "room",
                                            "quantity": 1, "amount": D(100)}])
    pays = frame(spark, "payments", [{"payment_id": 1, "invoice_id": 1, "method_id": 1, "amount": D(40),
                                      "paid_at": dt.datetime(2024, 2, 2)}])
    summary = billing.invoice_summary(inv, lines, pays, frame(spark, "bookings", []))
    rows = billing.revenue_report(summary, 2024).collect()
    assert [(r["month"], r["billed"], r["collected"], r["outstanding"]) for r in rows] == [
        (1, D("100.00"), D("40.00"), D("60.00"))]


def test_keyword_is_a_regex_and_nulls_never_match(spark):
    df = spark.createDataFrame([("ABC", None), ("ac", None), (None, "x")], "a string, b string")
    assert [r["a"] for r in search.keyword_filter(df, "a.c").collect()] == ["ABC"]
    assert search.keyword_filter(df, "none").count() == 0
    assert search.keyword_filter(df, "   ").count() == 3


def test_invoice_search_caps_before_filtering(spark):
    summary = summary_rows(spark, [0] * 301).withColumn(
        "status", F.when(F.col("invoice_id") == 301, "needle").otherwise("paid"))
    recent = billing.recent_invoices(summary, 300)
    assert search.invoice_search(recent, "needle").count() == 0


def test_room_names_price_and_classify_by_containment(spark):
    names = ["Junior_Suite", "Suite", "vip villa", "room", "", "loft", "family suite"]
    rt = frame(spark, "room_types", [{"room_type_id": i + 1, "room_type_name": n} for i, n in enumerate(names)])
    price = {r["room_type_id"]: r["price"] for r in catalog.price_by_room_name(rt).collect()}
    assert [price[i + 1] for i in range(6)] == [D(x) for x in
                                                ("1600000.00", "1600000.00", "2800000.00", "2300000.00", "600000.00",
                                                 "600000.00")]
    canon = {r["room_type_id"]: r["canonical"] for r in catalog.classify_room_types(rt).collect()}
    assert (canon[2], canon[7], canon[5], canon[6]) == ("junior suite", "family", "connecting room", None)


def test_normalize_names_is_idempotent_and_folds_unicode_space(spark):
    # made-up service names with a tab, a no-break space and separators
    df = spark.createDataFrame([(1, "  Laundry\t_Shirt -  EXPRESS "), (2, None)], "service_id bigint, service_name string")
    once = catalog.normalize_names(df)
    got = {r["service_id"]: r["normalized_name"] for r in once.collect()}
    assert got == {1: "laundry shirt express", 2: ""}
    twice = catalog.normalize_names(once.select("service_id", F.col("normalized_name").alias("service_name")))
    assert {r["service_id"]: r["normalized_name"] for r in twice.collect()} == got


def test_masking_keeps_length_and_domain(spark):
    # made-up contact details
    c = frame(spark, "customers", [
        {"customer_id": 1, "full_name": " An ", "phone": "0901234567", "email": "an.nguyen@mail.example.com",
         "id_document": "12"},
        {"customer_id": 2, "full_name": "B", "phone": "", "email": "noatsign", "id_document": None},
    ])
    got = {r["customer_id"]: r for r in customers.customers_masked(c).collect()}
    assert got[1]["phone"] == "*******567" and got[1]["email"] == "a***@mail.example.com"
    assert got[1]["id_document"] == "12" and got[1]["full_name"] == " An "
    assert got[2]["phone"] == "" and got[2]["email"] == "n***" and got[2]["id_document"] is None


def test_checkout_eligibility_any_payment_counts(spark):
    asg = frame(spark, "assignments", [{"assignment_id": 1, "line_id": 1, "room_id": 1, "status": "checked_in"},
                                       {"assignment_id": 2, "line_id": 2, "room_id": 2, "status": "checked_in"}])
    lines = frame(spark, "booking_lines", [{"line_id": 1, "booking_id": 1, "room_type_id": 1, "adults": 1},
                                           {"line_id": 2, "booking_id": 2, "room_type_id": 1, "adults": 1}])
    inv = frame(spark, "invoices", [{"invoice_id": 5, "invoice_no": "I5", "booking_id": 1, "issued_at": T0}])
    il = frame(spark, "invoice_lines", [{"invoice_id": 5, "line_no": 1, "assignment_id": 1, "kind": "room",
                                         "quantity": 1, "amount": D(1000000)}])
    pays = frame(spark, "payments", [{"payment_id": 1, "invoice_id": 5, "method_id": 1, "amount": D(0),
                                      "paid_at": T0}])
    got = {r["assignment_id"]: (r["invoice_id"], r["eligibility"])
           for r in stays.checkout_eligibility(asg, lines, inv, il, pays).collect()}
    assert got == {1: (5, "ok"), 2: (None, "no_invoice")}
    summary = billing.invoice_summary(inv, il, pays, frame(spark, "bookings", []))
    strict = stays.checkout_eligibility(asg, lines, inv, il, pays, require_settled=True, summary=summary)
    assert {r["assignment_id"]: r["eligibility"] for r in strict.collect()}[1] == "unsettled"


def events(spark, rows):
    return frame(spark, "workflow_events", [
        {"event_id": i + 1, "workflow_id": 1, "ts": T0 + dt.timedelta(minutes=m), "step": s, "booking_id": b,
         "assignment_id": a, "invoice_id": inv, "payload": "{}"} for i, (m, s, b, a, inv) in enumerate(rows)])


def test_checkout_clears_stay_steps(spark):
    ev = events(spark, [(1, "booking", 10, None, None), (2, "ASSIGNMENT", None, 20, None),
                        (3, "invoice", None, None, 7), (4, "payment", None, None, 7), (5, "checkout", None, 20, None)])
    state = workflow.workflow_state(ev.unionByName(ev))  # redelivered copies count once
    assert sorted(r["step"] for r in state.collect()) == ["booking", "checkout"]
    (status,) = workflow.workflow_status(ev).collect()
    assert (status["open_step"], status["gate"]) == ("DP 10", "no_invoice")


def test_payment_on_other_invoice_blocks_checkout_gate(spark):
    # events listed out of time order on purpose
    ev = events(spark, [(9, "payment", None, None, 8), (1, "assignment", None, 20, None),
                        (2, "room_charge", None, None, 7), (3, "payment", None, None, 7)])
    (status,) = workflow.workflow_status(ev).collect()
    assert (status["open_step"], status["gate"]) == ("PP 20", "payment_for_other_invoice")
    assert status["last_ts"] == T0 + dt.timedelta(minutes=9)


def test_create_bookings_capacity_and_dates(spark):
    cust = frame(spark, "customers", [{"customer_id": 1, "full_name": "Guest"}])
    types = frame(spark, "room_types", [])
    base = {"customer_id": "1", "arrival": "2024-12-01", "departure": "2024-12-03", "room_type_id": "1",
            "adults": "2", "children": "", "rate": "", "discount": ""}
    req = requests(spark, "create_booking", [
        {**base, "code": "X1", "children": "1"},
        {**base, "code": "X2", "departure": "2024-12-01"},
        {**base, "code": " X3 "},
        {**base, "code": "X3"},
        {**base, "code": ""},
    ])
    out = commands.create_bookings(req, cust, types, frame(spark, "bookings", []), frame(spark, "booking_lines", []))
    got = {r["request_id"]: r for r in out.collect()}
    assert got[1]["reason"] == "over_capacity" and got[2]["reason"] == "bad_dates"
    assert got[3]["reason"] is None and got[3]["booking_code"] == "X3" and got[3]["quote"] == D("1200000.00")
    assert got[4]["reason"] == "duplicate_code"
    assert got[5]["booking_code"].startswith("DP_APP_20240110") and got[5]["booking_code"].endswith("_5")


def test_record_payments_method_rules(spark):
    inv = frame(spark, "invoices", [{"invoice_id": 1, "invoice_no": "I1", "booking_id": 1}])
    methods = spark.createDataFrame([(1, "Cash", True, False), (2, "Bank", False, True)], SCHEMAS["payment_methods"])
    base = {"invoice_id": "1", "staff_id": "", "txn_code": ""}
    req = requests(spark, "record_payment", [
        {**base, "method_id": "2", "amount": "100", "tendered": "100", "txn_code": "TX1"},
        {**base, "method_id": "1", "amount": "100", "tendered": "50"},
        {**base, "method_id": "1", "amount": "1,000", "tendered": "1,500"},
        {**base, "method_id": "2", "amount": "100", "tendered": ""},
        {**base, "method_id": "2", "amount": "-1", "tendered": ""},
    ])
    got = {r["request_id"]: r for r in commands.record_payments(req, inv, methods, frame(spark, "payments", [])).collect()}
    assert [got[i]["reason"] for i in range(1, 6)] == ["tendered_not_cash", "short_tendered", None,
                                                       "missing_txn_code", "bad_amount"]
    assert got[3]["change"] == D("500.00") and got[3]["payment_id"] == 3


def test_every_checkout_event_has_its_own_id(spark):
    """One stay is held by two workflows, another by one."""
    events = frame(spark, "workflow_events", [
        {"event_id": 10 + w, "workflow_id": w, "ts": T0, "step": "assignment", "assignment_id": a} for w, a in [(1, 7), (2, 7), (3, 8)]])
    ended = spark.createDataFrame([(1, 7, 5, "accepted", T0), (2, 8, 6, "accepted", T0), (3, 9, 6, "rejected", None)],
                                  "request_id long, assignment_id long, invoice_id long, outcome string, checked_out_at timestamp_ntz")
    got = {r.workflow_id: r.event_id for r in commands.checkout_events(ended, events).collect()}
    assert sorted(got) == [1, 2, 3] and len(set(got.values())) == 3 and min(got.values()) > 13
