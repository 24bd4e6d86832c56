"""Explicit schemas of the hotel tables.

Money is DECIMAL(18,2) in whole dong, ids are BIGINT, timestamps are local hotel time without
a time zone (TIMESTAMP_NTZ).  Reading with these schemas avoids schema inference on every scan
and makes a drifted file fail at read time instead of producing wrong types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
ID = T.LongType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "room_types": _schema(
        ("room_type_id", ID), ("room_type_name", T.StringType()), ("max_guests", T.IntegerType()),
        ("list_price", MONEY)),
    "services": _schema(("service_id", ID), ("service_name", T.StringType()), ("list_price", MONEY)),
    "payment_methods": _schema(
        ("method_id", ID), ("method_name", T.StringType()), ("is_cash", T.BooleanType()),
        ("requires_txn_code", T.BooleanType())),
    "customers": _schema(
        ("customer_id", ID), ("full_name", T.StringType()), ("phone", T.StringType()),
        ("email", T.StringType()), ("id_document", T.StringType()), ("nationality", T.StringType())),
    "rooms": _schema(
        ("room_id", ID), ("room_code", T.StringType()), ("room_type_id", ID), ("floor", T.IntegerType()),
        ("status", T.StringType())),
    "bookings": _schema(
        ("booking_id", ID), ("booking_code", T.StringType()), ("customer_id", ID), ("source_id", ID),
        ("staff_id", ID), ("arrival", T.DateType()), ("departure", T.DateType()), ("note", T.StringType()),
        ("status", T.StringType()), ("cancel_reason", T.StringType())),
    "booking_lines": _schema(
        ("line_id", ID), ("booking_id", ID), ("room_type_id", ID), ("adults", T.IntegerType()),
        ("children", T.IntegerType()), ("nightly_rate", MONEY), ("discount", MONEY)),
    "assignments": _schema(
        ("assignment_id", ID), ("line_id", ID), ("room_id", ID), ("status", T.StringType()),
        ("checked_in_at", TS), ("checked_out_at", TS)),
    "invoices": _schema(
        ("invoice_id", ID), ("invoice_no", T.StringType()), ("booking_id", ID), ("staff_id", ID),
        ("issued_at", TS)),
    "invoice_lines": _schema(
        ("invoice_id", ID), ("line_no", T.IntegerType()), ("assignment_id", ID), ("kind", T.StringType()),
        ("service_id", ID), ("quantity", T.IntegerType()), ("unit_price", MONEY), ("amount", MONEY)),
    "payments": _schema(
        ("payment_id", ID), ("invoice_id", ID), ("staff_id", ID), ("method_id", ID), ("amount", MONEY),
        ("tendered", MONEY), ("txn_code", T.StringType()), ("paid_at", TS)),
    "workflow_events": _schema(
        ("event_id", ID), ("workflow_id", ID), ("ts", TS), ("step", T.StringType()), ("booking_id", ID),
        ("assignment_id", ID), ("invoice_id", ID), ("payload", T.StringType())),
    "requests": _schema(
        ("request_id", ID), ("batch_id", ID), ("requested_at", TS), ("user_name", T.StringType()),
        ("roles", T.ArrayType(T.StringType())), ("command", T.StringType()), ("payload", T.StringType())),
    "command_errors": _schema(("request_id", ID), ("failed_at", TS), ("message", T.StringType())),
}
