"""Stays: assignment details and check-out eligibility."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylytics.functions.text import norm_kind



def _earliest():
    """Stand-in for an unknown issue time when choosing the latest invoice (null ranks lowest)."""
    return F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")


def stay_details(assignments: DataFrame, booking_lines: DataFrame, bookings: DataFrame, customers: DataFrame,
                 rooms: DataFrame, room_types: DataFrame) -> DataFrame:
    """One row per assignment whose line, booking, customer, room and room type all exist."""
    return (
        assignments.select("assignment_id", "line_id", "room_id", "status", "checked_in_at", "checked_out_at")
        .join(booking_lines.select("line_id", "booking_id"), "line_id", "inner")
        .join(bookings.select("booking_id", "booking_code", "customer_id", "arrival", "departure"), "booking_id",
              "inner")
        .join(customers.select("customer_id", "full_name"), "customer_id", "inner")
        .join(rooms.select("room_id", "room_code", "room_type_id"), "room_id", "inner")
        .join(room_types.select("room_type_id", "room_type_name"), "room_type_id", "inner")
        .select("assignment_id", "booking_id", "booking_code", "customer_id", "full_name", "room_id", "room_code",
                "room_type_name", "status", "arrival", "departure", "checked_in_at", "checked_out_at")
    )


STAY_DETAILS_SQL = """
SELECT a.assignment_id, b.booking_id, b.booking_code, c.customer_id, c.full_name, r.room_id, r.room_code,
       t.room_type_name, a.status, b.arrival, b.departure, a.checked_in_at, a.checked_out_at
FROM assignments a JOIN booking_lines l ON l.line_id = a.line_id JOIN bookings b ON b.booking_id = l.booking_id
JOIN customers c ON c.customer_id = b.customer_id JOIN rooms r ON r.room_id = a.room_id
JOIN room_types t ON t.room_type_id = r.room_type_id
"""


def _latest_invoice(df: DataFrame, key: str) -> DataFrame:
    """Per ``key``: the invoice with the latest issue time (unknown lowest), then highest id."""
    pick = F.max(F.struct(F.coalesce(F.col("issued_at"), _earliest()).alias("t"), F.col("invoice_id").alias("i")))
    return df.groupBy(key).agg(pick.getField("i").alias("invoice_id"))


def _keys(df: DataFrame, col: str, broadcast: bool) -> DataFrame:
    k = df.select(col).where(F.col(col).isNotNull()).distinct()
    return F.broadcast(k) if broadcast else k


def stay_invoices(stays: DataFrame, booking_lines: DataFrame, invoices: DataFrame,
                  invoice_lines: DataFrame, narrow: bool = False) -> DataFrame:
    """The invoice of each stay: the latest invoice holding a room line for the assignment,
    else the latest invoice of the assignment's booking, else null.

    ``stays`` needs ``assignment_id`` and ``line_id``; the result adds ``invoice_id``.  With
    ``narrow=True`` (``stays`` is a small, size-checked frame) only the lines, invoice lines and
    invoices of those stays are looked up, through broadcast semi joins.
    """
    lines = booking_lines.select("line_id", "booking_id")
    room_lines = invoice_lines.where(norm_kind(F.col("kind")) == "room").select("assignment_id", "invoice_id")
    inv = invoices.select("invoice_id", "booking_id", "issued_at")
    inv_for_charge = inv_for_booking = inv
    if narrow:
        lines = lines.join(_keys(stays, "line_id", True), "line_id", "left_semi")
        room_lines = room_lines.join(_keys(stays, "assignment_id", True), "assignment_id", "left_semi")
        inv_for_charge = inv.join(_keys(room_lines, "invoice_id", False), "invoice_id", "left_semi")
        inv_for_booking = inv.join(_keys(lines, "booking_id", True), "booking_id", "left_semi")
    charged = room_lines.distinct().join(inv_for_charge.select("invoice_id", "issued_at"), "invoice_id", "inner")
    by_charge = _latest_invoice(charged, "assignment_id").withColumnRenamed("invoice_id", "_by_charge")
    by_booking = _latest_invoice(inv_for_booking, "booking_id").withColumnRenamed("invoice_id", "_by_booking")
    return (
        stays.join(lines, "line_id", "left")
        .join(by_charge, "assignment_id", "left")
        .join(by_booking, "booking_id", "left")
        .withColumn("invoice_id", F.coalesce(F.col("_by_charge"), F.col("_by_booking")))
        .drop("_by_charge", "_by_booking")
    )


def invoices_with_payment(payments: DataFrame) -> DataFrame:
    """Invoice ids that have at least one payment row (any amount)."""
    return payments.select("invoice_id").distinct().withColumn("_has_payment", F.lit(True))


def checkout_eligibility(assignments: DataFrame, booking_lines: DataFrame, invoices: DataFrame,
                         invoice_lines: DataFrame, payments: DataFrame, require_settled: bool = False,
                         summary: DataFrame | None = None) -> DataFrame:
    """Per assignment: its invoice and 'no_invoice', 'no_payment' or 'ok'.

    Any payment, even of 0, unlocks check-out.  With ``require_settled=True`` an invoice whose
    balance (from ``summary``) is still positive gives 'unsettled' instead of 'ok'.
    """
    stays = stay_invoices(assignments.select("assignment_id", "line_id"), booking_lines, invoices, invoice_lines)
    out = stays.join(invoices_with_payment(payments), "invoice_id", "left")
    eligibility = (
        F.when(F.col("invoice_id").isNull(), "no_invoice")
        .when(F.col("_has_payment").isNull(), "no_payment")
    )
    if require_settled:
        if summary is None:
            raise ValueError("require_settled needs the invoice summary")
        out = out.join(summary.select("invoice_id", "balance"), "invoice_id", "left")
        eligibility = eligibility.when(F.coalesce(F.col("balance"), F.lit(0)) > 0, "unsettled")
    return out.select("assignment_id", "invoice_id", eligibility.otherwise("ok").alias("eligibility"))


STAY_INVOICES_SQL = """
WITH ch AS (SELECT DISTINCT l.assignment_id, i.invoice_id, i.issued_at FROM invoice_lines l
            JOIN invoices i ON i.invoice_id = l.invoice_id WHERE lower(trim(l.kind)) = 'room'),
bc AS (SELECT assignment_id, arg_max(invoice_id, (COALESCE(issued_at, TIMESTAMP '0001-01-01'), invoice_id)) AS inv
       FROM ch GROUP BY assignment_id),
bb AS (SELECT booking_id, arg_max(invoice_id, (COALESCE(issued_at, TIMESTAMP '0001-01-01'), invoice_id)) AS inv
       FROM invoices GROUP BY booking_id)
SELECT a.assignment_id, COALESCE(bc.inv, bb.inv) AS invoice_id
FROM assignments a LEFT JOIN booking_lines l ON l.line_id = a.line_id
LEFT JOIN bc ON bc.assignment_id = a.assignment_id LEFT JOIN bb ON bb.booking_id = l.booking_id
"""

CHECKOUT_ELIGIBILITY_SQL = f"""
WITH si AS ({STAY_INVOICES_SQL})
SELECT si.assignment_id, si.invoice_id,
  CASE WHEN si.invoice_id IS NULL THEN 'no_invoice'
       WHEN NOT EXISTS (SELECT 1 FROM payments p WHERE p.invoice_id = si.invoice_id) THEN 'no_payment'
       ELSE 'ok' END AS eligibility
FROM si
"""
