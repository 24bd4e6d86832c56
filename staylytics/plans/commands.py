"""Desk command jobs: validate one command's requests, write the outcome, and commit.

Every job reads the requests and the tables it checks against under ``base_dir``, computes the
outcome per request (see :mod:`staylytics.operators.commands`), and writes into a fresh run
folder under the cluster's shared folder:

* ``outcomes`` -- one row per distinct request (the job's result, read back and returned);
* the accepted rows as an append to the target table, or only the changed rows
  (``*_updates``, merged on read with :func:`staylytics.operators.commands.apply_updates`);
* ``rejected`` -- rejected requests with their reason;
* ``_COMMITTED`` -- written last; an uncommitted run folder is ignored by readers.

The returned DataFrame is read from the written outcome table, so later actions on it do not
recompute the validation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylytics.operators import availability, commands as C
from staylytics.session import new_run_dir
from staylytics.sources.sinks import RunWriter
from staylytics.sources.tables import HotelTables


def _finish(writer: RunWriter, command: str, outcomes: DataFrame, columns: list[str],
            outputs: dict[str, DataFrame]) -> DataFrame:
    writer.write("outcomes", outcomes)
    stored = writer.read("outcomes")
    for table, frame_of in outputs.items():
        writer.write(table, frame_of(stored) if callable(frame_of) else frame_of)
    writer.write("rejected", C.rejected_requests(stored, command))
    writer.commit()
    return stored.select(*columns)


def _writer(spark: SparkSession, job: str, out_dir: str | None) -> RunWriter:
    return RunWriter(spark, out_dir or new_run_dir(spark, job))


def create_customers(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Outcome of every create_customer request; appends accepted guests, writes rejects."""
    t = HotelTables(spark, base_dir)
    out = C.create_customers(t.requests, t.customers)
    return _finish(_writer(spark, "create_customers", out_dir), "create_customer", out, C.CUSTOMER_OUTPUT,
                   {"customers_appended": C.customer_rows})


def create_bookings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Outcome, ids and price of every create_booking request; writes accepted bookings with
    their lines in one committed run, and rejects."""
    t = HotelTables(spark, base_dir)
    out = C.create_bookings(t.requests, t.customers, t.room_types, t.bookings, t.booking_lines)
    return _finish(_writer(spark, "create_bookings", out_dir), "create_booking", out, C.BOOKING_OUTPUT, {
        "bookings_appended": lambda o: C.booking_rows(o)[0],
        "booking_lines_appended": lambda o: C.booking_rows(o)[1],
    })


def assign_rooms(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Outcome of every assign_room request; appends accepted assignments (status assigned),
    writes rejects."""
    t = HotelTables(spark, base_dir)
    stays = availability.blocking_stays(t.assignments, t.booking_lines, t.bookings)
    out = C.assign_rooms(t.requests, t.booking_lines, t.bookings, t.rooms, t.assignments, stays)
    return _finish(_writer(spark, "assign_rooms", out_dir), "assign_room", out, C.ASSIGN_OUTPUT,
                   {"assignments_appended": C.assignment_rows})


def cancel_bookings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Outcome of every cancel_booking request; writes the cancelled bookings, the assignments
    whose rooms they release, and rejects."""
    t = HotelTables(spark, base_dir)
    out = C.cancel_bookings(t.requests, t.bookings, t.booking_lines, t.assignments)
    return _finish(_writer(spark, "cancel_bookings", out_dir), "cancel_booking", out, C.CANCEL_OUTPUT, {
        "bookings_updates": lambda o: C.cancelled_booking_rows(o, t.bookings),
        "assignments_updates": lambda o: C.released_assignment_rows(o, t.booking_lines, t.assignments),
    })


def check_in(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Outcome of every check_in request; writes the assignments it starts, and rejects."""
    t = HotelTables(spark, base_dir)
    out = C.check_in(t.requests, t.assignments)
    return _finish(_writer(spark, "check_in", out_dir), "check_in", out, C.CHECK_IN_OUTPUT, {
        "assignments_updates": lambda o: C.stamped_assignment_rows(t.assignments, o, "checked_in", "checked_in_at"),
    })


def check_out(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Outcome of every check_out request; writes the assignments it ends, the check-out events
    that clear each stay's desk workflow state, and rejects."""
    t = HotelTables(spark, base_dir)
    out = C.check_out(t.requests, t.assignments, t.booking_lines, t.invoices, t.invoice_lines, t.payments)
    return _finish(_writer(spark, "check_out", out_dir), "check_out", out, C.CHECK_OUT_OUTPUT, {
        "assignments_updates": lambda o: C.stamped_assignment_rows(t.assignments, o, "checked_out",
                                                                   "checked_out_at"),
        "workflow_events_appended": lambda o: C.checkout_events(o, t.workflow_events),
    })


def create_invoices(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Outcome of every create_invoice request; appends accepted invoices, writes rejects."""
    t = HotelTables(spark, base_dir)
    out = C.create_invoices(t.requests, t.bookings, t.invoices)
    return _finish(_writer(spark, "create_invoices", out_dir), "create_invoice", out, C.INVOICE_OUTPUT,
                   {"invoices_appended": C.invoice_rows})


def post_room_charges(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Outcome and amount of every post_room_charge request; appends accepted room lines to
    invoice_lines, writes rejects."""
    t = HotelTables(spark, base_dir)
    out = C.post_room_charges(t.requests, t.invoices, t.invoice_lines, t.assignments, t.booking_lines, t.bookings,
                              t.room_types)
    return _finish(_writer(spark, "post_room_charges", out_dir), "post_room_charge", out, C.ROOM_CHARGE_OUTPUT,
                   {"invoice_lines_appended": lambda o: C.room_charge_rows(o, t.invoice_lines)})


def post_service_usage(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Outcome and amount of every post_service_usage request; appends accepted service lines to
    invoice_lines, writes rejects."""
    t = HotelTables(spark, base_dir)
    out = C.post_service_usage(t.requests, t.assignments, t.booking_lines, t.invoices, t.invoice_lines, t.services)
    return _finish(_writer(spark, "post_service_usage", out_dir), "post_service_usage", out,
                   C.SERVICE_USAGE_OUTPUT, {"invoice_lines_appended": lambda o: C.service_line_rows(o, t.invoice_lines)})


def record_payments(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Outcome and change of every record_payment request; appends accepted payments, writes
    rejects."""
    t = HotelTables(spark, base_dir)
    out = C.record_payments(t.requests, t.invoices, t.payment_methods, t.payments)
    return _finish(_writer(spark, "record_payments", out_dir), "record_payment", out, C.PAYMENT_OUTPUT,
                   {"payments_appended": C.payment_rows})
