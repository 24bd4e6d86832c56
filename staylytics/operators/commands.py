"""Desk commands as batch jobs: validate a table of requests against the current tables.

Each command is ``f(requests, tables...) -> outcomes``: one row per distinct request of that
command with ``outcome`` ('accepted' / 'rejected') and, for rejects, the *first* failing
``reason``.  Companion ``*_rows`` functions project accepted outcomes into rows of the target
table; :mod:`staylytics.plans.commands` writes them.

Conventions shared by every command:

* payload fields are typed by the intake rules (:mod:`staylytics.operators.intake`);
* statuses compare trimmed, lower-case, spaces as underscores;
* ``duplicate`` means another request for the same target with a lower ``request_id`` passed
  every earlier check: the first passing request per key is found with a ``min`` aggregate
  (combined map-side, so a hot key does not gather in one task) and joined back;
* new ids are the table's largest existing id plus the ``request_id`` (gaps allowed), read
  through a scalar subquery, so ids are stable when a batch is replayed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylytics.functions.defaults import DEFAULT_NATIONALITY, default_capacity, default_price, fallback_price
from staylytics.functions.parsing import is_blank, parse_datetime
from staylytics.functions.text import norm_kind, norm_status
from staylytics.operators.billing import DEFAULT_ROOM_TYPES_SQL
from staylytics.operators.intake import command_fields, with_booking_code
from staylytics.operators.ordering import KeyScope, small
from staylytics.operators.scheduling import greedy_room_schedule
from staylytics.operators.stays import STAY_INVOICES_SQL, stay_invoices
from staylytics.session import shared_dir

MONEY = "decimal(18,2)"
ACCEPTED = "accepted"
REJECTED = "rejected"


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    """The reason of the first check whose condition holds (null when none does)."""
    expr = None
    for reason, failed in checks:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def next_id(table: DataFrame, id_col: str) -> Column:
    """Largest existing id (0 for an empty table), as an uncorrelated scalar subquery."""
    return F.coalesce(table.select(F.max(id_col)).scalar(), F.lit(0)).cast("bigint")


def mark_duplicates(df: DataFrame, key: str, reason_col: str = "reason") -> DataFrame:
    """Set reason 'duplicate' on passing rows whose ``key`` already has a lower passing request_id."""
    passing = df.where(F.col(reason_col).isNull() & F.col(key).isNotNull())
    firsts = passing.groupBy(key).agg(F.min("request_id").alias("_first"))
    out = df.join(firsts, key, "left")
    dup = F.col(reason_col).isNull() & F.col("_first").isNotNull() & (F.col("request_id") != F.col("_first"))
    return out.withColumn(reason_col, F.when(dup, F.lit("duplicate")).otherwise(F.col(reason_col))).drop("_first")


def with_outcome(df: DataFrame) -> DataFrame:
    return df.withColumn("outcome", F.when(F.col("reason").isNull(), ACCEPTED).otherwise(REJECTED))


def accepted(col: Column) -> Column:
    """``col`` on accepted rows, null on rejected ones."""
    return F.when(F.col("reason").isNull(), col)


def _exists(df: DataFrame, key: str, flag: str) -> DataFrame:
    return df.select(key).distinct().withColumn(flag, F.lit(True))


# ---------------------------------------------------------------- create_customer

CUSTOMER_OUTPUT = ["request_id", "outcome", "reason", "customer_id", "full_name", "phone", "email", "id_document",
                   "nationality"]


def create_customers(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """New guests: a blank name is rejected, a blank nationality defaults to Vietnam."""
    req = command_fields(requests, "create_customer", ["full_name", "phone", "email", "id_document", "nationality"])
    out = req.withColumn("reason", first_failure([("blank_name", F.col("full_name").isNull())]))
    return with_outcome(out).select(
        "request_id", "outcome", "reason",
        accepted(next_id(customers, "customer_id") + F.col("request_id")).alias("customer_id"),
        F.trim(F.col("full_name")).alias("full_name"), "phone", "email", "id_document",
        F.coalesce(F.col("nationality"), F.lit(DEFAULT_NATIONALITY)).alias("nationality"),
    )


def customer_rows(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("outcome") == ACCEPTED).select(
        "customer_id", "full_name", "phone", "email", "id_document", "nationality")


# ---------------------------------------------------------------- create_booking

BOOKING_FIELDS = ["code", "customer_id", "source_id", "staff_id", "arrival", "departure", "note", "room_type_id",
                  "adults", "children", "rate", "discount"]
BOOKING_OUTPUT = ["request_id", "outcome", "reason", "booking_code", "booking_id", "line_id", "nights",
                  "nightly_rate", "quote"]


def create_bookings(requests: DataFrame, customers: DataFrame, room_types: DataFrame, bookings: DataFrame,
                    booking_lines: DataFrame) -> DataFrame:
    """New bookings with their single line: customer, dates, type, guests and code checked."""
    req = with_booking_code(command_fields(requests, "create_booking", BOOKING_FIELDS))
    scope = KeyScope(req)
    req = scope.frame
    types = small(room_types.select("room_type_id", F.col("max_guests").alias("_g"), F.col("list_price").alias("_p"),
                                    F.lit(True).alias("_type_known")))
    known_codes = scope.restrict(bookings.select(F.trim(F.col("booking_code")).alias("booking_code")),
                                 "booking_code").distinct().withColumn("_code_taken", F.lit(True))
    j = (
        req.join(_exists(scope.restrict(customers, "customer_id"), "customer_id", "_customer_known"), "customer_id",
                 "left")
        .join(types, "room_type_id", "left")
        .join(known_codes, "booking_code", "left")
    )
    rid = F.col("room_type_id")
    capacity = F.coalesce(F.col("_g"), default_capacity(rid), F.lit(2))
    list_price = F.coalesce(F.col("_p"), default_price(rid), fallback_price())
    guests = F.col("adults").cast("decimal(20,0)") + F.coalesce(F.col("children"), F.lit(0))  # any two integers fit
    checks = [
        ("bad_customer", F.col("customer_id").isNull() | F.col("_customer_known").isNull()),
        ("bad_dates", F.col("arrival").isNull() | F.col("departure").isNull()
         | (F.col("departure") <= F.col("arrival"))),
        ("bad_room_type", rid.isNull() | (F.col("_type_known").isNull() & ~rid.between(1, 10))),
        ("no_adults", F.col("adults").isNull() | (F.col("adults") < 1)),
        ("negative_values", (F.col("children") < 0) | (F.col("rate") < 0) | (F.col("discount") < 0)),
        ("over_capacity", guests > capacity),
        ("duplicate_code", F.col("_code_taken").isNotNull()),
    ]
    out = mark_duplicates(j.withColumn("reason", first_failure(checks)), "booking_code")
    out = out.withColumn("reason", F.when(F.col("reason") == "duplicate", "duplicate_code").otherwise(F.col("reason")))
    nights = F.datediff(F.col("departure"), F.col("arrival"))
    rate = F.coalesce(F.col("rate"), list_price).cast(MONEY)
    discount = F.coalesce(F.col("discount"), F.lit(0))
    quote = F.greatest(nights * rate - discount, F.lit(0)).try_cast(MONEY)  # null if no price can be that high
    return with_outcome(out).select(
        "request_id", "outcome", "reason", "booking_code",
        accepted(next_id(bookings, "booking_id") + F.col("request_id")).alias("booking_id"),
        accepted(next_id(booking_lines, "line_id") + F.col("request_id")).alias("line_id"),
        accepted(nights).cast("int").alias("nights"),
        accepted(rate).alias("nightly_rate"),
        accepted(quote).alias("quote"),
        # carried for the table rows; dropped from the reported outcome
        "customer_id", "source_id", "staff_id", "arrival", "departure", "note", "room_type_id", "adults",
        "children", accepted(discount.cast(MONEY)).alias("_discount"),
    )


def booking_rows(outcomes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(booking headers, booking lines) of the accepted bookings, always written together."""
    ok = outcomes.where(F.col("outcome") == ACCEPTED)
    headers = ok.select("booking_id", "booking_code", "customer_id", "source_id", "staff_id", "arrival", "departure",
                        "note", F.lit("confirmed").alias("status"), F.lit(None).cast("string").alias("cancel_reason"))
    lines = ok.select("line_id", "booking_id", "room_type_id", F.col("adults").cast("int"),
                      F.col("children").cast("int"), "nightly_rate", F.col("_discount").alias("discount"))
    return headers, lines


# ---------------------------------------------------------------- assign_room

ASSIGN_OUTPUT = ["request_id", "line_id", "room_id", "outcome", "reason", "assignment_id"]


def assign_rooms(requests: DataFrame, booking_lines: DataFrame, bookings: DataFrame, rooms: DataFrame,
                 assignments: DataFrame, stays: DataFrame) -> DataFrame:
    """Room assignments: line, room, booking state, type and conflicts checked; a conflict-free
    subset per room accepted.  ``stays`` are the current blocking stays."""
    req = command_fields(requests, "assign_room", ["line_id", "room_id"])
    scope = KeyScope(req)
    req = scope.frame
    lines = scope.restrict(booking_lines, "line_id").select(
        "line_id", "booking_id", F.col("room_type_id").alias("_line_type")).withColumn("_line_known", F.lit(True))
    books = scope.restrict(bookings, "booking_id", source=lines).select(
        "booking_id", F.col("status").alias("_bstatus"), "arrival", "departure")
    room_types = small(rooms.select("room_id", F.col("room_type_id").alias("_room_type"),
                                    F.lit(True).alias("_room_known")))
    held = scope.restrict(assignments, "line_id").where(norm_status(F.col("status")) != "released") \
        .select("line_id").distinct().withColumn("_held", F.lit(True))
    j = (
        req.join(lines, "line_id", "left").join(books, "booking_id", "left")
        .join(room_types, "room_id", "left").join(held, "line_id", "left")
    )
    checks = [
        ("unknown_line", F.col("_line_known").isNull()),
        ("unknown_room", F.col("_room_known").isNull()),
        ("cancelled_booking", norm_status(F.col("_bstatus")) == "cancelled"),
        ("bad_dates", F.col("arrival").isNull() | F.col("departure").isNull()
         | (F.col("departure") <= F.col("arrival"))),
        ("already_assigned", F.col("_held").isNotNull()),
        ("room_type_mismatch", F.col("_room_type") != F.col("_line_type")),
    ]
    out = mark_duplicates(j.withColumn("reason", first_failure(checks)), "line_id")
    out = out.withColumn("reason", F.when(F.col("reason") == "duplicate", "duplicate_line").otherwise(F.col("reason")))
    # overlap with existing blocking stays of the same room (room_id stays an equi key)
    s = scope.restrict(stays, "room_id").select(
        F.col("room_id").alias("_sr"), F.col("start").alias("_ss"), F.col("end").alias("_se"))
    passing = out.where(F.col("reason").isNull()).select("request_id", "room_id", "arrival", "departure")
    clash = passing.join(
        s, (passing["room_id"] == s["_sr"]) & (s["_ss"] < passing["departure"]) & (passing["arrival"] < s["_se"]),
        "left_semi").select("request_id").withColumn("_clash", F.lit(True))
    out = out.join(clash, "request_id", "left").withColumn(
        "reason", F.when(F.col("reason").isNull() & F.col("_clash").isNotNull(), "overlap_existing")
        .otherwise(F.col("reason")))
    # the checked requests feed both the per-room schedule and the result: evaluate them once
    shared_dir(out.sparkSession)
    out = out.select("request_id", "line_id", "room_id", "arrival", "departure", "reason").checkpoint(eager=True)
    folded = greedy_room_schedule(out.where(F.col("reason").isNull()).select(
        "request_id", "room_id", "arrival", "departure")).withColumn("_fold_ok", F.lit(True))
    out = out.join(folded, "request_id", "left").withColumn(
        "reason", F.when(F.col("reason").isNull() & F.col("_fold_ok").isNull(), "overlap_batch")
        .otherwise(F.col("reason")))
    return with_outcome(out).select(
        "request_id", "line_id", "room_id", "outcome", "reason",
        accepted(next_id(assignments, "assignment_id") + F.col("request_id")).alias("assignment_id"))


def assignment_rows(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("outcome") == ACCEPTED).select(
        "assignment_id", "line_id", "room_id", F.lit("assigned").alias("status"),
        F.lit(None).cast("timestamp_ntz").alias("checked_in_at"),
        F.lit(None).cast("timestamp_ntz").alias("checked_out_at"))


# ---------------------------------------------------------------- cancel_booking

CANCEL_OUTPUT = ["request_id", "booking_id", "outcome", "reason", "released_assignments"]


def cancel_bookings(requests: DataFrame, bookings: DataFrame, booking_lines: DataFrame,
                    assignments: DataFrame) -> DataFrame:
    """Cancellations by trimmed code (case-sensitive) or, when the code is blank, by id."""
    req = command_fields(requests, "cancel_booking", ["booking_code", "booking_id", "reason"]) \
        .withColumnRenamed("booking_id", "_by_id").withColumnRenamed("reason", "cancel_reason") \
        .withColumn("_code", F.trim(F.col("booking_code")))
    scope = KeyScope(req)
    req = scope.frame
    coded = scope.restrict(bookings.select("booking_id", F.trim(F.col("booking_code")).alias("_code")), "_code")
    codes = coded.groupBy("_code").agg(F.count(F.lit(1)).alias("_matches"), F.min("booking_id").alias("_by_code"))
    ids = scope.restrict(bookings, "_by_id", "booking_id").select(F.col("booking_id").alias("_by_id")) \
        .withColumn("_id_known", F.lit(True))
    use_code = F.col("_code").isNotNull()
    j = req.join(codes, "_code", "left").join(ids, "_by_id", "left")
    found = F.when(use_code, F.when(F.col("_matches") == 1, F.col("_by_code"))) \
        .otherwise(F.when(F.col("_id_known").isNotNull(), F.col("_by_id")))
    j = j.withColumn("booking_id", found)
    status = scope.restrict(bookings, "booking_id", source=j).select("booking_id", F.col("status").alias("_bstatus"))
    target_lines = scope.restrict(booking_lines, "booking_id", source=j).select("line_id", "booking_id")
    per_booking = (
        scope.restrict(assignments, "line_id", source=target_lines, bounded=False)
        .select("line_id", F.col("status").alias("_astatus"))
        .join(target_lines, "line_id", "inner")
        .groupBy("booking_id").agg(
            F.max(norm_status(F.col("_astatus")).isin("checked_in", "checked_out")).alias("_started"),
            F.sum(F.when(norm_status(F.col("_astatus")) != "released", 1).otherwise(0)).alias("_live"))
    )
    j = j.join(status, "booking_id", "left").join(per_booking, "booking_id", "left")
    checks = [
        ("unknown_booking", (use_code & F.col("_matches").isNull()) | (~use_code & F.col("booking_id").isNull())),
        ("ambiguous_code", use_code & (F.col("_matches") > 1)),
        ("already_cancelled", F.lower(F.trim(F.col("_bstatus"))) == "cancelled"),
        ("checked_in", F.col("_started")),
    ]
    out = mark_duplicates(j.withColumn("reason", first_failure(checks)), "booking_id")
    return with_outcome(out).select(
        "request_id", "booking_id", "outcome", "reason",
        accepted(F.coalesce(F.col("_live"), F.lit(0))).cast("int").alias("released_assignments"),
        F.when(F.trim(F.col("cancel_reason")) != "", F.trim(F.col("cancel_reason"))).alias("cancel_reason"),
    )


def apply_updates(table: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Current rows of ``table``: a row of ``updates`` replaces the table's row with its key.

    Commands that change rows write only the changed rows (``*_updates``); readers merge them
    with this function, so a batch of changes costs its own size, not a rewrite of the table.
    """
    return table.join(small(updates.select(key)), key, "left_anti").unionByName(
        updates.select(*table.columns))


def cancelled_booking_rows(outcomes: DataFrame, bookings: DataFrame) -> DataFrame:
    """The bookings cancelled by accepted requests, with status and reason updated."""
    ok = outcomes.where(F.col("outcome") == ACCEPTED).select(
        "booking_id", F.col("cancel_reason").alias("_new_reason"))
    return bookings.join(small(ok), "booking_id", "inner").select(
        "booking_id", "booking_code", "customer_id", "source_id", "staff_id", "arrival", "departure", "note",
        F.lit("cancelled").alias("status"), F.col("_new_reason").alias("cancel_reason"))


def released_assignment_rows(outcomes: DataFrame, booking_lines: DataFrame, assignments: DataFrame) -> DataFrame:
    """The not yet released assignments of cancelled bookings, now released."""
    ok = small(outcomes.where(F.col("outcome") == ACCEPTED).select("booking_id"))
    lines = booking_lines.join(ok, "booking_id", "left_semi").select("line_id")
    return assignments.join(lines, "line_id", "left_semi").where(norm_status(F.col("status")) != "released") \
        .select("assignment_id", "line_id", "room_id", F.lit("released").alias("status"), "checked_in_at",
                "checked_out_at")


# ---------------------------------------------------------------- check_in / check_out

def _stamp(raw_at: Column, requested_at: Column) -> tuple[Column, Column]:
    """(bad_time condition, stamp): 'at' when given, else the request time."""
    parsed = parse_datetime(raw_at)
    bad = ~is_blank(raw_at) & parsed.isNull()
    return bad, F.when(is_blank(raw_at), requested_at.cast("timestamp_ntz")).otherwise(parsed)


CHECK_IN_OUTPUT = ["request_id", "assignment_id", "outcome", "reason", "checked_in_at"]


def check_in(requests: DataFrame, assignments: DataFrame) -> DataFrame:
    """Start stays that are still only assigned, stamping the actual check-in time."""
    req = command_fields(requests, "check_in", ["assignment_id", "at"])
    scope = KeyScope(req)
    req = scope.frame
    cur = scope.restrict(assignments, "assignment_id").select("assignment_id", F.col("status").alias("_status"), F.lit(True).alias("_known"))
    j = req.join(cur, "assignment_id", "left")
    bad_time, stamp = _stamp(F.col("at_raw"), F.col("requested_at"))
    checks = [
        ("unknown_assignment", F.col("_known").isNull()),
        ("bad_time", bad_time),
        ("not_assigned", norm_status(F.col("_status")) != "assigned"),
    ]
    out = mark_duplicates(j.withColumn("reason", first_failure(checks)), "assignment_id")
    return with_outcome(out).select("request_id", "assignment_id", "outcome", "reason",
                                    accepted(stamp).alias("checked_in_at"))


CHECK_OUT_OUTPUT = ["request_id", "assignment_id", "invoice_id", "outcome", "reason", "checked_out_at"]


def check_out(requests: DataFrame, assignments: DataFrame, booking_lines: DataFrame, invoices: DataFrame,
              invoice_lines: DataFrame, payments: DataFrame) -> DataFrame:
    """End checked-in stays whose invoice has any payment (amounts are not compared)."""
    req = command_fields(requests, "check_out", ["assignment_id", "at"])
    scope = KeyScope(req)
    req = scope.frame
    cur = scope.restrict(assignments, "assignment_id").select(
        "assignment_id", "line_id", F.col("status").alias("_status"), F.lit(True).alias("_known"))
    with_inv = stay_invoices(cur.select("assignment_id", "line_id"), booking_lines, invoices, invoice_lines,
                             narrow=scope.is_small).select("assignment_id", "invoice_id")
    paid = scope.restrict(payments, "invoice_id", source=with_inv).select("invoice_id").distinct() \
        .withColumn("_paid", F.lit(True))
    j = req.join(cur, "assignment_id", "left").join(with_inv, "assignment_id", "left").join(paid, "invoice_id", "left")
    bad_time, stamp = _stamp(F.col("at_raw"), F.col("requested_at"))
    checks = [
        ("unknown_assignment", F.col("_known").isNull()),
        ("bad_time", bad_time),
        ("not_checked_in", norm_status(F.col("_status")) != "checked_in"),
        ("no_invoice", F.col("invoice_id").isNull()),
        ("no_payment", F.col("_paid").isNull()),
    ]
    out = mark_duplicates(j.withColumn("reason", first_failure(checks)), "assignment_id")
    return with_outcome(out).select("request_id", "assignment_id", "invoice_id", "outcome", "reason",
                                    accepted(stamp).alias("checked_out_at"))


def stamped_assignment_rows(assignments: DataFrame, outcomes: DataFrame, status: str, stamp_col: str) -> DataFrame:
    """The assignments of accepted check-ins or check-outs, with status and time updated."""
    ok = outcomes.where(F.col("outcome") == ACCEPTED).select("assignment_id", F.col(stamp_col).alias("_stamp"))
    return assignments.join(small(ok), "assignment_id", "inner").select(
        "assignment_id", "line_id", "room_id", F.lit(status).alias("status"),
        (F.col("_stamp") if stamp_col == "checked_in_at" else F.col("checked_in_at")).alias("checked_in_at"),
        (F.col("_stamp") if stamp_col == "checked_out_at" else F.col("checked_out_at")).alias("checked_out_at"),
    )


def checkout_events(outcomes: DataFrame, workflow_events: DataFrame) -> DataFrame:
    """Check-out events that clear the desk workflow state of each checked-out stay.

    The event goes to every workflow whose assignment step names the stay.  Its id is the largest event
    id plus the request id; where a stay is in several workflows, the second and later events of a
    request take ids beyond those of all requests, so that no two events share one.
    """
    holders = workflow_events.where(F.lower(F.trim(F.col("step"))) == "assignment") \
        .select("workflow_id", "assignment_id").distinct()
    ok = outcomes.where(F.col("outcome") == ACCEPTED).select("request_id", "assignment_id", "invoice_id",
                                                             "checked_out_at")
    nth = F.row_number().over(Window.partitionBy("request_id").orderBy("workflow_id")) - 1
    request_ids = next_id(outcomes, "request_id") + 1
    return ok.join(holders, "assignment_id", "inner").withColumn("_nth", nth).select(
        (next_id(workflow_events, "event_id") + F.col("request_id") + F.col("_nth") * request_ids).alias("event_id"), "workflow_id",
        F.col("checked_out_at").alias("ts"), F.lit("checkout").alias("step"),
        F.lit(None).cast("bigint").alias("booking_id"), "assignment_id", "invoice_id",
        F.to_json(F.struct(F.col("request_id"))).alias("payload"))


# ---------------------------------------------------------------- create_invoice

INVOICE_OUTPUT = ["request_id", "booking_id", "staff_id", "outcome", "reason", "invoice_id", "issued_at"]


def create_invoices(requests: DataFrame, bookings: DataFrame, invoices: DataFrame) -> DataFrame:
    """One invoice per existing, not yet invoiced booking."""
    req = command_fields(requests, "create_invoice", ["booking_id", "staff_id"])
    scope = KeyScope(req)
    req = scope.frame
    j = req.join(_exists(scope.restrict(bookings, "booking_id"), "booking_id", "_known"), "booking_id", "left") \
        .join(_exists(scope.restrict(invoices, "booking_id"), "booking_id", "_invoiced"), "booking_id", "left")
    checks = [
        ("unknown_booking", F.col("_known").isNull()),
        ("already_invoiced", F.col("_invoiced").isNotNull()),
    ]
    out = mark_duplicates(j.withColumn("reason", first_failure(checks)), "booking_id")
    return with_outcome(out).select(
        "request_id", "booking_id", "staff_id", "outcome", "reason",
        accepted(next_id(invoices, "invoice_id") + F.col("request_id")).alias("invoice_id"),
        accepted(F.col("requested_at")).alias("issued_at"))


def invoice_rows(outcomes: DataFrame) -> DataFrame:
    ok = outcomes.where(F.col("outcome") == ACCEPTED)
    number = F.concat(F.lit("INV"), F.year("issued_at").cast("string"), F.lit("-"),
                      F.lpad(F.col("invoice_id").cast("string"), 9, "0"))
    return ok.select("invoice_id", number.alias("invoice_no"), "booking_id", "staff_id", "issued_at")


# ---------------------------------------------------------------- post_room_charge

ROOM_CHARGE_OUTPUT = ["request_id", "invoice_id", "assignment_id", "outcome", "reason", "nights", "amount"]


def post_room_charges(requests: DataFrame, invoices: DataFrame, invoice_lines: DataFrame, assignments: DataFrame,
                      booking_lines: DataFrame, bookings: DataFrame, room_types: DataFrame) -> DataFrame:
    """Room charge for all nights of a stay, onto an invoice of the same booking, once per stay."""
    req = command_fields(requests, "post_room_charge", ["invoice_id", "assignment_id"])
    scope = KeyScope(req)
    req = scope.frame
    inv = scope.restrict(invoices, "invoice_id").select("invoice_id", F.col("booking_id").alias("_inv_booking"), F.lit(True).alias("_inv_known"))
    types = small(room_types.select("room_type_id", F.col("list_price").alias("_p")))
    stay_rows = scope.restrict(assignments, "assignment_id").select(
        "assignment_id", "line_id", F.lit(True).alias("_a_known"))
    stay_lines = scope.restrict(booking_lines, "line_id", source=stay_rows).select(
        "line_id", "booking_id", "room_type_id", "nightly_rate", "discount")
    stay = (
        stay_rows.join(stay_lines, "line_id", "left")
        .join(scope.restrict(bookings, "booking_id", source=stay_lines).select("booking_id", "arrival", "departure"),
              "booking_id", "left")
        .join(types, "room_type_id", "left")
        .select("assignment_id", "_a_known", F.col("booking_id").alias("_stay_booking"),
                F.greatest(F.datediff("departure", "arrival"), F.lit(0)).alias("_nights"),
                F.coalesce(F.col("nightly_rate"), F.col("_p"), default_price(F.col("room_type_id")),
                           fallback_price()).alias("_rate"),
                F.coalesce(F.col("discount"), F.lit(0)).alias("_discount"))
    )
    charged = scope.restrict(invoice_lines, "assignment_id").where(norm_kind(F.col("kind")) == "room") \
        .select("assignment_id").distinct().withColumn("_charged", F.lit(True))
    j = req.join(inv, "invoice_id", "left").join(stay, "assignment_id", "left").join(charged, "assignment_id", "left")
    checks = [
        ("unknown_invoice", F.col("_inv_known").isNull()),
        ("unknown_assignment", F.col("_a_known").isNull()),
        ("booking_mismatch", ~F.col("_stay_booking").eqNullSafe(F.col("_inv_booking"))),
        ("already_charged", F.col("_charged").isNotNull()),
    ]
    out = mark_duplicates(j.withColumn("reason", first_failure(checks)), "assignment_id")
    amount = F.greatest(F.col("_nights") * F.col("_rate") - F.col("_discount"), F.lit(0)).try_cast(MONEY)
    return with_outcome(out).select(
        "request_id", "invoice_id", "assignment_id", "outcome", "reason",
        F.col("_nights").cast("int").alias("nights"), accepted(amount).alias("amount"))


def next_line_numbers(new_lines: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Number new lines after each invoice's last line, in request order."""
    targets = new_lines.select("invoice_id").distinct()
    last = invoice_lines.join(targets, "invoice_id", "left_semi").groupBy("invoice_id").agg(
        F.max("line_no").alias("_last"))
    order = Window.partitionBy("invoice_id").orderBy("request_id")
    return new_lines.join(last, "invoice_id", "left").withColumn(
        "line_no", (F.coalesce(F.col("_last"), F.lit(0)) + F.row_number().over(order)).cast("int")).drop("_last")


def room_charge_rows(outcomes: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    ok = outcomes.where(F.col("outcome") == ACCEPTED).select("request_id", "invoice_id", "assignment_id", "amount")
    return next_line_numbers(ok, invoice_lines).select(
        "invoice_id", "line_no", "assignment_id", F.lit("room").alias("kind"),
        F.lit(None).cast("bigint").alias("service_id"), F.lit(1).alias("quantity"),
        F.col("amount").alias("unit_price"), "amount")


# ---------------------------------------------------------------- post_service_usage

SERVICE_USAGE_OUTPUT = ["request_id", "assignment_id", "service_id", "quantity", "outcome", "reason", "invoice_id",
                        "unit_price", "amount"]


def post_service_usage(requests: DataFrame, assignments: DataFrame, booking_lines: DataFrame, invoices: DataFrame,
                       invoice_lines: DataFrame, services: DataFrame) -> DataFrame:
    """Services used during a stay, posted to the stay's invoice at catalogue price."""
    req = command_fields(requests, "post_service_usage", ["assignment_id", "service_id", "quantity"]) \
        .withColumn("quantity", F.col("quantity").try_cast("int"))
    scope = KeyScope(req)
    req = scope.frame
    targets = scope.restrict(assignments, "assignment_id").select("assignment_id", "line_id")
    with_inv = stay_invoices(targets, booking_lines, invoices, invoice_lines, narrow=scope.is_small).select(
        "assignment_id", "invoice_id").withColumn("_known", F.lit(True))
    catalogue = small(services.select("service_id", F.col("list_price").alias("_price"),
                                      F.lit(True).alias("_svc_known")))
    j = req.join(with_inv, "assignment_id", "left").join(catalogue, "service_id", "left")
    checks = [
        ("bad_quantity", F.col("quantity").isNull() | (F.col("quantity") < 1)),
        ("unknown_assignment", F.col("_known").isNull()),
        ("no_invoice", F.col("invoice_id").isNull()),
        ("unknown_service", F.col("_svc_known").isNull()),
    ]
    out = with_outcome(j.withColumn("reason", first_failure(checks)))
    unit = F.coalesce(F.col("_price"), F.lit(0)).cast(MONEY)
    return out.select(
        "request_id", "assignment_id", "service_id", "quantity", "outcome", "reason",
        accepted(F.col("invoice_id")).alias("invoice_id"), accepted(unit).alias("unit_price"),
        accepted((unit * F.col("quantity")).try_cast(MONEY)).alias("amount"))


def service_line_rows(outcomes: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    ok = outcomes.where(F.col("outcome") == ACCEPTED).select(
        "request_id", "invoice_id", "assignment_id", "service_id", "quantity", "unit_price", "amount")
    return next_line_numbers(ok, invoice_lines).select(
        "invoice_id", "line_no", "assignment_id", F.lit("service").alias("kind"), "service_id", "quantity",
        "unit_price", "amount")


# ---------------------------------------------------------------- record_payment

PAYMENT_OUTPUT = ["request_id", "invoice_id", "method_id", "amount", "outcome", "reason", "payment_id", "change"]


def record_payments(requests: DataFrame, invoices: DataFrame, payment_methods: DataFrame,
                    payments: DataFrame) -> DataFrame:
    """Payments checked against invoice and method rules; change computed when tendered."""
    req = command_fields(requests, "record_payment",
                         ["invoice_id", "staff_id", "method_id", "amount", "tendered", "txn_code"])
    methods = small(payment_methods.select("method_id", "is_cash", "requires_txn_code",
                                           F.lit(True).alias("_m_known")))
    scope = KeyScope(req)
    req = scope.frame
    j = req.join(_exists(scope.restrict(invoices, "invoice_id"), "invoice_id", "_inv_known"), "invoice_id", "left") \
        .join(methods, "method_id", "left")
    cash = F.coalesce(F.col("is_cash"), F.lit(False))
    checks = [
        ("unknown_invoice", F.col("_inv_known").isNull()),
        ("unknown_method", F.col("_m_known").isNull()),
        ("bad_amount", F.col("amount").isNull() | (F.col("amount") < 0)),
        ("tendered_not_cash", F.col("tendered").isNotNull() & ~cash),
        ("short_tendered", cash & F.col("tendered").isNotNull() & (F.col("tendered") < F.col("amount"))),
        ("missing_txn_code", F.coalesce(F.col("requires_txn_code"), F.lit(False)) & F.col("txn_code").isNull()),
    ]
    out = with_outcome(j.withColumn("reason", first_failure(checks)))
    return out.select(
        "request_id", "invoice_id", "method_id", "amount", "outcome", "reason",
        accepted(next_id(payments, "payment_id") + F.col("request_id")).alias("payment_id"),
        accepted(F.when(F.col("tendered").isNotNull(), F.col("tendered") - F.col("amount"))).try_cast(MONEY)
        .alias("change"),
        "staff_id", "tendered", "txn_code", "requested_at")


def payment_rows(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("outcome") == ACCEPTED).select(
        "payment_id", "invoice_id", "staff_id", "method_id", "amount", "tendered", "txn_code",
        F.col("requested_at").alias("paid_at"))


# ---------------------------------------------------------------- rejected requests

def rejected_requests(outcomes: DataFrame, command: str) -> DataFrame:
    """Rejected requests of one command with their reason, in a common shape."""
    return outcomes.where(F.col("outcome") == REJECTED).select(
        "request_id", F.lit(command).alias("command"), "reason")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _raw(field: str) -> str:
    return f"json_extract_string(payload, '$.{field}')"


def _int(field: str) -> str:
    x = _raw(field)
    return f"(CASE WHEN regexp_full_match(trim({x}), '-?[0-9]+') THEN TRY_CAST(trim({x}) AS BIGINT) END)"


def _text(field: str) -> str:
    x = _raw(field)
    return f"(CASE WHEN trim({x}) <> '' THEN {x} END)"


def _money_sql(field: str) -> str:
    x = f"replace(trim({_raw(field)}), ',', '')"
    return (f"(CASE WHEN regexp_full_match({x}, '-?[0-9]+(\\.[0-9]+)?') THEN "
            f"TRY_CAST(round(TRY_CAST({x} AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)) END)")


def _date(field: str) -> str:
    x = f"left({_raw(field)}, 10)"
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({x} AS DATE) END)"


def _at() -> str:
    x = f"trim({_raw('at')})"
    return (f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}})?') "
            f"THEN TRY_CAST(replace({x}, 'T', ' ') AS TIMESTAMP) END)")


def _blank(field: str) -> str:
    return f"COALESCE(trim({_raw(field)}), '') = ''"


def _requests(command: str) -> str:
    return f"SELECT DISTINCT request_id, requested_at, payload FROM requests WHERE command = '{command}'"


def _dedupe(key: str) -> str:
    """SQL turning first-pass reasons ``r0`` into final reasons with duplicates marked."""
    return (f"CASE WHEN r0 IS NULL AND {key} IS NOT NULL AND row_number() OVER "
            f"(PARTITION BY {key}, (r0 IS NULL) ORDER BY request_id) > 1 THEN 'duplicate' ELSE r0 END")


_STATUS = "replace(lower(trim({})), ' ', '_')"

CREATE_CUSTOMERS_SQL = f"""
WITH f AS (SELECT request_id, {_text('full_name')} AS full_name, {_text('phone')} AS phone,
                  {_text('email')} AS email, {_text('id_document')} AS id_document,
                  {_text('nationality')} AS nationality FROM ({_requests('create_customer')})),
m AS (SELECT COALESCE(max(customer_id), 0) AS mx FROM customers)
SELECT request_id, CASE WHEN full_name IS NULL THEN 'rejected' ELSE 'accepted' END AS outcome,
       CASE WHEN full_name IS NULL THEN 'blank_name' END AS reason,
       CASE WHEN full_name IS NOT NULL THEN m.mx + request_id END AS customer_id,
       trim(full_name) AS full_name, phone, email, id_document, COALESCE(nationality, 'Việt Nam') AS nationality
FROM f, m
"""

CREATE_INVOICES_SQL = f"""
WITH f AS (SELECT request_id, requested_at, {_int('booking_id')} AS booking_id, {_int('staff_id')} AS staff_id
           FROM ({_requests('create_invoice')})),
a AS (SELECT f.*, CASE WHEN f.booking_id IS NULL OR NOT EXISTS (SELECT 1 FROM bookings b WHERE b.booking_id = f.booking_id)
                       THEN 'unknown_booking'
                       WHEN EXISTS (SELECT 1 FROM invoices i WHERE i.booking_id = f.booking_id) THEN 'already_invoiced'
                  END AS r0 FROM f),
d AS (SELECT *, {_dedupe('booking_id')} AS reason FROM a),
m AS (SELECT COALESCE(max(invoice_id), 0) AS mx FROM invoices)
SELECT request_id, booking_id, staff_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS outcome,
       reason, CASE WHEN reason IS NULL THEN m.mx + request_id END AS invoice_id,
       CASE WHEN reason IS NULL THEN requested_at END AS issued_at
FROM d, m
"""

RECORD_PAYMENTS_SQL = f"""
WITH f AS (SELECT request_id, {_int('invoice_id')} AS invoice_id, {_int('method_id')} AS method_id,
                  {_money_sql('amount')} AS amount, {_money_sql('tendered')} AS tendered, {_text('txn_code')} AS txn_code
           FROM ({_requests('record_payment')})),
j AS (SELECT f.*, pm.method_id AS known_method, pm.is_cash, pm.requires_txn_code,
             EXISTS (SELECT 1 FROM invoices i WHERE i.invoice_id = f.invoice_id) AS inv_known
      FROM f LEFT JOIN payment_methods pm ON pm.method_id = f.method_id),
d AS (SELECT *, CASE WHEN NOT inv_known THEN 'unknown_invoice'
                     WHEN known_method IS NULL THEN 'unknown_method'
                     WHEN amount IS NULL OR amount < 0 THEN 'bad_amount'
                     WHEN tendered IS NOT NULL AND NOT is_cash THEN 'tendered_not_cash'
                     WHEN is_cash AND tendered IS NOT NULL AND tendered < amount THEN 'short_tendered'
                     WHEN requires_txn_code AND txn_code IS NULL THEN 'missing_txn_code' END AS reason FROM j),
m AS (SELECT COALESCE(max(payment_id), 0) AS mx FROM payments)
SELECT request_id, invoice_id, method_id, amount, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS outcome,
       reason, CASE WHEN reason IS NULL THEN m.mx + request_id END AS payment_id,
       CAST(CASE WHEN reason IS NULL AND tendered IS NOT NULL THEN tendered - amount END AS DECIMAL(18,2)) AS change
FROM d, m
"""

CHECK_IN_SQL = f"""
WITH f AS (SELECT request_id, requested_at, {_int('assignment_id')} AS assignment_id, {_at()} AS at_ts,
                  {_blank('at')} AS at_blank FROM ({_requests('check_in')})),
a AS (SELECT f.*, CASE WHEN s.assignment_id IS NULL THEN 'unknown_assignment'
                       WHEN NOT at_blank AND at_ts IS NULL THEN 'bad_time'
                       WHEN {_STATUS.format('s.status')} <> 'assigned' THEN 'not_assigned' END AS r0
      FROM f LEFT JOIN assignments s ON s.assignment_id = f.assignment_id),
d AS (SELECT *, {_dedupe('assignment_id')} AS reason FROM a)
SELECT request_id, assignment_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS outcome, reason,
       CASE WHEN reason IS NULL THEN (CASE WHEN at_blank THEN requested_at ELSE at_ts END) END AS checked_in_at
FROM d
"""


def _check_out_sql() -> str:
    return f"""
WITH si AS ({STAY_INVOICES_SQL}),
f AS (SELECT request_id, requested_at, {_int('assignment_id')} AS assignment_id, {_at()} AS at_ts,
             {_blank('at')} AS at_blank FROM ({_requests('check_out')})),
a AS (SELECT f.*, si.invoice_id,
        CASE WHEN s.assignment_id IS NULL THEN 'unknown_assignment'
             WHEN NOT at_blank AND at_ts IS NULL THEN 'bad_time'
             WHEN {_STATUS.format('s.status')} <> 'checked_in' THEN 'not_checked_in'
             WHEN si.invoice_id IS NULL THEN 'no_invoice'
             WHEN NOT EXISTS (SELECT 1 FROM payments p WHERE p.invoice_id = si.invoice_id) THEN 'no_payment' END AS r0
      FROM f LEFT JOIN assignments s ON s.assignment_id = f.assignment_id
      LEFT JOIN si ON si.assignment_id = f.assignment_id),
d AS (SELECT *, {_dedupe('assignment_id')} AS reason FROM a)
SELECT request_id, assignment_id, invoice_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS outcome,
       reason, CASE WHEN reason IS NULL THEN (CASE WHEN at_blank THEN requested_at ELSE at_ts END) END AS checked_out_at
FROM d
"""


CHECK_OUT_SQL = _check_out_sql()


def _post_service_usage_sql() -> str:
    return f"""
WITH si AS ({STAY_INVOICES_SQL}),
f AS (SELECT request_id, {_int('assignment_id')} AS assignment_id, {_int('service_id')} AS service_id,
             TRY_CAST({_int('quantity')} AS INTEGER) AS quantity FROM ({_requests('post_service_usage')})),
d AS (SELECT f.*, si.invoice_id AS inv, s.list_price,
        CASE WHEN quantity IS NULL OR quantity < 1 THEN 'bad_quantity'
             WHEN si.assignment_id IS NULL THEN 'unknown_assignment'
             WHEN si.invoice_id IS NULL THEN 'no_invoice'
             WHEN s.service_id IS NULL THEN 'unknown_service' END AS reason
      FROM f LEFT JOIN si ON si.assignment_id = f.assignment_id LEFT JOIN services s ON s.service_id = f.service_id)
SELECT request_id, assignment_id, service_id, quantity, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END
       AS outcome, reason, CASE WHEN reason IS NULL THEN inv END AS invoice_id,
       CAST(CASE WHEN reason IS NULL THEN COALESCE(list_price, 0) END AS DECIMAL(18,2)) AS unit_price,
       CAST(CASE WHEN reason IS NULL THEN COALESCE(list_price, 0) * quantity END AS DECIMAL(18,2)) AS amount
FROM d
"""


POST_SERVICE_USAGE_SQL = _post_service_usage_sql()


def _post_room_charges_sql() -> str:
    return f"""
WITH f AS (SELECT request_id, {_int('invoice_id')} AS invoice_id, {_int('assignment_id')} AS assignment_id
           FROM ({_requests('post_room_charge')})),
st AS (SELECT a.assignment_id, l.booking_id, greatest(b.departure - b.arrival, 0) AS nights,
              COALESCE(l.nightly_rate, t.list_price, d.list_price, 600000) AS rate, COALESCE(l.discount, 0) AS discount
       FROM assignments a LEFT JOIN booking_lines l ON l.line_id = a.line_id
       LEFT JOIN bookings b ON b.booking_id = l.booking_id
       LEFT JOIN room_types t ON t.room_type_id = l.room_type_id
       LEFT JOIN ({DEFAULT_ROOM_TYPES_SQL}) d ON d.room_type_id = l.room_type_id),
a AS (SELECT f.*, st.nights, st.rate, st.discount,
        CASE WHEN i.invoice_id IS NULL THEN 'unknown_invoice'
             WHEN st.assignment_id IS NULL THEN 'unknown_assignment'
             WHEN st.booking_id IS DISTINCT FROM i.booking_id THEN 'booking_mismatch'
             WHEN EXISTS (SELECT 1 FROM invoice_lines x WHERE x.assignment_id = f.assignment_id
                          AND lower(trim(x.kind)) = 'room') THEN 'already_charged' END AS r0
      FROM f LEFT JOIN invoices i ON i.invoice_id = f.invoice_id LEFT JOIN st ON st.assignment_id = f.assignment_id),
d AS (SELECT *, {_dedupe('assignment_id')} AS reason FROM a)
SELECT request_id, invoice_id, assignment_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS outcome,
       reason, CAST(nights AS INTEGER) AS nights,
       CAST(CASE WHEN reason IS NULL THEN greatest(nights * rate - discount, 0) END AS DECIMAL(18,2)) AS amount
FROM d
"""


POST_ROOM_CHARGES_SQL = _post_room_charges_sql()

CANCEL_BOOKINGS_SQL = f"""
WITH f AS (SELECT request_id, trim({_text('booking_code')}) AS code, {_int('booking_id')} AS by_id
           FROM ({_requests('cancel_booking')})),
c AS (SELECT trim(booking_code) AS code, COUNT(*) AS n, min(booking_id) AS bid FROM bookings GROUP BY 1),
t AS (SELECT f.request_id, f.code, c.n,
             CASE WHEN f.code IS NOT NULL THEN (CASE WHEN c.n = 1 THEN c.bid END)
                  ELSE (SELECT b.booking_id FROM bookings b WHERE b.booking_id = f.by_id) END AS booking_id
      FROM f LEFT JOIN c ON c.code = f.code),
pb AS (SELECT l.booking_id,
              bool_or({_STATUS.format('a.status')} IN ('checked_in', 'checked_out')) AS started,
              SUM(CASE WHEN {_STATUS.format('a.status')} <> 'released' THEN 1 ELSE 0 END) AS live
       FROM assignments a JOIN booking_lines l ON l.line_id = a.line_id GROUP BY l.booking_id),
a AS (SELECT t.*, pb.live,
        CASE WHEN (t.code IS NOT NULL AND t.n IS NULL) OR (t.code IS NULL AND t.booking_id IS NULL) THEN 'unknown_booking'
             WHEN t.code IS NOT NULL AND t.n > 1 THEN 'ambiguous_code'
             WHEN lower(trim(b.status)) = 'cancelled' THEN 'already_cancelled'
             WHEN pb.started THEN 'checked_in' END AS r0
      FROM t LEFT JOIN bookings b ON b.booking_id = t.booking_id LEFT JOIN pb ON pb.booking_id = t.booking_id),
d AS (SELECT *, {_dedupe('booking_id')} AS reason FROM a)
SELECT request_id, booking_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS outcome, reason,
       CAST(CASE WHEN reason IS NULL THEN COALESCE(live, 0) END AS INTEGER) AS released_assignments
FROM d
"""


def _create_bookings_sql() -> str:
    return f"""
WITH f AS (SELECT request_id, requested_at, {_raw('code')} AS raw_code, {_int('customer_id')} AS customer_id,
                  {_date('arrival')} AS arrival, {_date('departure')} AS departure,
                  {_int('room_type_id')} AS room_type_id, {_int('adults')} AS adults, {_int('children')} AS children,
                  {_money_sql('rate')} AS rate, {_money_sql('discount')} AS discount
           FROM ({_requests('create_booking')})),
g AS (SELECT f.*, CASE WHEN raw_code IS NULL OR trim(raw_code) = ''
                       THEN 'DP_APP_' || strftime(requested_at, '%Y%m%d%H%M%S') || '_' || CAST(request_id AS VARCHAR)
                       ELSE trim(raw_code) END AS booking_code FROM f),
j AS (SELECT g.*, COALESCE(t.max_guests, d.max_guests, 2) AS cap, COALESCE(t.list_price, d.list_price, 600000) AS lp,
        CASE WHEN g.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = g.customer_id)
               THEN 'bad_customer'
             WHEN arrival IS NULL OR departure IS NULL OR departure <= arrival THEN 'bad_dates'
             WHEN g.room_type_id IS NULL OR (t.room_type_id IS NULL AND g.room_type_id NOT BETWEEN 1 AND 10)
               THEN 'bad_room_type'
             WHEN adults IS NULL OR adults < 1 THEN 'no_adults'
             WHEN children < 0 OR rate < 0 OR discount < 0 THEN 'negative_values'
             WHEN adults + COALESCE(children, 0) > COALESCE(t.max_guests, d.max_guests, 2) THEN 'over_capacity'
             WHEN EXISTS (SELECT 1 FROM bookings b WHERE trim(b.booking_code) = g.booking_code) THEN 'duplicate_code'
        END AS r0
      FROM g LEFT JOIN room_types t ON t.room_type_id = g.room_type_id
      LEFT JOIN ({DEFAULT_ROOM_TYPES_SQL}) d ON d.room_type_id = g.room_type_id),
x AS (SELECT *, CASE WHEN r0 IS NULL AND row_number() OVER (PARTITION BY booking_code, (r0 IS NULL)
                     ORDER BY request_id) > 1 THEN 'duplicate_code' ELSE r0 END AS reason FROM j),
mb AS (SELECT COALESCE(max(booking_id), 0) AS mx FROM bookings),
ml AS (SELECT COALESCE(max(line_id), 0) AS mx FROM booking_lines)
SELECT request_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS outcome, reason, booking_code,
       CASE WHEN reason IS NULL THEN mb.mx + request_id END AS booking_id,
       CASE WHEN reason IS NULL THEN ml.mx + request_id END AS line_id,
       CAST(CASE WHEN reason IS NULL THEN departure - arrival END AS INTEGER) AS nights,
       CAST(CASE WHEN reason IS NULL THEN COALESCE(rate, lp) END AS DECIMAL(18,2)) AS nightly_rate,
       CAST(CASE WHEN reason IS NULL THEN greatest((departure - arrival) * COALESCE(rate, lp) - COALESCE(discount, 0), 0)
            END AS DECIMAL(18,2)) AS quote
FROM x, mb, ml
"""


CREATE_BOOKINGS_SQL = _create_bookings_sql()
