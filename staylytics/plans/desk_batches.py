"""Apply each day's batch of desk requests end to end, booking through check-out.

Batches are processed in ``batch_id`` order.  Within a batch the ten commands run in desk order
(guest, booking, room assignment, cancellation, check-in, invoice, room charge, services,
payment, check-out), each validated against the tables as left by the previous step.  After
every step its outcome table is written (and read back, so later steps never recompute it).
At the end of a batch the tables it changed are written -- new rows as per-batch deltas, the
updated ``bookings`` and ``assignments`` as snapshots -- then the batch's results and a commit
row.  A rerun with the same ``out_dir`` skips committed batches, rebuilds the current tables
from the committed deltas and snapshots, and redoes any batch that had not committed, replacing
whatever that failed attempt had written.

The loop runs once per batch (one per day), never per row; each day's requests are read from a
table partitioned by ``batch_id``, so a batch reads only its own partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylytics.operators import availability
from staylytics.operators import commands as C
from staylytics.session import new_run_dir
from staylytics.sources.schemas import SCHEMAS
from staylytics.sources.sinks import read_if_written, write_batches
from staylytics.sources.tables import HotelTables, read_table

APPENDED = ("customers", "booking_lines", "invoices", "invoice_lines", "payments", "workflow_events")
SNAPSHOT = ("bookings", "assignments")
RESULT_COLUMNS = ["request_id", "command", "outcome", "reason", "batch_id"]


def _with_batch(table: str) -> T.StructType:
    """The table's schema plus the ``batch_id`` partition column (a new StructType)."""
    return T.StructType(list(SCHEMAS[table].fields) + [T.StructField("batch_id", T.LongType(), True)])


class DeskState:
    """The current hotel tables while batches are applied."""

    def __init__(self, spark: SparkSession, base_dir: str):
        t = HotelTables(spark, base_dir)
        self.tables = {name: read_table(spark, base_dir, name) for name in SCHEMAS if name not in ("requests", "command_errors")}
        self.requests_schema = t.requests.schema
        self.new_rows: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        tables = self.__dict__.get("tables", {})
        if name in tables:
            return tables[name]
        raise AttributeError(name)

    def append(self, table: str, rows: DataFrame) -> None:
        cols = SCHEMAS[table].fieldNames()
        rows = rows.select(*[F.col(c).cast(SCHEMAS[table][c].dataType) for c in cols])
        self.tables[table] = self.tables[table].unionByName(rows)
        if table in APPENDED:
            prev = self.new_rows.get(table)
            self.new_rows[table] = rows if prev is None else prev.unionByName(rows)

    def update(self, table: str, changed: DataFrame) -> None:
        """Merge changed rows (same key) into the current table.

        The changed rows are derived from the current table itself; they are materialised first
        so the merged plan refers to the table once and does not double with every update.
        """
        key = SCHEMAS[table].fieldNames()[0]
        changed = changed.checkpoint(eager=True)
        self.replace(table, C.apply_updates(self.tables[table], changed, key))

    def replace(self, table: str, frame: DataFrame) -> None:
        cols = SCHEMAS[table].fieldNames()
        self.tables[table] = frame.select(*[F.col(c).cast(SCHEMAS[table][c].dataType) for c in cols])


def _steps(state: DeskState, requests: DataFrame):
    """(command, outcome builder, state update) in desk order."""
    s = state

    def stays():
        return availability.blocking_stays(s.assignments, s.booking_lines, s.bookings)

    return [
        ("create_customer", lambda: C.create_customers(requests, s.customers),
         lambda o: s.append("customers", C.customer_rows(o))),
        ("create_booking", lambda: C.create_bookings(requests, s.customers, s.room_types, s.bookings, s.booking_lines),
         lambda o: (s.append("bookings", C.booking_rows(o)[0]), s.append("booking_lines", C.booking_rows(o)[1]))),
        ("assign_room", lambda: C.assign_rooms(requests, s.booking_lines, s.bookings, s.rooms, s.assignments, stays()),
         lambda o: s.append("assignments", C.assignment_rows(o))),
        ("cancel_booking", lambda: C.cancel_bookings(requests, s.bookings, s.booking_lines, s.assignments),
         lambda o: (s.update("assignments", C.released_assignment_rows(o, s.booking_lines, s.assignments)),
                    s.update("bookings", C.cancelled_booking_rows(o, s.bookings)))),
        ("check_in", lambda: C.check_in(requests, s.assignments),
         lambda o: s.update("assignments", C.stamped_assignment_rows(s.assignments, o, "checked_in",
                                                                     "checked_in_at"))),
        ("create_invoice", lambda: C.create_invoices(requests, s.bookings, s.invoices),
         lambda o: s.append("invoices", C.invoice_rows(o))),
        ("post_room_charge", lambda: C.post_room_charges(requests, s.invoices, s.invoice_lines, s.assignments,
                                                         s.booking_lines, s.bookings, s.room_types),
         lambda o: s.append("invoice_lines", C.room_charge_rows(o, s.invoice_lines))),
        ("post_service_usage", lambda: C.post_service_usage(requests, s.assignments, s.booking_lines, s.invoices,
                                                            s.invoice_lines, s.services),
         lambda o: s.append("invoice_lines", C.service_line_rows(o, s.invoice_lines))),
        ("record_payment", lambda: C.record_payments(requests, s.invoices, s.payment_methods, s.payments),
         lambda o: s.append("payments", C.payment_rows(o))),
        ("check_out", lambda: C.check_out(requests, s.assignments, s.booking_lines, s.invoices, s.invoice_lines,
                                          s.payments),
         lambda o: (s.append("workflow_events", C.checkout_events(o, s.workflow_events)),
                    s.update("assignments", C.stamped_assignment_rows(s.assignments, o, "checked_out",
                                                                      "checked_out_at")))),
    ]


def apply_desk_requests(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply every day's desk requests in order; returns one row per distinct request with its
    command, outcome, reason and batch."""
    out = (out_dir or new_run_dir(spark, "apply_desk_requests")).rstrip("/")
    req_path = f"{out}/requests"
    if read_if_written(spark, req_path, SCHEMAS["requests"]) is None:
        staged = HotelTables(spark, base_dir).requests.distinct()
        write_batches(staged, req_path)
    requests = spark.read.schema(SCHEMAS["requests"]).parquet(req_path)
    batch_ids = sorted(r["batch_id"] for r in requests.select("batch_id").distinct().collect())

    state = DeskState(spark, base_dir)
    commits = read_if_written(spark, f"{out}/commits", "batch_id bigint, table_name string, kind string")
    done = set()
    if commits is not None:
        done = {r["batch_id"] for r in commits.select("batch_id").distinct().collect()}
        # rebuild current tables: all committed deltas, and the latest committed snapshots
        for table in APPENDED:
            delta = read_if_written(spark, f"{out}/delta/{table}", _with_batch(table))
            if delta is not None:
                rows = delta.join(commits.select("batch_id").distinct(), "batch_id", "left_semi")
                state.tables[table] = state.tables[table].unionByName(rows.drop("batch_id"))
        for table in SNAPSHOT:
            last = [r["batch_id"] for r in commits.where(F.col("table_name") == table)
                    .agg(F.max("batch_id").alias("batch_id")).collect() if r["batch_id"] is not None]
            if last:
                state.replace(table, spark.read.schema(SCHEMAS[table]).parquet(f"{out}/snapshot/{last[0]}/{table}"))

    for batch in batch_ids:
        if batch in done:
            continue
        day = requests.where(F.col("batch_id") == F.lit(batch))
        state.new_rows = {}
        results = []
        for command, build, update in _steps(state, day):
            path = f"{out}/steps/{batch}/{command}"
            build().write.mode("overwrite").parquet(path)
            outcome = spark.read.parquet(path)
            update(outcome)
            results.append(outcome.select("request_id", F.lit(command).alias("command"), "outcome", "reason",
                                          F.lit(batch).cast("bigint").alias("batch_id")))
        written = []
        for table, rows in state.new_rows.items():
            write_batches(rows.withColumn("batch_id", F.lit(batch).cast("bigint")), f"{out}/delta/{table}")
            written.append((batch, table, "delta"))
        for table in SNAPSHOT:
            path = f"{out}/snapshot/{batch}/{table}"
            state.tables[table].write.mode("overwrite").parquet(path)
            state.replace(table, spark.read.schema(SCHEMAS[table]).parquet(path))
            written.append((batch, table, "snapshot"))
        for table in APPENDED:
            delta = read_if_written(spark, f"{out}/delta/{table}", _with_batch(table))
            base = read_table(spark, base_dir, table)
            if delta is not None:
                base = base.unionByName(delta.where(F.col("batch_id") <= F.lit(batch)).drop("batch_id"))
            state.tables[table] = base
        write_batches(C.union_all(results), f"{out}/results")
        spark.createDataFrame(written, "batch_id bigint, table_name string, kind string") \
            .write.mode("append").parquet(f"{out}/commits")
    return spark.read.schema("request_id bigint, command string, outcome string, reason string, batch_id bigint") \
        .parquet(f"{out}/results").select(*RESULT_COLUMNS)
