"""Audit log of desk operations, projected from submitted desk commands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylytics.operators.ordering import top_n

# Table each desk command writes to.
COMMAND_TABLES = {
    "create_customer": "customers",
    "create_booking": "bookings",
    "cancel_booking": "bookings",
    "assign_room": "assignments",
    "check_in": "assignments",
    "check_out": "assignments",
    "create_invoice": "invoices",
    "post_room_charge": "invoice_lines",
    "post_service_usage": "invoice_lines",
    "record_payment": "payments",
}

AUDIT_COLUMNS = ["audit_id", "logged_at", "user_name", "table_name", "action", "detail"]


def audit_trail(requests: DataFrame) -> DataFrame:
    """One audit row per distinct request: id, time, user, target table, action and detail."""
    table = F.try_element_at(
        F.create_map(*[F.lit(x) for pair in COMMAND_TABLES.items() for x in pair]), F.col("command"))
    rows = requests.select("request_id", "requested_at", "user_name", "command", "payload").distinct()
    return rows.select(
        F.col("request_id").alias("audit_id"),
        F.col("requested_at").alias("logged_at"),
        "user_name",
        table.alias("table_name"),
        F.col("command").alias("action"),
        F.col("payload").alias("detail"),
    )


_TABLES_SQL = " ".join(f"WHEN '{c}' THEN '{t}'" for c, t in COMMAND_TABLES.items())

AUDIT_TRAIL_SQL = f"""
SELECT DISTINCT request_id AS audit_id, requested_at AS logged_at, user_name,
       CASE command {_TABLES_SQL} END AS table_name, command AS action, payload AS detail
FROM requests
"""


def recent_audit(audit: DataFrame, n: int = 500) -> DataFrame:
    """The ``n`` audit rows with the highest audit_id, rank 1 being the highest."""
    return top_n(audit, n, [F.col("audit_id").desc()]).select("rank", *AUDIT_COLUMNS)


RECENT_AUDIT_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY audit_id DESC) AS BIGINT) AS rank, *
  FROM ({AUDIT_TRAIL_SQL})) WHERE rank <= 500
"""
