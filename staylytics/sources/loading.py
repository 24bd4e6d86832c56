"""Parameterised scans and the cleaning load of the raw hotel tables."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylytics.sources.schemas import SCHEMAS
from staylytics.sources.sinks import RunWriter
from staylytics.sources.tables import read_table

HOTEL_TABLES = (
    "room_types", "services", "payment_methods", "customers", "rooms", "bookings", "booking_lines", "assignments",
    "invoices", "invoice_lines", "payments", "workflow_events", "requests",
)

CLEAN = "clean"  # the finding of rows that break no rule

# Parent checks: table -> [(reason, child column, parent table, parent key)]
PARENT_RULES: dict[str, list[tuple[str, str, str, str]]] = {
    "bookings": [("unknown_customer", "customer_id", "customers", "customer_id")],
    "booking_lines": [("unknown_booking", "booking_id", "bookings", "booking_id")],
    "assignments": [("unknown_line", "line_id", "booking_lines", "line_id"),
                    ("unknown_room", "room_id", "rooms", "room_id")],
    "invoices": [("unknown_booking", "booking_id", "bookings", "booking_id")],
    "invoice_lines": [("unknown_invoice", "invoice_id", "invoices", "invoice_id")],
    "payments": [("unknown_invoice", "invoice_id", "invoices", "invoice_id")],
}


def _row_rules(table: str) -> list[tuple[str, Column]]:
    """Row-level rules, in the order they are reported (after parent checks where noted)."""
    rules = {
        "bookings": [("bad_dates", F.col("departure") <= F.col("arrival"))],
        "booking_lines": [("no_adults", F.col("adults") < 1), ("negative_children", F.col("children") < 0)],
        "payments": [("negative_amount", F.col("amount") < 0)],
    }
    return rules.get(table, [])


def scan_invoices_between(spark: SparkSession, invoices: DataFrame, date_from: date, date_to: date) -> DataFrame:
    """Invoices issued in ``[date_from 00:00, date_to 00:00)``, with the bounds bound as values.

    The statement text never contains the values: they travel as named parameters, and the
    range reaches the Parquet reader as pushed filters.
    """
    return spark.sql(
        "SELECT * FROM {invoices} WHERE issued_at >= CAST(:date_from AS TIMESTAMP_NTZ) "
        "AND issued_at < CAST(:date_to AS TIMESTAMP_NTZ)",
        args={"date_from": date_from, "date_to": date_to},
        invoices=invoices,
    )


SCAN_TABLE_SQL = """
SELECT * FROM invoices WHERE issued_at >= TIMESTAMP '2024-01-01' AND issued_at < TIMESTAMP '2024-02-01'
"""


def _tagged(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Distinct rows of ``table`` with their ``finding``: the first failing rule, or ``clean``.

    Parent keys are the distinct keys read from the raw parent, not its clean rows.
    """
    raw = read_table(spark, base_dir, table)
    cols = raw.columns
    rows = raw.distinct()
    checks: list[tuple[str, Column]] = []
    for i, (reason, col, parent, key) in enumerate(PARENT_RULES.get(table, [])):
        flag = f"_p{i}"
        keys = read_table(spark, base_dir, parent).select(F.col(key).alias(col)).distinct().withColumn(flag, F.lit(True))
        rows = rows.join(keys, col, "left")
        checks.append((reason, F.col(flag).isNull()))
    rules = _row_rules(table)
    if table == "bookings":
        checks = rules + checks  # bad dates are reported before an unknown customer
    else:
        checks = checks + rules
    finding = F.lit(CLEAN)
    for name, cond in reversed(checks):
        finding = F.when(cond, F.lit(name)).otherwise(finding)
    return rows.select(*cols, finding.alias("finding"))


def _loaded(writer: RunWriter, table: str) -> DataFrame:
    """The rows that a load wrote for ``table``, with their finding."""
    schema = T.StructType([*SCHEMAS[table].fields, T.StructField("finding", T.StringType())])
    return writer.spark.read.schema(schema).parquet(writer.path(f"tables/{table}"))


def clean_table(spark: SparkSession, run_dir: str, table: str) -> DataFrame:
    """The clean rows of ``table`` as the load into ``run_dir`` wrote them; only their files are read."""
    return _loaded(RunWriter(spark, run_dir), table).where(F.col("finding") == CLEAN).drop("finding")


def load_hotel_tables(spark: SparkSession, base_dir: str, writer: RunWriter) -> DataFrame:
    """Read every raw table under its schema, drop redelivered copies, and set rows apart that break the basic rules.

    Each table is written once, partitioned by finding: ``clean_table`` reads the clean rows.  The others,
    few as a rule, are also gathered in one quarantine table (table, reason, row as JSON).
    Every write replaces its target, so a rerun on the same input writes the same tables.
    Returns per table: rows_read, duplicates_dropped, rows_quarantined, rows_written.
    """
    stats = []
    quarantined = []
    for table in HOTEL_TABLES:
        writer.write(f"tables/{table}", _tagged(spark, base_dir, table), partition_col="finding")
        loaded = _loaded(writer, table)
        cols = SCHEMAS[table].fieldNames()
        if PARENT_RULES.get(table) or _row_rules(table):
            quarantined.append(loaded.where(F.col("finding") != CLEAN).select(
                F.lit(table).alias("table_name"), F.col("finding").alias("reason"), F.to_json(F.struct(*cols)).alias("row_json")))
        count = lambda df, kept, clean: df.select(F.lit(table).alias("table_name"), F.lit(1 - kept).alias("raw"), F.lit(kept).alias("kept"), clean.alias("clean"))
        stats += [count(read_table(spark, base_dir, table), 0, F.lit(0)), count(loaded, 1, (F.col("finding") == CLEAN).cast("int"))]
    writer.write("quarantine", reduce(DataFrame.unionByName, quarantined))
    sums = reduce(DataFrame.unionByName, stats).groupBy("table_name").agg(*[F.sum(c).alias(c) for c in ("raw", "kept", "clean")])
    found = spark.createDataFrame([(t,) for t in HOTEL_TABLES], "table_name string").join(sums, "table_name", "left").na.fill(0)
    writer.write("load_stats", found.select(
        "table_name", F.col("raw").alias("rows_read"), (F.col("raw") - F.col("kept")).alias("duplicates_dropped"),
        (F.col("kept") - F.col("clean")).alias("rows_quarantined"), F.col("clean").alias("rows_written")))
    writer.commit()
    return writer.read("load_stats")


def _load_sql() -> str:
    parts = []
    for table in HOTEL_TABLES:
        cols = ", ".join(SCHEMAS[table].fieldNames())
        rules_sql = {
            "bookings": ["departure <= arrival", "customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) OR customer_id IS NULL"],
            "booking_lines": ["booking_id NOT IN (SELECT booking_id FROM bookings WHERE booking_id IS NOT NULL) OR booking_id IS NULL",
                              "adults < 1", "children < 0"],
            "assignments": ["line_id NOT IN (SELECT line_id FROM booking_lines WHERE line_id IS NOT NULL) OR line_id IS NULL",
                            "room_id NOT IN (SELECT room_id FROM rooms WHERE room_id IS NOT NULL) OR room_id IS NULL"],
            "invoices": ["booking_id NOT IN (SELECT booking_id FROM bookings WHERE booking_id IS NOT NULL) OR booking_id IS NULL"],
            "invoice_lines": ["invoice_id NOT IN (SELECT invoice_id FROM invoices WHERE invoice_id IS NOT NULL) OR invoice_id IS NULL"],
            "payments": ["invoice_id NOT IN (SELECT invoice_id FROM invoices WHERE invoice_id IS NOT NULL) OR invoice_id IS NULL",
                         "amount < 0"],
        }.get(table, [])
        conds = " OR ".join(f"COALESCE(({c}), false)" for c in rules_sql) or "false"
        parts.append(
            f"SELECT '{table}' AS table_name, CAST(SUM(n) AS BIGINT) AS rows_read, "
            f"CAST(SUM(n - 1) AS BIGINT) AS duplicates_dropped, "
            f"CAST(COUNT(*) FILTER (WHERE q) AS BIGINT) AS rows_quarantined, "
            f"CAST(COUNT(*) FILTER (WHERE NOT q) AS BIGINT) AS rows_written "
            f"FROM (SELECT {cols}, COUNT(*) AS n, ({conds}) AS q FROM {table} GROUP BY ALL)")
    return "\nUNION ALL\n".join(parts)


LOAD_HOTEL_TABLES_SQL = _load_sql()
