"""Storage jobs: parameterised scans, the cleaning load, batch tables and JSON round trips."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from staylytics.operators.intake import distinct_requests
from staylytics.session import new_run_dir
from staylytics.sources import loading
from staylytics.sources.schemas import SCHEMAS
from staylytics.sources.sinks import RunWriter, read_json_lines, write_batches, write_json_lines
from staylytics.sources.tables import HotelTables

BATCH_COLUMNS = ["request_id", "batch_id", "requested_at", "user_name", "command", "payload"]


def scan_table(spark: SparkSession, base_dir: str, date_from: date = date(2024, 1, 1),
               date_to: date = date(2024, 2, 1)) -> DataFrame:
    """Invoices issued in one date range, the range bound as parameter values."""
    return loading.scan_invoices_between(spark, HotelTables(spark, base_dir).invoices, date_from, date_to)


def load_hotel_tables(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean load of every raw hotel table with quarantine; returns per-table row counts."""
    writer = RunWriter(spark, out_dir or new_run_dir(spark, "load_hotel_tables"))
    return loading.load_hotel_tables(spark, base_dir, writer)


def request_batches(requests: DataFrame) -> DataFrame:
    """Distinct requests in the batch-table shape."""
    return distinct_requests(requests, columns=BATCH_COLUMNS)


BATCH_SCHEMA = T.StructType([SCHEMAS["requests"][c] for c in BATCH_COLUMNS])


def write_batch(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write each day's distinct requests to a table partitioned by batch_id, then write every
    batch again as a retry would; returns the table read back (one row per distinct request)."""
    target = target or f"{new_run_dir(spark, 'write_batch')}/request_batches"
    batches = request_batches(HotelTables(spark, base_dir).requests)
    write_batches(batches, target)
    write_batches(batches, target)  # the retry replaces only its own partitions
    return spark.read.schema(BATCH_SCHEMA).parquet(target).select(*BATCH_COLUMNS)


WRITE_BATCH_SQL = """
SELECT DISTINCT request_id, batch_id, requested_at, user_name, command, payload FROM requests
"""


def json_roundtrip(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write the desk workflow events as UTF-8 JSON lines and read them back under the schema."""
    path = path or f"{new_run_dir(spark, 'json_roundtrip')}/workflow_events"
    events = HotelTables(spark, base_dir).workflow_events
    write_json_lines(events, path)
    return read_json_lines(spark, path, SCHEMAS["workflow_events"])


JSON_ROUNDTRIP_SQL = "SELECT * FROM workflow_events"
