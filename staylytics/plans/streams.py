"""Streaming jobs run to completion over the tables under ``base_dir``.

Each job streams the table's Parquet files from the folder ``base_dir`` (files named after the
table, e.g. ``workflow_events*.parquet``, or those inside folders so named, so new arrivals are picked up) (``availableNow``:
every file present at start, then stop), writes through its sink into a fresh run folder, and returns the sink's result
table.  Restarting a job with the same ``out_dir`` and ``checkpoint`` resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylytics.session import new_run_dir
from staylytics.streaming.checkout_stream import UnpaidCheckoutSink, start_unpaid_checkout_stream
from staylytics.streaming.request_stream import RequestIntakeSink, start_request_intake_stream
from staylytics.streaming.workflow_stream import start_workflow_status_stream, workflow_status_table


def _files(base_dir: str, table: str) -> str:
    """Pattern of a table's files; where it matches a folder, the stream reads the files inside."""
    return f"{base_dir.rstrip('/')}/{table}*.parquet"


def stream_workflow_status(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                           checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream workflow events and return the per-workflow status table."""
    out_dir = out_dir or new_run_dir(spark, "stream_workflow_status")
    query = start_workflow_status_stream(spark, _files(base_dir, "workflow_events"), out_dir, checkpoint or f"{out_dir}/_checkpoint",
                                         max_files_per_trigger)
    query.awaitTermination()
    return workflow_status_table(spark, out_dir)


def stream_request_intake(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                          checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream desk requests and return the per-day command counts."""
    out_dir = out_dir or new_run_dir(spark, "stream_request_intake")
    query = start_request_intake_stream(spark, _files(base_dir, "requests"), out_dir, checkpoint or f"{out_dir}/_checkpoint",
                                        max_files_per_trigger)
    query.awaitTermination()
    return RequestIntakeSink(out_dir).counts(spark)


def stream_unpaid_checkouts(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                            checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream workflow events and return the check-outs whose invoice had no payment yet."""
    out_dir = out_dir or new_run_dir(spark, "stream_unpaid_checkouts")
    query = start_unpaid_checkout_stream(spark, _files(base_dir, "workflow_events"), out_dir, checkpoint or f"{out_dir}/_checkpoint",
                                         max_files_per_trigger)
    query.awaitTermination()
    return UnpaidCheckoutSink(out_dir).findings(spark)
