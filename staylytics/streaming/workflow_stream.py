"""Streaming desk workflow status, kept current as events arrive out of order and twice.

The stream keeps, per (workflow, step), the latest event by ``(ts, event_id)`` -- a plain
streaming aggregate whose partial aggregation combines a busy workflow's events map-side, and
for which late and repeated events are harmless (a maximum ignores both).  Output mode is
*update*: each micro-batch hands ``foreachBatch`` the (workflow, step) rows that changed.

The sink keeps two tables partitioned by a hash bucket of ``workflow_id``:

* ``latest`` -- the latest event per (workflow, step);
* ``status`` -- one row per workflow: open step, check-out gate, last event time.

Each micro-batch merges its changed rows into the affected buckets of ``latest`` (reading only
those buckets), recomputes ``status`` for those buckets with the batch operator
(:func:`staylytics.operators.workflow.status_from_latest`), and overwrites just those bucket
partitions.  Merging maxima is idempotent, so a micro-batch replayed after a failure or restart
writes the same rows.  The stream checkpoint holds the source offsets and aggregate state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylytics.operators.workflow import latest_per_step, status_from_latest
from staylytics.sources.schemas import SCHEMAS
from staylytics.sources.sinks import read_if_written, write_batches

# Hash buckets of workflow_id in the sink tables.  A micro-batch rewrites only the buckets its
# changed workflows fall in, so more buckets mean smaller rewrites for small micro-batches.
STATUS_BUCKETS = 128
LATEST_COLUMNS = ["workflow_id", "step", "ts", "event_id", "booking_id", "assignment_id", "invoice_id", "payload"]


def _bucket(buckets: int, col: str = "workflow_id"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


class WorkflowStatusSink:
    """``foreachBatch`` sink maintaining the ``latest`` and ``status`` tables under ``out_dir``."""

    def __init__(self, out_dir: str, buckets: int = STATUS_BUCKETS):
        self.latest_path = f"{out_dir}/latest"
        self.status_path = f"{out_dir}/status"
        self.buckets = buckets

    def __call__(self, changed: DataFrame, epoch_id: int) -> None:
        spark = changed.sparkSession
        changed = changed.withColumn("bucket", _bucket(self.buckets))
        buckets = [r[0] for r in changed.select("bucket").distinct().collect()]  # literals let the scan skip the others
        if not buckets:
            return
        latest_schema = ("workflow_id bigint, step string, ts timestamp_ntz, event_id bigint, booking_id bigint, "
                         "assignment_id bigint, invoice_id bigint, payload string, bucket int")
        old = read_if_written(spark, self.latest_path, latest_schema)
        merged = changed.select(*LATEST_COLUMNS, "bucket")
        if old is not None:
            merged = merged.unionByName(old.where(F.col("bucket").isin(buckets)))
        best = F.max(F.struct("ts", "event_id", "booking_id", "assignment_id", "invoice_id", "payload")).alias("e")
        merged = merged.groupBy("bucket", "workflow_id", "step").agg(best).select(
            "workflow_id", "step", "e.ts", "e.event_id", "e.booking_id", "e.assignment_id", "e.invoice_id",
            "e.payload", "bucket")
        # materialise before overwriting the partitions it was read from
        merged = merged.checkpoint(eager=True)
        write_batches(merged, self.latest_path, "bucket")
        status = status_from_latest(merged.drop("bucket")).withColumn("bucket", _bucket(self.buckets))
        write_batches(status, self.status_path, "bucket")

    def status(self, spark: SparkSession) -> DataFrame:
        """One row per workflow; empty before the first event."""
        schema = "workflow_id bigint, open_step string, gate string, last_ts timestamp_ntz, bucket int"
        rows = read_if_written(spark, self.status_path, schema)
        rows = spark.createDataFrame([], schema) if rows is None else rows
        return rows.select("workflow_id", "open_step", "gate", "last_ts")


def start_workflow_status_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                                 max_files_per_trigger: int | None = None,
                                 available_now: bool = True, file_glob: str | None = None) -> StreamingQuery:
    """Start the stream over workflow event Parquet files arriving under the directory ``source``
    (only files matching ``file_glob`` when given)."""
    reader = spark.readStream.schema(SCHEMAS["workflow_events"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    events = reader.parquet(source)
    latest = latest_per_step(events)
    sink = WorkflowStatusSink(out_dir)
    writer = latest.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def workflow_status_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return WorkflowStatusSink(out_dir).status(spark)
