"""Streaming desk request intake: each request once, per-day command counts kept current.

Redelivered requests are identical rows sharing ``request_id`` and ``batch_id``, so the sink
table itself is the de-duplication state: every micro-batch drops in-batch repeats, anti-joins
the rest against the stored requests of the same ``batch_id`` partitions (only those
partitions are read), and appends what is new.  A micro-batch replayed after a failure finds
its rows already stored and appends nothing, so restarts never double count.

Counts per (batch_id, command) are recomputed for every day the micro-batch holds, new rows or
not, and written with dynamic partition overwrite, replacing only those days.  A replay after a stop
between the two writes therefore completes the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylytics.sources.schemas import SCHEMAS
from staylytics.sources.sinks import by_partition, read_if_written

STORED_COLUMNS = ["request_id", "batch_id", "requested_at", "user_name", "roles", "command", "payload"]
COUNT_SCHEMA = "command string, requests bigint, first_at timestamp_ntz, last_at timestamp_ntz, batch_id bigint"


class RequestIntakeSink:
    """``foreachBatch`` sink appending new requests and refreshing per-day command counts."""

    def __init__(self, out_dir: str):
        self.requests_path = f"{out_dir}/requests"
        self.counts_path = f"{out_dir}/command_counts"

    def _stored(self, spark: SparkSession, days: list[int]) -> DataFrame | None:
        """Stored requests of some days; the literal days let the scan skip all other partitions."""
        stored = read_if_written(spark, self.requests_path, SCHEMAS["requests"])
        return stored if stored is None else stored.where(F.col("batch_id").isin(days))

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.select(*STORED_COLUMNS).distinct()
        days = [r[0] for r in batch.select("batch_id").distinct().collect()]
        if not days:
            return
        stored = self._stored(spark, days)
        if stored is not None:
            fresh = fresh.join(stored.select("batch_id", "request_id"), ["batch_id", "request_id"], "left_anti")
        fresh = fresh.checkpoint(eager=True)
        by_partition(fresh, "batch_id").write.mode("append").partitionBy("batch_id").parquet(self.requests_path)
        counts = (
            self._stored(spark, days)
            .groupBy("batch_id", "command")
            .agg(F.count(F.lit(1)).alias("requests"), F.min("requested_at").alias("first_at"),
                 F.max("requested_at").alias("last_at"))
        )
        (counts.repartition("batch_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.counts_path))

    def counts(self, spark: SparkSession) -> DataFrame:
        """Requests per day and command; empty before the first request."""
        rows = read_if_written(spark, self.counts_path, COUNT_SCHEMA)
        rows = spark.createDataFrame([], COUNT_SCHEMA) if rows is None else rows
        return rows.select("batch_id", "command", "requests", "first_at", "last_at")


def start_request_intake_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                                max_files_per_trigger: int | None = None,
                                available_now: bool = True, file_glob: str | None = None) -> StreamingQuery:
    """Start the intake stream over request Parquet files arriving under the directory ``source``
    (only files matching ``file_glob`` when given)."""
    reader = spark.readStream.schema(SCHEMAS["requests"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    writer = (reader.parquet(source).writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(RequestIntakeSink(out_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


REQUEST_COUNTS_SQL = """
SELECT batch_id, command, CAST(COUNT(*) AS BIGINT) AS requests, min(requested_at) AS first_at,
       max(requested_at) AS last_at
FROM (SELECT DISTINCT * FROM requests) GROUP BY batch_id, command
"""
