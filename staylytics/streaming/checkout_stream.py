"""Check-outs that happened although the stay's own invoice had no payment yet, as desk events stream in.

Events come late, twice and in any order, so a reported check-out may have to be withdrawn: by an
earlier payment, or by a room charge that names another invoice.  The sink therefore keeps the events that decide in two tables of hash buckets:

* ``stays`` -- room charges and check-outs by stay;
* ``invoices`` -- room charges and payments by invoice, which also say whose stays a payment concerns.

Each micro-batch adds its events to the buckets they belong to, and judges all check-outs anew in the
buckets of the stays it concerns.  ``checkouts`` holds every check-out with its finding, null where all is well.  Adding an event
twice changes nothing, so a micro-batch replayed after a stop gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylytics.sources.schemas import SCHEMAS
from staylytics.sources.sinks import read_if_written, write_batches

BUCKETS = 64
EVENT = "event_id bigint, workflow_id bigint, step string, ts timestamp_ntz, assignment_id bigint, invoice_id bigint, stay bigint, bucket int"
CHECKOUT = "event_id bigint, workflow_id bigint, assignment_id bigint, ts timestamp_ntz, invoice_id bigint, finding string, bucket int"


class UnpaidCheckoutSink:
    """``foreachBatch`` sink that keeps the ``checkouts`` table under ``out_dir`` current."""

    def __init__(self, out_dir: str, buckets: int = BUCKETS):
        self.out_dir, self.buckets = out_dir, buckets

    def _bucket(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def _buckets_of(self, rows: DataFrame, key: str) -> list[int]:
        """At most as many as there are; literals let a scan skip the others."""
        return [r[0] for r in rows.select(self._bucket(key).alias("bucket")).distinct().collect()]

    def _events(self, spark: SparkSession, table: str, buckets: list[int]) -> DataFrame:
        rows = read_if_written(spark, f"{self.out_dir}/{table}", EVENT)
        return spark.createDataFrame([], EVENT) if rows is None else rows.where(F.col("bucket").isin(buckets))

    def _add(self, table: str, events: DataFrame, key: str) -> None:
        old = self._events(events.sparkSession, table, self._buckets_of(events, key))
        rows = events.withColumn("bucket", self._bucket(key)).unionByName(old).distinct()
        write_batches(rows.checkpoint(eager=True), f"{self.out_dir}/{table}", "bucket")  # read before its buckets are replaced

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark, step = batch.sparkSession, F.lower(F.trim("step"))
        # a check-out without an assignment is a stay of its own, which no charge can name
        stay = F.coalesce("assignment_id", -1 - F.col("event_id")).alias("stay")
        events = batch.select("event_id", "workflow_id", step.alias("step"), "ts", "assignment_id", "invoice_id", stay)
        events = events.where(F.col("step").isin("room_charge", "checkout", "payment")).distinct().checkpoint(eager=True)
        if events.isEmpty():
            return
        of_stays, of_invoices = events.where("step <> 'payment'"), events.where("step <> 'checkout' AND invoice_id IS NOT NULL")
        self._add("stays", of_stays, "stay")
        self._add("invoices", of_invoices, "invoice_id")

        paid = events.where("step = 'payment'").select("invoice_id").distinct()
        charged = self._events(spark, "invoices", self._buckets_of(paid, "invoice_id")).where("step = 'room_charge'").join(paid, "invoice_id", "left_semi")
        concerned = self._buckets_of(of_stays.select("stay").union(charged.select("stay")), "stay")
        so_far = Window.partitionBy("stay").orderBy("ts", "event_id")  # the few events of one stay
        charge = F.last(F.when(F.col("step") == "room_charge", F.struct("invoice_id")), ignorenulls=True).over(so_far)
        checkouts = self._events(spark, "stays", concerned).withColumn("invoice_id", charge["invoice_id"]).where("step = 'checkout'").checkpoint(eager=True)
        payments = self._events(spark, "invoices", self._buckets_of(checkouts, "invoice_id")).where("step = 'payment'")
        first = payments.groupBy("invoice_id").agg(F.min(F.struct("ts", "event_id")).alias("first"))
        in_time = F.coalesce(F.col("first") < F.struct("ts", "event_id"), F.lit(False))
        finding = F.when(F.col("invoice_id").isNull(), "no_charge").when(~in_time, "no_payment")
        judged = checkouts.join(first, "invoice_id", "left").select(
            "event_id", "workflow_id", "assignment_id", "ts", "invoice_id", finding.alias("finding"), "bucket")
        write_batches(judged, f"{self.out_dir}/checkouts", "bucket")

    def findings(self, spark: SparkSession) -> DataFrame:
        """The check-outs reported now; empty before the first event."""
        rows = read_if_written(spark, f"{self.out_dir}/checkouts", CHECKOUT)
        rows = spark.createDataFrame([], CHECKOUT) if rows is None else rows
        return rows.where("finding IS NOT NULL").drop("bucket")


def start_unpaid_checkout_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str, max_files_per_trigger: int | None = None,
                                 available_now: bool = True, file_glob: str | None = None) -> StreamingQuery:
    """Start the stream over workflow event Parquet files arriving under the directory ``source``
    (only files matching ``file_glob`` when given)."""
    reader = spark.readStream.schema(SCHEMAS["workflow_events"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    writer = reader.parquet(source).writeStream.option("checkpointLocation", checkpoint).foreachBatch(UnpaidCheckoutSink(out_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


UNPAID_CHECKOUTS_SQL = """
WITH e AS (SELECT DISTINCT event_id, workflow_id, ts, lower(trim(step)) AS step, assignment_id, invoice_id FROM workflow_events),
c AS (SELECT o.event_id, o.workflow_id, o.assignment_id, o.ts, arg_max({'id': r.invoice_id}, {'ts': r.ts, 'event': r.event_id}).id AS invoice_id
      FROM e o LEFT JOIN e r ON r.step = 'room_charge' AND r.assignment_id = o.assignment_id
        AND (r.ts < o.ts OR (r.ts = o.ts AND r.event_id < o.event_id))
      WHERE o.step = 'checkout' GROUP BY ALL)
SELECT c.*, CASE WHEN invoice_id IS NULL THEN 'no_charge' ELSE 'no_payment' END AS finding FROM c
WHERE NOT EXISTS (SELECT 1 FROM e p WHERE p.step = 'payment' AND p.invoice_id = c.invoice_id
                  AND (p.ts < c.ts OR (p.ts = c.ts AND p.event_id < c.event_id)))
"""
