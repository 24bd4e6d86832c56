"""Who was active when: working sessions at the desk, and guests reached in a period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylytics.functions.text import norm_status

SKETCH_BITS = 14  # a count is off by about 0.8 percent


def desk_sessions(requests: DataFrame, gap_minutes: int) -> DataFrame:
    """Working sessions per desk user: requests that each follow the one before within ``gap_minutes``.

    Requests are first summed in slots as long as the gap, which never spread over two sessions, so one busy
    user is a bounded number of rows per day.  Redelivered requests count once, those without a time not at all.
    """
    once = requests.where("requested_at IS NOT NULL").select("request_id", "user_name", "requested_at").distinct()
    slots = once.groupBy("user_name", F.window("requested_at", f"{gap_minutes} minutes").alias("slot")).agg(
        F.min("requested_at").alias("first"), F.max("requested_at").alias("last"), F.count("*").alias("requests"))
    in_order = Window.partitionBy("user_name").orderBy("first")
    pause = F.col("first") > F.lag("last").over(in_order) + F.expr(f"INTERVAL {gap_minutes} MINUTE")
    slots = slots.withColumn("pause", F.coalesce(pause.cast("int"), F.lit(0)))
    return slots.withColumn("session", F.sum("pause").over(in_order)).groupBy("user_name", "session").agg(
        F.min("first").alias("started_at"), F.max("last").alias("last_request_at"), F.sum("requests").alias("requests")).drop("session")


DESK_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT request_id, user_name, requested_at FROM requests WHERE requested_at IS NOT NULL),
p AS (SELECT *, COALESCE(requested_at > LAG(requested_at) OVER w + INTERVAL 120 MINUTE, false) AS pause
      FROM r WINDOW w AS (PARTITION BY user_name ORDER BY requested_at, request_id)),
s AS (SELECT *, SUM(pause::INT) OVER (PARTITION BY user_name ORDER BY requested_at, request_id ROWS UNBOUNDED PRECEDING) AS session FROM p)
SELECT user_name, MIN(requested_at) AS started_at, MAX(requested_at) AS last_request_at, COUNT(*) AS requests
FROM s GROUP BY user_name, session
"""


def guest_sketches(bookings: DataFrame) -> DataFrame:
    """Per month of arrival and booking source a sketch of the guests with a booking that was not cancelled.

    Sketches of any months and sources can be merged later without reading the bookings again.
    """
    kept = bookings.where((F.coalesce(norm_status(F.col("status")), F.lit("")) != "cancelled") & F.col("arrival").isNotNull())
    return kept.groupBy(F.trunc("arrival", "month").alias("month"), "source_id").agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("guests"))


def guest_reach(sketches: DataFrame) -> DataFrame:
    """About how many different guests came in each month, quarter and year, per booking source and over all of them."""
    month = F.col("month")
    quarter = F.concat(F.year(month), F.lit("-Q"), F.quarter(month))
    periods = sketches.withColumn("period", F.explode(F.array(F.date_format(month, "yyyy-MM"), quarter, F.date_format(month, "yyyy"))))
    merged = F.hll_sketch_estimate(F.hll_union_agg("guests")).alias("guests")
    return periods.groupingSets([["period", "source_id"], ["period"]], "period", "source_id").agg(
        (F.grouping("source_id") == 0).alias("by_source"), merged).select("period", "by_source", "source_id", "guests")
