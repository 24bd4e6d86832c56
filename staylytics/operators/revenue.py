"""Room revenue by the nights that earn it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylytics.functions.text import norm_kind
from staylytics.operators.billing import MONEY, distinct_lines

CUBE = ["month", "room_type_id", "source_id"]


def revenue_cube(invoice_lines: DataFrame, assignments: DataFrame, booking_lines: DataFrame, bookings: DataFrame) -> DataFrame:
    """Room revenue by month, room type and booking source, with the totals over any of them.

    Each charge is earned evenly over its booking's nights; a stay over the end of a month is cut there, rounded so
    that the parts add up to the charge.  A booking without nights earns all in the month of arrival.  Charges are summed
    by all three columns first, so only these sums are multiplied for the eight levels of the cube.
    """
    charges = distinct_lines(invoice_lines.where((norm_kind(F.col("kind")) == "room") & F.col("amount").isNotNull()), ["assignment_id", "amount"])
    stays = (
        charges.join(assignments.select("assignment_id", "line_id"), "assignment_id")
        .join(booking_lines.select("line_id", "booking_id", "room_type_id"), "line_id")
        .join(bookings.select("booking_id", "source_id", "arrival", "departure"), "booking_id"))
    last_night = F.greatest(F.col("arrival"), F.date_sub("departure", 1))
    months = F.sequence(F.trunc("arrival", "month"), F.trunc(last_night, "month"), F.expr("INTERVAL 1 MONTH"))
    stays = stays.withColumn("nights", F.datediff("departure", "arrival")).withColumn("first_day", F.explode(months))
    earned_until = lambda day: F.round(F.col("amount") * F.greatest(F.lit(0), F.least("nights", F.datediff(day, "arrival"))) / F.col("nights"), 2)
    earned = F.when(F.col("nights") <= 0, F.col("amount")).otherwise(earned_until(F.add_months("first_day", 1)) - earned_until(F.col("first_day")))
    sums = stays.groupBy(F.date_format("first_day", "yyyy-MM").alias("month"), "room_type_id", "source_id").agg(F.sum(earned).alias("revenue"))
    split = [(F.grouping(c) == 0).alias(name) for c, name in zip(CUBE, ["by_month", "by_room_type", "by_source"])]
    return sums.cube(*CUBE).agg(*split, F.sum("revenue").cast(MONEY).alias("total")).select(
        "by_month", "by_room_type", "by_source", *CUBE, F.col("total").alias("revenue"))


REVENUE_CUBE_SQL = """
WITH r AS (SELECT DISTINCT * FROM invoice_lines WHERE lower(trim(kind)) = 'room' AND amount IS NOT NULL),
s AS (SELECT CAST(r.amount * 100 AS HUGEINT) AS cents, l.room_type_id, b.source_id, b.arrival, b.departure - b.arrival AS n,
             unnest(generate_series(date_trunc('month', b.arrival), date_trunc('month', greatest(b.arrival, b.departure - 1)), INTERVAL 1 MONTH)) AS m
      FROM r JOIN assignments a ON a.assignment_id = r.assignment_id JOIN booking_lines l ON l.line_id = a.line_id
      JOIN bookings b ON b.booking_id = l.booking_id),
k AS (SELECT *, greatest(0, date_diff('day', arrival, m::DATE)) AS k1, least(n, date_diff('day', arrival, (m + INTERVAL 1 MONTH)::DATE)) AS k2 FROM s),
e AS (SELECT strftime(m, '%Y-%m') AS month, room_type_id, source_id, CASE WHEN n <= 0 THEN cents ELSE
        sign(cents) * ((2 * abs(cents) * k2 + n) // (2 * n) - (2 * abs(cents) * k1 + n) // (2 * n)) END AS cents FROM k)
SELECT GROUPING(month) = 0 AS by_month, GROUPING(room_type_id) = 0 AS by_room_type, GROUPING(source_id) = 0 AS by_source,
       month, room_type_id, source_id, CAST(SUM(cents) AS DECIMAL(20,0)) / 100 AS revenue
FROM e GROUP BY CUBE (month, room_type_id, source_id)
"""
