"""Money over time: guest statements, what settles what, takings at the desk and booking channels.

Each ``*_SQL`` constant is a DuckDB statement over the raw tables that says what the operator of
the same name returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylytics.functions.defaults import BOOKING_SOURCES, booking_source_name
from staylytics.functions.text import norm_status
from staylytics.operators.billing import INVOICE_SUMMARY_SQL, MONEY, distinct_payments, line_totals
from staylytics.operators.catalog import with_fallback
from staylytics.operators.ordering import carried, running, small


def guest_statements(invoices: DataFrame, invoice_lines: DataFrame, payments: DataFrame, bookings: DataFrame) -> DataFrame:
    """Each guest's invoices and payments in time order with the balance after each.

    Undated entries come first and an invoice before a payment of the same time.  Invoices of
    unknown bookings and payments on unknown invoices belong to no guest and are left out.
    """
    owned = invoices.select("invoice_id", "booking_id", "issued_at").join(
        bookings.select("booking_id", "customer_id"), "booking_id")
    due = F.coalesce("room_total", F.lit(0)) + F.coalesce("service_total", F.lit(0))
    billed = owned.join(line_totals(invoice_lines), "invoice_id", "left").select(
        "customer_id", F.lit("invoice").alias("entry"), F.col("invoice_id").alias("entry_id"), "invoice_id",
        F.col("issued_at").alias("entry_at"), due.cast(MONEY).alias("amount"))
    paid = distinct_payments(payments, ["amount", "paid_at"]).join(owned.select("invoice_id", "customer_id"), "invoice_id").select(
        "customer_id", F.lit("payment").alias("entry"), F.col("payment_id").alias("entry_id"), "invoice_id",
        F.col("paid_at").alias("entry_at"), (-F.col("amount")).cast(MONEY).alias("amount"))
    order = [F.col("entry_at").asc_nulls_first(), F.col("entry"), F.col("entry_id")]
    return running(billed.unionByName(paid), "customer_id", order, "amount").select(
        "customer_id", F.col("position").cast("bigint").alias("position"), "entry", "entry_id", "invoice_id", "entry_at",
        "amount", F.col("total").cast(MONEY).alias("balance"))


GUEST_STATEMENTS_SQL = f"""
WITH s AS ({INVOICE_SUMMARY_SQL}),
o AS (SELECT i.invoice_id, b.customer_id FROM invoices i JOIN bookings b ON b.booking_id = i.booking_id),
e AS (
  SELECT o.customer_id, 'invoice' AS entry, s.invoice_id AS entry_id, s.invoice_id, s.issued_at AS entry_at, s.amount_due AS amount
  FROM s JOIN o ON o.invoice_id = s.invoice_id
  UNION ALL
  SELECT o.customer_id, 'payment', p.payment_id, p.invoice_id, p.paid_at, -p.amount
  FROM (SELECT DISTINCT * FROM payments) p JOIN o ON o.invoice_id = p.invoice_id)
SELECT customer_id, row_number() OVER w AS position, entry, entry_id, invoice_id, entry_at, amount,
       CAST(SUM(amount) OVER w AS DECIMAL(18,2)) AS balance
FROM e WINDOW w AS (PARTITION BY customer_id ORDER BY entry_at NULLS FIRST, entry, entry_id ROWS UNBOUNDED PRECEDING)
"""


def payment_allocation(statements: DataFrame) -> DataFrame:
    """Which money settles which claim of each guest, oldest first, from the rows of ``guest_statements``.

    All claims of a guest, one after another, make a line from zero to their sum, and so does the
    money.  The ends of both cut the line into pieces, and each piece is settled by the money that
    covers it.  Beyond the end of the money claims are open, beyond the claims money is unspent.  The pieces are found by
    filling in the next claim and money at each end, so no claim meets more than the money it takes.
    """
    claim, money = F.col("amount") > 0, F.col("amount") < 0
    entries = statements.where("amount <> 0").withColumn("billed", F.greatest("amount", F.lit(0).cast(MONEY)))
    entries = running(entries, "customer_id", [F.col("position")], "billed")  # its total is that of the claims
    end = F.when(claim, F.col("total")).otherwise(F.col("total") - F.col("balance"))
    entries = entries.select("customer_id", "amount", "entry", "entry_id", end.alias("end"))
    one = F.struct((F.col("end") - F.abs("amount")).alias("begin"), "entry", "entry_id")
    ends = entries.groupBy("customer_id", "end").agg(F.max(F.when(claim, one)).alias("claim"), F.max(F.when(money, one)).alias("money"))
    sums = entries.groupBy("customer_id").agg(F.max(F.when(claim, F.col("end"))).alias("claims"), F.max(F.when(money, F.col("end"))).alias("paid"))
    pieces = carried(ends, "customer_id", [F.desc("end")], ["claim", "money"]).join(sums, "customer_id")
    begin = F.greatest(F.coalesce("claim.begin", "claims"), F.coalesce("money.begin", "paid"))
    return pieces.select(
        "customer_id", F.col("claim.entry").alias("claim_entry"), F.col("claim.entry_id").alias("claim_id"),
        F.col("money.entry").alias("money_entry"), F.col("money.entry_id").alias("money_id"), (F.col("end") - begin).cast(MONEY).alias("amount"))


PAYMENT_ALLOCATION_SQL = f"""
WITH s AS ({GUEST_STATEMENTS_SQL}),
c AS (SELECT customer_id, entry, entry_id, amount, SUM(amount) OVER (PARTITION BY customer_id ORDER BY position) AS upto FROM s WHERE amount > 0),
m AS (SELECT customer_id, entry, entry_id, -amount AS amount, SUM(-amount) OVER (PARTITION BY customer_id ORDER BY position) AS upto
      FROM s WHERE amount < 0),
met AS (
  SELECT c.customer_id, c.entry AS claim_entry, c.entry_id AS claim_id, m.entry AS money_entry, m.entry_id AS money_id,
         least(c.upto, m.upto) - greatest(c.upto - c.amount, m.upto - m.amount) AS amount
  FROM c JOIN m ON m.customer_id = c.customer_id AND m.upto > c.upto - c.amount AND c.upto > m.upto - m.amount),
claims AS (SELECT claim_entry, claim_id, SUM(amount) AS settled FROM met GROUP BY ALL),
spent AS (SELECT money_entry, money_id, SUM(amount) AS settled FROM met GROUP BY ALL)
SELECT customer_id, claim_entry, claim_id, money_entry, money_id, CAST(amount AS DECIMAL(18,2)) AS amount FROM (
  SELECT * FROM met
  UNION ALL SELECT customer_id, entry, entry_id, NULL, NULL, amount - COALESCE(settled, 0)
  FROM c LEFT JOIN claims ON claim_entry = entry AND claim_id = entry_id
  UNION ALL SELECT customer_id, NULL, NULL, entry, entry_id, amount - COALESCE(settled, 0)
  FROM m LEFT JOIN spent ON money_entry = entry AND money_id = entry_id)
WHERE amount > 0
"""


def balance_at_checkout(statements: DataFrame, assignments: DataFrame, booking_lines: DataFrame, bookings: DataFrame) -> DataFrame:
    """What each guest owed at the end of the day of each check-out, from the rows of ``guest_statements``.

    Check-outs are put between the statement's entries by day, and each takes the balance last seen.
    """
    left = assignments.where((norm_status(F.col("status")) == "checked_out") & F.col("checked_out_at").isNotNull())
    left = left.select("assignment_id", "line_id", "checked_out_at").join(booking_lines.select("line_id", "booking_id"), "line_id").join(
        bookings.select("booking_id", "customer_id"), "booking_id")
    seen = statements.select("customer_id", F.to_date("entry_at").alias("day"), "position", F.col("balance").alias("owed"))
    left = left.select("customer_id", F.to_date("checked_out_at").alias("day"), "assignment_id", "checked_out_at")
    order = [F.col("day").asc_nulls_first(), F.col("assignment_id").asc_nulls_first(), F.col("position")]
    rows = carried(seen.unionByName(left, allowMissingColumns=True), "customer_id", order, ["owed"])
    return rows.where("assignment_id IS NOT NULL").select(
        "assignment_id", "customer_id", "checked_out_at", F.coalesce("owed", F.lit(0)).cast(MONEY).alias("owed"))


BALANCE_AT_CHECKOUT_SQL = f"""
WITH s AS ({GUEST_STATEMENTS_SQL}),
o AS (SELECT a.assignment_id, b.customer_id, a.checked_out_at
      FROM assignments a JOIN booking_lines l ON l.line_id = a.line_id JOIN bookings b ON b.booking_id = l.booking_id
      WHERE replace(lower(trim(a.status)), ' ', '_') = 'checked_out' AND a.checked_out_at IS NOT NULL)
SELECT o.assignment_id, o.customer_id, o.checked_out_at, COALESCE(arg_max(s.balance, s.position), 0) AS owed
FROM o LEFT JOIN s ON s.customer_id = o.customer_id AND (s.entry_at IS NULL OR CAST(s.entry_at AS DATE) <= CAST(o.checked_out_at AS DATE))
GROUP BY ALL
"""


def daily_takings(payments: DataFrame, payment_methods: DataFrame, default_methods: DataFrame) -> DataFrame:
    """Number and sum of distinct payments per day, cashier and method.

    Methods are named by their table, or by the default names when that table is empty.
    """
    methods = with_fallback(payment_methods.select("method_id", "method_name"), default_methods).drop("origin")
    taken = payments.select("payment_id", "staff_id", "method_id", "amount", "paid_at").distinct().groupBy(
        F.to_date("paid_at").alias("day"), "staff_id", "method_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(MONEY).alias("collected"))
    return taken.join(small(methods), "method_id", "left").select(
        "day", "staff_id", "method_id", "method_name", "payments", "collected")


DAILY_TAKINGS_SQL = """
SELECT CAST(p.paid_at AS DATE) AS day, p.staff_id, p.method_id, m.method_name, COUNT(*) AS payments,
       CAST(SUM(p.amount) AS DECIMAL(18,2)) AS collected
FROM (SELECT DISTINCT * FROM payments) p LEFT JOIN payment_methods m ON m.method_id = p.method_id
GROUP BY ALL
"""


def channel_report(bookings: DataFrame, booking_lines: DataFrame, totals: DataFrame) -> DataFrame:
    """Bookings, cancellations, room-nights, billed and unpaid money per arrival month and source.

    Lines and invoices are first summed per booking, so neither multiplies the other.  Cancelled
    bookings add no room-nights, but what was billed for them counts.
    """
    rooms = booking_lines.groupBy("booking_id").agg(F.count(F.lit(1)).alias("lines"))
    money = totals.groupBy("booking_id").agg(F.sum("amount_due").alias("due"), F.sum("balance").alias("open"))
    cancelled = F.coalesce(F.lower(F.trim("status")) == "cancelled", F.lit(False))
    nights = F.greatest(F.datediff("departure", "arrival"), F.lit(0)) * F.col("lines")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return (
        bookings.select("booking_id", "source_id", "arrival", "departure", "status")
        .join(rooms, "booking_id", "left").join(money, "booking_id", "left")
        .groupBy(F.date_format("arrival", "yyyy-MM").alias("arrival_month"), "source_id")
        .agg(F.count(F.lit(1)).alias("bookings"), F.count_if(cancelled).alias("cancelled"),
             total(F.when(~cancelled, nights)).cast("bigint").alias("room_nights"),
             total("due").cast(MONEY).alias("billed"), total("open").cast(MONEY).alias("outstanding"))
        .select("arrival_month", "source_id", booking_source_name(F.col("source_id")).alias("source_name"), "bookings",
                "cancelled", "room_nights", "billed", "outstanding")
    )


CHANNEL_REPORT_SQL = f"""
WITH s AS ({INVOICE_SUMMARY_SQL}),
b AS (SELECT *, strftime(arrival, '%Y-%m') AS arrival_month, COALESCE(lower(trim(status)) = 'cancelled', false) AS gone FROM bookings),
n AS (SELECT b.arrival_month, b.source_id, SUM(greatest(b.departure - b.arrival, 0)) AS nights
      FROM b JOIN booking_lines l ON l.booking_id = b.booking_id WHERE NOT b.gone GROUP BY ALL),
m AS (SELECT b.arrival_month, b.source_id, SUM(s.amount_due) AS due, SUM(s.balance) AS unpaid
      FROM b JOIN invoices i ON i.booking_id = b.booking_id JOIN s ON s.invoice_id = i.invoice_id GROUP BY ALL),
c AS (SELECT arrival_month, source_id, COUNT(*) AS bookings, COUNT(*) FILTER (WHERE gone) AS cancelled FROM b GROUP BY ALL)
SELECT c.arrival_month, c.source_id, {BOOKING_SOURCES!r}[c.source_id] AS source_name, c.bookings, c.cancelled,
       CAST(COALESCE(n.nights, 0) AS BIGINT) AS room_nights, CAST(COALESCE(m.due, 0) AS DECIMAL(18,2)) AS billed,
       CAST(COALESCE(m.unpaid, 0) AS DECIMAL(18,2)) AS outstanding
FROM c LEFT JOIN n ON n.arrival_month = c.arrival_month AND n.source_id IS NOT DISTINCT FROM c.source_id
LEFT JOIN m ON m.arrival_month = c.arrival_month AND m.source_id IS NOT DISTINCT FROM c.source_id
"""
