"""Invoices, payments and receivables.

``invoice_summary`` is the base of every finance report: one row per invoice with its room and
service totals, amount due, amount paid, balance, status and booking code.  Lines and payments
are aggregated *separately* per invoice and then joined, so neither multiplies the other.

Each ``*_SQL`` constant is an independent DuckDB statement over the raw tables (registered as
views under their own names) that states what the operator of the same name returns; the test
suite compares the two.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylytics.functions.defaults import DEFAULT_SUGGESTED_PAYMENT, default_price, fallback_price
from staylytics.functions.parsing import money_text
from staylytics.functions.text import norm_kind, norm_status
from staylytics.operators.ordering import by_key, ranked, small, top_n

MONEY = "decimal(18,2)"

SUMMARY_COLUMNS = [
    "invoice_id", "invoice_no", "booking_code", "issued_at", "room_total", "service_total",
    "amount_due", "amount_paid", "balance", "status",
]


def _money(col: Column) -> Column:
    return col.cast(MONEY)


def newest_invoice_order() -> list[Column]:
    """Newest issue time first, undated invoices last, then the highest invoice id."""
    return [F.col("issued_at").desc_nulls_last(), F.col("invoice_id").desc()]


def distinct_lines(invoice_lines: DataFrame, columns: list[str], invoice_ids: DataFrame | None = None) -> DataFrame:
    """Invoice lines (of some invoices) with redelivered copies removed, hash-partitioned by invoice_id.

    Redelivered copies are identical rows (they agree on (invoice_id, line_no)), so a
    ``distinct`` over the needed columns removes them with a buffer-free hash aggregate.
    Partitioning by invoice_id once lets the choice of invoices, the copy removal and any per-invoice
    aggregate run in the same stage, with one shuffle.
    """
    return _distinct(invoice_lines, ["invoice_id", "line_no", *columns], invoice_ids)


def distinct_payments(payments: DataFrame, columns: list[str], invoice_ids: DataFrame | None = None) -> DataFrame:
    """Payments (of some invoices) with redelivered copies removed, hash-partitioned by invoice_id."""
    return _distinct(payments, ["invoice_id", "payment_id", *columns], invoice_ids)


def _distinct(table: DataFrame, columns: list[str], invoice_ids: DataFrame | None) -> DataFrame:
    rows = by_key(table.select(*dict.fromkeys(columns)), "invoice_id")
    if invoice_ids is not None:
        rows = rows.join(invoice_ids.distinct(), "invoice_id")  # a semi join would move ahead of the partitioning
    return rows.distinct()


def line_totals(invoice_lines: DataFrame, invoice_ids: DataFrame | None = None) -> DataFrame:
    """Per invoice: room_total and service_total (null when the invoice has no such amount)."""
    kind = norm_kind(F.col("kind"))
    return distinct_lines(invoice_lines, ["kind", "amount"], invoice_ids).groupBy("invoice_id").agg(
        F.sum(F.when(kind == "room", F.col("amount"))).alias("room_total"),
        F.sum(F.when(kind == "service", F.col("amount"))).alias("service_total"),
    )


def paid_totals(payments: DataFrame, invoice_ids: DataFrame | None = None) -> DataFrame:
    """Per invoice: amount_paid over distinct payments and the number of payments."""
    return distinct_payments(payments, ["amount"], invoice_ids).groupBy("invoice_id").agg(
        F.sum("amount").alias("amount_paid"), F.count(F.lit(1)).alias("payment_count")
    )


def invoice_totals(invoices: DataFrame, invoice_lines: DataFrame, payments: DataFrame,
                   prune_to_invoices: bool = False) -> DataFrame:
    """One row per invoice: totals, due, paid, balance and status, with its ``booking_id``.

    ``prune_to_invoices=True`` first semi-joins lines and payments to the given invoices; use it
    when ``invoices`` is a selective slice (one month or year) so only its lines are aggregated.
    """
    ids = invoices.select("invoice_id") if prune_to_invoices else None
    lines = line_totals(invoice_lines, ids)
    paid = paid_totals(payments, ids)
    room = F.coalesce(F.col("room_total"), F.lit(0))
    service = F.coalesce(F.col("service_total"), F.lit(0))
    amount_paid = F.coalesce(F.col("amount_paid"), F.lit(0))
    return (
        invoices.select("invoice_id", "invoice_no", "booking_id", "issued_at")
        .join(lines, "invoice_id", "left")
        .join(paid, "invoice_id", "left")
        .select(
            "invoice_id", "invoice_no", "booking_id", "issued_at",
            _money(room).alias("room_total"),
            _money(service).alias("service_total"),
            _money(room + service).alias("amount_due"),
            _money(amount_paid).alias("amount_paid"),
        )
        .withColumn("balance", _money(F.col("amount_due") - F.col("amount_paid")))
        .withColumn(
            "status",
            F.when(F.col("balance") <= 0, "paid").when(F.col("amount_paid") > 0, "partial").otherwise("unpaid"),
        )
    )


def invoice_summary(invoices: DataFrame, invoice_lines: DataFrame, payments: DataFrame,
                    bookings: DataFrame, prune_to_invoices: bool = False) -> DataFrame:
    """``invoice_totals`` with the booking's code in place of its id.

    Reports that don't show the code start from ``invoice_totals`` and leave ``bookings`` unread.
    """
    totals = invoice_totals(invoices, invoice_lines, payments, prune_to_invoices)
    return totals.join(bookings.select("booking_id", "booking_code"), "booking_id", "left").select(*SUMMARY_COLUMNS)


INVOICE_SUMMARY_SQL = """
WITH l AS (SELECT DISTINCT * FROM invoice_lines),
la AS (
  SELECT invoice_id,
         SUM(CASE WHEN lower(trim(kind)) = 'room' THEN amount END) AS room_total,
         SUM(CASE WHEN lower(trim(kind)) = 'service' THEN amount END) AS service_total
  FROM l GROUP BY invoice_id),
p AS (SELECT DISTINCT * FROM payments),
pa AS (SELECT invoice_id, SUM(amount) AS amount_paid FROM p GROUP BY invoice_id),
s AS (
  SELECT i.invoice_id, i.invoice_no, b.booking_code, i.issued_at,
         CAST(COALESCE(la.room_total, 0) AS DECIMAL(18,2)) AS room_total,
         CAST(COALESCE(la.service_total, 0) AS DECIMAL(18,2)) AS service_total,
         CAST(COALESCE(la.room_total, 0) + COALESCE(la.service_total, 0) AS DECIMAL(18,2)) AS amount_due,
         CAST(COALESCE(pa.amount_paid, 0) AS DECIMAL(18,2)) AS amount_paid
  FROM invoices i
  LEFT JOIN la ON la.invoice_id = i.invoice_id
  LEFT JOIN pa ON pa.invoice_id = i.invoice_id
  LEFT JOIN bookings b ON b.booking_id = i.booking_id)
SELECT invoice_id, invoice_no, booking_code, issued_at, room_total, service_total, amount_due,
       amount_paid, CAST(amount_due - amount_paid AS DECIMAL(18,2)) AS balance,
       CASE WHEN amount_due - amount_paid <= 0 THEN 'paid'
            WHEN amount_paid > 0 THEN 'partial' ELSE 'unpaid' END AS status
FROM s
"""


def _over_summary(body: str) -> str:
    return f"WITH invoice_summary AS ({INVOICE_SUMMARY_SQL})\n{body}"


def invoice_kpis(summary: DataFrame) -> DataFrame:
    """Invoice count and totals due, paid and outstanding (negative balances net off)."""
    return summary.agg(
        F.count(F.lit(1)).alias("invoice_count"),
        _money(F.coalesce(F.sum("amount_due"), F.lit(0))).alias("total_due"),
        _money(F.coalesce(F.sum("amount_paid"), F.lit(0))).alias("total_paid"),
        _money(F.coalesce(F.sum("balance"), F.lit(0))).alias("total_outstanding"),
    )


INVOICE_KPIS_SQL = _over_summary("""
SELECT CAST(COUNT(*) AS BIGINT) AS invoice_count,
       CAST(COALESCE(SUM(amount_due), 0) AS DECIMAL(18,2)) AS total_due,
       CAST(COALESCE(SUM(amount_paid), 0) AS DECIMAL(18,2)) AS total_paid,
       CAST(COALESCE(SUM(balance), 0) AS DECIMAL(18,2)) AS total_outstanding
FROM invoice_summary
""")


def revenue_by_month(summary: DataFrame) -> DataFrame:
    """Amount due per 'YYYY-MM' of issue; undated invoices dropped, empty months absent."""
    return (
        summary.where(F.col("issued_at").isNotNull())
        .groupBy(F.date_format("issued_at", "yyyy-MM").alias("month"))
        .agg(_money(F.coalesce(F.sum("amount_due"), F.lit(0))).alias("amount_due"))
    )


REVENUE_BY_MONTH_SQL = _over_summary("""
SELECT strftime(issued_at, '%Y-%m') AS month,
       CAST(COALESCE(SUM(amount_due), 0) AS DECIMAL(18,2)) AS amount_due
FROM invoice_summary WHERE issued_at IS NOT NULL GROUP BY 1
""")


def issued_in_year(invoices: DataFrame, year: int) -> DataFrame:
    """Invoices issued in a calendar year, written as a range so Parquet can skip row groups."""
    start = F.lit(date(year, 1, 1)).cast("timestamp_ntz")
    end = F.lit(date(year + 1, 1, 1)).cast("timestamp_ntz")
    return invoices.where((F.col("issued_at") >= start) & (F.col("issued_at") < end))


def revenue_report(summary: DataFrame, year: int) -> DataFrame:
    """Per month of ``year``: billed, collected and outstanding, all by the invoice's issue month."""
    return (
        issued_in_year(summary, year)
        .groupBy(F.month("issued_at").alias("month"))
        .agg(
            _money(F.sum(F.coalesce(F.col("amount_due"), F.lit(0)))).alias("billed"),
            _money(F.sum(F.coalesce(F.col("amount_paid"), F.lit(0)))).alias("collected"),
            _money(F.sum(F.coalesce(F.col("balance"), F.lit(0)))).alias("outstanding"),
        )
        .select(F.lit(year).cast("int").alias("year"), F.col("month").cast("int"), "billed", "collected",
                "outstanding")
    )


REVENUE_REPORT_SQL = _over_summary("""
SELECT CAST(2024 AS INTEGER) AS year, CAST(month(issued_at) AS INTEGER) AS month,
       CAST(SUM(COALESCE(amount_due, 0)) AS DECIMAL(18,2)) AS billed,
       CAST(SUM(COALESCE(amount_paid, 0)) AS DECIMAL(18,2)) AS collected,
       CAST(SUM(COALESCE(balance, 0)) AS DECIMAL(18,2)) AS outstanding
FROM invoice_summary
WHERE issued_at >= TIMESTAMP '2024-01-01' AND issued_at < TIMESTAMP '2025-01-01'
GROUP BY 2
""")


def open_debts(summary: DataFrame) -> DataFrame:
    """Every invoice with a positive balance (null read as 0), ranked newest first; no cap."""
    debts = summary.where(F.coalesce(F.col("balance"), F.lit(0)) > 0).select(
        "invoice_id", "invoice_no", "booking_code", "issued_at", "amount_due", "amount_paid", "balance"
    )
    out = ranked(debts, newest_invoice_order())
    return out.select("rank", *[c for c in debts.columns])


OPEN_DEBTS_SQL = _over_summary("""
SELECT CAST(row_number() OVER (ORDER BY issued_at DESC NULLS LAST, invoice_id DESC) AS BIGINT) AS rank,
       invoice_id, invoice_no, booking_code, issued_at, amount_due, amount_paid, balance
FROM invoice_summary WHERE COALESCE(balance, 0) > 0
""")


def suggested_payments(summary: DataFrame) -> DataFrame:
    """Amount to collect: the balance floored at 0, or the default amount when it is unknown."""
    suggested = F.when(F.col("balance").isNull(), F.lit(DEFAULT_SUGGESTED_PAYMENT)).otherwise(
        F.greatest(F.col("balance"), F.lit(0))
    )
    return summary.select("invoice_id", "balance", _money(suggested).alias("suggested"))


SUGGESTED_PAYMENTS_SQL = _over_summary("""
SELECT invoice_id, balance,
       CAST(CASE WHEN balance IS NULL THEN 100000 ELSE greatest(balance, 0) END AS DECIMAL(18,2)) AS suggested
FROM invoice_summary
""")


def recent_invoices(summary: DataFrame, n: int = 300) -> DataFrame:
    """The ``n`` newest invoices with their totals and status, ranked from 1."""
    cols = ["invoice_id", "invoice_no", "booking_code", "issued_at", "amount_due", "amount_paid", "balance",
            "status"]
    return top_n(summary.select(*cols), n, newest_invoice_order()).select("rank", *cols)


RECENT_INVOICES_SQL = _over_summary("""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY issued_at DESC NULLS LAST, invoice_id DESC) AS BIGINT) AS rank,
         invoice_id, invoice_no, booking_code, issued_at, amount_due, amount_paid, balance, status
  FROM invoice_summary) WHERE rank <= 300
""")


def format_export(summary: DataFrame) -> DataFrame:
    """Display text for an invoice export: due and balance as money text, plus a label."""
    balance_text = money_text(F.col("balance"))
    return summary.select(
        "invoice_id",
        money_text(F.col("amount_due")).alias("due_text"),
        balance_text.alias("balance_text"),
        F.concat(F.col("invoice_id").cast("string"), F.lit(" - "), F.col("invoice_no"), F.lit(" - Còn lại "),
                 balance_text).alias("label"),
    )


FORMAT_EXPORT_SQL = _over_summary("""
SELECT invoice_id,
       CASE WHEN amount_due IS NULL THEN '0đ'
            ELSE format('{:,}', CAST(round_even(amount_due, 0) AS BIGINT)) || 'đ' END AS due_text,
       CASE WHEN balance IS NULL THEN '0đ'
            ELSE format('{:,}', CAST(round_even(balance, 0) AS BIGINT)) || 'đ' END AS balance_text,
       CAST(invoice_id AS VARCHAR) || ' - ' || invoice_no || ' - Còn lại ' ||
       CASE WHEN balance IS NULL THEN '0đ'
            ELSE format('{:,}', CAST(round_even(balance, 0) AS BIGINT)) || 'đ' END AS label
FROM invoice_summary
""")


# ---------------------------------------------------------------- payments

def payment_details(payments: DataFrame, invoices: DataFrame, payment_methods: DataFrame) -> DataFrame:
    """One row per distinct payment on a known invoice, with invoice number, booking and method name."""
    pays = distinct_payments(payments, ["staff_id", "method_id", "amount", "tendered", "txn_code", "paid_at"])
    methods = small(payment_methods.select("method_id", "method_name"))
    return (
        pays.join(invoices.select("invoice_id", "invoice_no", "booking_id"), "invoice_id", "inner")
        .join(methods, "method_id", "left")
        .select("payment_id", "invoice_id", "invoice_no", "booking_id", "method_id", "method_name", "staff_id",
                "amount", "tendered", "txn_code", "paid_at")
    )


PAYMENT_DETAILS_SQL = """
SELECT p.payment_id, p.invoice_id, i.invoice_no, i.booking_id, p.method_id, m.method_name, p.staff_id,
       p.amount, p.tendered, p.txn_code, p.paid_at
FROM (SELECT DISTINCT * FROM payments) p
JOIN invoices i ON i.invoice_id = p.invoice_id
LEFT JOIN payment_methods m ON m.method_id = p.method_id
"""


def newest_payment_order() -> list[Column]:
    return [F.col("paid_at").desc_nulls_last(), F.col("payment_id").desc()]


RANKED_PAYMENT_COLUMNS = ["payment_id", "invoice_id", "invoice_no", "method_name", "amount", "paid_at"]


def invoice_payments(details: DataFrame, invoice_ids: DataFrame) -> DataFrame:
    """Payment history of the given invoices, all of it, ranked newest first.

    ``invoice_ids`` is a DataFrame with an ``invoice_id`` column; an empty one gives no rows.
    """
    rows = details.join(invoice_ids.select("invoice_id").distinct(), "invoice_id", "left_semi")
    out = ranked(rows.select(*RANKED_PAYMENT_COLUMNS), newest_payment_order())
    return out.select("rank", *RANKED_PAYMENT_COLUMNS)


INVOICE_PAYMENTS_SQL = f"""
WITH d AS ({PAYMENT_DETAILS_SQL}),
ids AS (SELECT i.invoice_id FROM invoices i JOIN bookings b ON b.booking_id = i.booking_id
        WHERE b.customer_id = 1)
SELECT CAST(row_number() OVER (ORDER BY paid_at DESC NULLS LAST, payment_id DESC) AS BIGINT) AS rank,
       payment_id, invoice_id, invoice_no, method_name, amount, paid_at
FROM d WHERE invoice_id IN (SELECT invoice_id FROM ids)
"""


def recent_payments(details: DataFrame, n: int = 500) -> DataFrame:
    """The ``n`` newest payments with invoice and method, ranked from 1."""
    return top_n(details.select(*RANKED_PAYMENT_COLUMNS), n, newest_payment_order()).select(
        "rank", *RANKED_PAYMENT_COLUMNS)


RECENT_PAYMENTS_SQL = f"""
WITH d AS ({PAYMENT_DETAILS_SQL})
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY paid_at DESC NULLS LAST, payment_id DESC) AS BIGINT) AS rank,
         payment_id, invoice_id, invoice_no, method_name, amount, paid_at FROM d) WHERE rank <= 500
"""


def payment_checks(payments: DataFrame, invoices: DataFrame, payment_methods: DataFrame) -> DataFrame:
    """Each distinct payment's first problem against its invoice and method rules, and cash change."""
    pays = distinct_payments(payments, ["method_id", "amount", "tendered", "txn_code", "paid_at"])
    inv = invoices.select("invoice_id", F.col("issued_at"), F.lit(True).alias("_inv"))
    methods = small(payment_methods.select("method_id", "is_cash", "requires_txn_code", F.lit(True).alias("_m")))
    j = pays.join(inv, "invoice_id", "left").join(methods, "method_id", "left")
    cash = F.coalesce(F.col("is_cash"), F.lit(False))
    finding = (
        F.when(F.col("_inv").isNull(), "unknown_invoice")
        .when(F.col("_m").isNull(), "unknown_method")
        .when(F.col("amount") < 0, "negative_amount")
        .when(F.col("issued_at").isNotNull() & (F.col("paid_at") < F.col("issued_at")), "before_issue")
        .when(F.col("tendered").isNotNull() & ~cash, "tendered_not_cash")
        .when(cash & (F.col("tendered") < F.col("amount")), "short_tendered")
        .when(F.coalesce(F.col("requires_txn_code"), F.lit(False))
              & (F.col("txn_code").isNull() | (F.trim(F.col("txn_code")) == "")), "missing_txn_code")
        .otherwise("ok")
    )
    change = F.when(cash & F.col("tendered").isNotNull(), F.col("tendered") - F.col("amount"))
    return j.select("payment_id", "invoice_id", "method_id", finding.alias("finding"), _money(change).alias("change"))


PAYMENT_CHECKS_SQL = """
SELECT p.payment_id, p.invoice_id, p.method_id,
  CASE WHEN i.invoice_id IS NULL THEN 'unknown_invoice'
       WHEN m.method_id IS NULL THEN 'unknown_method'
       WHEN p.amount < 0 THEN 'negative_amount'
       WHEN i.issued_at IS NOT NULL AND p.paid_at < i.issued_at THEN 'before_issue'
       WHEN p.tendered IS NOT NULL AND NOT m.is_cash THEN 'tendered_not_cash'
       WHEN m.is_cash AND p.tendered < p.amount THEN 'short_tendered'
       WHEN m.requires_txn_code AND (p.txn_code IS NULL OR trim(p.txn_code) = '') THEN 'missing_txn_code'
       ELSE 'ok' END AS finding,
  CAST(CASE WHEN m.is_cash AND p.tendered IS NOT NULL THEN p.tendered - p.amount END AS DECIMAL(18,2)) AS change
FROM (SELECT DISTINCT * FROM payments) p
LEFT JOIN invoices i ON i.invoice_id = p.invoice_id
LEFT JOIN payment_methods m ON m.method_id = p.method_id
"""


# ---------------------------------------------------------------- stay pricing

def list_price_of(room_type_id: Column, table_price: Column) -> Column:
    """List price: the catalogue's when not null, else the default for ids 1-10, else the floor."""
    return F.coalesce(table_price, default_price(room_type_id), fallback_price())


def stay_price_columns(nights: Column, rate: Column, discount: Column) -> tuple[Column, Column]:
    """(quote, expected_charge): quote = max(nights x rate - discount, 0); the charge is null
    when nights or rate is 0.  The discount applies once per stay, not per night."""
    raw = nights * rate - discount
    quote = F.when(raw.isNull(), None).otherwise(F.greatest(raw, F.lit(0)))
    charge = F.when((nights == 0) | (rate == 0), None).otherwise(quote)
    return _money(quote), _money(charge)


def priced_lines(booking_lines: DataFrame, bookings: DataFrame, room_types: DataFrame) -> DataFrame:
    """Booking lines of existing bookings with nights, applied rate and discount."""
    types = small(room_types.select("room_type_id", F.col("list_price").alias("_type_price")))
    nights = F.greatest(F.datediff(F.col("departure"), F.col("arrival")), F.lit(0))
    return (
        booking_lines.select("line_id", "booking_id", "room_type_id", "nightly_rate", "discount")
        .join(bookings.select("booking_id", "arrival", "departure"), "booking_id", "inner")
        .join(types, "room_type_id", "left")
        .select(
            "line_id", "booking_id", "room_type_id", "arrival", "departure",
            nights.cast("int").alias("nights"),
            _money(F.coalesce(F.col("nightly_rate"), list_price_of(F.col("room_type_id"), F.col("_type_price"))))
            .alias("rate"),
            _money(F.coalesce(F.col("discount"), F.lit(0))).alias("discount"),
        )
    )


def booking_quotes(booking_lines: DataFrame, bookings: DataFrame, room_types: DataFrame) -> DataFrame:
    """Price every booking line: nights, applied rate, discount, quote and expected room charge."""
    lines = priced_lines(booking_lines, bookings, room_types)
    quote, charge = stay_price_columns(F.col("nights"), F.col("rate"), F.col("discount"))
    return lines.select("line_id", "booking_id", "nights", "rate", "discount", quote.alias("quote"),
                        charge.alias("expected_charge"))


DEFAULT_ROOM_TYPES_SQL = """
SELECT * FROM (VALUES (1, 2, 600000), (2, 2, 750000), (3, 3, 950000), (4, 3, 1150000), (5, 3, 1400000),
  (6, 4, 1600000), (7, 4, 1900000), (8, 5, 2100000), (9, 5, 2300000), (10, 4, 2800000))
  AS d(room_type_id, max_guests, list_price)
"""

PRICED_LINES_SQL = f"""
SELECT l.line_id, l.booking_id, l.room_type_id, b.arrival, b.departure,
       CAST(greatest(b.departure - b.arrival, 0) AS INTEGER) AS nights,
       CAST(COALESCE(l.nightly_rate, t.list_price, d.list_price, 600000) AS DECIMAL(18,2)) AS rate,
       CAST(COALESCE(l.discount, 0) AS DECIMAL(18,2)) AS discount
FROM booking_lines l
JOIN bookings b ON b.booking_id = l.booking_id
LEFT JOIN room_types t ON t.room_type_id = l.room_type_id
LEFT JOIN ({DEFAULT_ROOM_TYPES_SQL}) d ON d.room_type_id = l.room_type_id
"""

BOOKING_QUOTES_SQL = f"""
WITH q AS ({PRICED_LINES_SQL})
SELECT line_id, booking_id, nights, rate, discount,
       CAST(greatest(nights * rate - discount, 0) AS DECIMAL(18,2)) AS quote,
       CAST(CASE WHEN nights = 0 OR rate = 0 THEN NULL ELSE greatest(nights * rate - discount, 0) END
            AS DECIMAL(18,2)) AS expected_charge
FROM q
"""


def service_quotes(invoice_lines: DataFrame, services: DataFrame) -> DataFrame:
    """Pre-tax subtotal of each distinct service line; a line price overrides the catalogue."""
    lines = distinct_lines(invoice_lines, ["kind", "service_id", "quantity", "unit_price"]).where(
        norm_kind(F.col("kind")) == "service")
    catalogue = small(services.select("service_id", F.col("list_price").alias("_list_price")))
    price = F.coalesce(F.col("unit_price"), F.col("_list_price"), F.lit(0))
    return (
        lines.join(catalogue, "service_id", "left")
        .select("invoice_id", "line_no", "service_id", "quantity", _money(price).alias("price"))
        .withColumn("subtotal", _money(F.col("price") * F.col("quantity")))
    )


SERVICE_QUOTES_SQL = """
SELECT l.invoice_id, l.line_no, l.service_id, l.quantity,
       CAST(COALESCE(l.unit_price, s.list_price, 0) AS DECIMAL(18,2)) AS price,
       CAST(COALESCE(l.unit_price, s.list_price, 0) * l.quantity AS DECIMAL(18,2)) AS subtotal
FROM (SELECT DISTINCT * FROM invoice_lines) l
LEFT JOIN services s ON s.service_id = l.service_id
WHERE lower(trim(l.kind)) = 'service'
"""


def room_charge_gaps(assignments: DataFrame, booking_lines: DataFrame, bookings: DataFrame,
                     room_types: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Checked-out stays whose posted room charges differ from the charge for all their nights."""
    stays = assignments.where(norm_status(F.col("status")) == "checked_out").select("assignment_id", "line_id")
    priced = priced_lines(booking_lines, bookings, room_types)
    quote, _charge = stay_price_columns(F.col("nights"), F.col("rate"), F.col("discount"))
    expected = stays.join(priced, "line_id", "inner").select("assignment_id", "nights", quote.alias("expected"))
    posted = (
        invoice_lines.select("invoice_id", "line_no", "assignment_id", "kind", "amount")
        .where(norm_kind(F.col("kind")) == "room")
        .distinct()
        .groupBy("assignment_id")
        .agg(F.sum(F.coalesce(F.col("amount"), F.lit(0))).alias("_posted"))
    )
    out = expected.join(posted, "assignment_id", "left").select(
        "assignment_id", "nights", "expected", _money(F.coalesce(F.col("_posted"), F.lit(0))).alias("posted"))
    return out.where(F.col("posted") != F.col("expected")).withColumn(
        "difference", _money(F.col("posted") - F.col("expected")))


ROOM_CHARGE_GAPS_SQL = f"""
WITH q AS ({PRICED_LINES_SQL}),
a AS (SELECT assignment_id, line_id FROM assignments
      WHERE replace(lower(trim(status)), ' ', '_') = 'checked_out'),
e AS (SELECT a.assignment_id, q.nights,
             CAST(greatest(q.nights * q.rate - q.discount, 0) AS DECIMAL(18,2)) AS expected
      FROM a JOIN q ON q.line_id = a.line_id),
p AS (SELECT assignment_id, SUM(COALESCE(amount, 0)) AS posted
      FROM (SELECT DISTINCT * FROM invoice_lines) WHERE lower(trim(kind)) = 'room' GROUP BY assignment_id)
SELECT e.assignment_id, e.nights, e.expected, CAST(COALESCE(p.posted, 0) AS DECIMAL(18,2)) AS posted,
       CAST(COALESCE(p.posted, 0) - e.expected AS DECIMAL(18,2)) AS difference
FROM e LEFT JOIN p ON p.assignment_id = e.assignment_id
WHERE COALESCE(p.posted, 0) <> e.expected
"""


# ---------------------------------------------------------------- customers by value

def loyal_customers(customers: DataFrame, bookings: DataFrame, booking_lines: DataFrame,
                    assignments: DataFrame, invoices: DataFrame, payments: DataFrame,
                    top_n_customers: int = 10) -> DataFrame:
    """Top guests by total paid, then completed stays, then lowest customer id.

    Cancelled bookings are excluded.  Totals are pre-aggregated per booking before they are
    rolled up per customer, so a corporate account holding many bookings is combined map-side.
    """
    if not 1 <= top_n_customers <= 100:
        raise ValueError("top_n must be between 1 and 100")
    live = bookings.where(F.coalesce(F.lower(F.trim(F.col("status"))), F.lit("")) != "cancelled").select(
        "booking_id", "customer_id")
    paid_by_booking = (
        distinct_payments(payments, ["amount"])
        .join(invoices.select("invoice_id", "booking_id"), "invoice_id", "inner")
        .groupBy("booking_id").agg(F.sum("amount").alias("_paid"))
    )
    stays_by_booking = (
        assignments.where(norm_status(F.col("status")) == "checked_out").select("line_id")
        .join(booking_lines.select("line_id", "booking_id"), "line_id", "inner")
        .groupBy("booking_id").agg(F.count(F.lit(1)).alias("_stays"))
    )
    per_customer = (
        live.join(paid_by_booking, "booking_id", "left")
        .join(stays_by_booking, "booking_id", "left")
        .groupBy("customer_id")
        .agg(
            _money(F.coalesce(F.sum("_paid"), F.lit(0))).alias("total_paid"),
            F.coalesce(F.sum("_stays"), F.lit(0)).cast("bigint").alias("completed_stays"),
        )
        .join(customers.select("customer_id"), "customer_id", "left_semi")
    )
    order = [F.col("total_paid").desc(), F.col("completed_stays").desc(), F.col("customer_id").asc()]
    best = top_n(per_customer, top_n_customers, order)
    return (
        best.join(customers.select("customer_id", "full_name"), "customer_id", "left")
        .select(F.col("rank").cast("int"), "customer_id", "full_name", "total_paid", "completed_stays")
    )


LOYAL_CUSTOMERS_SQL = """
WITH live AS (SELECT booking_id, customer_id FROM bookings
              WHERE COALESCE(lower(trim(status)), '') <> 'cancelled'),
pb AS (SELECT i.booking_id, SUM(p.amount) AS paid FROM (SELECT DISTINCT * FROM payments) p
       JOIN invoices i ON i.invoice_id = p.invoice_id GROUP BY i.booking_id),
sb AS (SELECT l.booking_id, COUNT(*) AS stays FROM assignments a JOIN booking_lines l ON l.line_id = a.line_id
       WHERE replace(lower(trim(a.status)), ' ', '_') = 'checked_out' GROUP BY l.booking_id),
pc AS (SELECT live.customer_id, CAST(COALESCE(SUM(pb.paid), 0) AS DECIMAL(18,2)) AS total_paid,
              CAST(COALESCE(SUM(sb.stays), 0) AS BIGINT) AS completed_stays
       FROM live LEFT JOIN pb ON pb.booking_id = live.booking_id LEFT JOIN sb ON sb.booking_id = live.booking_id
       GROUP BY live.customer_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY total_paid DESC, completed_stays DESC, pc.customer_id ASC) AS INTEGER)
             AS rank, pc.customer_id, c.full_name, total_paid, completed_stays
      FROM pc JOIN customers c ON c.customer_id = pc.customer_id)
SELECT * FROM r WHERE rank <= 10
"""


# ---------------------------------------------------------------- receivables aging

AGING_BUCKETS = [("0-30", 0, 30), ("31-60", 31, 60), ("61-90", 61, 90), ("over 90", 91, None)]


def receivables_aging(summary: DataFrame, as_of: date) -> DataFrame:
    """Open balances (balance above 0) by days since issue as of ``as_of``.

    Buckets: 0-30, 31-60, 61-90 and over 90 days; invoices issued after ``as_of`` are
    'not yet due' and undated ones 'undated'.  One row per bucket that holds an invoice.
    """
    age = F.datediff(F.lit(as_of), F.to_date("issued_at"))
    bucket = F.when(F.col("issued_at").isNull(), "undated").when(age < 0, "not yet due")
    for name, lo, hi in AGING_BUCKETS:
        bucket = bucket.when(age <= hi, name) if hi is not None else bucket.otherwise(name)
    return (
        summary.where(F.col("balance") > 0)
        .groupBy(bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("invoices"), _money(F.sum("balance")).alias("balance"))
    )


RECEIVABLES_AGING_SQL = _over_summary("""
SELECT CASE WHEN issued_at IS NULL THEN 'undated'
            WHEN DATE '2025-01-01' - CAST(issued_at AS DATE) < 0 THEN 'not yet due'
            WHEN DATE '2025-01-01' - CAST(issued_at AS DATE) <= 30 THEN '0-30'
            WHEN DATE '2025-01-01' - CAST(issued_at AS DATE) <= 60 THEN '31-60'
            WHEN DATE '2025-01-01' - CAST(issued_at AS DATE) <= 90 THEN '61-90'
            ELSE 'over 90' END AS bucket,
       CAST(COUNT(*) AS BIGINT) AS invoices, CAST(SUM(balance) AS DECIMAL(18,2)) AS balance
FROM invoice_summary WHERE balance > 0 GROUP BY 1
""")
