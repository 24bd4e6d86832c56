"""Composite reports: the accountant dashboard and the desk error breakdown."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylytics.operators import billing, errors
from staylytics.session import new_run_dir
from staylytics.sources.sinks import RunWriter
from staylytics.sources.tables import HotelTables

DASHBOARD_INVOICES = 250
DASHBOARD_PAYMENTS = 200

DASHBOARD_COLUMNS = ["section", "position", "label", "amount", "detail"]


def _section(df: DataFrame, section: str, position, label, amount, detail=None) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"), position.cast("bigint").alias("position"), label.cast("string").alias("label"),
        amount.cast("decimal(18,2)").alias("amount"),
        (detail if detail is not None else F.lit(None)).cast("string").alias("detail"))


def finance_dashboard(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accountant dashboard in one run.

    The invoice summary feeds four of the five sections, so it is computed once and written to
    the run folder; every section reads that table instead of re-aggregating lines and payments.
    Sections (long format: section, position, label, amount, detail):

    * ``kpi``            -- invoice count and totals due, paid, outstanding;
    * ``month``          -- amount billed per month of issue;
    * ``recent_invoice`` -- the 250 newest invoices (amount = balance, detail = status);
    * ``recent_payment`` -- the 200 newest payments (detail = method);
    * ``open_debt``      -- every invoice still owing, newest first (amount = balance).
    """
    t = HotelTables(spark, base_dir)
    writer = RunWriter(spark, out_dir or new_run_dir(spark, "finance_dashboard"))
    writer.write("invoice_summary", billing.invoice_summary(t.invoices, t.invoice_lines, t.payments, t.bookings))
    summary = writer.read("invoice_summary")
    kpis = billing.invoice_kpis(summary)
    kpi_rows = kpis.select(F.explode(F.array(
        *[F.struct(F.lit(i + 1).alias("p"), F.lit(name).alias("k"), F.col(name).cast("decimal(18,2)").alias("v"))
          for i, name in enumerate(["invoice_count", "total_due", "total_paid", "total_outstanding"])])).alias("r"))
    months = billing.revenue_by_month(summary)
    recent = billing.recent_invoices(summary, DASHBOARD_INVOICES)
    payments = billing.recent_payments(billing.payment_details(t.payments, t.invoices, t.payment_methods),
                                       DASHBOARD_PAYMENTS)
    debts = billing.open_debts(summary)
    sections = [
        _section(kpi_rows, "kpi", F.col("r.p"), F.col("r.k"), F.col("r.v")),
        _section(months, "month", F.dense_rank().over(Window.orderBy("month")), F.col("month"),
                 F.col("amount_due")),
        _section(recent, "recent_invoice", F.col("rank"), F.col("invoice_no"), F.col("balance"), F.col("status")),
        _section(payments, "recent_payment", F.col("rank"), F.col("invoice_no"), F.col("amount"),
                 F.col("method_name")),
        _section(debts, "open_debt", F.col("rank"), F.col("invoice_no"), F.col("balance"), F.col("booking_code")),
    ]
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    writer.write("dashboard", out)
    writer.commit()
    return writer.read("dashboard")


def error_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed desk requests per command and cause, from the database server's error log."""
    t = HotelTables(spark, base_dir)
    return errors.error_breakdown(t.command_errors, t.requests)
