"""Guest and search jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylytics.operators import activity, audit, billing, customers, search
from staylytics.session import new_run_dir
from staylytics.sources.sinks import read_if_written, stored
from staylytics.sources.tables import HotelTables

GUEST_KEYWORD = "kiều"
CUSTOMER_KEYWORD = r"example\.org"
INVOICE_KEYWORD = "partial"
AUDIT_KEYWORD = "cancel"


def customers_masked(spark: SparkSession, base_dir: str) -> DataFrame:
    """All guests with sensitive fields masked."""
    return customers.customers_masked(HotelTables(spark, base_dir).customers)


def customer_search(spark: SparkSession, base_dir: str, keyword: str = GUEST_KEYWORD) -> DataFrame:
    """Guests found by a literal keyword, masked."""
    return customers.customer_search(HotelTables(spark, base_dir).customers, keyword)


def duplicate_guests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer records that belong to one guest entered several times."""
    return customers.duplicate_guests(HotelTables(spark, base_dir).customers)


def customer_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of registered guests."""
    return customers.customer_count(HotelTables(spark, base_dir).customers)


def recent_customers(spark: SparkSession, base_dir: str, n: int = 300) -> DataFrame:
    """Newest guests, masked."""
    return customers.recent_customers(HotelTables(spark, base_dir).customers, n)


def keyword_filter(spark: SparkSession, base_dir: str, keyword: str = CUSTOMER_KEYWORD) -> DataFrame:
    """Guests whose any column matches a keyword pattern."""
    return search.keyword_filter(HotelTables(spark, base_dir).customers, keyword)


def invoice_search(spark: SparkSession, base_dir: str, keyword: str = INVOICE_KEYWORD, limit: int = 300) -> DataFrame:
    """Newest invoices (capped first) filtered by a keyword pattern."""
    t = HotelTables(spark, base_dir)
    newest = t.invoices.orderBy(*billing.newest_invoice_order()).limit(limit)  # only their lines are totalled
    recent = billing.recent_invoices(
        billing.invoice_summary(newest, t.invoice_lines, t.payments, t.bookings, prune_to_invoices=True), limit)
    return search.invoice_search(recent, keyword)


def audit_trail(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Append the audit rows of every desk command to the audit table and return it.

    Rows whose id the table holds already are not written again, so a rerun with the same ``target`` adds nothing.
    """
    target = target or f"{new_run_dir(spark, 'audit_trail')}/audit"
    rows = audit.audit_trail(HotelTables(spark, base_dir).requests)
    stored = read_if_written(spark, target, rows.schema)
    if stored is not None:
        rows = rows.join(stored.select("audit_id"), "audit_id", "left_anti")
    rows.write.mode("append").parquet(target)
    return spark.read.schema(rows.schema).parquet(target)


def recent_audit(spark: SparkSession, base_dir: str, n: int = 500) -> DataFrame:
    """Latest audit entries."""
    return audit.recent_audit(audit.audit_trail(HotelTables(spark, base_dir).requests), n)


def audit_search(spark: SparkSession, base_dir: str, keyword: str = AUDIT_KEYWORD, limit: int = 500) -> DataFrame:
    """Latest audit entries (capped first) filtered by a keyword pattern."""
    recent = audit.recent_audit(audit.audit_trail(HotelTables(spark, base_dir).requests), limit)
    return search.audit_search(recent, keyword)


def guest_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Different guests per period and booking source, from sketches that are kept for later merging."""
    return activity.guest_reach(stored(activity.guest_sketches(HotelTables(spark, base_dir).bookings), "guest-sketches"))
