"""Finance jobs: invoice summary and the receivables, revenue and payment reports built on it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylytics.functions.defaults import default_payment_methods
from staylytics.operators import billing, ledger, revenue
from staylytics.sources.tables import HotelTables

REPORT_YEAR = 2024
RECENT_INVOICES = 300
RECENT_PAYMENTS = 500
LOYALTY_TOP_N = 10
PAYMENT_HISTORY_CUSTOMER = 1


def _summary(t: HotelTables) -> DataFrame:
    return billing.invoice_summary(t.invoices, t.invoice_lines, t.payments, t.bookings)


def _totals(t: HotelTables) -> DataFrame:
    return billing.invoice_totals(t.invoices, t.invoice_lines, t.payments)


def invoice_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per invoice totals, due, paid, balance, status and booking code."""
    return _summary(HotelTables(spark, base_dir))


def invoice_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoice count and totals due, paid and outstanding."""
    return billing.invoice_kpis(_totals(HotelTables(spark, base_dir)))


def revenue_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amount billed per month of issue."""
    return billing.revenue_by_month(_totals(HotelTables(spark, base_dir)))


def revenue_report(spark: SparkSession, base_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """Billed, collected and outstanding per month of one year, by invoice issue month.

    Only the year's invoices are read (a range filter pushed into the scan) and only their lines
    and payments are aggregated.
    """
    t = HotelTables(spark, base_dir)
    invoices = billing.issued_in_year(t.invoices, year)
    return billing.revenue_report(
        billing.invoice_totals(invoices, t.invoice_lines, t.payments, prune_to_invoices=True), year)


def open_debts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoices with a positive balance, ranked newest first."""
    return billing.open_debts(_summary(HotelTables(spark, base_dir)))


def suggested_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amount the cashier should collect per invoice."""
    return billing.suggested_payments(_totals(HotelTables(spark, base_dir)))


def recent_invoices(spark: SparkSession, base_dir: str, n: int = RECENT_INVOICES) -> DataFrame:
    """The newest invoices with totals and status."""
    t = HotelTables(spark, base_dir)
    newest = t.invoices.orderBy(*billing.newest_invoice_order()).limit(n)  # only their lines are totalled
    return billing.recent_invoices(
        billing.invoice_summary(newest, t.invoice_lines, t.payments, t.bookings, prune_to_invoices=True), n)


def format_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Money text and label columns of an invoice export."""
    return billing.format_export(_totals(HotelTables(spark, base_dir)))


def payment_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per payment with invoice number, booking and method name."""
    t = HotelTables(spark, base_dir)
    return billing.payment_details(t.payments, t.invoices, t.payment_methods)


def invoice_payments(spark: SparkSession, base_dir: str, customer_id: int = PAYMENT_HISTORY_CUSTOMER) -> DataFrame:
    """Payment history of the invoices of one customer's bookings, newest first."""
    t = HotelTables(spark, base_dir)
    details = billing.payment_details(t.payments, t.invoices, t.payment_methods)
    ids = t.invoices.join(
        t.bookings.where(F.col("customer_id") == F.lit(customer_id)).select("booking_id"), "booking_id", "left_semi"
    ).select("invoice_id")
    return billing.invoice_payments(details, ids)


def recent_payments(spark: SparkSession, base_dir: str, n: int = RECENT_PAYMENTS) -> DataFrame:
    """The newest payments with invoice and method."""
    t = HotelTables(spark, base_dir)
    return billing.recent_payments(billing.payment_details(t.payments, t.invoices, t.payment_methods), n)


def payment_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each payment's first problem against invoice and method rules."""
    t = HotelTables(spark, base_dir)
    return billing.payment_checks(t.payments, t.invoices, t.payment_methods)


def booking_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nights, rate, discount, quote and expected charge of every booking line."""
    t = HotelTables(spark, base_dir)
    return billing.booking_quotes(t.booking_lines, t.bookings, t.room_types)


def service_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pre-tax subtotal of every service line."""
    t = HotelTables(spark, base_dir)
    return billing.service_quotes(t.invoice_lines, t.services)


def room_charge_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checked-out stays billed for a different amount than all their nights."""
    t = HotelTables(spark, base_dir)
    return billing.room_charge_gaps(t.assignments, t.booking_lines, t.bookings, t.room_types, t.invoice_lines)


def loyal_customers(spark: SparkSession, base_dir: str, top_n: int = LOYALTY_TOP_N) -> DataFrame:
    """The most valuable guests by total paid and completed stays."""
    t = HotelTables(spark, base_dir)
    return billing.loyal_customers(t.customers, t.bookings, t.booking_lines, t.assignments, t.invoices,
                                   t.payments, top_n)


AGING_AS_OF = date(2025, 1, 1)


def receivables_aging(spark: SparkSession, base_dir: str, as_of: date = AGING_AS_OF) -> DataFrame:
    """Open balances by days since issue."""
    return billing.receivables_aging(_totals(HotelTables(spark, base_dir)), as_of)


def guest_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every guest's invoices and payments in time order with a running balance."""
    t = HotelTables(spark, base_dir)
    return ledger.guest_statements(t.invoices, t.invoice_lines, t.payments, t.bookings)


def channel_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookings, room-nights and money per arrival month and booking source."""
    t = HotelTables(spark, base_dir)
    return ledger.channel_report(t.bookings, t.booking_lines, _totals(t))


def daily_takings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Money taken per day, cashier and payment method."""
    t = HotelTables(spark, base_dir)
    return ledger.daily_takings(t.payments, t.payment_methods, default_payment_methods(spark))


def payment_allocation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which money settles which claim of each guest, what stays open and what is left over."""
    return ledger.payment_allocation(guest_statements(spark, base_dir))


def balance_at_checkout(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each guest owed at the end of the day of each check-out."""
    t = HotelTables(spark, base_dir)
    return ledger.balance_at_checkout(guest_statements(spark, base_dir), t.assignments, t.booking_lines, t.bookings)


def revenue_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Room revenue by month, room type and booking source with all subtotals, by the nights that earn it."""
    t = HotelTables(spark, base_dir)
    return revenue.revenue_cube(t.invoice_lines, t.assignments, t.booking_lines, t.bookings)
