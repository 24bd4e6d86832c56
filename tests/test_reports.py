"""Queries without reference SQL: role access, failure breakdown and the dashboard."""

from __future__ import annotations

from pyspark.sql import functions as F

from staylytics.operators import access, errors
from staylytics.plans import finance, reports
from staylytics.sources.tables import HotelTables
from tests.conftest import data_dir


def test_error_messages_are_labelled_first_match_wins(spark):
    # made-up server error messages
    messages = [
        ("Phòng KHÔNG ĐÚNG LOẠI PHÒNG đã đặt", "room_type_mismatch"),
        ("The INSERT statement conflicted with the FOREIGN KEY constraint FK_HoaDon_DatPhong", "unknown_booking"),
        ("foreign key violation", "other"),
        ("Chưa có hóa đơn cho phân phòng", "no_invoice"),
        ("Hoa don khong ton tai; dich vu sai", "no_invoice"),
        ("Dịch vụ không tồn tại", "unknown_service"),
        ("EXECUTE permission was denied", "permission_denied"),
        ("timeout", "other"),
    ]
    df = spark.createDataFrame(messages, "message string, expected string")
    got = df.select(errors.label_error_message(F.col("message")).alias("label"), "expected").collect()
    assert [r["label"] for r in got] == [r["expected"] for r in got]


def test_error_breakdown_counts_each_failed_request_once(spark):
    breakdown = reports.error_breakdown(spark, data_dir("odd"))
    failed = HotelTables(spark, data_dir("odd")).command_errors.select("request_id").distinct().count()
    assert breakdown.agg(F.sum("failures")).first()[0] == failed


def test_dashboard_sections_match_the_base_reports(spark, scratch):
    base = data_dir("sf0.001")
    dash = reports.finance_dashboard(spark, base, out_dir=f"{scratch}/dash")
    kpi = {r["label"]: r["amount"] for r in dash.where(F.col("section") == "kpi").collect()}
    k = finance.invoice_kpis(spark, base).first()
    assert kpi["invoice_count"] == k["invoice_count"] and kpi["total_due"] == k["total_due"]
    assert kpi["total_outstanding"] == k["total_outstanding"]
    months = dash.where(F.col("section") == "month").count()
    assert months == finance.revenue_by_month(spark, base).count()
    counts = {r["section"]: r["n"] for r in dash.groupBy("section").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts["recent_invoice"] == min(250, k["invoice_count"])
    assert counts["recent_payment"] <= 200
    debts = {r["label"] for r in dash.where(F.col("section") == "open_debt").collect()}
    assert debts == {r["invoice_no"] for r in finance.open_debts(spark, base).select("invoice_no").collect()}
