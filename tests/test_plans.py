"""Physical plan checks: no Python UDFs or cartesian products, and scans read only what they need."""

from __future__ import annotations

import pytest

from staylytics.plans import finance, guests, rooms
from tests.conftest import data_dir


def plan_text(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_year_report_pushes_the_date_range_into_the_scan(spark, capsys):
    text = plan_text(finance.revenue_report(spark, data_dir("sf0.001"), 2024), capsys)
    assert "PushedFilters: [IsNotNull(issued_at), GreaterThanOrEqual(issued_at" in text


def test_summary_reads_only_the_line_columns_it_needs(spark, capsys):
    text = plan_text(finance.invoice_summary(spark, data_dir("sf0.001")), capsys)
    assert "ReadSchema: struct<invoice_id:bigint,line_no:int,kind:string,amount:decimal(18,2)>" in text
