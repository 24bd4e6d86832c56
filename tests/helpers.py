"""Result comparison between Spark and DuckDB, independent of row order and numeric types."""

from __future__ import annotations

import datetime as dt
import decimal
import numbers

import duckdb
import numpy as np
import pandas as pd

HOTEL_TABLES = [
    "room_types", "services", "payment_methods", "customers", "rooms", "bookings", "booking_lines", "assignments",
    "invoices", "invoice_lines", "payments", "workflow_events", "requests", "command_errors",
]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in HOTEL_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def canon(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and v != v:
        return None
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if isinstance(v, (decimal.Decimal, numbers.Number)):
        return f"{float(v):.4f}"
    if isinstance(v, (list, tuple, np.ndarray)):
        return str([canon(x) for x in v])
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat(sep=" ")
    return str(v)


def normalised(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        out[c] = out[c].map(canon)
    return out.sort_values(list(out.columns), key=lambda s: s.astype(str)).reset_index(drop=True)


def assert_same(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame) -> None:
    assert list(spark_pdf.columns) == list(duck_pdf.columns)
    assert len(spark_pdf) == len(duck_pdf), (len(spark_pdf), len(duck_pdf))
    a, b = normalised(spark_pdf), normalised(duck_pdf)
    diff = (a != b) & ~(a.isna() & b.isna())
    bad = diff.any(axis=1)
    assert not bad.any(), f"first differing rows:\n{a[bad].head(5)}\n{b[bad].head(5)}"
