"""Keyword search over any column: a blank keyword keeps everything, nulls never match.

The keyword is trimmed, lower-cased and read as a regular expression searched anywhere in each
column's lower-cased text (see :func:`staylytics.functions.text.searchable_text` for how
numbers and times print).  Capped searches take the newest rows **first** and only then filter,
as the desk pages do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from staylytics.functions.text import keyword_match
from staylytics.operators.audit import RECENT_AUDIT_SQL
from staylytics.operators.billing import RECENT_INVOICES_SQL


def keyword_filter(df: DataFrame, keyword: str | None, regex: bool = True,
                   columns: list[str] | None = None) -> DataFrame:
    """Rows of ``df`` where any (or any listed) column matches the keyword; rows unchanged."""
    return df.where(keyword_match(df, keyword, regex, columns))


KEYWORD_FILTER_SQL = r"""
SELECT * FROM customers WHERE
  COALESCE(regexp_matches(CAST(customer_id AS VARCHAR), 'example\.org'), false)
  OR COALESCE(regexp_matches(lower(full_name), 'example\.org'), false)
  OR COALESCE(regexp_matches(lower(phone), 'example\.org'), false)
  OR COALESCE(regexp_matches(lower(email), 'example\.org'), false)
  OR COALESCE(regexp_matches(lower(id_document), 'example\.org'), false)
  OR COALESCE(regexp_matches(lower(nationality), 'example\.org'), false)
"""


def invoice_search(recent: DataFrame, keyword: str | None) -> DataFrame:
    """Filter an already capped, ranked invoice list (``recent_invoices``) by keyword.

    The rank column is not searched; rows keep their rank.
    """
    cols = [c for c in recent.columns if c != "rank"]
    return keyword_filter(recent, keyword, columns=cols)


def audit_search(recent: DataFrame, keyword: str | None) -> DataFrame:
    """Filter an already capped, ranked audit list (``recent_audit``) by keyword."""
    cols = [c for c in recent.columns if c != "rank"]
    return keyword_filter(recent, keyword, columns=cols)


def _search_sql(base: str, cols: dict[str, str], keyword: str) -> str:
    """DuckDB statement filtering ``base`` rows by a regex over the text of ``cols``."""
    texts = []
    for name, kind in cols.items():
        if kind == "ts":
            text = f"strftime({name}, '%Y-%m-%d %H:%M:%S.%f')"
        elif kind == "str":
            text = f"lower({name})"
        else:
            text = f"CAST({name} AS VARCHAR)"
        texts.append(f"COALESCE(regexp_matches({text}, '{keyword}'), false)")
    return f"SELECT * FROM ({base}) WHERE " + " OR ".join(texts)


def _invoice_search_sql() -> str:
    return _search_sql(RECENT_INVOICES_SQL, {
        "invoice_id": "num", "invoice_no": "str", "booking_code": "str", "issued_at": "ts", "amount_due": "num",
        "amount_paid": "num", "balance": "num", "status": "str"}, "partial")


def _audit_search_sql() -> str:
    return _search_sql(RECENT_AUDIT_SQL, {
        "audit_id": "num", "logged_at": "ts", "user_name": "str", "table_name": "str", "action": "str",
        "detail": "str"}, "cancel")


INVOICE_SEARCH_SQL = _invoice_search_sql()
AUDIT_SEARCH_SQL = _audit_search_sql()
