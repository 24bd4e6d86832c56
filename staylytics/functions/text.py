"""Text normalisation and keyword matching expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def norm_status(col: Column) -> Column:
    """Status as compared by every rule: trimmed, lower-case, spaces as underscores."""
    return F.replace(F.lower(F.trim(col)), F.lit(" "), F.lit("_"))


def norm_kind(col: Column) -> Column:
    """Invoice line kind as compared: trimmed and lower-case."""
    return F.lower(F.trim(col))


def blank_to_null(col: Column) -> Column:
    """Null when the text is blank after trimming, else the value unchanged."""
    return F.when(F.trim(col) != F.lit(""), col)


def normalize_name(col: Column) -> Column:
    """Lower-case, '_' and '-' as spaces, every run of Unicode white space as one space, trimmed.

    A null name gives ''.  Idempotent.
    """
    text = F.translate(F.lower(F.coalesce(col, F.lit(""))), "_-", "  ")
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def two_way_contains(a: Column, b: Column) -> Column:
    """True when either text contains the other (an empty text is contained in everything)."""
    return F.contains(a, b) | F.contains(b, a)


def searchable_text(df: DataFrame, name: str) -> Column | None:
    """The lower-cased text a keyword search reads from one column, or None if not searchable.

    Integers print as digits, money with its two decimals and no separators, timestamps as
    ``yyyy-MM-dd HH:mm:ss.SSSSSS`` and dates as ``yyyy-MM-dd``; nulls stay null.
    """
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, T.StringType):
        text = col
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        # the text form drops trailing zeros of the fraction; no time zone is involved
        text = F.rpad(F.concat(col.cast("string"), F.when(F.length(col.cast("string")) == 19, ".").otherwise("")), 26, "0")
    elif isinstance(dtype, T.DateType):
        text = F.date_format(col, "yyyy-MM-dd")
    elif isinstance(dtype, (T.IntegralType, T.DecimalType, T.BooleanType, T.FractionalType)):
        text = col.cast("string")
    else:
        return None
    return F.lower(text)


def keyword_match(df: DataFrame, keyword: str | None, regex: bool = True,
                  columns: list[str] | None = None) -> Column:
    """Row predicate: the trimmed, lower-cased keyword is found in any column's text.

    With ``regex=True`` the keyword is a Java regular expression searched anywhere in the text;
    otherwise a literal substring.  Nulls never match.  A blank keyword matches every row.
    """
    kw = (keyword or "").strip(" ").lower()
    if kw == "":
        return F.lit(True)
    pattern = F.lit(kw)
    hits = []
    for name in columns or df.columns:
        text = searchable_text(df, name)
        if text is None:
            continue
        hit = text.rlike(kw) if regex else F.contains(text, pattern)
        hits.append(F.coalesce(hit, F.lit(False)))
    if not hits:
        return F.lit(False)
    out = hits[0]
    for hit in hits[1:]:
        out = out | hit
    return out
