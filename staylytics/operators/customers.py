"""Guests: masked listings, literal search, counts and the newest guests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylytics.operators.components import components
from staylytics.operators.ordering import top_n

CUSTOMER_COLUMNS = ["customer_id", "full_name", "phone", "email", "id_document", "nationality"]


def mask_tail(col: Column, keep: int = 3) -> Column:
    """Keep the last ``keep`` characters, every earlier one as '*' (length kept); short values unchanged."""
    n = F.length(col)
    return F.when(n > keep, F.lpad(F.substring(col, -keep, keep), n, "*")).otherwise(col)


def mask_email(col: Column) -> Column:
    """First character, then '***@' and the domain after the last '@'; '***' without '@'."""
    first = F.substring(col, 1, 1)
    masked = F.when(F.contains(col, F.lit("@")),
                    F.concat(first, F.lit("***@"), F.substring_index(col, "@", -1))).otherwise(
        F.concat(first, F.lit("***")))
    return F.when(col == F.lit(""), col).otherwise(masked)


def customers_masked(customers: DataFrame) -> DataFrame:
    """Customers with phone, identity document and email masked; names left readable."""
    return customers.select(
        "customer_id", "full_name",
        mask_tail(F.col("phone")).alias("phone"),
        mask_email(F.col("email")).alias("email"),
        mask_tail(F.col("id_document")).alias("id_document"),
        "nationality",
    )


MASKED_SQL = """
SELECT customer_id, full_name,
  CASE WHEN length(phone) > 3 THEN repeat('*', length(phone) - 3) || right(phone, 3) ELSE phone END AS phone,
  CASE WHEN email = '' THEN email
       WHEN contains(email, '@') THEN left(email, 1) || '***@' || split_part(email, '@', -1)
       ELSE left(email, 1) || '***' END AS email,
  CASE WHEN length(id_document) > 3 THEN repeat('*', length(id_document) - 3) || right(id_document, 3)
       ELSE id_document END AS id_document,
  nationality
FROM customers_in
"""

CUSTOMERS_MASKED_SQL = "WITH customers_in AS (SELECT * FROM customers) " + MASKED_SQL


def customer_search(customers: DataFrame, keyword: str) -> DataFrame:
    """Guests whose raw name, phone or email contains the keyword literally (case-insensitive),
    returned masked.  Unicode is not normalised; nulls never match."""
    kw = F.lit((keyword or "").lower())
    hit = None
    for c in ("full_name", "phone", "email"):
        h = F.coalesce(F.contains(F.lower(F.col(c)), kw), F.lit(False))
        hit = h if hit is None else hit | h
    return customers_masked(customers.where(hit))


CUSTOMER_SEARCH_SQL = """
WITH customers_in AS (SELECT * FROM customers WHERE
  COALESCE(contains(lower(full_name), 'kiều'), false) OR COALESCE(contains(lower(phone), 'kiều'), false)
  OR COALESCE(contains(lower(email), 'kiều'), false)) """ + MASKED_SQL


def customer_count(customers: DataFrame) -> DataFrame:
    """Number of registered guests (each customer id once)."""
    return customers.agg(F.countDistinct("customer_id").cast("bigint").alias("customers"))


CUSTOMER_COUNT_SQL = "SELECT CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers FROM customers"


def recent_customers(customers: DataFrame, n: int = 300) -> DataFrame:
    """The ``n`` highest customer ids, masked, rank 1 being the highest."""
    head = top_n(customers.select(*CUSTOMER_COLUMNS), n, [F.col("customer_id").desc()])
    return customers_masked(head).join(head.select("customer_id", "rank"), "customer_id").select(
        "rank", *CUSTOMER_COLUMNS)


RECENT_CUSTOMERS_SQL = """
WITH customers_in AS (SELECT * FROM customers ORDER BY customer_id DESC LIMIT 300),
m AS (""" + MASKED_SQL + """)
SELECT CAST(row_number() OVER (ORDER BY customer_id DESC) AS BIGINT) AS rank, * FROM m
"""


def duplicate_guests(customers: DataFrame) -> DataFrame:
    """The guest behind each customer record: records linked by phone, email or identity document,
    directly or through others, are one guest, named by the lowest customer id.

    Every record is linked to the first one with the same value, never to all of them, so a value
    shared by very many records costs one link each.
    """
    phone = F.regexp_replace(F.regexp_replace(F.trim("phone"), r"^\+84", "0"), "[^0-9]", "")
    contacts = F.array(*(F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in (
        ("phone", phone), ("email", F.lower(F.trim("email"))), ("document", F.lower(F.trim("id_document"))))))
    held = customers.select("customer_id", F.inline(contacts)).where("value != ''")
    first = held.groupBy("kind", "value").agg(F.min("customer_id").alias("b"))
    found = components(held.join(first, ["kind", "value"]).select(F.col("customer_id").alias("a"), "b"))
    guests = found.groupBy("component").agg(F.min("node").alias("guest_id"), F.count(F.lit(1)).alias("records"))
    of_guest = found.join(guests, "component").select(F.col("node").alias("customer_id"), "guest_id", "records")
    return customers.select("customer_id").join(of_guest, "customer_id", "left").select(
        "customer_id", F.coalesce("guest_id", "customer_id").alias("guest_id"), F.coalesce("records", F.lit(1)).alias("records"))


DUPLICATE_GUESTS_SQL = """
WITH RECURSIVE held AS (
  SELECT customer_id, 'p' || regexp_replace(regexp_replace(trim(phone), '^\\+84', '0'), '[^0-9]', '', 'g') AS value FROM customers
  UNION ALL SELECT customer_id, 'e' || lower(trim(email)) FROM customers
  UNION ALL SELECT customer_id, 'd' || lower(trim(id_document)) FROM customers),
links AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM held a JOIN held b ON a.value = b.value WHERE length(a.value) > 1),
reach AS (SELECT customer_id AS a, customer_id AS b FROM customers
          UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b)
SELECT a AS customer_id, MIN(b) AS guest_id, COUNT(*) AS records FROM reach GROUP BY a
"""
