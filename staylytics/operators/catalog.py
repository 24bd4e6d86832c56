"""Catalogues: room types and services with their defaults, name normalisation and room cards.

Name matching against the ten default room types is a fixed ``CASE`` chain over normalised
text (two-way containment), so it runs inside generated code with no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylytics.functions.defaults import (
    CANONICAL_ROOM_TYPES,
    DEFAULT_ROOM_TYPES,
    ROOM_NAME_ALIASES,
    default_capacity,
    default_price,
    fallback_price,
)
from staylytics.functions.text import normalize_name, two_way_contains
from staylytics.operators.availability import AVAILABLE_ROOMS_SQL
from staylytics.operators.ordering import small

UNKNOWN_TYPE_NAME = "Loại phòng"
UNKNOWN_ROOM_STATUS = "Còn phòng"


def with_fallback(actual: DataFrame, defaults: DataFrame) -> DataFrame:
    """``actual`` tagged 'actual' if it has any row, else ``defaults`` tagged 'fallback'.

    The emptiness test is an uncorrelated EXISTS subquery, evaluated once by Spark.
    """
    return actual.withColumn("origin", F.lit("actual")).unionByName(
        defaults.withColumn("origin", F.lit("fallback")).where(~actual.exists())
    )


def catalog_with_fallback(room_types: DataFrame, defaults: DataFrame) -> DataFrame:
    """The room type catalogue, or the ten default types when the table is empty."""
    return with_fallback(room_types, defaults).select(
        "room_type_id", "room_type_name", "max_guests", "list_price", "origin")


CATALOG_WITH_FALLBACK_SQL = """
SELECT room_type_id, room_type_name, max_guests, list_price, 'actual' AS origin FROM room_types
"""


def service_catalog(services: DataFrame, defaults: DataFrame) -> DataFrame:
    """Priced service list: the table's rows with a null price read as 0, or the default list
    of 60 services when the table is empty."""
    return with_fallback(services, defaults).select(
        "service_id", "service_name", F.coalesce(F.col("list_price"), F.lit(0)).cast("decimal(18,2)").alias("price"))


SERVICE_CATALOG_SQL = """
SELECT service_id, service_name, CAST(COALESCE(list_price, 0) AS DECIMAL(18,2)) AS price FROM services
"""


def room_type_meta(booking_lines: DataFrame, room_types: DataFrame) -> DataFrame:
    """Capacity and list price per booking line, each falling back on its own to the defaults."""
    types = small(room_types.select("room_type_id", F.col("max_guests").alias("_g"),
                                    F.col("list_price").alias("_p")))
    rid = F.col("room_type_id")
    return booking_lines.select("line_id", "room_type_id").join(types, "room_type_id", "left").select(
        "line_id", "room_type_id",
        F.coalesce(F.col("_g"), default_capacity(rid), F.lit(2)).cast("int").alias("max_guests"),
        F.coalesce(F.col("_p"), default_price(rid), fallback_price()).cast("decimal(18,2)").alias("list_price"),
    )


DEFAULTS_SQL = """
SELECT * FROM (VALUES (1, 'standard', 2, 600000), (2, 'superior', 2, 750000), (3, 'deluxe', 3, 950000),
  (4, 'premier', 3, 1150000), (5, 'executive', 3, 1400000), (6, 'junior suite', 4, 1600000),
  (7, 'suite', 4, 1900000), (8, 'family', 5, 2100000), (9, 'connecting room', 5, 2300000),
  (10, 'vip room', 4, 2800000)) AS d(room_type_id, name, max_guests, list_price)
"""

ROOM_TYPE_META_SQL = f"""
SELECT l.line_id, l.room_type_id,
       CAST(COALESCE(t.max_guests, d.max_guests, 2) AS INTEGER) AS max_guests,
       CAST(COALESCE(t.list_price, d.list_price, 600000) AS DECIMAL(18,2)) AS list_price
FROM booking_lines l LEFT JOIN room_types t ON t.room_type_id = l.room_type_id
LEFT JOIN ({DEFAULTS_SQL}) d ON d.room_type_id = l.room_type_id
"""


def price_for_name(normalized: Column) -> Column:
    """Default price for a normalised free-text room type name.

    The lowest default id whose name contains the text or is contained in it; else the first
    alias found in the text; else the floor price.  An empty name matches the first default.
    """
    prices = {rid: price for rid, _n, _g, price in DEFAULT_ROOM_TYPES}
    expr = None
    for rid, name, _guests, price in DEFAULT_ROOM_TYPES:
        cond = two_way_contains(F.lit(name.lower()), normalized)
        expr = F.when(cond, F.lit(price)) if expr is None else expr.when(cond, F.lit(price))
    for alias, rid in ROOM_NAME_ALIASES:
        expr = expr.when(F.contains(normalized, F.lit(alias)), F.lit(prices[rid]))
    return expr.otherwise(fallback_price()).cast("decimal(18,2)")


def price_by_room_name(room_types: DataFrame) -> DataFrame:
    """Price each room type's free-text name against the default catalogue."""
    norm = normalize_name(F.col("room_type_name"))
    return room_types.select("room_type_id", norm.alias("normalized_name")).withColumn(
        "price", price_for_name(F.col("normalized_name")))


def _norm_sql(col: str) -> str:
    return ("trim(regexp_replace(translate(lower(COALESCE(" + col + ", '')), '_-', '  '), "
            "'[\\s\\p{Z}\\x{85}\\x{0B}]+', ' ', 'g'))")


PRICE_BY_ROOM_NAME_SQL = f"""
WITH n AS (SELECT room_type_id, {_norm_sql('room_type_name')} AS normalized_name FROM room_types),
d AS ({DEFAULTS_SQL}),
a AS (SELECT * FROM (VALUES ('standard', 1, 600000), ('superior', 2, 750000), ('deluxe', 3, 950000),
      ('premier', 4, 1150000), ('executive', 5, 1400000), ('junior suite', 6, 1600000), ('suite', 7, 1900000),
      ('family', 8, 2100000), ('connecting', 9, 2300000), ('vip', 10, 2800000)) AS a(alias, pos, price))
SELECT n.room_type_id, n.normalized_name,
  CAST(COALESCE(
    (SELECT d.list_price FROM d WHERE contains(d.name, n.normalized_name) OR contains(n.normalized_name, d.name)
     ORDER BY d.room_type_id LIMIT 1),
    (SELECT a.price FROM a WHERE contains(n.normalized_name, a.alias) ORDER BY a.pos LIMIT 1),
    600000) AS DECIMAL(18,2)) AS price
FROM n
"""


def canonical_type(normalized: Column) -> Column:
    """The first canonical label containing the text or contained in it, else null."""
    expr = None
    for label in CANONICAL_ROOM_TYPES:
        cond = two_way_contains(F.lit(label), normalized)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def classify_room_types(room_types: DataFrame) -> DataFrame:
    """Map each room type's free-text name to a canonical room type."""
    return room_types.select("room_type_id", normalize_name(F.col("room_type_name")).alias("normalized_name")) \
        .withColumn("canonical", canonical_type(F.col("normalized_name")))


CLASSIFY_ROOM_TYPES_SQL = f"""
WITH n AS (SELECT room_type_id, {_norm_sql('room_type_name')} AS normalized_name FROM room_types),
c AS (SELECT * FROM (VALUES (1, 'connecting room'), (2, 'junior suite'), (3, 'vip room'), (4, 'standard'),
      (5, 'superior'), (6, 'deluxe'), (7, 'premier'), (8, 'executive'), (9, 'family'), (10, 'suite'))
      AS c(pos, label))
SELECT n.room_type_id, n.normalized_name,
  (SELECT c.label FROM c WHERE contains(c.label, n.normalized_name) OR contains(n.normalized_name, c.label)
   ORDER BY c.pos LIMIT 1) AS canonical
FROM n
"""


def normalize_names(services: DataFrame) -> DataFrame:
    """Service names normalised for matching."""
    return services.select("service_id", "service_name",
                           normalize_name(F.col("service_name")).alias("normalized_name"))


NORMALIZE_NAMES_SQL = f"""
SELECT service_id, service_name, {_norm_sql('service_name')} AS normalized_name FROM services
"""


def room_listing(rooms: DataFrame, room_types: DataFrame) -> DataFrame:
    """Room cards: type name, floor, status and price, with display defaults for gaps."""
    types = small(room_types.select("room_type_id", F.col("room_type_name").alias("_name"),
                                    F.col("list_price").alias("_price")))
    name = F.coalesce(F.col("_name"), F.lit(UNKNOWN_TYPE_NAME))
    return rooms.join(types, "room_type_id", "left").select(
        "room_id", "room_code", name.alias("room_type_name"), "floor",
        F.coalesce(F.col("status"), F.lit(UNKNOWN_ROOM_STATUS)).alias("status"),
        F.coalesce(F.col("_price"), price_for_name(normalize_name(name))).cast("decimal(18,2)").alias("price"),
    )


ROOM_LISTING_BODY_SQL = f"""
WITH d AS ({DEFAULTS_SQL}),
a AS (SELECT * FROM (VALUES ('standard', 1, 600000), ('superior', 2, 750000), ('deluxe', 3, 950000),
      ('premier', 4, 1150000), ('executive', 5, 1400000), ('junior suite', 6, 1600000), ('suite', 7, 1900000),
      ('family', 8, 2100000), ('connecting', 9, 2300000), ('vip', 10, 2800000)) AS a(alias, pos, price)),
j AS (SELECT r.room_id, r.room_code, COALESCE(t.room_type_name, 'Loại phòng') AS room_type_name, r.floor,
             COALESCE(r.status, 'Còn phòng') AS status, t.list_price,
             {_norm_sql("COALESCE(t.room_type_name, 'Loại phòng')")} AS nn
      FROM rooms_in r LEFT JOIN room_types t ON t.room_type_id = r.room_type_id)
SELECT room_id, room_code, room_type_name, floor, status,
  CAST(COALESCE(list_price,
    (SELECT d.list_price FROM d WHERE contains(d.name, j.nn) OR contains(j.nn, d.name) ORDER BY d.room_type_id LIMIT 1),
    (SELECT a.price FROM a WHERE contains(j.nn, a.alias) ORDER BY a.pos LIMIT 1),
    600000) AS DECIMAL(18,2)) AS price
FROM j
"""

ROOM_LISTING_SQL = "WITH rooms_in AS (SELECT * FROM rooms) " + ROOM_LISTING_BODY_SQL.replace("WITH d AS", ", d AS", 1)


def _room_search_sql() -> str:
    hits = " OR ".join(f"COALESCE(regexp_matches({t}, 'available'), false)" for t in (
        "CAST(room_id AS VARCHAR)", "lower(room_code)", "CAST(floor AS VARCHAR)", "lower(status)"))
    return (f"WITH rooms_in AS (SELECT * FROM rooms WHERE room_id IN "
            f"(SELECT room_id FROM ({AVAILABLE_ROOMS_SQL}) WHERE {hits})) "
            + ROOM_LISTING_BODY_SQL.replace("WITH d AS", ", d AS", 1))


ROOM_SEARCH_SQL = _room_search_sql()
