"""Room jobs: availability, waiting lines, candidates, double bookings, catalogues and stays."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylytics.functions.defaults import default_room_types, default_services
from staylytics.operators import availability, catalog, room_plan, search, stays
from staylytics.sources.tables import HotelTables

SEARCH_ROOM_TYPE = 3
SEARCH_ARRIVAL = date(2024, 6, 1)
SEARCH_DEPARTURE = date(2024, 6, 4)
SEARCH_KEYWORD = "available"
TONIGHT = (date(2024, 6, 1), date(2024, 6, 2))
PLANNING_MONTH = (date(2024, 6, 1), date(2024, 6, 30))
ASSIGNMENT_WINDOW = (date(2024, 12, 1), date(2025, 1, 1))


def _stays(t: HotelTables) -> DataFrame:
    return availability.blocking_stays(t.assignments, t.booking_lines, t.bookings)


def available_rooms(spark: SparkSession, base_dir: str, room_type_id: int = SEARCH_ROOM_TYPE,
                    arrival: date = SEARCH_ARRIVAL, departure: date = SEARCH_DEPARTURE) -> DataFrame:
    """Rooms of one type free for a whole stay."""
    t = HotelTables(spark, base_dir)
    return availability.available_rooms(t.rooms, _stays(t), room_type_id, arrival, departure)


def available_room_count(spark: SparkSession, base_dir: str, arrival: date = TONIGHT[0],
                         departure: date = TONIGHT[1]) -> DataFrame:
    """Rooms free tonight across all types."""
    t = HotelTables(spark, base_dir)
    return availability.available_room_count(t.rooms, _stays(t), arrival, departure)


def free_rooms_by_night(spark: SparkSession, base_dir: str, first_night: date = PLANNING_MONTH[0],
                        last_night: date = PLANNING_MONTH[1]) -> DataFrame:
    """Free rooms per night and type over a month."""
    t = HotelTables(spark, base_dir)
    return availability.free_rooms_by_night(t.rooms, _stays(t), first_night, last_night)


def unassigned_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of live bookings still without a room."""
    t = HotelTables(spark, base_dir)
    return availability.unassigned_lines(t.booking_lines, t.bookings, t.assignments)


def candidate_rooms(spark: SparkSession, base_dir: str, window: tuple[date, date] = ASSIGNMENT_WINDOW) -> DataFrame:
    """Free rooms of the right type for every waiting line arriving in the window."""
    t = HotelTables(spark, base_dir)
    waiting = availability.arriving_between(
        availability.unassigned_lines(t.booking_lines, t.bookings, t.assignments), *window)
    return availability.candidate_rooms(waiting, t.rooms, _stays(t).where(F.col("end") > F.lit(window[0]).cast("date")))


def plan_rooms(spark: SparkSession, base_dir: str) -> DataFrame:
    """A free room for every line still waiting for one, without double-booking."""
    t = HotelTables(spark, base_dir)
    return room_plan.plan_rooms(availability.unassigned_lines(t.booking_lines, t.bookings, t.assignments), t.rooms, _stays(t))


def overlapping_assignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of blocking stays double-booking a room."""
    return availability.overlapping_assignments(_stays(HotelTables(spark, base_dir)))


def room_search(spark: SparkSession, base_dir: str, room_type_id: int = SEARCH_ROOM_TYPE,
                arrival: date = SEARCH_ARRIVAL, departure: date = SEARCH_DEPARTURE,
                keyword: str = SEARCH_KEYWORD) -> DataFrame:
    """Free rooms of a type for a stay, narrowed by a keyword, as room cards."""
    t = HotelTables(spark, base_dir)
    free = availability.available_rooms(t.rooms, _stays(t), room_type_id, arrival, departure)
    kept = search.keyword_filter(free, keyword).select("room_id")
    return catalog.room_listing(t.rooms.join(kept, "room_id", "left_semi"), t.room_types)


def room_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Room cards for every room."""
    t = HotelTables(spark, base_dir)
    return catalog.room_listing(t.rooms, t.room_types)


def catalog_with_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Room type catalogue or the default one."""
    t = HotelTables(spark, base_dir)
    return catalog.catalog_with_fallback(t.room_types, default_room_types(spark))


def service_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Priced service list or the default one."""
    t = HotelTables(spark, base_dir)
    return catalog.service_catalog(t.services, default_services(spark))


def room_type_meta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Capacity and list price of every booking line."""
    t = HotelTables(spark, base_dir)
    return catalog.room_type_meta(t.booking_lines, t.room_types)


def price_by_room_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default price of each room type's free-text name."""
    return catalog.price_by_room_name(HotelTables(spark, base_dir).room_types)


def classify_room_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical room type of each room type's free-text name."""
    return catalog.classify_room_types(HotelTables(spark, base_dir).room_types)


def normalize_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised service names."""
    return catalog.normalize_names(HotelTables(spark, base_dir).services)


def stay_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Guest, booking, room and times of every assignment."""
    t = HotelTables(spark, base_dir)
    return stays.stay_details(t.assignments, t.booking_lines, t.bookings, t.customers, t.rooms, t.room_types)


def checkout_eligibility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stay's invoice and whether check-out is allowed."""
    t = HotelTables(spark, base_dir)
    return stays.checkout_eligibility(t.assignments, t.booking_lines, t.invoices, t.invoice_lines, t.payments)


OCCUPANCY_YEAR = (date(2024, 1, 1), date(2024, 12, 1))


def occupancy_by_month(spark: SparkSession, base_dir: str, first_month: date = OCCUPANCY_YEAR[0],
                       last_month: date = OCCUPANCY_YEAR[1]) -> DataFrame:
    """Occupied room-nights and occupancy per month and room type."""
    t = HotelTables(spark, base_dir)
    return availability.occupancy_by_month(t.rooms, _stays(t), first_month, last_month)


def peak_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    """The busiest spans of each room type."""
    t = HotelTables(spark, base_dir)
    return availability.peak_occupancy(_stays(t), t.rooms)
