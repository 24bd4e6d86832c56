"""Giving waiting booking lines a room of their type without double-booking.

Lines of one room type with the same dates are alike, and so are the free spans of its rooms that begin and end on the same
days.  Both are counted by their dates, and a task matches these counts for one room type and period: earliest arrival first,
lines take the free span that ends soonest after their stay, until none is left that holds it.  What a task gets is
bounded by the days of a period, however many rooms and lines there are.  Lines and rooms are then joined by their
numbers among those alike.

Lines that cross a period's border are planned after the others, with borders shifted by half a period and then with
longer periods, until each fits into one.  Rooms only fill up, so a line refused once has no free room left.
"""

from __future__ import annotations

from collections import defaultdict
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylytics.operators.ordering import small
from staylytics.sources.sinks import stored

ROOMS_PER_GROUP = 200
LINES_AT_ONCE = 50_000
PERIOD_DAYS = 64
ALIKE = ["room_type_id", "start", "end"]
FREE = ["room_type_id", "period", "free_from", "free_to"]
_FOUND = "room_type_id long, period long, start long, end long, line long, free_from long, free_to long, room long, many long"


def _fill(rows: pd.DataFrame) -> pd.DataFrame:
    """Which lines of one room type and period take which free spans: ``many`` from number ``line`` and ``room`` on."""
    kind, period = rows["room_type_id"].iloc[0], rows["period"].iloc[0]
    columns = ["start", "end", "many"]
    later = [(start, (start, end, 0, many)) for start, end, many in rows.loc[~rows["waits"], columns].itertuples(index=False)]
    heapify(later)  # free spans by the day from which they are free
    free, found = defaultdict(list), []  # those free now, by the day on which they end
    for start, end, many in rows.loc[rows["waits"], columns].sort_values(["start", "end"]).itertuples(index=False):
        while later and later[0][0] <= start:
            span = heappop(later)[1]
            free[span[1]].append(span)
        line = 0
        for until in sorted(day for day in free if day >= end):
            while free[until] and line < many:
                since, _, room, rooms = free[until].pop()
                taken = min(rooms, many - line)
                if taken < rooms:
                    free[until].append((since, until, room + taken, rooms - taken))
                if end < until:
                    heappush(later, (end, (since, until, room, taken)))
                found.append((kind, period, start, end, line, since, until, room, taken))
                line += taken
    return pd.DataFrame(found, columns=[c.split()[0] for c in _FOUND.split(", ")])


def _period(day: Column, days: int, shift: int) -> Column:
    return F.floor((day + shift) / days)


def _numbered(rows: DataFrame, alike: list[str], member: str) -> DataFrame:
    """``rows`` with their ``number`` from 0 among those alike, counted group by group as there may be very many."""
    earlier = Window.partitionBy(*alike).orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(*alike, "group").agg(F.count(F.lit(1)).alias("n")).select(*alike, "group", F.sum("n").over(earlier).alias("before"))
    place = F.row_number().over(Window.partitionBy(*alike, "group").orderBy(member))
    return rows.withColumn("place", place).join(before, [*alike, "group"], "left").withColumn(
        "number", F.col("place") - 1 + F.coalesce("before", F.lit(0))).drop("place", "before", "group")


def _free_spans(rooms: DataFrame, taken: DataFrame, wanted: DataFrame, days: int, shift: int) -> DataFrame:
    """The spans in which each room is free within the periods ``wanted`` for its type."""
    begin = F.col("period") * days - shift
    diaries = rooms.join(wanted, "room_type_id").select("room_id", "period", "room_type_id", "group")
    nights = F.sequence(_period(F.col("start"), days, shift), _period(F.col("end") - 1, days, shift))
    blocked = taken.withColumn("period", F.explode(nights)).join(diaries, ["room_id", "period"]).select(
        *diaries.columns, F.greatest("start", begin).alias("start"), F.least("end", begin + days).alias("end"))
    spans = blocked.unionByName(diaries.withColumns({"start": begin, "end": begin}))
    in_order = Window.partitionBy("room_id", "period").orderBy("start", "end")  # at most a few for each night
    return spans.select(*diaries.columns, F.max("end").over(in_order).alias("free_from"),
                        F.coalesce(F.lead("start").over(in_order), begin + days).alias("free_to")).where("free_from < free_to")


def plan_rooms(waiting: DataFrame, rooms: DataFrame, stays: DataFrame, rooms_per_group: int = ROOMS_PER_GROUP,
               lines_at_once: int = LINES_AT_ONCE, period_days: int = PERIOD_DAYS) -> DataFrame:
    """A room for each waiting line, or null when every room of its type is taken during its stay.

    ``waiting`` has line_id, booking_id, room_type_id, arrival and a later departure; ``stays`` the spans that
    block a room.  Spans are half-open, so a room is free again on the day of departure.  Rooms alike are numbered in groups
    of about ``rooms_per_group``; a task gets at most ``lines_at_once`` different stays, more wait for the next round.
    """
    day = lambda c: F.unix_date(c).cast("long")
    rooms = rooms.select("room_id", "room_type_id").distinct()
    sizes = small(rooms.groupBy("room_type_id").agg(F.ceil(F.count(F.lit(1)) / rooms_per_group).alias("groups")))
    group = lambda c: F.pmod(F.xxhash64(c), F.coalesce("groups", F.lit(1))).alias("group")
    rooms = stored(rooms.join(sizes, "room_type_id").select("room_id", "room_type_id", group("room_id")), "room-groups")
    lines = stored(waiting.join(sizes, "room_type_id", "left").select(
        "line_id", "booking_id", "room_type_id", "arrival", "departure", day("arrival").alias("start"), day("departure").alias("end"),
        group("line_id"), F.col("groups").isNotNull().alias("has_rooms")), "waiting-lines")
    lines = stored(_numbered(lines, ALIKE, "line_id"), "numbered-lines")
    taken = stored(stays.select("room_id", day("start").alias("start"), day("end").alias("end")).where("start < end"), "blocking-stays")

    alike = lines.where("has_rooms and start < end").groupBy(*ALIKE).agg(F.count(F.lit(1)).alias("many"))
    longest = alike.agg(F.max(F.col("end") - F.col("start"))).first()[0] or 0
    periods = [(period_days, 0), (period_days, period_days // 2)]
    while periods[-1][1] < longest:  # a stay of up to half a period fits with one of the two borders
        days = 2 * periods[-1][0]
        periods += [(days, 0), (days, days // 2)]
    period = [(_period(F.col("start"), *p), _period(F.col("end") - 1, *p)) for p in periods]
    fits = F.coalesce(*[F.when(a == b, F.struct(F.lit(k).alias("pass"), a.alias("period"))) for k, (a, b) in enumerate(period)])
    in_turn = Window.partitionBy("pass", "room_type_id", "period").orderBy("start", "end")
    alike = stored(alike.select("*", fits.alias("fit")).select(*ALIKE, "many", "fit.*").withColumn(
        "turn", F.floor((F.row_number().over(in_turn) - 1) / lines_at_once)), "stays-alike")

    placed = None
    for k, turn in sorted(tuple(r) for r in alike.select("pass", "turn").distinct().collect()):
        now = alike.where((F.col("pass") == k) & (F.col("turn") == turn))
        free = stored(_free_spans(rooms, taken, now.select("room_type_id", "period").distinct(), *periods[k]), "free-spans")
        spans = free.groupBy(*FREE).agg(F.count(F.lit(1)).alias("many")).select(
            "room_type_id", "period", F.lit(False).alias("waits"), F.col("free_from").alias("start"), F.col("free_to").alias("end"), "many")
        found = now.select("room_type_id", "period", F.lit(True).alias("waits"), "start", "end", "many").unionByName(spans).groupBy(
            "room_type_id", "period").applyInPandas(_fill, _FOUND)
        each = found.withColumn("i", F.explode(F.sequence(F.lit(0).cast("long"), F.col("many") - 1))).select(
            *ALIKE, "period", "free_from", "free_to", (F.col("line") + F.col("i")).alias("line"), (F.col("room") + F.col("i")).alias("number"))
        new = stored(each.join(_numbered(free, FREE, "room_id"), [*FREE, "number"]).select(
            *ALIKE, F.col("line").alias("number"), "room_id"), "planned-rooms")
        placed = new if placed is None else placed.unionByName(new)
        taken = taken.unionByName(new.select("room_id", "start", "end"))
    out = ["line_id", "booking_id", "room_type_id", "arrival", "departure"]
    if placed is None:
        return lines.select(*out, F.lit(None).cast("bigint").alias("room_id"))
    return lines.join(placed, [*ALIKE, "number"], "left").select(*out, "room_id")
