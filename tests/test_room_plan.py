"""Planned rooms: no double-booking, and no line left out while a room is free."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest

from staylytics.operators import room_plan


def check_plan(plan, rooms, stays):
    """``rooms`` maps ids to types, ``stays`` lists (room, start, end)."""
    busy = {r: [] for r in rooms}
    for room, start, end in stays:
        busy.setdefault(room, []).append((start, end))
    for row in plan:
        if row["room_id"] is not None:
            assert rooms[row["room_id"]] == row["room_type_id"]
            assert not any(s < row["departure"] and row["arrival"] < e for s, e in busy[row["room_id"]])
            busy[row["room_id"]].append((row["arrival"], row["departure"]))
    for row in plan:
        if row["room_id"] is None:
            for room in (r for r, kind in rooms.items() if kind == row["room_type_id"]):
                assert any(s < row["departure"] and row["arrival"] < e for s, e in busy[room])


@pytest.mark.parametrize("rooms_per_group", [2, 200])
def test_made_up_hotel(spark, rooms_per_group):
    draw = random.Random(4)
    rooms = {r: r % 3 for r in range(20)}

    def span():
        start = date(2024, 1, 1) + timedelta(draw.randrange(60))
        return start, start + timedelta(draw.randint(1, 9))

    stays = [(draw.randrange(20), *span()) for _ in range(60)]  # some overlap, as double bookings do
    lines = [(i, i, draw.randrange(4), *span()) for i in range(150)]  # type 3 has no rooms
    plan = room_plan.plan_rooms(
        spark.createDataFrame(lines, "line_id long, booking_id long, room_type_id long, arrival date, departure date"),
        spark.createDataFrame(list(rooms.items()), "room_id long, room_type_id long"),
        spark.createDataFrame(stays, "room_id long, start date, end date"), rooms_per_group).collect()
    assert sorted(r["line_id"] for r in plan) == list(range(150))
    assert 0 < sum(r["room_id"] is None for r in plan) < 150
    check_plan(plan, rooms, stays)


def test_no_task_gets_more_lines_than_it_may_hold(spark, monkeypatch):
    fill = room_plan._fill

    def bounded(rows):
        assert rows["waits"].sum() <= 20
        return fill(rows)

    monkeypatch.setattr(room_plan, "_fill", bounded)
    day = lambda n: date(2024, 1, 1) + timedelta(n)
    lines = [(i, i, 0, day(i % 25), day(i % 25 + (30 if i == 7 else 1 + i % 4))) for i in range(90)]
    stays = [(0, day(3), day(9)), (1, day(0), day(20))]
    plan = room_plan.plan_rooms(
        spark.createDataFrame(lines, "line_id long, booking_id long, room_type_id long, arrival date, departure date"),
        spark.createDataFrame([(r, 0) for r in range(5)], "room_id long, room_type_id long"),
        spark.createDataFrame(stays, "room_id long, start date, end date"), lines_at_once=20, period_days=16).collect()
    assert len(plan) == 90
    check_plan(plan, dict.fromkeys(range(5), 0), stays)


def test_rounds_do_not_grow_with_the_number_of_rooms(spark, monkeypatch):
    written = []
    stored = room_plan.stored
    monkeypatch.setattr(room_plan, "stored", lambda df, name: written.append(name) or stored(df, name))
    day = lambda n: date(2024, 1, 1) + timedelta(n)
    lines = [(i, i, 0, day(i % 7), day(i % 7 + 1 + i % 3)) for i in range(120)]
    plan = room_plan.plan_rooms(
        spark.createDataFrame(lines, "line_id long, booking_id long, room_type_id long, arrival date, departure date"),
        spark.createDataFrame([(r, 0) for r in range(20)], "room_id long, room_type_id long"),
        spark.createDataFrame([(3, day(2), day(5))], "room_id long, start date, end date"), rooms_per_group=2).collect()
    assert any(r["room_id"] is None for r in plan)
    check_plan(plan, dict.fromkeys(range(20), 0), [(3, day(2), day(5))])
    assert written.count("planned-rooms") <= 2
