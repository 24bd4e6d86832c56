"""Desk sessions and guest reach on small and on shared tables."""

from __future__ import annotations

import datetime as dt

import pytest

from staylytics.operators import activity
from staylytics.plans import guests
from staylytics.sources.tables import read_table
from tests.conftest import data_dir


def test_a_session_ends_after_a_long_pause(spark):
    """Pauses of exactly the gap go on with the session; copies count once."""
    at = lambda minute: dt.datetime(2024, 1, 1, 9) + dt.timedelta(minutes=minute)
    rows = [(1, "a", at(0)), (2, "a", at(30)), (2, "a", at(30)), (3, "a", at(61)), (4, None, at(5)), (5, "a", None), (6, "b", at(59)), (7, "b", at(61))]
    found = activity.desk_sessions(spark.createDataFrame(rows, "request_id long, user_name string, requested_at timestamp_ntz"), 30).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [("a", at(0), at(30), 2), ("a", at(61), at(61), 1), (None, at(5), at(5), 1), ("b", at(59), at(61), 2)], key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reach_is_close_to_exact_counts(spark, folder):
    exact = {}
    for r in read_table(spark, data_dir(folder), "bookings").collect():
        if (r.status or "").strip().lower() == "cancelled" or r.arrival is None:
            continue
        for period in (f"{r.arrival:%Y-%m}", f"{r.arrival:%Y}-Q{(r.arrival.month + 2) // 3}", f"{r.arrival:%Y}"):
            for key in ((period, True, r.source_id), (period, False, None)):
                exact.setdefault(key, set()).update({r.customer_id} - {None})
    found = {tuple(r)[:3]: r.guests for r in guests.guest_reach(spark, data_dir(folder)).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(n - len(exact[key])) <= 0.03 * len(exact[key]) for key, n in found.items())
