"""What the cleaning load writes, beside the counts it returns."""

from __future__ import annotations

from staylytics.plans import storage
from staylytics.sources.loading import HOTEL_TABLES, clean_table
from staylytics.sources.tables import read_table
from tests.conftest import data_dir


def test_every_distinct_row_is_written_once(spark, scratch):
    """A second load into the same folder replaces the first, and leaves nothing of it."""
    base = data_dir("odd")
    for _ in range(2):
        counts = {r.table_name: r for r in storage.load_hotel_tables(spark, base, scratch).collect()}
    assert sorted(counts) == sorted(HOTEL_TABLES)
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    for table, n in counts.items():
        clean, raw = clean_table(spark, scratch, table), read_table(spark, base, table)
        assert clean.columns == raw.columns
        assert clean.count() == n.rows_written and clean.exceptAll(raw.distinct()).count() == 0
        assert quarantine.where(quarantine.table_name == table).count() == n.rows_quarantined
        assert n.rows_read == n.duplicates_dropped + n.rows_quarantined + n.rows_written
    line_ids = clean_table(spark, scratch, "assignments").join(read_table(spark, base, "booking_lines"), "line_id", "left_anti")
    assert line_ids.count() == 0


def test_empty_tables_load(spark, scratch):
    base = f"{scratch}/raw"
    for name in HOTEL_TABLES:
        read_table(spark, data_dir("sf0.001"), name).where("false").write.parquet(f"{base}/{name}.parquet")
    counts = storage.load_hotel_tables(spark, base, f"{scratch}/out").collect()
    assert {tuple(r)[1:] for r in counts} == {(0, 0, 0, 0)} and len(counts) == len(HOTEL_TABLES)
    assert all(clean_table(spark, f"{scratch}/out", table).isEmpty() for table in ("bookings", "services"))
