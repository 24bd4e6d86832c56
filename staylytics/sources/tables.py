"""Readers for the hotel tables.

``HotelTables`` is a lazy accessor over a folder holding one Parquet dataset per table.  Every
read uses the explicit schema from :mod:`staylytics.sources.schemas`; projections and filters
written downstream are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylytics.sources.schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one hotel table under its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class HotelTables:
    """Lazy, cached-by-name access to the hotel tables under ``base_dir``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.base_dir, name)
        return self._frames[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)
