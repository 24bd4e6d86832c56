"""Reading tables and taking texts from Arrow columns."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_BATCH_BOUNDS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000", "spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def bound_batches(spark: SparkSession) -> None:
    """Let Python workers take a thousand rows or two megabytes at a time, unless the session says otherwise: texts can be long."""
    for setting, bound in _BATCH_BOUNDS.items():
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, bound)


def text_chunks(column: pa.Array, size: int = 1 << 18) -> Iterator[list[bytes]]:
    """The texts of a column as UTF-8, null as empty, in lists of at most ``size`` bytes; a longer text stands alone."""
    found, room = [], size
    for value in column.cast(pa.large_binary()):
        text = value.as_py() or b""
        if found and len(text) > room:
            yield found
            found, room = [], size
        found.append(text)
        room -= len(text)
    if found:
        yield found


def give_back_memory() -> None:
    """Return what a worker has freed to the system, as far as its C library can: workers live on and serve other jobs."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
