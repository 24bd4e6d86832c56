"""Nearest neighbours with randomly rotated one-bit codes.

Each vector, relative to a common centre, is rotated and reduced to the signs of its components, with two
correction scalars: its length, and its inner product with its own code.  For a query the inner
product with every code is estimated from packed bits, and a bound on the estimate's error gives
the least and the greatest distance a candidate may have.  Only candidates that may still be among
the nearest are compared with the original vectors, in double precision.

The stated queries meet all candidates in blocks of bounded size; every pair of blocks is one group
of rows, so neither side is ever broadcast or gathered whole.  Every row is coded once, before it is
copied to the blocks.  Its original vector goes with the code, as plain bytes: of short vectors so many
pass the bound that looking them up afterwards would move more data than it saves.

Vectors that are null, zero, hold null or non-finite components, or differ in length from most take
no part, nor do rows without an identifier.  Rows sharing the query's identifier are not its neighbours.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylytics.sources.sinks import stored

BLOCK_VALUES = 1 << 20  # vector components in a block: 8 MB in double precision
LEAST_BLOCK_ROWS = 2048  # smaller blocks are not worth a task of their own
CENTRE_ROWS = 10_000  # of the sample whose mean is the centre
ERROR_BOUND = 3.0  # in standard deviations of the estimate
QUERY_BITS = 8
CODED = "id long, place double, vector binary, bits binary, length double, aligned double"


def _rotation(size: int) -> np.ndarray:
    """A random rotation, the same everywhere."""
    q, r = np.linalg.qr(np.random.default_rng(11).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def _turned(vectors: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Directions of the vectors from the centre, padded to whole words of bits and rotated, and their lengths."""
    size = -(-vectors.shape[1] // 64) * 64
    moved = np.pad(vectors - centre, ((0, 0), (0, size - vectors.shape[1])))
    length = np.linalg.norm(moved, axis=1)
    return moved / np.maximum(length, 1e-300)[:, None] @ _rotation(size), length


class Codes:
    """One-bit codes of many vectors, 64 bits to a word, with their correction scalars."""

    def __init__(self, bits: np.ndarray, length: np.ndarray, aligned: np.ndarray) -> None:
        self.bits, self.length, self.aligned = bits, length, aligned
        self.size = bits.shape[1] * 64

    @classmethod
    def of(cls, vectors: np.ndarray, centre: np.ndarray) -> Codes:
        turned, length = _turned(vectors, centre)
        bits = np.packbits(turned > 0, axis=1, bitorder="little").view("<u8")
        return cls(bits, length, np.maximum(np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1]), 1e-9))

    def distances(self, query: np.ndarray, query_length: float) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest squared distance each coded vector may have from a turned query."""
        low, step = query.min(), max(float(np.ptp(query)), 1e-12) / ((1 << QUERY_BITS) - 1)
        levels = np.rint((query - low) / step).astype(np.uint8)
        dot = low * np.bitwise_count(self.bits).sum(axis=1)
        for b in range(QUERY_BITS):  # the query's own bit planes
            plane = np.packbits(levels >> b & 1, bitorder="little").view("<u8")
            dot = dot + step * (1 << b) * np.bitwise_count(self.bits & plane).sum(axis=1)
        cosine = (2 * dot - query.sum()) / np.sqrt(self.size) / self.aligned
        error = ERROR_BOUND * np.sqrt(np.maximum(1 - self.aligned**2, 0) / (self.size - 1)) / self.aligned + step
        middle, spread = self.length**2 + query_length**2, 2 * self.length * query_length
        return middle - spread * (cosine + error), middle - spread * (cosine - error)


def _packed(rows: np.ndarray) -> pa.Array:
    """Each row of a matrix as bytes."""
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _unpacked(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def coded_rows(batches: Iterator[pa.RecordBatch], centre: np.ndarray, kind: str) -> Iterator[pa.RecordBatch]:
    """Rows with their vector as bytes of the given number type, its code and the code's scalars."""
    for batch in batches:
        if batch.num_rows:
            vectors = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            codes = Codes.of(vectors.astype(float), centre)
            yield pa.record_batch({"id": batch.column("id"), "place": batch.column("place"), "vector": _packed(vectors.astype(kind)),
                                   "bits": _packed(codes.bits), "length": codes.length, "aligned": codes.aligned})


def search_block(queries: pa.Table, rows: pa.Table, centre: np.ndarray, k: int, kind: str) -> pa.Table:
    """The ``k`` nearest of ``rows`` to each query."""
    found: list[tuple[np.ndarray, ...]] = []
    if queries.num_rows and rows.num_rows:
        ids, vectors = rows.column("id").to_numpy(), _unpacked(rows.column("vector"), kind).astype(float)
        codes = Codes(_unpacked(rows.column("bits"), "<u8"), rows.column("length").to_numpy(), rows.column("aligned").to_numpy())
        asked = _unpacked(queries.column("vector"), kind).astype(float)
        turned, lengths = _turned(asked, centre)
        for i, own in enumerate(queries.column("id").to_numpy()):
            least, greatest = codes.distances(turned[i], lengths[i])
            others = ids != own
            greatest = greatest[others]
            if not len(greatest):
                continue
            reach = np.partition(greatest, min(k, len(greatest)) - 1)[min(k, len(greatest)) - 1]
            near = np.flatnonzero(others & (least <= reach))
            exact = np.sqrt(((vectors[near] - asked[i]) ** 2).sum(axis=1))
            order = np.lexsort((ids[near], exact))[:k]
            found.append((np.full(len(order), own), ids[near][order], exact[order]))
    query, row, score = map(np.concatenate, zip(*found)) if found else (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(row, pa.int64()), "score": score})


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
                       block_rows: int | None = None) -> DataFrame:
    """For each row that ``is_query``, its ``k`` nearest rows: query_id, rank, vec_id, score (Euclidean distance).

    ``block_rows`` is the number of rows in a block; by default it follows from the length of the vectors.
    """
    one = F.col("vector")
    number, kind = ("float", "<f4") if vectors.schema[vector_col].dataType.simpleString() == "array<float>" else ("double", "<f8")
    usable = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast(f"array<{number}>").alias("vector"), is_query.alias("asks"))
    usable = usable.where("id is not null").where(
        F.forall(one, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(one, lambda x: x != 0))
    sizes = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = sizes["size"] if sizes else 0
    usable = stored(usable.where(F.size("vector") == size).withColumn("place", F.rand(7)), "vectors")  # written, so that a lost task deals rows out alike
    rows, asked = usable.agg(F.count("*"), F.count_if("asks")).first()
    share = min(1.0, CENTRE_ROWS / max(1, rows))
    sample = usable.where(F.xxhash64("id") <= F.lit(min(int((2 * share - 1) * 2**63), 2**63 - 1)))
    means = {r[0]: r[1] for r in sample.select(F.posexplode("vector")).groupBy("pos").agg(F.avg("col")).collect()}
    centre = np.array([means.get(i, 0.0) for i in range(size)])

    most = block_rows or max(1, BLOCK_VALUES // max(1, size))
    # a small table is still dealt to all cores
    spread = 1 if block_rows else min(vectors.sparkSession.sparkContext.defaultParallelism, -(-rows // LEAST_BLOCK_ROWS))
    row_blocks, query_blocks = max(-(-rows // most), spread, 1), -(-asked // most) or 1
    coded = lambda part: part.mapInArrow(lambda batches: coded_rows(batches, centre, kind), CODED)
    own = lambda n: F.floor(F.col("place") * n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = coded(usable.where("asks")).select("id", "vector", own(query_blocks).alias("q"), every(row_blocks).alias("r"))
    right = coded(usable).select("id", "vector", "bits", "length", "aligned", every(query_blocks).alias("q"), own(row_blocks).alias("r"))
    near = left.groupBy("q", "r").cogroup(right.groupBy("q", "r")).applyInArrow(
        lambda a, b: search_block(a, b, centre, k, kind), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
