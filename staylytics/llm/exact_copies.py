"""Exact de-duplication by sorting the content.

Texts are compared after lower-casing A-Z.  Sampled splitters range-partition the rows by the
opening bytes of the text, its digest and the identifier, each partition is sorted externally, and
equal texts then stand next to each other, where whole texts are compared.  The splitters include
the identifier, so a text with any number of copies spreads over as many partitions as it needs;
what continues over a border is joined from one small row per border.

Null texts count as empty.  Null identifiers come last when a group's keeper is chosen, and of
rows repeated with one identifier exactly one is kept.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType

from staylytics.llm.store import bound_batches
from staylytics.sources.sinks import stored

OPENING_BYTES = 32  # of each text in the sort key; splitters stay small however long the texts are


@F.arrow_udf(StructType([StructField("opening", BinaryType()), StructField("digest", StringType())]))
def _sort_key(texts: pa.Array) -> pa.Array:
    """Opening bytes and SHA-256 of each normalised text."""
    opening, digest = [], []
    for text in texts.cast(pa.large_binary()):
        normal = (text.as_py() or b"").lower()
        opening.append(normal[:OPENING_BYTES])
        digest.append(hashlib.sha256(normal).hexdigest())
    return pa.StructArray.from_arrays([pa.array(opening, pa.binary()), pa.array(digest, pa.string())], ["opening", "digest"])


def _sorted_by_content(docs: DataFrame, id_col: str, text_col: str, keep: str, carry: list[str]) -> DataFrame:
    """Columns id, text, digest and row (a struct of the carried columns), equal texts adjacent."""
    bound_batches(docs.sparkSession)
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), _sort_key(text_col).alias("key"),
        (F.struct(*[F.col(c) for c in carry]) if carry else F.lit(None).cast("boolean")).alias("row"),
    )
    by_id = F.col("id").asc_nulls_last() if keep == "smallest" else F.col("id").desc_nulls_last()
    order = ["key.opening", "key.digest", by_id]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "text", "key.digest", "row")


def _run_starts(batch: pa.RecordBatch, last: tuple[str | None, bytes]) -> tuple[list[bool], tuple[str, bytes]]:
    """Whether each row differs from the one before it; ``last`` is the row before the batch."""
    digests, texts = batch.column("digest").to_pylist(), batch.column("text").cast(pa.large_binary())
    text_at = lambda i: (texts[i].as_py() or b"").lower()
    starts = [digest != before or text_at(i) != (text_at(i - 1) if i else last[1])
              for i, (digest, before) in enumerate(zip(digests, [last[0], *digests]))]
    return starts, (digests[-1], text_at(len(digests) - 1))


def _number_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each row its run of equal texts, with the run's first id, size and digest.

    ``edge`` marks the first and last run of the partition, which neighbours may continue.
    """
    part, run, ids, digest, last, id_type = TaskContext.get().partitionId(), -1, [], None, (None, b""), None
    rows: list[tuple] = []

    def close(edge: bool) -> None:
        rows.extend((part, run, edge, one, ids[0], k == 0, len(ids), digest) for k, one in enumerate(ids))

    def taken() -> pa.RecordBatch:
        kinds = [pa.int32(), pa.int64(), pa.bool_(), id_type, id_type, pa.bool_(), pa.int64(), pa.string()]
        names = ["part", "run", "edge", "id", "keep_id", "first", "size", "digest"]
        batch = pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names)
        rows.clear()
        return batch

    for batch in batches:
        if not batch.num_rows:
            continue
        id_type = batch.schema.field("id").type
        starts, last = _run_starts(batch, last)
        for starting, one, its in zip(starts, batch.column("id").to_pylist(), batch.column("digest").to_pylist()):
            if starting:
                close(run == 0)
                run, ids, digest = run + 1, [], its
            ids.append(one)
        if rows:
            yield taken()
    if ids:
        close(True)
        yield taken()


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """One row per row of ``docs``: id, keep_id, group_size, kept and the text's SHA-256.

    ``keep`` says whether the smallest or the largest identifier of equal texts stays.
    """
    rows = _sorted_by_content(docs, id_col, text_col, keep, [])
    kind = docs.schema[id_col].dataType.simpleString()
    runs = stored(rows.drop("row").mapInArrow(
        _number_copies, f"part int, run long, edge boolean, id {kind}, keep_id {kind}, first boolean, size long, digest string",
    ), "copy-groups")
    # at most two runs per partition, each one row here
    edges = runs.where("edge and first").select("part", "run", "keep_id", "size", "digest")
    order = Window.orderBy("part", "run")
    edges = edges.withColumn("begins", ~F.col("digest").eqNullSafe(F.lag("digest").over(order)))
    edges = edges.withColumn("chain", F.sum(F.col("begins").cast("int")).over(order))
    chain = Window.partitionBy("chain")
    edges = edges.select(
        "part", "run", "begins", F.sum("size").over(chain).alias("all_size"),
        F.first("keep_id").over(chain.orderBy("part", "run")).alias("all_keep_id"),
    )
    joined = runs.join(F.broadcast(edges), ["part", "run"], "left")
    inside = F.col("begins").isNull()
    return joined.select(
        F.col("id").alias(id_col),
        F.when(inside, F.col("keep_id")).otherwise(F.col("all_keep_id")).alias("keep_id"),
        F.coalesce("all_size", "size").alias("group_size"),
        (F.col("first") & F.coalesce("begins", F.lit(True))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def _first_of_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first row of each run of equal texts, numbered within the partition."""
    part, place, last = TaskContext.get().partitionId(), 0, (None, b"")
    for batch in batches:
        if not batch.num_rows:
            continue
        starts, last = _run_starts(batch, last)
        firsts = batch.filter(pa.array(starts))
        n = firsts.num_rows
        yield pa.RecordBatch.from_arrays(
            [pa.array([part] * n, pa.int32()), pa.array(range(place, place + n), pa.int64()), firsts.column("digest"), firsts.column("row")],
            ["part", "place", "digest", "row"])
        place += n


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """The rows of ``docs`` that stay when one row of each group of equal texts is kept."""
    rows = _sorted_by_content(docs, id_col, text_col, keep, docs.columns).drop("id")
    schema = StructType([StructField("part", IntegerType()), StructField("place", LongType()), rows.schema["digest"], rows.schema["row"]])
    firsts = stored(rows.mapInArrow(_first_of_each, schema), "without-copies")
    borders = firsts.groupBy("part").agg(F.min_by("digest", "place").alias("head"), F.max_by("digest", "place").alias("tail"))
    continued = borders.withColumn("before", F.lag("tail").over(Window.orderBy("part"))).where("head = before")
    repeated = continued.select("part", F.lit(0).cast("long").alias("place"))  # one row per partition at most
    return firsts.join(F.broadcast(repeated), ["part", "place"], "left_anti").select("row.*")
