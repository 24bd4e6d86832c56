"""Removal of long repeated byte strings across and within documents.

A byte goes when a string of ``length`` bytes that covers it also starts somewhere else.

*Runs.*  Every window of ``length`` bytes is filed under the smallest hash among its ``GRAM``-byte strings, its
anchor.  Equal windows have equal anchors at equal places, so windows with an anchor that occurs
once in the corpus are settled.  Neighbouring windows with one anchor form a run.  Runs that are equal as
a whole repeat in all their windows; only their hashes travel.

*Merging.*  What is left are anchors whose surroundings agree in part: the edges of repeated passages
and edited copies.  Their distinct surroundings, aligned at the anchor, are merged column by column as a
positional Burrows-Wheeler transform: each column's bytes refine the interleaving by one stable
partition, the common length with the neighbour follows from the order before, and neighbours that
share ``length`` columns are a repeated window.  An anchor with more than ``GROUP_ROWS`` surroundings is
cut into pieces, every two of which meet in a group of their own.

Null texts count as empty.  Rows repeated with their identifier are treated alike, as copies of each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylytics.llm import hashed_words
from staylytics.llm.store import bound_batches
from staylytics.sources.sinks import stored

GRAM = 32
GROUP_ROWS = 4096
_RUN = pa.struct([("anchor", pa.int64()), ("whole", pa.int64()), ("begin", pa.int32()), ("at", pa.int32()), ("end", pa.int32())])


def _window_minima(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every ``size`` neighbouring values."""
    padded = np.concatenate([values, np.full(-len(values) % size, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, size)
    after = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    before = np.minimum.accumulate(padded, axis=1).ravel()
    n = len(values) - size + 1
    return np.minimum(after[:n], before[size - 1:size - 1 + n])


def runs(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: anchor, hash of the whole run, first window, place of the anchor, last window."""
    if len(text) < length:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    total, inverse = hashed_words.prefix_sums(np.frombuffer(text, np.uint8))
    digest = lambda a, b: hashed_words.mixed((total[b] - total[a]) * inverse[a])
    start = np.arange(len(text) - GRAM + 1)
    gram = digest(start, start + GRAM)
    # ties go to the first place, which equal windows agree on
    least = _window_minima(gram & np.uint64(0xFFFFFFFF00000000) | start.astype(np.uint64), length - GRAM + 1)
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    begin = np.flatnonzero(np.diff(at, prepend=-1))
    end = np.append(begin[1:], len(at)) - 1
    return gram[at[begin]].view(np.int64), digest(begin, end + length).view(np.int64), begin, at[begin], end


def repeated_windows(texts: list[bytes], offsets: np.ndarray, length: int) -> np.ndarray:
    """For texts aligned at their anchors, which windows also occur in another one (text x first column).

    ``offsets`` is where in each text its anchor lies; column 0 stands ``length - GRAM`` bytes before the anchor.
    """
    left, n = length - GRAM, len(texts)
    columns = np.full((left + length, n), 255, np.uint8)  # no UTF-8 text holds this byte
    for i, (text, offset) in enumerate(zip(texts, offsets)):
        columns[left - offset:left - offset + len(text), i] = np.frombuffer(text, np.uint8)
    found = np.zeros((n, left + 1), bool)
    order, since = np.arange(n), np.zeros(n + 1, np.int64)  # ``since``: first column shared with the text before
    for c, column in enumerate(columns):
        symbol = column[order]
        turn = np.argsort(symbol, kind="stable")
        same = np.flatnonzero(symbol[turn[1:]] == symbol[turn[:-1]]) + 1
        after = np.full(n + 1, c + 1)
        if len(same):
            spans = np.stack([turn[same - 1] + 1, turn[same] + 1], axis=1).ravel()
            after[same] = np.maximum.reduceat(since, spans)[::2]
        order, since = order[turn], after
        first = c - length + 1
        if first >= 0:
            pair = np.flatnonzero(since[1:n] <= first) + 1
            found[order[pair], first] = found[order[pair - 1], first] = True
    return found


def _merge(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Repeated stretches among the runs of a partition sorted by group, a bounded number at a time."""
    def settle(rows: pa.Table) -> pa.RecordBatch:
        begin, at, end = (rows.column(c).to_numpy() for c in ("begin", "at", "end"))
        found = repeated_windows(rows.column("context").to_pylist(), at - begin, length)
        column = np.arange(found.shape[1]) + (at - (length - GRAM))[:, None]  # as a place in the document
        edge = np.diff(np.pad(found & (column >= begin[:, None]) & (column <= end[:, None]), ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, first = np.nonzero(edge > 0)
        last = np.nonzero(edge < 0)[1] - 1
        place = at[row] - (length - GRAM)
        return pa.RecordBatch.from_arrays([
            rows.column("id_hash").combine_chunks().take(pa.array(row)), rows.column("text_hash").combine_chunks().take(pa.array(row)),
            pa.array(place + first, pa.int32()), pa.array(place + last, pa.int32())], ["id_hash", "text_hash", "begin", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            held = pa.concat_tables([*([held] if held else []), pa.Table.from_batches([batch])])
            if held.num_rows >= GROUP_ROWS:
                group = held.column("group").to_numpy()
                if len(cuts := np.flatnonzero(group[1:] != group[:-1])):
                    yield settle(held.slice(0, cuts[-1] + 1))
                    held = held.slice(cuts[-1] + 1)
        if held and held.num_rows:
            yield settle(held)
    return run


def without_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, n_bytes, n_removed, n_spans (stretches removed) and ``kept``, the remaining bytes."""
    bound_batches(docs.sparkSession)
    key = ["id_hash", "text_hash"]

    @F.arrow_udf("array<struct<anchor: long, whole: long, begin: int, at: int, end: int>>")
    def runs_of(texts: pa.Array) -> pa.Array:
        found, sizes = [], [0]
        for text in texts.cast(pa.large_binary()):
            found.append(runs(text.as_py() or b"", length))
            sizes.append(len(found[-1][0]))
        columns = [pa.array(np.concatenate(c), f.type) for c, f in zip(zip(*found), _RUN)]
        return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.StructArray.from_arrays(columns, fields=list(_RUN)))

    @F.arrow_udf("array<binary>")
    def contexts(texts: pa.Array, places: pa.Array) -> pa.Array:
        return pa.array([[text.as_py()[p["begin"]:p["end"] + length] for p in some]
                         for text, some in zip(texts.cast(pa.large_binary()), places.to_pylist())], pa.list_(pa.binary()))

    @F.arrow_udf("struct<n_bytes: long, n_removed: long, n_spans: long, kept: binary>")
    def remove(texts: pa.Array, stretches: pa.Array) -> pa.Array:
        rows = []
        for value, some in zip(texts.cast(pa.large_binary()), stretches.to_pylist()):
            text = value.as_py() or b""
            change = np.zeros(len(text) + 1, np.int64)
            if some:
                np.add.at(change, [s["begin"] for s in some], 1)
                np.add.at(change, [s["end"] + length for s in some], -1)
            gone = np.cumsum(change)[:-1] > 0
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
            rows.append((len(text), len(text) - len(kept), int((np.diff(gone.astype(np.int8), prepend=0) > 0).sum()), kept))
        names, kinds = ["n_bytes", "n_removed", "n_spans", "kept"], [pa.int64()] * 3 + [pa.binary()]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 4, kinds)], names)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("id_hash"), F.xxhash64(text_col).alias("text_hash"))
    found = stored(texts.select(*key, F.inline(runs_of("text"))), "runs")
    wholes = found.groupBy("anchor", "whole").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*key, "begin", "at", "end")).alias("one"))
    anchors = wholes.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.sum("n").alias("total")).where("total > 1")
    wholes = stored(wholes.join(anchors, "anchor"), "repeated-anchors")
    certain = found.join(wholes.where("n > 1").select("anchor", "whole"), ["anchor", "whole"], "left_semi").select(*key, "begin", "end")

    partial = wholes.where("kinds > 1").select("one.*", "anchor", "kinds")
    places = partial.groupBy(*key).agg(F.collect_list(F.struct("begin", "at", "end", "anchor", "kinds")).alias("places"))
    around = texts.select(*key, "text").join(places, key).select(*key, "places", contexts("text", "places").alias("contexts"))
    around = around.select(*key, F.explode(F.arrays_zip("places", "contexts")).alias("z")).select(*key, "z.places.*", F.col("z.contexts").alias("context"))
    pieces = F.ceil(F.col("kinds") / GROUP_ROWS)
    piece = F.pmod(F.xxhash64("context"), pieces)
    meets = F.transform(F.sequence(F.lit(0).cast("long"), pieces - 1), lambda o: F.xxhash64("anchor", F.least(o, piece), F.greatest(o, piece)))
    grouped = around.withColumn("group", F.explode(meets)).select("group", *key, "begin", "at", "end", "context")
    merged = grouped.repartition("group").sortWithinPartitions("group").mapInArrow(_merge(length), "id_hash long, text_hash long, begin int, end int")

    stretches = certain.union(merged).groupBy(*key).agg(F.collect_list(F.struct("begin", "end")).alias("stretches"))
    return texts.join(stretches, key, "left").select(F.col("id").alias(id_col), remove("text", "stretches").alias("r")).select(id_col, "r.*")
