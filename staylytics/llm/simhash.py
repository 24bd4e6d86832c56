"""Near-duplicate documents by SimHash fingerprints within a Hamming radius.

A fingerprint has 64 bits, each set when more than half of the XXH64 values of the text's word
shingles have it set.  Rows with fingerprints at most ``radius`` bits apart are linked, and linked
rows form a component.

*Candidates.*  The 64 bits are cut into ``radius + 2`` blocks.  Two fingerprints within the radius
agree on at least two whole blocks, so comparing the rows that share some pair of blocks misses
nothing.  Distinct fingerprints are compared, not rows.  A pair of blocks shared by more than
``GROUP_ROWS`` fingerprints is cut into pieces and every two pieces meet in a group of their own.

*Comparison.*  A chunk of fingerprints is stored as 64 vertical bit planes, 64 rows to a machine
word.  The planes are XORed with themselves shifted by some number of rows, and carry-save counters
add up the differing bits of 64 pairs at once; words whose pairs all exceed the radius are dropped.
Each group returns the links of a spanning forest, never all its pairs.

Null and empty texts have fingerprint zero and are linked like any other; null identifiers are
ignored when a component is named unless it has no other.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylytics.llm.store import bound_batches
from staylytics.operators.components import components
from staylytics.sources.sinks import stored

BITS = 64
SEED = 42
GROUP_ROWS = 4096
CHUNK_ROWS = 1 << 18


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of the lower-cased (A-Z) words of ``text``; zero if it has none."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[k:k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text_col: str, shingle_words: int) -> Column:
    """The fingerprint of a text column as a signed 64-bit integer."""
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts.cast(pa.large_binary())), np.uint64, len(texts))
        return pa.array(found.view(np.int64))
    return of(text_col)


def _planes(prints: np.ndarray) -> np.ndarray:
    """Bit k of all fingerprints as row k, packed 64 to a word, with a spare word at the end."""
    padded = np.zeros((len(prints) // 64 + 2) * 64, np.uint64)
    padded[:len(prints)] = prints
    return np.stack([np.packbits((padded >> np.uint64(k)).astype(np.uint8) & 1, bitorder="little").view("<u8") for k in range(BITS)])


def _within_radius(planes: np.ndarray, shift: int, live: np.ndarray, radius: int) -> np.ndarray:
    """Which rows i among the ``live`` ones differ from row i + shift in at most ``radius`` bits."""
    whole, part = divmod(shift, 64)
    alive = np.packbits(np.pad(live, (0, -len(live) % 64)), bitorder="little").view("<u8").copy()
    words = np.flatnonzero(alive)
    counter_bits = max(1, radius.bit_length())
    # counting starts so high that the counter overflows at radius + 1
    start = (1 << counter_bits) - 1 - radius
    counters = [np.full(len(words), -(start >> b & 1) & (2**64 - 1), np.uint64) for b in range(counter_bits)]
    for k in range(BITS):
        moved = planes[k, words + whole]
        if part:
            moved = moved >> np.uint64(part) | planes[k, np.minimum(words + whole + 1, planes.shape[1] - 1)] << np.uint64(64 - part)
        carry = planes[k, words] ^ moved
        for b in range(counter_bits):
            counters[b], carry = counters[b] ^ carry, counters[b] & carry
        alive[words] &= ~carry
        if k % 8 == 7:  # abandon the words in which no pair can still be close
            stay = alive[words] != 0
            words, counters = words[stay], [c[stay] for c in counters]
            if not len(words):
                break
    return np.unpackbits(alive.view(np.uint8), bitorder="little")[:len(live)].astype(bool)


def close_links(prints: np.ndarray, groups: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the pairs within ``radius`` inside each group.

    ``prints`` are fingerprints, ``groups`` the group number of each; returns the fingerprints at
    both ends of every link.
    """
    _, group, sizes = np.unique(groups, return_inverse=True, return_counts=True)
    order = np.lexsort((group, -sizes[group]))  # larger groups first: those with a row d further on are a prefix
    prints, group = prints[order], group[order]
    size, planes, root = sizes[group], _planes(prints), np.arange(len(prints))
    for shift in range(1, int(sizes.max(initial=1))):
        n = int(np.searchsorted(-size, -shift))  # rows of groups with more than ``shift`` rows
        live = np.zeros(n, bool)
        live[:n - shift] = group[:n - shift] == group[shift:n]
        i = np.flatnonzero(_within_radius(planes, shift, live, radius))
        j = i + shift
        while len(i):  # join the trees of both ends under the smaller root
            a, b = root[i], root[j]
            differ = a != b
            i, j, a, b = i[differ], j[differ], a[differ], b[differ]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
    linked = np.flatnonzero(root != np.arange(len(root)))
    return prints[linked], prints[root[linked]]


def _links(radius: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links inside the groups of a partition sorted by group, a bounded number of rows at a time."""
    def out(prints: np.ndarray, groups: np.ndarray) -> pa.RecordBatch:
        a, b = close_links(prints, groups, radius)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints, groups = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            prints = np.concatenate([prints, batch.column("print").to_numpy().view(np.uint64)])
            groups = np.concatenate([groups, batch.column("group").to_numpy()])
            if len(groups) >= CHUNK_ROWS and groups[0] != groups[-1]:
                cut = int(np.flatnonzero(groups[:-1] != groups[1:])[-1]) + 1  # the last group may go on
                yield out(prints[:cut], groups[:cut])
                prints, groups = prints[cut:], groups[cut:]
        if len(groups):
            yield out(prints, groups)
    return run


def _block_keys(radius: int) -> Column:
    """For each pair of blocks its number and its bits, as one integer each."""
    edges = [BITS * k // (radius + 2) for k in range(radius + 3)]
    block = lambda k: F.shiftrightunsigned("print", edges[k]).bitwiseAND(F.lit((1 << (edges[k + 1] - edges[k])) - 1))
    return F.array(*[F.struct(F.lit(n).alias("pair"), F.shiftleft(block(a), 32).bitwiseOR(block(b)).alias("bits"))
                     for n, (a, b) in enumerate(combinations(range(radius + 2), 2))])


def near_links(prints: DataFrame, radius: int, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints (column ``print``) within ``radius``."""
    keyed = prints.select("print", F.explode(_block_keys(radius)).alias("key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    pieces = F.ceil(F.col("n") / group_rows)
    piece = F.pmod(F.xxhash64("print"), pieces)
    meets = F.transform(F.sequence(F.lit(0).cast("long"), pieces - 1), lambda o: F.xxhash64("key", F.least(o, piece), F.greatest(o, piece)))
    grouped = keyed.join(shared, "key").select("print", F.explode(meets).alias("group"))
    return grouped.repartition("group").sortWithinPartitions("group").mapInArrow(_links(radius), "a long, b long").distinct()


def _component_ids(rows: DataFrame, radius: int) -> DataFrame:
    """For each fingerprint in ``rows`` (print, id) the component and its smallest id."""
    prints = stored(rows.groupBy("print").agg(F.min("id").alias("id")), "fingerprints")
    found = components(near_links(prints, radius)).withColumnRenamed("node", "print")
    smallest = found.join(prints, "print").groupBy("component").agg(F.min("id").alias("component_id"))
    return prints.join(found.join(smallest, "component"), "print", "left").select(
        "print", F.coalesce("component", "print").alias("component"), F.coalesce("component_id", "id").alias("component_id"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """Per row: id, fingerprint (16 hex digits) and component_id, the smallest id reachable by links."""
    bound_batches(docs.sparkSession)
    rows = stored(docs.select(F.col(id_col).alias("id"), fingerprints(text_col, shingle_words).alias("print")), "simhash")
    return rows.join(_component_ids(rows, radius), "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """The rows of ``docs`` that stay when one row of each component is kept: that of the smallest id."""
    bound_batches(docs.sparkSession)
    rows = stored(docs.select(F.struct(*docs.columns).alias("row"), fingerprints(text_col, shingle_words).alias("print")), "simhash-rows")
    rows = rows.withColumn("place", F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")))
    keys = rows.select("print", F.col(f"row.{id_col}").alias("id"), "place")
    ranked = keys.join(_component_ids(keys, radius), "print").withColumn("key", F.struct(F.col("id").isNull(), "id", "place"))
    keepers = ranked.groupBy("component").agg(F.min("key").alias("keeper"))
    dropped = ranked.join(keepers, "component").where("key != keeper").select("place")
    return rows.join(dropped, "place", "left_anti").select("row.*")
