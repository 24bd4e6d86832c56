"""Ranked lexical search of items in whole documents, without an index of the documents.

All terms of the items go into one Aho-Corasick automaton, each between two blanks, so that only whole
terms match.  A scan of the texts, with everything but letters and digits turned to blanks,
counts the terms of all items at once.  A first scan finds in how many documents each term occurs, a
second one scores the documents; each task keeps the best few of each item, and Spark merges them.

The automaton is broadcast.  Its size is bounded: more than ``ITEMS_AT_ONCE`` items, or ``BYTES_AT_ONCE`` of their
texts, are searched in blocks of items.

Null texts hold no term.  Documents with a null identifier count in the statistics but are never
found.  Repeated documents are documents of their own; items of one identifier are one item, exact repeats counted
once.  An empty table on either side gives an empty result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylytics.llm.store import bound_batches, text_chunks

ITEMS_AT_ONCE, BYTES_AT_ONCE = 4096, 1 << 21
_FOLDED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()  # separators to blanks, A-Z to a-z
_DOCUMENTS, _LENGTH = -1, -2  # stand for a term where the counts of all documents are summed


def terms_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and all signs beyond ASCII, A-Z in lower case."""
    return (text or "").encode().translate(_FOLDED).split()


class Terms:
    """The terms of some items as an automaton, and which items each occurs in, and how often."""

    def __init__(self, items: list[tuple[object, Counter]]) -> None:
        self.items = [item for item, _ in items]
        self.place: dict[bytes, int] = {}
        of = [(self.place.setdefault(term, len(self.place)), i, n) for i, (_, terms) in enumerate(items) for term, n in terms.items()]
        term, self.item, self.times = np.array(sorted(of), np.int64).reshape(-1, 3).T
        self.begin = np.searchsorted(term, np.arange(len(self.place) + 1))
        self.weight = np.zeros(len(self.place), np.int64)
        self.documents = self.length = 0
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for word, place in self.place.items():
            self.automaton.add_word(f" {word.decode('latin-1')} ", place)
        self.automaton.make_automaton()

    def counted(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each text and term in it: text, term, occurrences; and the number of all terms of each text."""
        data = b" ".join([b"", *texts, b""]).translate(_FOLDED)
        ends = np.cumsum([len(t) + 1 for t in texts])  # the blank after each text
        filled = np.frombuffer(data, np.uint8) != 32
        lengths = np.bincount(np.searchsorted(ends, np.flatnonzero(filled[1:] & ~filled[:-1]) + 1), minlength=len(texts))
        hits = np.fromiter(chain.from_iterable(self.automaton.iter(data.decode("latin-1"))), np.int64).reshape(-1, 2)
        found, times = np.unique(np.searchsorted(ends, hits[:, 0]) * len(self.place) + hits[:, 1], return_counts=True)
        return found // len(self.place), found % len(self.place), times, lengths

    def weigh(self, counts: dict[int, int]) -> None:
        """Take the number of documents by term, of all and of all terms in them."""
        self.documents, self.length = counts.get(_DOCUMENTS, 0), counts.get(_LENGTH, 0)
        self.weight[:] = [math.floor(1000 * math.log((2 * self.documents + 2) / (2 * counts.get(t, 0) + 1))) for t in range(len(self.place))]

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The score of each text (row) for each item (column); whole numbers, exact below 2**53."""
        text, term, times, lengths = self.counted(texts)
        damping = 25 + 75 * lengths * self.documents // max(self.length, 1)
        score = self.weight[term] * (1_000_000_000 * times // (1000 * times + 8 * damping[text]))
        n = self.begin[term + 1] - self.begin[term]
        at = np.repeat(self.begin[term] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        cell = np.repeat(text, n) * len(self.items) + self.item[at]
        return np.bincount(cell, np.repeat(score, n) * self.times[at], len(texts) * len(self.items)).reshape(len(texts), -1)


def _count_documents(terms: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = terms.value
        holding, documents, length = np.zeros(len(known.place), np.int64), 0, 0
        for batch in batches:
            for texts in text_chunks(batch.column("text")):
                _, term, _, lengths = known.counted(texts)
                holding += np.bincount(term, minlength=len(holding))
                documents, length = documents + int((lengths > 0).sum()), length + int(lengths.sum())
        found = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.append(found, [_DOCUMENTS, _LENGTH])), pa.array(np.append(holding[found], [documents, length]))], ["term", "n"])
    return run


def _best_of_task(terms: Broadcast, k: int, item_type: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = terms.value
        item, score, doc = np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)  # the best so far, by item
        least = np.ones(len(known.items))  # the score to reach for each item
        for batch in batches:
            ids, begin = batch.column("id").to_numpy(), 0
            for texts in text_chunks(batch.column("text")):
                scores = known.scores(texts)
                row, column = np.nonzero(scores >= least)
                item, score = np.append(item, column), np.append(score, scores[row, column])
                doc, begin = np.append(doc, ids[begin + row]), begin + len(texts)
                order = np.lexsort([doc, -score, item])
                item, score, doc = item[order], score[order], doc[order]
                rank = np.arange(len(item)) - np.searchsorted(item, item)
                least[item[rank == k - 1]] = score[rank == k - 1]
                item, score, doc = item[rank < k], score[rank < k], doc[rank < k]
        yield pa.RecordBatch.from_arrays([
            pa.array(known.items, item_type).take(pa.array(item)), pa.array(doc), pa.array(score.astype(np.int64))], ["item_id", "doc_id", "score"])
    return run


def search(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
           item_text_col: str = "text", items_at_once: int = ITEMS_AT_ONCE, bytes_at_once: int = BYTES_AT_ONCE) -> DataFrame:
    """The ``k`` documents that score highest for each item: item, rank, document and score (above 0).

    A term's weight falls with the number of documents that hold it.  Its occurrences count the less the more
    there are and the longer the document is.  Equal scores rank by ascending identifier (a whole number).
    """
    spark = docs.sparkSession
    bound_batches(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).distinct()
    count, size = items.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(math.ceil(count / items_at_once), math.ceil(size / bytes_at_once), 1)
    kind = items.schema["item"].dataType
    found = spark.createDataFrame([], f"item_id {kind.simpleString()}, doc_id long, score long")
    arrow_kind = found.toArrow().schema.field("item_id").type
    for block in range(blocks):
        by_item: dict[object, Counter] = {}
        for item, text in items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).orderBy("item", "text").collect():
            by_item.setdefault(item, Counter()).update(terms_of(text))
        terms = Terms([(item, its) for item, its in by_item.items() if its])
        if not terms.place:
            continue
        counts = texts.select("text").mapInArrow(_count_documents(spark.sparkContext.broadcast(terms)), "term long, n long")
        terms.weigh(dict(counts.groupBy("term").agg(F.sum("n")).collect()))
        best = _best_of_task(spark.sparkContext.broadcast(terms), k, arrow_kind)
        found = found.union(texts.where("id IS NOT NULL").mapInArrow(best, found.schema))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("item_id").alias(item_col), "rank", F.col("doc_id").alias(id_col), "score")
