"""Document quality by logistic regression over hashed word n-grams.

Words and neighbouring word pairs are hashed into ``2**BUCKET_BITS`` buckets; a pair of equal words has
one bucket of its own, so that repetition is seen whatever is repeated.  Weights are learned by
follow-the-regularised-leader (FTRL-proximal) updates from a bounded sample of labelled rows; a
text's score is a sparse dot product over all its words, passed through the logistic function.

Null and empty texts score as the bias alone.  Without labels of both kinds every text scores the share of
label 1 (or 0.5 without labels).  Other columns are passed through untouched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylytics.llm import hashed_words
from staylytics.llm.store import bound_batches, give_back_memory, text_chunks

BUCKET_BITS = 20
SAMPLE_ROWS = 8000  # labelled rows to learn from, at most
EPOCHS = 3


def _features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bucket and text index of every word and word pair."""
    word, text = hashed_words.words(texts)
    pair = np.where(word[1:] == word[:-1], np.uint64(1), word[1:] * np.uint64(3) + word[:-1])[text[1:] == text[:-1]]
    where = text[1:][text[1:] == text[:-1]]
    buckets = hashed_words.mixed(np.concatenate([word, pair])) >> np.uint64(64 - BUCKET_BITS)
    return buckets.astype(np.int64), np.concatenate([text, where])


@dataclass
class FtrlState:
    """FTRL-proximal for logistic loss; the last weight is the bias."""

    alpha: float = 0.3
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.1

    def __post_init__(self) -> None:
        self.z, self.n = np.zeros((1 << BUCKET_BITS) + 1), np.zeros((1 << BUCKET_BITS) + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.z[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2)

    def update(self, at: np.ndarray, value: np.ndarray, label: int) -> None:
        w = self.weights(at)
        gradient = (_logistic(w @ value) - label) * value
        sigma = (np.sqrt(self.n[at] + gradient**2) - np.sqrt(self.n[at])) / self.alpha
        self.z[at] += gradient - sigma * w
        self.n[at] += gradient**2


def _logistic(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The non-zero weights learned from all rows of one partition."""
    features, labels = [], []  # per batch one long array each, which the worker gives back when it is done
    for batch in batches:
        rows = []
        for text in batch.column("text").cast(pa.large_binary()):
            at, count = np.unique(_features([text.as_py() or b""])[0], return_counts=True)
            rows.append((np.append(at, 1 << BUCKET_BITS), np.append(count / np.sqrt(max(1, count.sum())), 1)))
        if rows:
            at, value = (np.concatenate(c) for c in zip(*rows))
            features.append((at.astype(np.int32), value.astype(np.float32), np.cumsum([0, *(len(r[0]) for r in rows)])))
            labels += [(len(features) - 1, k, label) for k, label in enumerate(batch.column("label").to_pylist())]
    share = sum(x[2] for x in labels) / len(labels) if labels else 0.5
    if 0 < share < 1:
        state, order = FtrlState(), np.random.default_rng(0)
        for _ in range(EPOCHS):
            for k in order.permutation(len(labels)):
                part, row, label = labels[k]
                at, value, edge = features[part]
                state.update(at[edge[row]:edge[row + 1]], value[edge[row]:edge[row + 1]], label)
        weights = state.weights()
    else:
        weights = np.zeros((1 << BUCKET_BITS) + 1)
        weights[-1] = np.log((share + 1e-9) / (1 - share + 1e-9))
    at = np.flatnonzero(weights)
    features.clear()
    give_back_memory()
    yield pa.RecordBatch.from_arrays([pa.array([at], pa.list_(pa.int64())), pa.array([weights[at]], pa.list_(pa.float64()))], ["bucket", "weight"])


def learn(labelled: DataFrame, text_col: str = "text", label_col: str = "label") -> np.ndarray:
    """Weights from all rows of ``labelled``, which the caller bounds; rows without a label are skipped."""
    bound_batches(labelled.sparkSession)
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")).where("label is not null")
    weights = np.zeros((1 << BUCKET_BITS) + 1, np.float32)
    for bucket, weight in rows.repartition(1).sortWithinPartitions(F.xxhash64("text", "label")).mapInArrow(_learn, "bucket array<long>, weight array<double>").collect():
        weights[bucket] = weight
    return weights


def scorer(weights: np.ndarray) -> Callable[[str], Column]:
    """A function of a text column's name that gives its score from 0 to 1."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [np.empty(0)]
        for chunk in text_chunks(texts):
            bucket, text = _features(chunk)
            total = np.bincount(text, weights[bucket], len(chunk))
            found.append(_logistic(weights[-1] + total / np.sqrt(np.maximum(1, np.bincount(text, minlength=len(chunk))))))
        return pa.array(np.concatenate(found))
    return score


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text",
                    learnable: Column | None = None, max_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Texts and labels of at most ``max_rows`` labelled documents, chosen by a hash of the identifier."""
    usable = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    usable = usable.where(learnable) if learnable is not None else usable
    chosen = usable.select(id_col, F.col(label_col).alias("label")).orderBy(F.xxhash64(id_col), "label").limit(max_rows)
    return docs.select(id_col, text_col).join(F.broadcast(chosen), id_col)
