"""Order-free fingerprints of texts that can be updated paragraph by paragraph and compared.

A fingerprint is a vector of ``LANES`` sums modulo 2**32, one vector per paragraph (line).  The
first ``DIGEST_LANES`` come from the paragraph's BLAKE2b digest: two texts agree in them when they hold the same
paragraphs as often, in whatever order.  The others count the paragraph's word pairs,
each in one lane with a sign, so the distance of two fingerprints estimates how much content
two texts don't share, with a standard error of about 0.06.

Inserting or deleting paragraphs adds or subtracts their vectors, without the rest of the text.
Null texts count as empty, and an empty text is one empty paragraph.  Fingerprints are base64 text.
"""

from __future__ import annotations

import base64
import hashlib
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from staylytics.llm import hashed_words
from staylytics.llm.store import text_chunks

DIGEST_LANES, PAIR_LANES = 16, 256
LANES = DIGEST_LANES + PAIR_LANES


def lanes_of(texts: list[bytes]) -> np.ndarray:
    """One row of lanes for each text."""
    paragraphs = [text.split(b"\n") for text in texts]
    counts = np.array([len(p) for p in paragraphs])
    paragraphs = list(chain.from_iterable(paragraphs))
    digests = np.frombuffer(b"".join([hashlib.blake2b(p).digest() for p in paragraphs]), "<u4").reshape(-1, DIGEST_LANES)
    word, paragraph = hashed_words.words(paragraphs)
    before = np.concatenate([[np.uint64(0)], word[:-1]])[:len(word)]
    before[np.diff(paragraph, prepend=-1) > 0] = 0  # the first word of a paragraph pairs with its start
    pair = hashed_words.mixed(before * np.uint64(0x9E3779B97F4A7C15) + word)
    lane = (pair & np.uint64(PAIR_LANES - 1)).astype(np.int64)
    sign = 1.0 - 2.0 * (pair >> np.uint64(63))
    text = np.repeat(np.arange(len(texts)), counts)[paragraph]
    pairs = np.bincount(text * PAIR_LANES + lane, sign, len(texts) * PAIR_LANES).reshape(-1, PAIR_LANES)
    return np.hstack([np.add.reduceat(digests, np.cumsum(counts) - counts, dtype=np.uint32), pairs.astype(np.int64).astype(np.uint32)])


def _written(lanes: np.ndarray) -> list[str]:
    return [base64.b64encode(row.tobytes()).decode() for row in lanes.astype("<u4")]


def _read(fingerprints: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(map(base64.b64decode, fingerprints.to_pylist())), "<u4").reshape(-1, LANES)


@F.arrow_udf(StringType())
def _fingerprint(texts: pa.Array) -> pa.Array:
    return pa.array([one for chunk in text_chunks(texts) for one in _written(lanes_of(chunk))], pa.string())


@F.arrow_udf(StringType())
def _revised(fingerprints: pa.Array, removed: pa.Array, inserted: pa.Array) -> pa.Array:
    lanes = _read(fingerprints).copy()
    for texts, change in ((removed, np.subtract), (inserted, np.add)):
        given, begin = np.flatnonzero(texts.is_valid()), 0
        for chunk in text_chunks(texts.drop_null()):
            rows = given[begin:begin + len(chunk)]
            lanes[rows] = change(lanes[rows], lanes_of(chunk))
            begin += len(chunk)
    return pa.array(_written(lanes), pa.string())


@F.arrow_udf(DoubleType())
def _likeness(some: pa.Array, others: pa.Array) -> pa.Array:
    a, b = (_read(f)[:, DIGEST_LANES:].astype(np.int32).astype(float) for f in (some, others))
    size = (a * a).sum(axis=1) + (b * b).sum(axis=1)
    shared = 2 * (a * b).sum(axis=1) / np.maximum(size, 1)
    return pa.array(np.where((a == b).all(axis=1), 1.0, np.clip(shared, 0, 1)))


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text; never null."""
    return _fingerprint(text)


def revised(fingerprint: Column | str, removed: Column | str, inserted: Column | str) -> Column:
    """The fingerprint after some paragraphs left the text and others came; null: none left or came.

    ``removed`` and ``inserted`` are texts of whole paragraphs.  Fingerprints may not be null.
    """
    return _revised(fingerprint, removed, inserted)


def likeness(some: Column | str, other: Column | str) -> Column:
    """About which share of their word pairs two texts have in common, by their fingerprints: 0 to 1.

    Texts of the same paragraphs give exactly 1, and so do two texts without words.
    """
    return _likeness(some, other)
