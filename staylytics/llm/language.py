"""Language of every word, and of the whole text, in mixed-language documents.

Words are runs of letters.  A word's script narrows the candidates to the languages that were seen to
use it (all, if none was).  Each candidate scores the word by the log-probabilities of its letter
trigrams, and the Viterbi path over a text's words, with a penalty for each switch, labels spans.
The text's language is the one with most letters; its share of all letters is the score.

Null texts and texts without a letter are ``und`` with score 0.  Rows without a language are never learned from.
If nothing can be learned every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylytics.llm.store import bound_batches, text_chunks

SAMPLE_ROWS = 2000  # per language, to learn from
SWITCH_PENALTY = 12.0
BUCKETS = 1 << 16
#: First code points of the blocks that hold one script each; a letter belongs to the last one at or before it.
SCRIPTS = np.array([0x0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x700, 0x900, 0xE00, 0x10A0, 0x1100, 0x1200, 0x1E00, 0x1F00, 0x3040, 0x3400, 0xA000, 0xAC00, 0xF900, 0xFB00])
SCRIPT_OF_BLOCK = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 0, 1, 12, 13, 14, 10, 13, 5])


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """The lower-case form of every letter by code point, 0 for what is no letter."""
    lower = lambda c: ord(c.lower()) if len(c.lower()) == 1 else ord(c)
    return np.array([lower(chr(c)) if chr(c).isalpha() else 0 for c in range(0x33480)] + [0], np.uint32)


@dataclass
class Words:
    """Words of several texts: place in the joined text, text index, script, and the trigram bucket of each letter."""

    begin: np.ndarray
    end: np.ndarray
    text: np.ndarray
    script: np.ndarray
    bucket: np.ndarray
    first: np.ndarray  # of each word in ``bucket``
    offset: np.ndarray  # of each text in the joined text


def split_words(texts: list[bytes]) -> Words:
    points = np.frombuffer("\n".join([*(t.decode() for t in texts), ""]).encode("utf-32-le"), "<u4")
    table = _letters()
    letter = table[np.minimum(points, len(table) - 1)]
    edge = np.diff(np.concatenate([[0], letter != 0, [0]]).astype(np.int8))
    begin, end = np.flatnonzero(edge > 0), np.flatnonzero(edge < 0)
    at = np.flatnonzero(letter)
    around = np.concatenate([[0], letter, [0]]).astype(np.uint64)
    mixed = (around[at] * np.uint64(0x9E3779B1) + around[at + 1]) * np.uint64(0x85EBCA77) + around[at + 2]
    bucket = mixed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)
    lengths = np.array([len(t.decode()) + 1 for t in texts])
    stops = np.cumsum(lengths)
    return Words(begin, end, np.searchsorted(stops, begin, "right"), SCRIPT_OF_BLOCK[np.searchsorted(SCRIPTS, letter[begin], "right") - 1],
                 bucket.astype(np.int64), np.cumsum(end - begin) - (end - begin), stops - lengths)


@dataclass
class Model:
    languages: list[str]
    score: np.ndarray  # bucket x language
    uses: np.ndarray  # script x language

    def of_words(self, words: Words) -> np.ndarray:
        found = np.add.reduceat(self.score[words.bucket], words.first, axis=0) if len(words.begin) else np.empty((0, len(self.languages)))
        allowed = self.uses[words.script]
        return np.where(allowed | ~allowed.any(axis=1, keepdims=True), found, -1e6)


def learn(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", sample_rows: int = SAMPLE_ROWS) -> Model:
    """Trigram statistics of each language from about ``sample_rows`` of its documents, chosen by a hash of the identifier."""
    bound_batches(docs.sparkSession)
    usable = docs.where(F.col(lang_col).isNotNull() & (F.col(text_col) != ""))
    counts = {r[0]: r[1] for r in usable.groupBy(lang_col).count().collect()}
    languages = sorted(counts)
    if not languages:
        return Model([], np.zeros((BUCKETS, 0)), np.zeros((len(SCRIPTS), 0), bool))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample_rows / n))])
    some = usable.where(F.shiftrightunsigned(F.xxhash64(id_col), 11) / F.lit(float(1 << 53)) < share[F.col(lang_col)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, scripts = np.zeros((len(languages), BUCKETS)), np.zeros((len(languages), len(SCRIPTS)))
        for batch in batches:
            for text, lang in zip(batch.column("text").cast(pa.large_binary()), batch.column("lang").to_pylist()):
                words, row = split_words([text.as_py()]), languages.index(lang)
                grams[row] += np.bincount(words.bucket, minlength=BUCKETS)
                scripts[row] += np.bincount(words.script, minlength=len(SCRIPTS))
        yield pa.RecordBatch.from_arrays([pa.array(grams.tolist()), pa.array(scripts.tolist())], ["grams", "scripts"])

    rows = some.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).repartition(1)
    found = rows.mapInArrow(count, "grams array<double>, scripts array<double>").collect()
    grams, scripts = np.array([r.grams for r in found]), np.array([r.scripts for r in found])
    chance = (grams + 0.1) / (grams + 0.1).sum(axis=1, keepdims=True)
    return Model(languages, np.log(chance).T.astype(np.float32).copy(), (scripts > 0.01 * scripts.sum(axis=1, keepdims=True)).T)


def best_path(score: np.ndarray, text: np.ndarray, penalty: float) -> np.ndarray:
    """The label of each word on its text's best path; words are in order, ``text`` is the text of each.

    All texts advance together by one word at a time, longest texts first.
    """
    if not len(score):
        return np.empty(0, np.int64)
    _, begin, length = np.unique(text, return_index=True, return_counts=True)
    order = np.argsort(-length, kind="stable")
    begin, length = begin[order], length[order]
    active = np.searchsorted(-length, -np.arange(length[0]), "left")  # texts with more than t words
    best, back, own = score[begin].astype(float), np.zeros(score.shape, np.int16), np.arange(score.shape[1])
    for t in range(1, length[0]):
        k = active[t]
        before = best[:k]
        top = before.argmax(axis=1)
        switched = before[np.arange(k), top][:, None] - penalty
        back[begin[:k] + t] = np.where(before < switched, top[:, None], own)
        best[:k] = np.maximum(before, switched) + score[begin[:k] + t]
    label, state = np.empty(len(score), np.int64), best.argmax(axis=1)
    for t in range(length[0] - 1, -1, -1):
        at = begin[:active[t]] + t
        label[at] = state[:active[t]]
        state[:active[t]] = back[at, label[at]]
    return label


def identifier(model: Model, penalty: float = SWITCH_PENALTY) -> Callable[[str], Column]:
    """A function of a text column's name that gives lang, score and spans (begin, end, lang; in characters)."""
    @F.arrow_udf("struct<lang: string, score: double, spans: array<struct<begin: int, end: int, lang: string>>>")
    def identify(texts: pa.Array) -> pa.Array:
        rows = []
        names = np.array([*model.languages, "und"], object)
        for chunk in text_chunks(texts, 1 << 20):
            words = split_words(chunk)
            if not len(words.begin) or not model.languages:
                rows += [("und", 0.0, [])] * len(chunk)
                continue
            label = best_path(model.of_words(words), words.text, penalty)
            letters = np.bincount(words.text * len(names) + label, words.end - words.begin, len(chunk) * len(names)).reshape(-1, len(names))
            total = letters.sum(axis=1)
            main = np.where(total > 0, letters.argmax(axis=1), len(names) - 1)
            score = letters.max(axis=1) / np.maximum(total, 1)
            starts = np.flatnonzero(np.diff(words.text * len(names) + label, prepend=-1))
            ends = np.append(starts[1:], len(label)) - 1
            spans: list[list] = [[] for _ in chunk]
            offset = words.offset[words.text[starts]]
            for text, a, b, lang in zip(words.text[starts].tolist(), (words.begin[starts] - offset).tolist(), (words.end[ends] - offset).tolist(), names[label[starts]]):
                spans[text].append({"begin": a, "end": b, "lang": lang})
            rows += zip(names[main], score.tolist(), spans)
        lang, score, spans = zip(*rows) if rows else ((), (), ())
        span = pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(spans, pa.list_(span))], ["lang", "score", "spans"])
    return identify
