"""Sampling documents so that sources, languages and topics reach target shares of the tokens.

*Topics* are clusters of word use: spherical k-means over the hashed word counts of all documents.  Only
the starting centres come from a sample.

*Raking.*  The tokens of all documents are summed by source, language and topic.  Iterative
proportional fitting scales these cells to each marginal's target in turn until all are met, never
above what a cell holds.  Topics follow languages closely, so unless topics are given targets of their own, each
language's share is divided among its topics and the two never contradict each other.  ``class_shares`` says
what each class was to get and gets, and which classes hold too little for their target.  A cell's fitted share of its tokens is the probability with which each of
its documents is drawn, by a hash, so a rerun draws the same ones.

Every source and language is a class of its own, and null is one too.  Up to ``CELLS_AT_ONCE`` cells are fitted in
memory; more stay a DataFrame, whose marginals Spark sums and joins in every round.  Null texts
count as empty; documents without tokens are drawn like others of their cell.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylytics.llm import hashed_words
from staylytics.llm.store import bound_batches, give_back_memory, text_chunks
from staylytics.operators.ordering import small
from staylytics.sources.sinks import stored

TOPICS = 8
START_ROWS = 4000  # from which the starting centres of topics are chosen
TOPIC_ROUNDS = 20
CELLS_AT_ONCE = 200_000
CELL = {"source": pa.string(), "lang": pa.string(), "topic": pa.int32()}
AXES = ["source", "lang", "theme"]  # a theme is a topic, or a topic within a language
_DIMENSIONS = 256


def _word_use(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors of damped hashed word counts, and the number of words."""
    word, text = hashed_words.words(texts)
    bucket = (hashed_words.mixed(word) & np.uint64(_DIMENSIONS - 1)).astype(np.int64)
    counts = np.bincount(text * _DIMENSIONS + bucket, minlength=len(texts) * _DIMENSIONS).reshape(-1, _DIMENSIONS)
    use = np.sqrt(counts)
    return use / np.maximum(np.linalg.norm(use, axis=1, keepdims=True), 1e-9), counts.sum(axis=1)


def _centres(rows: np.ndarray, k: int) -> np.ndarray:
    """Spherical k-means from ``k`` of the rows, spread over the sample."""
    centres = rows[np.linspace(0, len(rows) - 1, k).astype(int)]
    for _ in range(20):
        nearest = np.argmax(rows @ centres.T, axis=1)
        sums = np.stack([rows[nearest == c].sum(axis=0) if (nearest == c).any() else centres[c] for c in range(k)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres


def learn_topics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", topics: int = TOPICS, start_rows: int = START_ROWS) -> np.ndarray:
    """Topic centres of all documents; the rounds start from those of ``start_rows`` documents chosen by a hash of the identifier."""
    @F.arrow_udf("binary")
    def word_use(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for chunk in text_chunks(texts) for row in _word_use(chunk)[0].astype(np.float32)], pa.binary())

    def vectors(column: pa.Array) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(-1, _DIMENSIONS)

    bound_batches(docs.sparkSession)
    uses = stored(docs.where(F.col(text_col) != "").select(F.xxhash64(id_col).alias("place"), word_use(text_col).alias("use")), "word-use")
    start = uses.orderBy("place", "use").limit(start_rows).select("use").toArrow()["use"]
    if not len(start):
        return np.zeros((topics, _DIMENSIONS))
    centres = _centres(vectors(start).astype(float), topics)
    for _ in range(TOPIC_ROUNDS):
        def add_up(batches: Iterator[pa.RecordBatch], centres: np.ndarray = centres) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((topics, _DIMENSIONS))
            for batch in batches:
                rows = vectors(batch.column("use"))
                sums += np.eye(topics)[np.argmax(rows @ centres.T, axis=1)].T @ rows
            give_back_memory()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["cell", "amount"])

        # rounded, so that the order in which Spark adds does not show
        found = uses.select("use").mapInArrow(add_up, "cell long, amount double").groupBy("cell").agg(F.round(F.sum("amount"), 6).alias("amount")).toPandas()
        sums = np.zeros(topics * _DIMENSIONS)
        sums[found["cell"]] = found["amount"]
        sums = sums.reshape(topics, _DIMENSIONS)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        before, centres = centres, np.where(length > 0, sums / np.maximum(length, 1e-9), centres)
        if np.abs(centres - before).max() < 1e-6:
            break
    return centres


def topic_of(centres: np.ndarray) -> Callable[[str], Column]:
    """A function of a text column's name that gives a struct of topic and tokens."""
    @F.arrow_udf("struct<topic: int, tokens: long>")
    def assign(texts: pa.Array) -> pa.Array:
        topic, tokens = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for chunk in text_chunks(texts):
            use, n = _word_use(chunk)
            topic.append(np.argmax(use @ centres.T, axis=1))
            tokens.append(n)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(topic), pa.int32()), pa.array(np.concatenate(tokens), pa.int64())], ["topic", "tokens"])
    return assign


def rake(tokens: np.ndarray, targets: list[np.ndarray], total: float, classes: list[np.ndarray] | None = None, rounds: int = 200, tolerance: float = 1e-6) -> np.ndarray:
    """Cell weights whose marginals are ``targets`` times ``total`` and that stay within ``tokens``.

    ``tokens`` has an axis for each target, or is a list of cells whose ``classes`` on each axis are given.
    Where a class holds too little for its target, all it has is taken.
    """
    classes = np.indices(tokens.shape).reshape(tokens.ndim, -1) if classes is None else classes
    held = tokens.ravel()
    weights = held * (total / max(held.sum(), 1))
    for _ in range(rounds):
        before = weights
        for target, of in zip(targets, classes):
            now = np.bincount(of, weights, len(target))
            weights = np.minimum(weights * np.where(now > 0, target * total / np.maximum(now, 1e-300), 0)[of], held)
        if np.abs(weights - before).max(initial=0) <= tolerance * max(total, 1):
            break
    return weights.reshape(tokens.shape)


def rake_table(cells: DataFrame, total: float, rounds: int = 200, tolerance: float = 1e-6) -> DataFrame:
    """``cells`` with the column weight, fitted like ``rake`` does, for any number of cells.

    ``cells`` has tokens, the classes and each class's target share as ``source_aim`` and so on.
    """
    held = cells.agg(F.sum("tokens")).first()[0] or 0
    cells = cells.withColumn("weight", F.col("tokens") * F.lit(total / max(held, 1)))
    for _ in range(rounds):
        cells = cells.withColumn("before", F.col("weight"))
        for axis in AXES:
            now = cells.groupBy(F.col(axis).alias("class")).agg(F.sum("weight").alias("now"))
            scaled = F.when(F.col("now") > 0, F.col("weight") * F.col(f"{axis}_aim") * F.lit(total) / F.col("now")).otherwise(0.0)
            cells = cells.join(now, F.col(axis).eqNullSafe(F.col("class"))).withColumn("weight", F.least(scaled, F.col("tokens").cast("double"))).drop("class", "now")
        cells = stored(cells, "raked-cells")
        if (cells.agg(F.max(F.abs(F.col("weight") - F.col("before")))).first()[0] or 0) <= tolerance * max(total, 1):
            break
        cells = cells.drop("before")
    return cells


def flattened_shares(classes: DataFrame, power: float, total: float) -> DataFrame:
    """``class`` and ``aim``: the share of ``whole`` that each class is to get of the others in its ``scope``.

    Shares follow the ``held`` tokens to the ``power``, one times another factor for each scope, but no class is to get more than it
    holds: what is beyond goes to the others.  Classes of one size share a row while the factor is found.
    """
    classes = classes.where("held > 0").withColumns({"raised": F.pow(F.col("held").cast("double"), F.lit(power)), "limit": F.col("held") / F.lit(total)})
    sizes = classes.groupBy("scope", "whole", "held").agg(F.sum("raised").alias("raised"), F.sum("limit").alias("limit"))
    order = Window.partitionBy("scope").orderBy(F.col("limit") / F.col("raised"), "held")  # the first to reach their limits
    before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    factor = (F.col("whole") - before) / F.sum("raised").over(order.rowsBetween(0, Window.unboundedFollowing))
    factors = sizes.select(F.col("scope").alias("of"), factor.alias("factor")).groupBy("of").agg(F.max("factor").alias("factor"))
    return classes.join(factors, F.col("scope").eqNullSafe(F.col("of"))).select("class", F.least("limit", F.col("factor") * F.col("raised")).alias("aim"))


def with_aims(cells: DataFrame, powers: dict[str, float], targets: dict[str, dict], total: float) -> DataFrame:
    """``cells`` with their theme and the target share of each of their classes: the given one, or the present one flattened.

    A power below one lifts small classes and lowers large ones.  ``total`` is the number of tokens to draw.
    """
    theme = lambda lang, topic: F.to_json(F.struct(lang.alias("lang"), topic.alias("topic")))
    no_lang = F.lit(None).cast("string")
    cells = cells.withColumn("theme", theme(no_lang if targets.get("topic") else F.col("lang"), F.col("topic")))
    for axis, (name, kind) in zip(AXES, CELL.items()):
        if targets.get(name):
            aims = cells.sparkSession.createDataFrame(pa.table({"class": pa.array(targets[name], kind), "aim": pa.array(targets[name].values(), pa.float64())}))
            if name == "topic":
                aims = aims.withColumn("class", theme(no_lang, F.col("class")))
        else:
            scope, whole = (F.col("lang"), F.col("lang_aim")) if name == "topic" else (no_lang, F.lit(1.0))
            aims = cells.groupBy(F.col(axis).alias("class"), scope.alias("scope"), whole.alias("whole")).agg(F.sum("tokens").alias("held"))
            aims = flattened_shares(aims, powers.get(name, 1.0), total)
        cells = cells.join(aims, F.col(axis).eqNullSafe(F.col("class")), "left").withColumn(f"{axis}_aim", F.coalesce("aim", F.lit(0.0))).drop("class", "aim")
    return cells


def mixed_sample(docs: DataFrame, share: float, powers: dict[str, float], targets: dict[str, dict] | None = None,
                 id_col: str = "doc_id", text_col: str = "text", seed: int = 7, cells_at_once: int = CELLS_AT_ONCE) -> DataFrame:
    """``docs`` as struct ``row`` with topic, tokens, probability and whether the document is drawn, and its classes' targets.

    ``share`` is the part of all tokens to draw.  Targets are shares per class of ``source``, ``lang`` or ``topic`` where
    ``targets`` gives them (other classes get nothing), else the present shares flattened by ``powers``, those of topics within each language.
    """
    topic = topic_of(learn_topics(docs, id_col, text_col))
    rows = docs.select(F.struct(*docs.columns).alias("row"), topic(text_col).alias("of"))
    rows = rows.select("row", F.col("row.source").alias("source"), F.col("row.lang").alias("lang"), "of.topic", "of.tokens")
    cells = stored(rows.groupBy(*CELL).agg(F.sum("tokens").alias("tokens")), "token-cells")
    total = share * (cells.agg(F.sum("tokens")).first()[0] or 0)
    cells = stored(with_aims(cells, powers, targets or {}, total), "cells-with-aims")
    if cells.count() <= cells_at_once:
        found = cells.orderBy(*CELL).toArrow()
        classes, aims = [], []
        for axis in AXES:
            of = found[axis].combine_chunks().dictionary_encode("encode").indices.to_numpy()
            classes.append(of)
            aims.append(np.zeros(of.max(initial=-1) + 1))
            aims[-1][of] = found[f"{axis}_aim"]
        weights = rake(found["tokens"].to_numpy().astype(float), aims, total, classes)
        fitted = docs.sparkSession.createDataFrame(found.append_column("weight", pa.array(weights)))
    else:
        fitted = rake_table(cells, total)
    targets_of = F.struct("source", "lang", "theme", *[f"{a}_aim" for a in AXES], F.lit(total).alias("total")).alias("targets")
    fitted = fitted.select(*[F.col(c).alias(f"to_{c}") for c in CELL], targets_of, F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens")).otherwise(share).alias("probability"))
    same = F.col("source").eqNullSafe(F.col("to_source")) & F.col("lang").eqNullSafe(F.col("to_lang")) & F.col("topic").eqNullSafe(F.col("to_topic"))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), f"row.{id_col}", f"row.{text_col}"), 11) / F.lit(float(1 << 53))
    return rows.join(small(fitted), same).select("row", "topic", "tokens", "probability", (draw < F.col("probability")).alias("drawn"), "targets")


def class_shares(sample: DataFrame) -> DataFrame:
    """For every source, language and topic of a ``mixed_sample``: its target share of the drawn tokens, and what it gets.

    ``fitted`` is the share that the probabilities give, ``drawn`` that of the documents drawn.  ``in_reach`` is false where all
    tokens of the class together fall short of its target.
    """
    of = [F.struct(F.lit(name).alias("axis"), F.col(f"targets.{axis}").alias("class"), F.col(f"targets.{axis}_aim").alias("target")) for axis, name in zip(AXES, CELL)]
    rows = sample.select(F.explode(F.array(*of)).alias("of"), "tokens", "probability", "drawn", "targets.total")
    sums = rows.groupBy("of", "total").agg(
        F.sum("tokens").alias("held"), F.sum(F.col("tokens") * F.col("probability")).alias("fitted"), F.sum(F.when(F.col("drawn"), F.col("tokens"))).alias("drawn"))
    drawn = F.sum(F.coalesce("drawn", F.lit(0))).over(Window.partitionBy("of.axis"))
    return sums.select("of.*", (F.col("fitted") / F.col("total")).alias("fitted"), (F.coalesce("drawn", F.lit(0)) / drawn).alias("drawn"),
                       (F.col("of.target") * F.col("total") <= F.col("held") * (1 + 1e-9)).alias("in_reach"))
