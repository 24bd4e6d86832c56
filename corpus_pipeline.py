"""From raw documents to packed training sequences, in five stages.

Every stage is ``stage(spark, docs, sf_dir)`` and returns a DataFrame.  ``run`` writes each stage's result as Parquet in the
cluster's shared folder and reads it back for the next.  All stages but the last return the columns
of ``documents``; extra columns pass through whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylytics.llm import exact_copies, jobs, mixing, packing, simhash
from staylytics.llm.store import table
from staylytics.sources.sinks import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return docs.where(jobs.quality_scorer(docs, spark, sf_dir)("text") >= jobs.QUALITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal text keep the one with the largest id."""
    return exact_copies.without_copies(docs, keep="largest")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates keep the document with the smallest id."""
    return simhash.without_near_duplicates(docs, shingle_words=3, radius=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics reach their target shares."""
    return mixing.mixed_sample(docs, jobs.MIX_SHARE, jobs.MIX_POWERS).where("drawn").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, cut into pieces and placed in training sequences."""
    return packing.pack(docs, jobs.vocabulary_file(), jobs.PACK_END_ID, jobs.PACK_TOKENS)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``; returns the packed sequences."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
