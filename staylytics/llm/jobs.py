"""Jobs that apply the corpus operators to the tables of a folder: ``job(spark, base_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylytics.llm import exact_copies, language, lexical_search, mixing, nearest, packing, quality, repeats, simhash, token_alignment, url_rules
from staylytics.llm.store import table

QUALITY_THRESHOLD = 0.3
MIX_SHARE = 0.8  # of all tokens
MIX_POWERS = {"source": 0.85, "lang": 0.85, "topic": 0.85}  # one would leave the present shares
PACK_TOKENS, PACK_END_ID = 4096, 2
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def _held_out(of: int, remainder: int):
    """Documents set aside for measuring, by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == remainder


def quality_scorer(docs: DataFrame, spark: SparkSession, base_dir: str):
    """The quality score learned from labelled documents that are not held out."""
    sample = quality.labelled_sample(docs, table(spark, base_dir, "labels"), "quality", learnable=~_held_out(5, 0))
    return quality.scorer(quality.learn(sample))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score from 0 to 1 of every document and whether it passes the threshold."""
    docs = table(spark, base_dir, "documents")
    score = quality_scorer(docs, spark, base_dir)
    return docs.select("doc_id", _held_out(5, 0).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def exact_copies_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents with equal text (but for A-Z case); the largest id stays."""
    return exact_copies.copy_groups(table(spark, base_dir, "documents"), keep="largest")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(table(spark, base_dir, "documents"), shingle_words=3, radius=3)


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The probability with which each document is drawn for a balanced mix, and whether it is."""
    rows = mixing.mixed_sample(table(spark, base_dir, "documents"), MIX_SHARE, MIX_POWERS)
    return rows.select("row.doc_id", "row.source", "row.lang", "topic", "tokens", "probability", "drawn")


def packed_documents(spark: SparkSession, base_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, with a checksum of its ids."""
    pieces = packing.pack(table(spark, base_dir, "documents"), vocabulary_file(vocabulary_dir), PACK_END_ID, PACK_TOKENS)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main language of every document, learned from documents that are not held out."""
    docs = table(spark, base_dir, "documents")
    identify = language.identifier(language.learn(docs.where(~_held_out(3, 1))))
    return docs.select("doc_id", _held_out(3, 1).alias("held_out"), identify("text").alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    return nearest.nearest_neighbours(table(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def judged_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page may be crawled, by written rules and those mined from them."""
    return url_rules.judged(table(spark, base_dir, "pages"), URL_RULES)


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur more than once."""
    rows = repeats.without_repeats(table(spark, base_dir, "documents"), length=400)
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def vocabulary_file(vocabulary_dir: str | None = None) -> str:
    """The vocabulary used for packing, in the given folder or in the one ``TOKENIZER_DIR`` names."""
    return os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def searched_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return lexical_search.search(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"), k=10)


def aligned_documents(spark: SparkSession, base_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary align in every document."""
    folder = vocabulary_dir or os.environ["TOKENIZER_DIR"]
    return token_alignment.alignment(
        table(spark, base_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
