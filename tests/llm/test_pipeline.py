"""The whole corpus pipeline over made-up documents: null, empty, repeated, very long and of low quality, with extra columns."""

from __future__ import annotations

import random
import string
from collections import Counter

import corpus_pipeline
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staylytics.llm import jobs, simhash


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory):
    """A folder with the shared odd documents, 200 good and 100 bad ones, and their labels."""
    r = random.Random(8)
    good = lambda: " ".join("".join(r.choices("aeioulnrst", k=r.randint(2, 8))) for _ in range(60))
    bad = lambda: " ".join(r.choices(["BUY", "now!!", "$$$", "click"], k=60))
    extra = [(1000 + k, bad() if k % 3 == 0 else good(), "en", "a", None, 1, "r", "i", "d") for k in range(300)]
    path = str(tmp_path_factory.mktemp("corpus"))
    docs.union(spark.createDataFrame(extra, docs.schema)).write.parquet(f"{path}/documents.parquet")
    labels = [(1000 + k, int(k % 3 != 0), 0) for k in range(300)] + [(None, 1, 0), (1000, 0, 0), (77, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_every_stage_does_its_work(spark, folder):
    documents = docs = spark.read.parquet(f"{folder}/documents.parquet")
    lowered = lambda df: df.select(F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase).alias("t"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder).checkpoint()
        assert left.schema.simpleString() == documents.schema.simpleString()
        assert left.exceptAll(docs).isEmpty()  # whole rows, none made up or repeated
        if name == "quality classifier":
            made = left.where("doc_id >= 1000")
            assert made.where("doc_id % 3 = 1").count() <= 5 and made.count() >= 195
        elif name == "exact dedup":
            assert left.count() == lowered(docs).distinct().count()
        elif name == "near-duplicate removal":
            groups = simhash.near_duplicates(docs)
            assert left.count() == groups.select("component_id").distinct().count()
        docs = left
    assert 0 < docs.count()


def test_packed_ids_are_those_of_the_documents(spark, folder):
    tokenizer = Tokenizer.from_file(jobs.vocabulary_file())
    texts = {r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    expected = Counter(np.array([*tokenizer.encode(t, add_special_tokens=False).ids, jobs.PACK_END_ID], "<u4").tobytes() for t in texts)
    pieces = corpus_pipeline.run(spark, folder).collect()
    found, part = [], b""
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        part += bytes(p.ids)
        if len(part) == 4 * p.doc_tokens:
            found, part = [*found, part], b""
    assert part == b"" and Counter(found) <= expected and len(found) > 100


def test_no_documents_give_no_sequences(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").where("false").write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
