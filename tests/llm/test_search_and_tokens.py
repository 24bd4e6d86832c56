"""Fingerprints, ranked search and token alignment against plain versions, odd rows included."""

from __future__ import annotations

import bisect
import hashlib
import math
import os
import re
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staylytics.llm import fingerprints, lexical_search, token_alignment

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_fingerprints_ignore_the_order_of_paragraphs_and_follow_edits(spark):
    text = "one two three\nfour five\n\nsix seven eight nine\nfour five"
    rows = [
        (1, text, None, None), (2, "four five\nfour five\nsix seven eight nine\n\none two three", None, None),
        (3, "one two three\nfour five\n\nsix seven eight nine", None, "four five"), (4, text + "\nten", "ten", None),
        (5, "one two three\nfour FIVE", "four FIVE", "four five\n\nsix seven eight nine\nfour five"), (6, None, None, None), (7, "", None, None),
        (8, "six seven eight nine\nfour five", None, None), (9, "\n", None, None),
    ]
    docs = spark.createDataFrame(rows, "id long, text string, removed string, inserted string").withColumn("print", fingerprints.fingerprint("text"))
    found = {r["id"]: r for r in docs.withColumn("revised", fingerprints.revised("print", "removed", "inserted")).collect()}
    prints = {i: r["print"] for i, r in found.items()}
    assert prints[1] == prints[2] == found[3]["revised"] == found[4]["revised"] == found[5]["revised"] == found[1]["revised"]
    assert prints[6] == prints[7]
    assert len({prints[i] for i in (1, 3, 4, 5, 7, 8, 9)}) == 7
    assert docs.where("false").select(fingerprints.likeness("print", "print")).count() == 0


def test_likeness_estimates_shared_word_pairs(spark, docs, rows):
    texts = [t for _, t in rows if t and len(t.split()) > 60]
    pairs = [(t, " ".join(t.split()[: len(t.split()) * part // 10])) for t in texts for part in (10, 6, 3)]
    pairs += [(a, b) for a, b in zip(texts, texts[1:])]
    near = fingerprints.likeness(fingerprints.fingerprint("a"), fingerprints.fingerprint("b"))

    def counts(text):
        lines = [re.findall(r"[^\W_]+|[^\w\s]+", line) for line in text.split("\n")]
        return Counter(pair for line in lines for pair in zip(["", *line], line))

    errors = []
    for r in spark.createDataFrame(pairs, "a string, b string").withColumn("near", near).collect():
        a, b = counts(r["a"]), counts(r["b"])
        errors.append(abs(r["near"] - 2 * sum(n * b[p] for p, n in a.items()) / sum(n * n for c in (a, b) for n in c.values())))
    assert max(errors) < 0.3 and sum(errors) / len(errors) < 0.08
    assert docs.select(fingerprints.fingerprint("text").alias("p")).where(fingerprints.likeness("p", "p") != 1).count() == 0


def ranked_plainly(docs, items, k):
    found = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    documents, length = sum(1 for _, c in found if c), sum(sum(c.values()) for _, c in found)
    holding = Counter(term for _, c in found for term in c)
    out = []
    for item, text in items:
        scores = []
        for i, terms in found:
            damping = 25 + 75 * sum(terms.values()) * documents // max(length, 1)
            score = 0
            for term in TERM.findall((text or "").translate(LOWER)):
                weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[term] + 1)))
                score += weight * (1_000_000_000 * terms[term] // (1000 * terms[term] + 8 * damping))
            if score and i is not None:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_search_equals_scoring_every_document(spark, docs, no_docs, rows):
    items = [(i, t) for i, t in enumerate([rows[0][1], rows[5][1][:80], "the THE the re", "É é", None, "", "...", "onis\x7fquan_the", "the" * 50, "日本語"])]
    table = spark.createDataFrame([*items, items[0]], "item_id long, text string").repartition(3)
    expected = ranked_plainly(rows, items, 10)
    assert sorted(map(tuple, lexical_search.search(docs, table).collect())) == expected
    assert sorted(map(tuple, lexical_search.search(docs, table, items_at_once=2).collect())) == expected
    assert lexical_search.search(no_docs, table).count() == lexical_search.search(docs, table.where("false")).count() == 0


def test_a_text_of_many_copies_ranks_by_identifier(spark):
    docs = spark.createDataFrame([(i, "same words here" if i % 3 else "other") for i in range(3000)], "doc_id long, text string").repartition(7)
    found = lexical_search.search(docs, spark.createDataFrame([("x", "words")], "item_id string, text string"), k=4).orderBy("rank").collect()
    assert [r["doc_id"] for r in found] == [1, 2, 4, 5] and [r["rank"] for r in found] == [1, 2, 3, 4]


@pytest.fixture(scope="module")
def token_files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def aligned_plainly(docs, token_files):
    tokenizer, pieces = Tokenizer.from_file(token_files[0]), sentencepiece.SentencePieceProcessor(model_file=token_files[1])
    tokenizer.encode_special_tokens = True
    with open(token_files[0], encoding="utf-8") as v, open(token_files[1], "rb") as m:
        spelling = [c.spelling.to_pylist() for c in (token_alignment.byte_level_coder(v.read()), token_alignment.piece_coder(m.read()))]
    rows, holding = [], Counter()
    for i, text in docs:
        ids = [tokenizer.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)] if text else [[], []]
        spelled = [[s[k] for k in its] for s, its in zip(spelling, ids)]
        if not text or any(b"".join(s) != (" " + text).encode() for s in spelled):
            rows.append((i, 0, 0, 0, "", Counter()))
            continue
        ends = [list(accumulate(map(len, s))) for s in spelled]
        common = sorted(set(ends[0]) & set(ends[1]))
        groups = [defaultdict(list), defaultdict(list)]
        for side in (0, 1):
            for k, end in zip(ids[side], ends[side]):
                groups[side][bisect.bisect_left(common, end)].append(k)
        links = Counter((a, b) for g in range(len(common)) for a in groups[0][g] for b in groups[1][g])
        written = ";".join("|".join(",".join(map(str, side[g])) for side in groups) for g in range(len(common)))
        rows.append((i, len(ids[0]), len(ids[1]), len(common), hashlib.sha256(written.encode()).hexdigest(), links))
        holding.update(links.keys())
    highest = Counter()
    for (a, _), n in holding.items():
        highest[a] = max(highest[a], n)
    return sorted((str(i), a, b, g, sum(c.values()), digest, sum(n for p, n in c.items() if holding[p] == highest[p[0]]),
                   sum(n * holding[p] for p, n in c.items())) for i, a, b, g, digest, c in rows)


def test_alignment_equals_plain_grouping(spark, docs, no_docs, rows, token_files):
    # made-up texts with signs that tokenizers treat apart
    odd = ["<|endoftext|> </s><s> <unk>", " two  blanks   and\n \n  lines ", " ", "a   b\t c", "under▁score", "don't we'll 12345 ££", "🙂🙂 naïve", "aaaa" * 300 + "   " * 50]
    more = spark.createDataFrame([(900 + k, t) for k, t in enumerate(odd)], "doc_id long, text string")
    found = token_alignment.alignment(docs.select("doc_id", "text").unionByName(more), *token_files)
    expected = aligned_plainly([*rows, *[(900 + k, t) for k, t in enumerate(odd)]], token_files)
    assert sorted((str(r[0]), *r[1:]) for r in found.collect()) == expected
    assert token_alignment.alignment(no_docs, *token_files).count() == 0


def test_pair_counts_name_the_best_partner(docs, token_files):
    counts = token_alignment.pair_counts(token_alignment.aligned_texts(docs, *token_files))
    first = F.shiftright("pair", 32)
    highest = {r[0]: r[1] for r in counts.groupBy(first).agg(F.max("documents")).collect()}
    assert all(r["best"] == (r["documents"] == highest[r["pair"] >> 32]) for r in counts.collect())
