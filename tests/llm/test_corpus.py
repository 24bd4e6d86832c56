"""Corpus operators against brute force on small made-up texts, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staylytics.llm import exact_copies, language, licenses, mixing, nearest, packing, quality, repeats, simhash, url_rules
from staylytics.llm.word_tokens import WordEncoder
from staylytics.operators.components import components


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def lowered(text: str | None) -> bytes:
    return (text or "").encode().lower()


def test_exact_copies_equal_grouping(docs, no_docs, rows):
    groups = defaultdict(list)
    for i, t in rows:
        groups[lowered(t)].append(i)
    for keep, choose in (("largest", max), ("smallest", min)):
        out = exact_copies.copy_groups(docs, keep=keep).collect()
        assert len(out) == len(rows)
        by_digest = defaultdict(list)
        for r in out:
            by_digest[r["text_sha256"]].append(r)
        for text, ids in groups.items():
            found = by_digest[hashlib.sha256(text).hexdigest()]
            best = choose([i for i in ids if i is not None], default=None)
            assert sorted(map(str, ids)) == sorted(str(r["doc_id"]) for r in found)
            assert {(r["keep_id"], r["group_size"]) for r in found} == {(best, len(ids))}
            assert [r["doc_id"] for r in found if r["kept"]] == [best]
    left = exact_copies.without_copies(docs, keep="largest")
    assert left.columns == docs.columns and left.count() == len(groups)
    assert exact_copies.copy_groups(no_docs).count() == exact_copies.without_copies(no_docs).count() == 0


def test_fingerprints_and_components_equal_all_pairs(docs, no_docs, rows):
    def naive(text):
        words = lowered(text).split()
        grams = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    prints = [naive(t) for _, t in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    smallest = {g: min((rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None), default=None) for g in group}
    expected = sorted((str(rows[k][0]), f"{prints[k]:016x}", str(smallest[group[k]])) for k in range(len(rows)))
    assert sorted(tuple(map(str, r)) for r in simhash.near_duplicates(docs).collect()) == expected
    left = simhash.without_near_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(set(group))
    assert simhash.near_duplicates(no_docs).count() == simhash.without_near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("group_rows", [7, 4096])
def test_links_connect_what_is_close_even_when_groups_are_cut(spark, group_rows):
    r = random.Random(1)
    centre = r.getrandbits(64)
    prints = {centre ^ sum(1 << b for b in r.sample(range(64), r.randint(0, 4))) for _ in range(150)} | {r.getrandbits(64) for _ in range(50)}
    table = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)),) for p in prints], "print long")
    found = {int(np.int64(r.node).astype(np.uint64)): r.component for r in components(simhash.near_links(table, 3, group_rows)).collect()}
    for a in prints:
        for b in prints:
            if a != b and (a ^ b).bit_count() <= 3:
                assert found[a] == found[b]


def test_repeated_strings_equal_brute_force(docs, no_docs, rows):
    length, counts = 400, defaultdict(int)
    for _, t in rows:
        text = (t or "").encode()
        for k in range(len(text) - length + 1):
            counts[text[k:k + length]] += 1
    expected = []
    for i, t in rows:
        text, gone = (t or "").encode(), set()
        for k in range(len(text) - length + 1):
            if counts[text[k:k + length]] > 1:
                gone.update(range(k, k + length))
        expected.append((str(i), len(text), len(gone), sum(k - 1 not in gone for k in gone), bytes(b for k, b in enumerate(text) if k not in gone)))
    got = [(str(r[0]), r[1], r[2], r[3], bytes(r[4])) for r in repeats.without_repeats(docs, length).collect()]
    assert sorted(got) == sorted(expected)
    assert repeats.without_repeats(no_docs).count() == 0


def test_words_encoded_apart_give_the_ids_of_whole_texts(vocabulary):
    encode = WordEncoder(open(vocabulary, encoding="utf-8").read())
    draw = random.Random(5)
    pieces = [*"aabcstreml'''123,.|<>()!-_ \n\t\r\u00a0éàÀ×÷ßΣσİı中ж😀½=", "\u0301", "<|endoftext|>", "'s", "'LL"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(0, 40))) for _ in range(3000)]  # made up for the test
    ids, counts = encode.encode(texts)
    expected = [t.ids for t in encode.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected


def test_packed_pieces_rebuild_every_document(docs, no_docs, rows, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    expected = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes() for _, t in rows]
    pieces = packing.pack(docs, vocabulary, end_id=2, capacity=512).collect()
    lengths, rebuilt, part = defaultdict(int), [], b""
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == lengths[p["sequence_id"]] and p["length"] * 4 == len(p["ids"]) and p["start"] * 4 == len(part)
        lengths[p["sequence_id"]] += p["length"]
        part += bytes(p["ids"])
        if len(part) == 4 * p["doc_tokens"]:
            rebuilt, part = [*rebuilt, part], b""
    assert sorted(rebuilt) == sorted(expected) and max(lengths.values()) <= 512
    assert sum(512 - n for n in lengths.values() if n & (n - 1)) < 0.05 * sum(lengths.values())
    assert packing.pack(no_docs, vocabulary, end_id=2).count() == 0


def test_cuts_cost_no_more_than_any_other_choice():
    places, penalty = np.array([3, 5, 9, 12, 14, 19, 22]), np.array([2, 0, 2, 8, 0, 2, 0])
    def cheapest(at):
        ends = [k for k, p in enumerate(places) if at < p <= at + 8]
        return min((8 - places[k] + at + penalty[k] + (cheapest(places[k]) if k < 6 else 0) for k in ends), default=10**9)
    cuts = packing.best_cuts(places, penalty, 8)
    assert sum(8 - b + a + penalty[list(places).index(b)] for a, b in zip([0, *cuts], cuts)) == cheapest(0)


def test_quality_is_learned_from_made_up_labels(spark, docs, no_docs):
    r = random.Random(5)
    good = lambda: " ".join(r.choice(["plain", "words", "in", "order", "here"]) for _ in range(40))
    bad = lambda: " ".join(r.choice(["BUY", "now!!", "$$$"]) for _ in range(40))
    texts = spark.createDataFrame([(k, good() if k % 2 else bad(), k % 2) for k in range(400)], "doc_id long, text string, label int")
    score = quality.scorer(quality.learn(texts.where("doc_id < 300")))
    right = texts.where("doc_id >= 300").where((score("text") >= 0.5).cast("int") == F.col("label")).count()
    assert right >= 95
    assert docs.where(score("text").between(0, 1)).count() == docs.count() and no_docs.select(score("text")).count() == 0
    assert docs.where(quality.scorer(quality.learn(texts.where("false")))("text") == 0.5).count() == docs.count()


def test_learning_equals_plain_updates():
    """Follow-the-regularised-leader, one coordinate at a time."""
    r, state = random.Random(6), quality.FtrlState()
    z, n = defaultdict(float), defaultdict(float)
    def weight(i):
        return 0 if abs(z[i]) <= state.l1 else -(z[i] - np.copysign(state.l1, z[i])) / ((state.beta + n[i] ** 0.5) / state.alpha + state.l2)
    for _ in range(300):
        row, label = {i: r.random() for i in sorted(r.sample(range(12), 4))}, r.randint(0, 1)
        state.update(np.array(list(row)), np.array(list(row.values())), label)
        found = {i: weight(i) for i in row}
        error = 1 / (1 + np.exp(-sum(found[i] * x for i, x in row.items()))) - label
        for i, x in row.items():
            z[i] += error * x - ((n[i] + (error * x) ** 2) ** 0.5 - n[i] ** 0.5) / state.alpha * found[i]
            n[i] += (error * x) ** 2
    assert state.weights(np.arange(12)) == pytest.approx([weight(i) for i in range(12)])


def test_languages_and_their_spans(spark, docs, no_docs):
    en, fr = "the thing that was there with them ", "être où déjà que nous avions très "
    learn_from = spark.createDataFrame([(1, en * 20, "en"), (2, fr * 20, "fr"), (3, en, None), (4, None, "en")], "doc_id long, text string, lang string")
    identify = language.identifier(language.learn(learn_from))
    asked = spark.createDataFrame([(1, en * 3 + fr), (2, fr), (3, ""), (4, None), (5, "123 !")], "doc_id long, text string")
    got = {r.doc_id: r.f for r in asked.select("doc_id", identify("text").alias("f")).collect()}
    assert [got[k]["lang"] for k in range(1, 6)] == ["en", "fr", "und", "und", "und"]
    assert [s["lang"] for s in got[1]["spans"]] == ["en", "fr"] and got[1]["spans"][1]["begin"] == len(en * 3)
    assert docs.select(identify("text")["lang"].alias("x")).where("x is null").count() == 0
    assert docs.where(language.identifier(language.learn(no_docs))("text")["lang"] == "und").count() == docs.count()


def test_a_very_common_language_is_still_learned(spark):
    many = spark.range(3_000_000).select(F.col("id").alias("doc_id"), F.lit("the thing that was there").alias("text"), F.lit("en").alias("lang"))
    assert language.learn(many, sample_rows=2.9).uses.any()


def test_best_path_equals_trying_every_path():
    rng = np.random.default_rng(2)
    score, text = rng.normal(size=(9, 3)), np.array([0, 0, 0, 0, 0, 2, 2, 2, 2])
    value = lambda s, path: sum(s[k, p] for k, p in enumerate(path)) - 0.7 * sum(a != b for a, b in zip(path, path[1:]))
    for part in (slice(0, 5), slice(5, 9)):
        s = score[part]
        paths = np.stack(np.meshgrid(*[range(3)] * len(s)), -1).reshape(-1, len(s))
        assert value(s, language.best_path(score, text, 0.7)[part]) == pytest.approx(max(value(s, p) for p in paths))


@pytest.mark.parametrize("number", ["float", "double"])
def test_neighbours_equal_brute_force(spark, number):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 20)).round(2)
    vectors[50:60] = vectors[0]  # ties
    data = [(k, v.tolist(), "x") for k, v in enumerate(vectors)]
    data += [(900, None, "x"), (910, [0.0] * 20, "x"), (920, [float("nan")] * 20, "x"), (930, [None] * 20, "x"), (940, [1.0], "x"), (None, [1.0] * 20, "x")]
    table = spark.createDataFrame(data, f"vec_id long, embedding array<{number}>, score string")
    if number == "float":
        vectors = vectors.astype("f4").astype(float)
    got = defaultdict(list)
    for r in nearest.nearest_neighbours(table, F.col("vec_id") % 10 == 0, 5, block_rows=64).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
        assert r.score == pytest.approx(np.linalg.norm(vectors[r.vec_id] - vectors[r.query_id]), abs=1e-12)
    assert sorted(got) == list(range(0, 300, 10))
    right = 0
    for q, found in got.items():
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        right += len(set(found) & set(np.lexsort((np.arange(300), distance))[:5].tolist()))
    assert right >= 0.95 * 5 * len(got) and got[0] == [50, 51, 52, 53, 54]
    assert nearest.nearest_neighbours(table.where("false"), F.lit(True)).count() == 0


def test_written_rules_win_and_mined_rules_follow_them(spark):
    rules = {"org/": "allow", "bad.org/": "block", "bad.org/ok": "allow"}
    urls = ["http://a.org/x", "http://Bad.ORG/x?y", "https://m.bad.org/ok/1", "http://worse.net/spam", "http://xbad.org", None, "no url", "http://q.net/fine#a://b"]
    urls += [f"http://bad.org/spam/{k}" for k in range(30)] + [f"http://a.org/fine/{k}" for k in range(30)]
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r.page_id: tuple(r)[1:] for r in url_rules.judged(pages, rules).collect()}
    assert got[0] == ("a.org", "/x", "org/", "allow") and got[1] == ("bad.org", "/x", "bad.org/", "block")
    assert got[2][2:] == ("bad.org/ok", "allow") and got[3][2:] == (None, "block") and got[4] == ("xbad.org", "", None, got[4][3])
    assert got[5][:3] == got[6][:3] == ("", "", None) and got[7] == ("q.net", "/fine", None, "allow")
    assert url_rules.judged(pages.where("false"), rules).count() == 0


def test_a_mined_rule_may_need_many_tokens(spark):
    words = ["red", "green", "blue", "grey"]
    # only all four words together mean block; any three also occur in allowed addresses
    baskets = [(words, "block")] * 40 + [([w for w in words if w != gone], "allow") for gone in words for _ in range(40)]
    found = url_rules.mined_rules(spark.createDataFrame(baskets, "tokens array<string>, verdict string")).where("verdict = 'block'").collect()
    assert [r.tokens for r in found] == [sorted(words)]


def test_licences_are_found_and_inherited(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "some code"), ("a/b/y.py", "code\nLicensed under the Apache License, Version 2.0."),
             ("z.py", None), (None, ""), ("d/x.py", "license"), ("d/x.py", "license")]
    got = [tuple(r) for r in licenses.file_licenses(spark.createDataFrame(files, "path string, text string")).select("path", "license", "source", "from_directory").collect()]
    assert sorted(got, key=str) == sorted([
        ("a/LICENSE", "MIT", "own", None), ("a/b/c/x.py", "MIT", "inherited", "a"), ("a/b/y.py", "Apache-2.0", "own", None),
        ("z.py", None, None, None), (None, None, None, None), ("d/x.py", None, None, None), ("d/x.py", None, None, None)], key=str)


@pytest.mark.parametrize("mark", ["", "# ", " * ", "// "])
def test_wrapped_headers_and_licence_files_are_found(mark):
    header = """Copyright 2020 Somebody

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""
    gnu = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version {} of the License, or
(at your option) any later version."""
    short = "Licensed under the\nApache License,\nVersion 2.0."
    code = "\n".join(f"total_{k} = price_{k} * nights_{k}" for k in range(300))  # made up for the test
    marked = lambda text: "\n".join(mark + line for line in text.split("\n"))
    texts = [code + "\n" + marked(t) + "\n" + code for t in (header, gnu.format(2), gnu.format(3), short)]
    names = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "Apache-2.0"]
    for name, text in licenses.TEMPLATES[len(licenses.NOTICES) + len(licenses.HEADERS):]:
        names.append(name)
        texts.append(marked("Copyright (c) 2020, Somebody\nAll rights reserved.\n\n" + text))
    template, cosine = licenses.TemplateVectors(licenses.TEMPLATES).best([t.encode() for t in [*texts, code, ""]])
    assert [licenses.TEMPLATES[t][0] if c >= licenses.THRESHOLD else None for t, c in zip(template, cosine)] == [*names, None, None]


def test_raking_meets_its_targets_and_keeps_every_row(docs, no_docs, rows):
    tokens = np.array([[60.0, 40.0], [30.0, 70.0]])
    fitted = mixing.rake(tokens, [np.array([0.5, 0.5]), np.array([0.4, 0.6])], 100)
    assert fitted.sum(axis=1) == pytest.approx([50, 50], abs=1e-3) and fitted.sum(axis=0) == pytest.approx([40, 60], abs=1e-3)
    out = mixing.mixed_sample(docs, 0.5, {"source": 0.8})
    assert out.count() == len(rows) and out.where("probability < 0 or probability > 1.000001 or drawn is null").count() == 0
    assert out.select("row.*").columns == docs.columns and mixing.mixed_sample(no_docs, 0.5, {}).count() == 0


@pytest.mark.parametrize("cells_at_once", [0, 200_000])
def test_every_source_meets_its_own_target(spark, cells_at_once):
    texts = [(k, "some words here " * 5, "en", f"host{k % 300}") for k in range(900)] + [(900 + k, "some words here " * 5, "en", None) for k in range(9)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string, source string")
    aims = {"host299": 0.002, "host7": 0.001, None: 0.003} | {f"host{k}": 0.994 / 298 for k in range(299) if k != 7}
    out = mixing.mixed_sample(docs, 0.3, {}, {"source": aims}, cells_at_once=cells_at_once)
    got = {r.source: r.n for r in out.groupBy("row.source").agg(F.sum(F.col("tokens") * F.col("probability")).alias("n")).collect()}
    total = 0.3 * 909 * 15
    assert got == pytest.approx({s: a * total for s, a in aims.items()}, rel=1e-3)


def test_topics_that_follow_languages_do_not_keep_them_from_their_targets(spark):
    words = {"en": ["the of and", "market price stock"], "fr": ["le la les", "marché prix bourse"], "de": ["der die das"]}
    sizes = {"en": 1200, "fr": 300, "de": 30}
    texts = [(f"{words[lang][k % 7 == 0 and len(words[lang]) > 1]} " * 4, lang, f"s{k % 3}") for lang, n in sizes.items() for k in range(n)]
    docs = spark.createDataFrame([(k, *t) for k, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    shares = mixing.class_shares(mixing.mixed_sample(docs, 0.8, {"source": 0.85, "lang": 0.85, "topic": 0.85})).collect()
    assert {r["axis"] for r in shares} == {"source", "lang", "topic"} and all(r["in_reach"] for r in shares)
    assert all(abs(r["fitted"] - r["target"]) < 0.005 for r in shares)
    aims = {r["class"]: r["target"] for r in shares if r["axis"] == "lang"}
    assert aims["en"] < 1200 / 1530 and aims["fr"] > 300 / 1530 and aims["de"] == pytest.approx(30 / 1530 / 0.8)  # all that there is


def test_targets_out_of_reach_are_reported(spark):
    docs = spark.createDataFrame([(k, "some words here", "en" if k else "fr", "a") for k in range(100)], "doc_id long, text string, lang string, source string")
    shares = mixing.class_shares(mixing.mixed_sample(docs, 0.5, {}, {"lang": {"en": 0.5, "fr": 0.5}})).where("axis = 'lang'").collect()
    assert {r["class"]: r["in_reach"] for r in shares} == {"en": True, "fr": False}


def test_topics_are_learned_from_all_documents(spark):
    words = [f"{a}{b}" for a in "abcdefgh" for b in "xyz"]
    docs = spark.createDataFrame([(k, " ".join(words[k % 8 * 3:][:3])) for k in range(400)], "doc_id long, text string")
    centres = mixing.learn_topics(docs, topics=2, start_rows=2)
    use = mixing._word_use([r.text.encode() for r in docs.collect()])[0]
    nearest = np.argmax(use @ centres.T, axis=1)
    for k in range(2):  # each centre is the mean direction of all its documents
        mean = use[nearest == k].sum(axis=0)
        assert centres[k] == pytest.approx(mean / np.linalg.norm(mean), abs=1e-4)


def test_checksum_of_ids_is_little_endian(spark):
    ids = np.array([1, 500, 70000], "<u4").tobytes()
    assert spark.createDataFrame([(bytearray(ids),)], "b binary").select(F.crc32("b")).first()[0] == zlib.crc32(ids)
