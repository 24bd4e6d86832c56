"""Small made-up documents that the corpus tests share, odd rows included."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score int, row string, id string, digest string"


def made_up_texts() -> list[tuple[int | None, str | None]]:
    r = random.Random(3)
    word = lambda: "".join(r.choice(["an", "the", "re", "on", "is", "qu", "é"]) for _ in range(r.randint(1, 4)))
    prose = lambda n: " ".join(word() + r.choice(["", "", "", ",", "."]) for _ in range(n))
    texts = [prose(r.randint(1, 150)) for _ in range(40)]
    passage = prose(120)
    texts += [prose(30) + passage + prose(20), passage, "x " + passage + " y", passage[:-1] + "!"]
    texts += [texts[0], texts[0].upper(), texts[1] + " more", "", "", None, None, "   \n\t", "日本語。テスト", "a" * 2000, prose(9000)]
    rows: list[tuple[int | None, str | None]] = list(enumerate(texts))
    return [*rows, rows[3], rows[3], (None, texts[2]), (None, "no id")]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    data = [(i, t, [None, "en", "fr"][k % 3], [None, "a", "b"][k % 3], None, 1, "r", "i", "d") for k, (i, t) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")
