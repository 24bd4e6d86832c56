"""Licences of files: their own notice, a licence file's text, or the nearest one above them.

*Own licence.*  A text is compared with notices and full texts of common licences by the cosine of their
sparse TF-IDF vectors: as a whole, line by line, and in windows of neighbouring lines that hold about
as many words as a template, since notices are wrapped over lines.  Signs don't count, so comment marks and quotes
don't matter.  Words are weighted by how few templates hold them; words in no template weigh most, so
unrelated text lowers the cosine.  The best template at or above the threshold is the file's own licence;
headers and full texts go before single sentences, which several licences can share.

Windows are only built where a text holds enough of a template's words: the cosine can't exceed the
length of the part of the template's vector whose words the text holds.

*Inheritance.*  A file without one takes the licence of the nearest directory at or above it that
holds a licence file (``LICENSE``, ``LICENCE`` or ``COPYING``, with any ending).  Only distinct directories
are joined with their ancestors, not files.

Null texts have no licence of their own; null paths inherit nothing.  If a directory holds several licence
files, the one with the highest score counts, ties by name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylytics.llm import hashed_words
from staylytics.llm.store import bound_batches, text_chunks

THRESHOLD = 0.75
#: Notices by which files name their licence, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License, version 2."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]
_GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}General Public License
    as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""
#: Headers that licences ask to put at the top of source files.
HEADERS = [
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
        You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
        See the License for the specific language governing permissions and limitations under the License."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
        If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("GPL-2.0", _GNU_HEADER.format(work="program", kind="", version="2")),
    ("GPL-3.0", _GNU_HEADER.format(work="program", kind="", version="3")),
    ("AGPL-3.0", _GNU_HEADER.format(work="program", kind="Affero ", version="3")),
    ("LGPL-2.1", _GNU_HEADER.format(work="library", kind="Lesser ", version="2.1")),
    ("LGPL-3.0", _GNU_HEADER.format(work="library", kind="Lesser ", version="3")),
]
TEMPLATES = NOTICES + HEADERS + [(f.stem, f.read_text(encoding="utf-8")) for f in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))]
_LONG = 35  # words; shorter templates are single sentences
_PLAIN = bytes(b if b == 10 or b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
_WORDS_AT_ONCE = 1 << 17


def _batches(begin: np.ndarray, end: np.ndarray) -> Iterator[slice]:
    """Neighbouring windows that together hold a bounded number of words; a longer window stands alone."""
    total, at = np.cumsum(end - begin), 0
    while at < len(begin):
        to = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + _WORDS_AT_ONCE, "right")))
        yield slice(at, to)
        at = to


class TemplateVectors:
    """Unit TF-IDF vectors of the templates."""

    def __init__(self, templates: list[tuple[str, str]]) -> None:
        word, unit = hashed_words.words([t.encode().translate(_PLAIN) for _, t in templates])
        self.terms, term = np.unique(word, return_inverse=True)
        counts = np.zeros((len(self.terms) + 1, len(templates)))  # the last row is for words in no template
        np.add.at(counts, (term, unit), 1)
        self.words = counts.sum(axis=0).astype(np.int64)
        self.weight = np.log((1 + len(templates)) / (1 + (counts > 0).sum(axis=1))) + 1
        self.vectors = np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0) * self.weight[:, None]
        self.vectors /= np.linalg.norm(self.vectors, axis=0)

    def _terms_of(self, word: np.ndarray) -> np.ndarray:
        term = np.minimum(np.searchsorted(self.terms, word), len(self.terms) - 1)
        return np.where(self.terms[term] == word, term, len(self.terms))

    def _reachable(self, text: np.ndarray, term: np.ndarray, texts: int) -> np.ndarray:
        """Text x template: whether any part of the text can reach the threshold."""
        known = term < len(self.terms)
        pair = np.unique(text[known] * len(self.terms) + term[known])
        held = np.zeros((texts, self.vectors.shape[1]))
        if len(pair):
            owner, first = np.unique(pair // len(self.terms), return_index=True)
            held[owner] = np.add.reduceat(self.vectors[pair % len(self.terms)] ** 2, first, axis=0)
        return held >= THRESHOLD**2 - 1e-9

    def _windows(self, line: np.ndarray, text: np.ndarray, reachable: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last word (exclusive) of the whole texts, single lines and template-sized runs of lines to compare."""
        edge = np.flatnonzero(np.diff(line, prepend=-1, append=-1))  # where lines begin, and the end
        begin, end = edge[:-1], edge[1:]
        owner, starts, counts = np.unique(text, return_index=True, return_counts=True)
        first, last = np.zeros(len(reachable), np.int64), np.zeros(len(reachable), np.int64)
        first[owner], last[owner] = starts, starts + counts
        some, whole = reachable.any(axis=1)[text[begin]], owner[reachable.any(axis=1)[owner]]
        found = [np.stack([begin[some], end[some]]), np.stack([first[whole], last[whole]])]
        for template, words in enumerate(self.words):
            own = begin[reachable[text[begin], template]]
            step = (own - first[text[own]]) // max(1, words // 8)
            own = own[np.flatnonzero((np.diff(step, prepend=-1) != 0) | (np.diff(text[own], prepend=-1) != 0))]
            after = np.searchsorted(edge, own + words)  # the first edge at or after the template's length
            for k in (after - 1, after):
                stop = np.minimum(edge[np.minimum(k, len(edge) - 1)], last[text[own]])
                found.append(np.stack([own, stop])[:, stop > own])
        return tuple(np.unique(np.concatenate(found, axis=1), axis=1))

    def best(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The template that fits each text best and its cosine, 0 if no template can reach the threshold."""
        lines = [t.translate(_PLAIN).split(b"\n") for t in texts]
        word, line = hashed_words.words([x for t in lines for x in t])
        text = np.repeat(np.arange(len(texts)), [len(t) for t in lines])[line]
        template, cosine, rank = np.zeros(len(texts), np.int64), np.zeros(len(texts)), np.zeros(len(texts))
        reachable = self._reachable(text, self._terms_of(word), len(texts))
        keep = reachable.any(axis=1)[text]
        word, line, text = word[keep], line[keep], text[keep]
        if not len(word):
            return template, cosine
        distinct, code = np.unique(word, return_inverse=True)
        terms = self._terms_of(distinct)
        begin, end = self._windows(line, text, reachable)
        for part in _batches(begin, end):
            a, n = begin[part], (end - begin)[part]
            window = np.repeat(np.arange(len(a)), n)
            at = np.arange(n.sum()) + np.repeat(a - np.cumsum(n) + n, n)
            pair, count = np.unique(window * len(distinct) + code[at], return_counts=True)
            term = terms[pair % len(distinct)]
            value = (1 + np.log(count)) * self.weight[term]
            first = np.searchsorted(pair, np.arange(len(a)) * len(distinct))
            found = np.add.reduceat(value[:, None] * self.vectors[term], first, axis=0) / np.sqrt(np.add.reduceat(value**2, first))[:, None]
            ranks = found + ((found >= THRESHOLD) & (self.words >= _LONG))
            top = ranks.argmax(axis=1)
            own = np.arange(len(a))
            order = np.lexsort((top, -ranks[own, top], text[a]))
            owner, chosen = np.unique(text[a][order], return_index=True)
            chosen = order[chosen]
            better = ranks[chosen, top[chosen]] > rank[owner]
            owner, chosen = owner[better], chosen[better]
            template[owner], cosine[owner], rank[owner] = top[chosen], found[chosen, top[chosen]], ranks[chosen, top[chosen]]
        return template, cosine


def own_license(templates: list[tuple[str, str]] = TEMPLATES) -> Callable[[str], Column]:
    """A function of a text column's name that gives a struct of license (null if none) and score."""
    vectors, licenses = TemplateVectors(templates), [name for name, _ in templates]

    @F.arrow_udf("struct<license: string, score: double>")
    def scan(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for chunk in text_chunks(texts):
            template, cosine = vectors.best(chunk)
            names += [licenses[t] if c >= THRESHOLD else None for t, c in zip(template, cosine)]
            scores += cosine.tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["license", "score"])
    return scan


def file_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text", id_cols: tuple[str, ...] = ()) -> DataFrame:
    """Per file: the id columns, path, license, score of its own notice, and source.

    ``source`` is ``own``, ``inherited`` or null; ``from_directory`` is where an inherited licence lies.
    """
    bound_batches(files.sparkSession)
    rows = files.select(F.struct(F.lit(True).alias("present"), *id_cols).alias("ids"), F.col(path_col).alias("path"), own_license()(text_col).alias("own"))
    rows = rows.withColumn("directory", F.regexp_extract("path", r"^(.*?)/?[^/]*$", 1))
    is_license = F.col("path").rlike(r"(?i)(^|/)(licen[sc]e|copying)[^/]*$")
    licensed = rows.where(is_license & F.col("own.license").isNotNull()).groupBy(F.col("directory").alias("from_directory")).agg(
        F.min(F.struct(-F.col("own.score"), "path", "own.license"))["license"].alias("inherited"))
    parts = F.split("directory", "/")
    above = F.concat(F.array(F.lit("")), F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/")))
    directories = rows.select("directory").where("directory is not null").distinct()
    nearest = directories.withColumn("from_directory", F.explode(F.array_distinct(above))).join(licensed, "from_directory").groupBy("directory").agg(
        F.max(F.struct(F.length("from_directory"), "from_directory", "inherited")).alias("nearest"))
    own, given = F.col("own.license"), F.col("nearest.inherited")
    return rows.join(nearest, "directory", "left").select(
        *[F.col(f"ids.{c}").alias(c) for c in id_cols], "path", F.coalesce(own, given).alias("license"), F.col("own.score").alias("score"),
        F.when(own.isNotNull(), "own").when(given.isNotNull(), "inherited").alias("source"),
        F.when(own.isNull(), F.col("nearest.from_directory")).alias("from_directory"))
