"""Alignment of the tokens that two tokenizers give the same texts.

Both tokenizers cover a blank and the text, byte for byte.  Places where tokens of both end cut them into
groups; every token of one tokenizer is linked to every token of the other in its group.  How
many documents link two token ids shows which tokens of one vocabulary stand for which of the other.

Workers take about a megabyte of text at a time.  Its distinct words become Arrow lists of ids: flattened, with the index of each
token's word, and summed up by word to byte positions.  A hash join on word and position finds the common ends, another one the links.
Pairs are counted by block of texts first; Spark adds these counts up and brings each block the totals of its own pairs.

Null and empty texts have no tokens, and neither have texts that a tokenizer does not give back unchanged.
Null and repeated identifiers pass through, repeated rows count as documents of their own, and an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylytics.llm.store import bound_batches, text_chunks
from staylytics.sources.sinks import stored

CHUNK_BYTES = 1 << 20
KNOWN_WORDS = 250_000  # kept by a worker
# how byte-level vocabularies split texts before merging
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _text(value: str) -> pa.Scalar:
    return pa.scalar(value, pa.large_string())


class Coder:
    """Token ids of texts that begin with a blank, and the bytes of each id."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], spelling: list[bytes]) -> None:
        self.encode = encode
        self.spelling = pa.array(spelling, pa.large_binary())
        self.sizes = np.array([len(s) for s in spelling], np.int64)
        self.names = pa.array([str(i) for i in range(len(spelling))], pa.large_string())

    def ids(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """The ids of each text, and whether their bytes are the text."""
        found = self.encode(texts.to_numpy(zero_copy_only=False).tolist())
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.fromiter(chain.from_iterable(found), np.int32, ends[-1])))
        spelled = pa.LargeListArray.from_arrays(ids.offsets.cast(pa.int64()), self.spelling.take(ids.flatten()))
        return ids, pc.equal(pc.binary_join(spelled, pa.scalar(b"", pa.large_binary())), texts.cast(pa.large_binary())).to_numpy(zero_copy_only=False)


def byte_level_coder(vocabulary: str) -> Coder:
    """For a byte-level vocabulary as JSON of the ``tokenizers`` library whose ids follow the order of its merges."""
    model = json.loads(vocabulary)["model"]
    # such vocabularies write bytes as signs: printable ones as themselves, the others from 256 on
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    ranks = {bytes(map(byte_of.__getitem__, piece)): i for piece, i in model["vocab"].items() if set(piece) <= byte_of.keys()}
    ranks = {piece: i for piece, i in ranks.items() if i < 256 + len(model["merges"])}
    if [model["vocab"]["".join(pair)] for pair in model["merges"]] != list(range(256, 256 + len(model["merges"]))):
        raise ValueError("the ids of the vocabulary do not follow its merges")
    encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return Coder(lambda texts: list(map(encoding.encode_ordinary, texts)), sorted(ranks, key=ranks.get))


def piece_coder(model: bytes) -> Coder:
    """For a ``sentencepiece`` model that puts a blank before each text."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)

    def spelled(i: int) -> bytes:
        if pieces.is_control(i) or pieces.is_unknown(i):
            return b""
        piece = pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()

    return Coder(lambda texts: pieces.encode([t[1:] for t in texts], num_threads=1), [spelled(i) for i in range(pieces.vocab_size())])


def split_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """A blank and each text, cut before blanks where no token of either kind crosses; and each part's text."""
    data = np.frombuffer(b"".join([b" " + t for t in texts]), np.uint8)
    starts = np.cumsum([0] + [len(t) + 1 for t in texts])
    cut = data == 32
    cut[1:] &= (data[:-1] > 32) & (data[:-1] < 127)  # blanks after other white space may belong to it
    cut[starts[1:] - 1] = False  # a last blank alone would be an empty text with a blank before it
    cut[starts[:-1]] = True
    begins = np.flatnonzero(cut)
    words = pa.Array.from_buffers(pa.large_string(), len(begins), [None, pa.py_buffer(np.append(begins, len(data))), pa.py_buffer(data)])
    return words, np.searchsorted(starts, begins, "right") - 1


def _ends(ids: pa.ListArray, coder: Coder) -> pa.Table:
    """For every token: its text, where it ends in it and its place among all tokens."""
    text, total = pc.list_parent_indices(ids), pc.cumulative_sum(pa.array(coder.sizes[ids.flatten()]))
    before = np.append(0, total)[ids.offsets.to_numpy()[:-1]]
    return pa.table({"text": text, "end": pc.subtract(total, pa.array(before, pa.int64()).take(text)), "at": np.arange(len(text))})


def _groups(ids: pa.ListArray, last: np.ndarray, coder: Coder) -> tuple[pa.Table, pa.Array]:
    """How often each group holds each id, and the ids of each group as text; ``last`` are the places of the groups' last tokens."""
    last = np.sort(last)
    group = np.repeat(np.arange(len(last)), np.diff(last, prepend=-1))
    held = pa.table({"group": group, "id": ids.flatten()}).group_by(["group", "id"], use_threads=False).aggregate([([], "count_all")])
    names = pa.LargeListArray.from_arrays(pa.array(np.append(0, last + 1)), coder.names.take(ids.flatten()))
    return held, pc.binary_join(names, _text(","))


def _by_row(offsets: np.ndarray, values: pa.Array | pa.ChunkedArray) -> pa.LargeListArray:
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    return pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), values)


def align_words(words: pa.Array, first: Coder, second: Coder) -> pa.Table:
    """For each word: whether both tokenizers give it back, numbers of tokens and groups, the groups' ids, and the links.

    A linked pair is one number: the first tokenizer's id times 2**32 plus the second's.
    """
    (a, a_whole), (b, b_whole) = first.ids(words), second.ids(words)
    whole = a_whole & b_whole
    place = np.cumsum(whole) - whole  # among the words that both give back
    a, b = a.filter(pa.array(whole)), b.filter(pa.array(whole))
    common = _ends(a, first).join(_ends(b, second), ["text", "end"], join_type="inner", right_suffix="_b", use_threads=False)
    groups = np.append(0, np.cumsum(np.bincount(common["text"], minlength=len(a))))
    (held_a, names_a), (held_b, names_b) = _groups(a, common["at"].to_numpy(), first), _groups(b, common["at_b"].to_numpy(), second)
    linked = held_a.join(held_b, "group", join_type="inner", right_suffix="_b", use_threads=False).sort_by("group")
    links = np.searchsorted(linked["group"], groups)
    pair = (linked["id"].to_numpy().astype(np.int64) << 32) + linked["id_b"].to_numpy()
    found = pa.table({
        "n_a": pc.list_value_length(a), "n_b": pc.list_value_length(b), "n_groups": np.diff(groups),
        "ids": pc.binary_join(_by_row(groups, pc.binary_join_element_wise(names_a, names_b, _text("|"))), _text(";")),
        "pair": _by_row(links, pa.array(pair)), "links": _by_row(links, pc.multiply(linked["count_all"], linked["count_all_b"])),
    })
    return found.take(pa.array(place, mask=~whole)).append_column("whole", pa.array(whole)).append_column("word", words)


class Aligner:
    """Aligns texts and remembers the words they are made of, so that each distinct one is aligned once."""

    def __init__(self, first: Coder, second: Coder) -> None:
        self.coders = first, second
        self.known = None

    def words(self, words: pa.Array) -> tuple[pa.Table, np.ndarray]:
        """All known words as ``align_words`` gives them, and the rows of the given ones."""
        if self.known is None or len(self.known) > KNOWN_WORDS:
            self.known = align_words(words, *self.coders)
        elif len(new := words.filter(pc.invert(pc.is_in(words, self.known["word"])))):
            self.known = pa.concat_tables([self.known, align_words(new, *self.coders)]).combine_chunks()
        return self.known, pc.index_in(words, self.known["word"]).to_numpy()

    def align(self, texts: list[bytes]) -> pa.Table:
        """One row for each text: numbers of tokens, groups and links, the groups' digest, and how often each pair is linked."""
        words, text = split_words(texts)
        words = words.dictionary_encode()
        known, rows = self.words(words.dictionary)
        word = rows[words.indices]
        whole = np.bincount(text, ~known["whole"].to_numpy()[word], len(texts)) == 0
        whole &= np.array([len(t) > 0 for t in texts])
        text, word = text[whole[text]], word[whole[text]]
        known = known.take(word).combine_chunks()
        in_text = lambda column: pa.array(np.bincount(text, known[column], len(texts)).astype(np.int64))
        ids = pc.binary_join(_by_row(np.searchsorted(text, np.arange(len(texts) + 1)), known["ids"]), _text(";"))
        pairs, links = known["pair"].combine_chunks(), known["links"].combine_chunks()
        linked = pa.table({"text": text[pc.list_parent_indices(pairs)], "pair": pairs.flatten(), "links": links.flatten()})
        linked = linked.group_by(["text", "pair"], use_threads=False).aggregate([("links", "sum")]).sort_by("text")
        offsets = np.searchsorted(linked["text"], np.arange(len(texts) + 1))
        return pa.table({
            "n_a": in_text("n_a"), "n_b": in_text("n_b"), "n_groups": in_text("n_groups"),
            "n_links": np.bincount(linked["text"], linked["links_sum"], len(texts)).astype(np.int64),
            "groups_sha256": pa.array([hashlib.sha256(i.as_buffer()).hexdigest() if w else "" for i, w in zip(ids, whole.tolist())], pa.string()),
            "pair": _by_row(offsets, linked["pair"]).cast(pa.list_(pa.int64())), "links": _by_row(offsets, linked["links_sum"]).cast(pa.list_(pa.int64())),
        })


@lru_cache(maxsize=1)
def _aligner(vocabulary: str, model: bytes) -> Aligner:
    """One per worker process."""
    return Aligner(byte_level_coder(vocabulary), piece_coder(model))


_ALIGNED = "block long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pair array<long>, links array<long>"


def aligned_texts(docs: DataFrame, vocabulary_file: str, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its linked pairs of ids and the block of texts it was aligned in; written once.

    ``vocabulary_file`` is for ``byte_level_coder``, ``model_file`` for ``piece_coder``; both are read here and sent to the executors.
    """
    bound_batches(docs.sparkSession)
    with open(vocabulary_file, encoding="utf-8") as v, open(model_file, "rb") as m:
        files = v.read(), m.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = _aligner(*files), TaskContext.get().partitionId() << 33
        for batch in batches:
            begin = 0
            for texts in text_chunks(batch.column("text"), CHUNK_BYTES):
                found = aligner.align(texts).add_column(0, "block", pa.array(np.full(len(texts), block)))
                yield from found.add_column(0, "id", batch.column("id").slice(begin, len(texts))).combine_chunks().to_batches()
                begin, block = begin + len(texts), block + 1
        aligner.known = None  # the worker may serve other jobs next

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return stored(rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, {_ALIGNED}"), "aligned-texts")


def _pairs_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of each block hold each pair."""
    for batch in batches:
        pairs = batch.column("pair")
        held = pa.table({"block": batch.column("block").take(pc.list_parent_indices(pairs)), "pair": pairs.flatten()})
        yield from held.group_by(["block", "pair"], use_threads=False).aggregate([([], "count_all")]).rename_columns(["block", "pair", "documents"]).to_batches()


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, the number of ``documents`` that link it, and whether that is the ``best`` of the pair's first id (ties included)."""
    held = aligned.select("block", "pair").mapInArrow(_pairs_by_block, "block long, pair long, documents long")
    counts = held.groupBy("pair").agg(F.sum("documents").alias("documents"))
    highest = F.max("documents").over(Window.partitionBy(F.shiftright("pair", 32)))  # as many rows as the second vocabulary has ids, at most
    return counts.withColumn("best", F.col("documents") == highest)


def _with_counts(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """The documents of one block with what their links add up to."""
    pairs = docs["pair"].combine_chunks()
    counts = counts.group_by("pair", use_threads=False).aggregate([("documents", "max"), ("best", "max")]).sort_by("pair")
    at = np.searchsorted(counts["pair"], pairs.flatten())
    text, links = pc.list_parent_indices(pairs), docs["links"].combine_chunks().flatten().to_numpy()
    add_up = lambda values: np.bincount(text, values * links, len(docs)).astype(np.int64)
    best, documents = counts["best_max"].to_numpy()[at], counts["documents_max"].to_numpy()[at]
    return docs.drop_columns(["block", "pair", "links"]).append_column("n_best", pa.array(add_up(best))).append_column("count_sum", pa.array(add_up(documents)))


def alignment(docs: DataFrame, vocabulary_file: str, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of each document align: one row per document.

    n_a, n_b, n_groups, n_links; groups_sha256, the digest of ``a1,a2|b1;a3|b2,b3`` (ids by group; empty
    without tokens); n_best, the links whose pair is the most frequent of its first id; count_sum, the documents that hold each link's pair, summed.
    """
    aligned = aligned_texts(docs, vocabulary_file, model_file, id_col, text_col)
    counts = stored(pair_counts(aligned), "pair-counts")
    held = aligned.select("block", "pair").mapInArrow(_pairs_by_block, "block long, pair long, documents long").drop("documents")
    kind = aligned.schema["id"].dataType.simpleString()
    found = aligned.groupBy("block").cogroup(held.join(counts, "pair").groupBy("block")).applyInArrow(
        _with_counts, f"id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long")
    return found.withColumnRenamed("id", id_col)
