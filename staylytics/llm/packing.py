"""Packing documents into training sequences of bounded length, in order and with little padding.

Each partition's documents are one stream of tokens.  Cuts may fall at document ends, at sentence ends
and, inside sentences longer than ``LONG_SENTENCE`` tokens, every ``STEP`` tokens.  Dynamic
programming over these places finds the cuts with the least padding plus penalties for truncated
documents and sentences; since padding falls by one with each token, the best earlier cut within
reach is the front of a monotone queue.  A sequence whose length is a power of two needs no padding,
so the last sequence of a partition is cut into such lengths.

The stream is solved a block at a time, and a block's last sequence is left to the next block.  Null
texts count as empty; every document ends with the end id.  Null and repeated identifiers pass through.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from staylytics.llm.store import bound_batches, give_back_memory, text_chunks
from staylytics.llm.word_tokens import encoder

LONG_SENTENCE, STEP = 32, 16
SENTENCE_PENALTY, INSIDE_PENALTY = 2, 8  # in tokens of padding; a cut between documents is free
BLOCK_TOKENS = 1 << 20
CHUNK_BYTES = 1 << 20  # of text encoded at once


def cut_places(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where sequences may end, and the penalty of each place."""
    places = np.union1d(np.flatnonzero(ends_sentence[ids]) + 1, doc_ends)
    penalty = np.full(len(places), SENTENCE_PENALTY)
    gap = np.diff(places, prepend=0)
    extra = np.where(gap > LONG_SENTENCE, (gap - 1) // STEP, 0)
    inside = np.repeat(places - gap, extra) + STEP * (np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra) + 1)
    places, penalty = np.concatenate([places, inside]), np.concatenate([penalty, np.full(len(inside), INSIDE_PENALTY)])
    order = np.argsort(places)
    places, penalty = places[order], penalty[order]
    penalty[np.searchsorted(places, doc_ends)] = 0
    return places, penalty


def best_cuts(places: np.ndarray, penalty: np.ndarray, capacity: int) -> list[int]:
    """The ends of the sequences that cost least; the last one is the last place."""
    where, cost, back = [0, *places.tolist()], [0], [0]
    queue = deque([(0, 0, 0)])  # cost plus place, place, index; cost plus place rises from front to back
    for j, fee in enumerate(penalty.tolist(), 1):
        here = where[j]
        while queue[0][1] < here - capacity:
            queue.popleft()
        least, _, i = queue[0]
        key = least + capacity + fee  # its cost, least + capacity - here + fee, plus its place
        cost.append(key - here)
        back.append(i)
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, here, j))
    cuts, j = [], len(where) - 1
    while j:
        cuts.append(where[j])
        j = back[j]
    return cuts[::-1]


def _in_powers_of_two(begin: int, end: int) -> list[int]:
    """Ends of pieces of ``begin`` to ``end`` whose lengths are powers of two, longest first."""
    ends, length = [], end - begin
    for k in reversed(range(length.bit_length())):
        if length >> k & 1:
            begin += 1 << k
            ends.append(begin)
    return ends


def _packer(vocabulary: str, end_id: int, capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(vocabulary)
        sequence = TaskContext.get().partitionId() << 33
        ids = np.empty(0, np.uint32)  # tokens not yet packed
        # ids of their documents and of later ones, token counts, and how many tokens of the first are packed
        keys, tokens, first = None, np.empty(0, np.int64), 0

        def packed(last: bool) -> pa.RecordBatch:
            nonlocal ids, keys, tokens, first, sequence
            doc_ends = np.cumsum(tokens) - first
            cuts = best_cuts(*cut_places(ids, doc_ends, words.ends_sentence), capacity)
            if last:
                begin = cuts[-2] if len(cuts) > 1 else 0
                cuts = cuts[:-1] + _in_powers_of_two(begin, cuts[-1])
            else:
                cuts.pop()
            cuts = np.array(cuts, np.int64)
            ends = np.union1d(cuts, doc_ends[doc_ends <= cuts[-1]])
            begins = np.concatenate([[0], ends[:-1]])
            doc = np.searchsorted(doc_ends, begins, "right")
            turn = np.searchsorted(cuts, begins, "right")
            data = pa.Array.from_buffers(pa.large_binary(), len(ends), [
                None, pa.py_buffer(4 * np.concatenate([[0], ends])), pa.py_buffer(ids[:cuts[-1]].astype("<u4").tobytes())])
            out = pa.RecordBatch.from_arrays([
                keys.take(pa.array(doc)), pa.array(begins - (doc_ends - tokens)[doc]), pa.array(ends - begins), data.cast(pa.binary()),
                pa.array(tokens[doc]), pa.array(sequence + turn), pa.array(begins - np.concatenate([[0], cuts])[turn]),
            ], ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            sequence += len(cuts)
            gone = int(np.searchsorted(doc_ends, cuts[-1], "right"))  # documents packed whole
            first = int(cuts[-1] - (doc_ends - tokens)[gone]) if gone < len(tokens) else 0
            ids, keys, tokens = ids[cuts[-1]:], keys.slice(gone), tokens[gone:]
            return out

        for batch in batches:
            keys = batch.column("id") if keys is None else pa.concat_arrays([keys, batch.column("id")])
            for chunk in text_chunks(batch.column("text"), CHUNK_BYTES):
                new, n = words.encode([t.decode() for t in chunk])
                ids = np.concatenate([ids, np.insert(new, np.cumsum(n), end_id).astype(np.uint32)])
                tokens = np.concatenate([tokens, n + 1])
                if len(ids) >= BLOCK_TOKENS:
                    yield packed(last=False)
        if len(ids):
            yield packed(last=True)
        ids = np.empty(0, np.uint32)
        words.clear()
        give_back_memory()
    return run


def pack(docs: DataFrame, vocabulary_file: str, end_id: int, capacity: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of documents with their place in a sequence.

    ``vocabulary_file`` is a JSON file of the ``tokenizers`` library whose vocabulary drops white space;
    it is read here and sent to the executors.  Columns: the identifier, start and length of the piece in its document,
    ids (little-endian unsigned 32-bit integers), doc_tokens, sequence_id, offset in the sequence.
    """
    bound_batches(docs.sparkSession)
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    schema = docs.sparkSession.createDataFrame([], schema).schema
    schema.fields[0] = StructField("id", docs.schema[id_col].dataType)
    return rows.mapInArrow(_packer(vocabulary, end_id, capacity), schema).withColumnRenamed("id", id_col)
