"""Token ids of whole texts for vocabularies that drop white space, with a cache of words.

Such a tokenizer gives a text the ids of its words in turn, so each distinct word is encoded once.
Words end at spaces and line breaks, around each digit and where letters meet punctuation, since
the vocabulary's own split does the same.  They are found in the bytes of many texts at once, and Arrow numbers
the distinct ones.  Words of plain letters alone are one piece to the vocabulary's split and go
straight to its merges, which give the same ids in a third of the time.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

CACHED_WORDS = 250_000
_PLAIN = re.compile(r"[a-zà-öø-ÿ]+")

_LETTER, _DIGIT, _MARK, _QUOTE = 1, 2, 3, 4  # classes of bytes; no word ends beside a byte of class 0
_CLASS = np.zeros(256, np.uint8)
_CLASS[33:127] = _MARK
_CLASS[[c for c in range(128) if chr(c).isalpha()]] = _LETTER
_CLASS[48:58] = _DIGIT
_CLASS[ord("'")] = _QUOTE  # may belong to the letters after it, as in 's
_CLASS[ord("|")] = 0  # special tokens are written <|name|>
_CUT = np.zeros((5, 5), bool)  # whether a word ends between two classes
_CUT[_DIGIT, 1:] = _CUT[1:, _DIGIT] = True
_CUT[_LETTER, [_MARK, _QUOTE]] = _CUT[_MARK, _LETTER] = True


def split_words(data: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The words in UTF-8 bytes, and where each begins."""
    kind = _CLASS[data]
    accented = np.flatnonzero(data[:-1] == 0xC3) + 1  # second bytes of À to ÿ, of which × and ÷ are no letters
    kind[accented[(data[accented] != 0x97) & (data[accented] != 0xB7)]] = _LETTER
    inside = (data != 32) & (data != 10)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | _CUT.ravel()[kind[:-1] * 5 + kind[1:]]
    begins = np.flatnonzero(begins)
    lengths = np.add.reduceat(inside, begins, dtype=np.int64) if len(begins) else begins
    buffers = [None, pa.py_buffer(np.cumsum(np.append(0, lengths))), pa.py_buffer(data[inside])]
    return pa.Array.from_buffers(pa.large_string(), len(begins), buffers), begins


class WordEncoder:
    def __init__(self, vocabulary: str) -> None:
        self.tokenizer = Tokenizer.from_str(vocabulary)
        letters = [chr(c) for c in range(0x250) if _PLAIN.fullmatch(chr(c))]
        # how the vocabulary spells each letter's bytes
        self.spelling = str.maketrans({c: self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters})
        pieces = self.tokenizer.get_vocab()
        self.ends_sentence = np.zeros(max(pieces.values()) + 1, bool)  # by token id
        self.ends_sentence[[i for piece, i in pieces.items() if re.fullmatch(r"[.!?]+(</w>)?", piece)]] = True
        self.clear()

    def clear(self) -> None:
        """Forget all words."""
        self.place: dict[str, int] = {}
        self.begin, self.ids = np.zeros(1, np.int64), np.empty(0, np.uint32)

    def _add(self, words: list[str]) -> None:
        plain = [w for w in words if _PLAIN.fullmatch(w)]
        other = [w for w in words if not _PLAIN.fullmatch(w)]
        merge, words = self.tokenizer.model.tokenize, plain + other
        found = [[piece.id for piece in merge(w.translate(self.spelling))] for w in plain]
        found += [e.ids for e in self.tokenizer.encode_batch_fast(other, add_special_tokens=False)]
        self.place.update(zip(words, range(len(self.place), len(self.place) + len(words))))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32)])
        self.begin = np.concatenate([self.begin, self.begin[-1] + np.cumsum([len(f) for f in found], dtype=np.int64)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and the number of ids of each text."""
        if len(self.place) > CACHED_WORDS:
            self.clear()
        # the vocabulary is lower case; the exceptions are texts whose meaning that would change
        parts = [(t if "Σ" in t or "İ" in t or "<|" in t else t.lower()).encode() for t in texts]
        words, begins = split_words(np.frombuffer(b"\n".join(parts), np.uint8))
        words = words.dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if new := [w for w in distinct if w not in self.place]:
            self._add(new)
        at = np.fromiter(map(self.place.__getitem__, distinct), np.int64, len(distinct))[words.indices.to_numpy()]
        begin, length = self.begin[at], self.begin[at + 1] - self.begin[at]
        ends = np.cumsum(length)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[np.repeat(begin - (ends - length), length) + np.arange(total)]
        text_ends = np.cumsum([len(p) + 1 for p in parts])
        per_text = np.diff(np.concatenate([[0], ends])[np.searchsorted(begins, text_ends)], prepend=0)
        return ids, per_text


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> WordEncoder:
    """One encoder per worker process: reading the vocabulary takes longer than many a task."""
    return WordEncoder(vocabulary)
