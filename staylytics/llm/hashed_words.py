"""Hashed word features of many texts at once.

Texts are joined into one byte array.  Words are runs of letters and digits or runs of other
visible signs; a word's hash is the difference of two prefix sums of its bytes times powers of an
odd number, scaled back by the inverse power, so no word is touched on its own.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15  # any odd number
_SPACE, _WORD, _SIGN = 0, 1, 2
_KIND = np.array([_SPACE if b <= 32 else _WORD if b >= 128 or chr(b).isalnum() else _SIGN for b in range(256)], np.uint8)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(max(n, 1 << 18), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers


def prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the bytes before each place times powers of the base, and the inverse powers.

    The hash of ``data[a:b]`` is ``(sums[b] - sums[a]) * inverse[a]``.
    """
    power, inverse = _power_tables(len(data) + 1)
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * power[:len(data)])]), inverse


def words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every word of the texts, in order, and the index of its text."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    if not len(data):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    kind = _KIND[data]
    change = np.flatnonzero(kind[1:] != kind[:-1]) + 1
    begin = np.concatenate([[0], change])
    end = np.concatenate([change, [len(data)]])
    real = kind[begin] != _SPACE
    begin, end = begin[real], end[real]
    total, inverse = prefix_sums(data)
    hashes = (total[end] - total[begin]) * inverse[begin]
    stops = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.searchsorted(stops, begin, "right")


def mixed(hashes: np.ndarray) -> np.ndarray:
    """The hashes with all bits stirred, so that any of them can serve as a bucket number."""
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)
