"""Vectorised words of Arrow text columns.

The functions here run inside tasks, on one Arrow batch at a time. Words are found and hashed with
numpy over the column's UTF-8 bytes, so no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; a longer single text is handled alone. The arrays made for a piece take
#: about 40 times its size.
PIECE_BYTES = 2 << 20

WHITESPACE = b" \t\n\x0b\x0c\r"
#: Everything in ASCII but letters and digits; all other code points count as letters.
PUNCTUATION = bytes(i for i in range(128) if not chr(i).isalnum())

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class Texts(NamedTuple):
    """Consecutive texts: their bytes, and where each begins (one more offset than texts)."""

    data: np.ndarray
    offsets: np.ndarray
    first: int  # the row of the first text in its batch


class Words(NamedTuple):
    """The words of some texts in order: hash, byte range, and the first word of each text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[Texts]:
    """Split a text column into runs of whole texts of about `limit` bytes. Null texts are empty."""
    column = column.fill_null("").cast(pa.large_string())
    n = len(column)
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64, n + 1, column.offset * 8) if n else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield Texts(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at], at)
        at = to


@cache
def _separators(chars: bytes) -> np.ndarray:
    table = np.ones(256, np.bool_)
    table[list(chars)] = False
    return table


_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n - 1) modulo 2**64, kept for the next piece."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that each bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the bytes of each range of `data`."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(data))[starts])


def words(texts: Texts, separators: bytes = WHITESPACE) -> Words:
    """Find and hash the words of `texts`: longest runs without a separator. No word spans two texts."""
    data, offsets = texts.data, texts.offsets
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64))
    inside = _separators(separators)[data]
    new = np.ones(n + 1, np.bool_)
    new[1:-1] = ~inside[:-1]
    new[offsets] = True
    starts = np.flatnonzero(inside & new[:-1])
    new[:-1] = ~inside
    new[offsets] = True
    ends = np.flatnonzero(inside & new[1:]) + 1
    return Words(hash_ranges(data, starts, ends), starts, ends, np.searchsorted(starts, offsets))


def beginnings(texts: Texts, found: Words, n: int) -> np.ndarray:
    """Hash the first `n` bytes of each word, or all of a shorter one."""
    out = np.zeros(len(found.starts), np.uint64)
    for k in range(n):
        at = found.starts + k
        letters = texts.data[np.minimum(at, len(texts.data) - 1)].astype(np.uint64) + np.uint64(1)
        out = out * np.uint64(_BASE) + letters * (at < found.ends)
    return mix(out)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every run of `n` words; the k-th value stands for words k to k + n - 1."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    out = hashes[: len(hashes) - n + 1].copy()
    for k in range(1, n):
        out = mix(out * np.uint64(_BASE) + hashes[k : len(hashes) - n + 1 + k])
    return out
