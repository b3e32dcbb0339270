"""Vectorised text work on Arrow batches: word, shingle and line hashes.

A batch's texts are one UTF-8 byte buffer with offsets. Words and lines are
found and hashed with array operations over that buffer, so no Python object is
made per word. White space is the bytes 0x20 and 0x09-0x0D; only A-Z are
lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

U64 = np.uint64
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes of text worked on at once; a longer text is one slice of its own.
SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit values so that every input bit reaches every output bit (splitmix64)."""
    x = x.astype(U64, copy=True)
    x ^= x >> U64(30)
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


@cache
def _byte_values(seed: int) -> np.ndarray:
    return mix(np.arange(256, dtype=U64) * U64(0x9E3779B97F4A7C15) + U64(seed * 1_000_003 + 1))


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64, kept and doubled as longer texts come."""
    if base not in _POWERS or len(_POWERS[base]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, U64)
        steps[0] = 1
        _POWERS[base] = np.multiply.accumulate(steps)
    return _POWERS[base][:n]


class RollingHash:
    """Hashes of any byte ranges of one buffer in constant time per range."""

    def __init__(self, data: np.ndarray, seed: int = 0):
        self.base = (0x9E3779B97F4A7C15 + 2 * seed * 0x632BE5AB) | 1
        self.inverse = pow(self.base % 2**64, -1, 2**64)
        self.base %= 2**64
        self.sums = np.zeros(len(data) + 1, U64)
        np.cumsum(_byte_values(seed)[data] * _powers(self.base, len(data)), out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        n = int(start.max()) + 1 if len(start) else 1
        return mix((self.sums[end] - self.sums[start]) * _powers(self.inverse, n)[start])


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column as its bytes and len+1 offsets; a null is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    at = at.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows holding about ``limit`` bytes: first row, row after the last, bytes, offsets."""
    data, at = text_buffer(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        yield first, last, data[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last


class Words:
    """The words of a run of texts: ``hashes`` in order, and ``bounds`` (len+1) per text.

    ``gaps`` says of each byte, once lower-cased, whether it parts words.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, seed: int = 0, gaps: np.ndarray = _SPACE):
        data = _LOWER[data]
        solid = np.zeros(len(data) + 1, bool)
        np.logical_not(gaps[data], out=solid[:-1])
        starts = solid[:-1].copy()
        starts[1:] &= ~solid[:-2]
        ends = solid[:-1] & ~solid[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        starts[edges] = solid[edges]
        ends[edges - 1] = solid[edges - 1]
        self.start, self.end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        self.bounds = np.searchsorted(self.start, offsets)
        self.rolling = RollingHash(data, seed)
        self.hashes = self.rolling(self.start, self.end)

    def beginnings(self, size: int) -> np.ndarray:
        """Hashes of the first ``size`` bytes of every word that is longer; others are left out."""
        return self.rolling(self.start[self.end - self.start > size], self.start[self.end - self.start > size] + size)


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size``-word shingle and the text each belongs to.

    A text of fewer words has its whole sequence as its one shingle; one
    without words has none.
    """
    h, bounds = words.hashes, words.bounds
    counts = np.diff(bounds)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), n)
    first = bounds[:-1][owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n))
    length = np.minimum(counts[owner], size)
    out = length.astype(U64)
    padded = np.concatenate([h, np.zeros(size, U64)])
    for i in range(size):
        out = out * U64(0xD6E8FEB86659FD93) + np.where(length > i, padded[first + i], U64(0))
        out ^= out >> U64(32)
    return mix(out), owner


class Lines:
    """The lines of a run of texts, split at line feeds; an empty text is one empty line.

    ``start``/``end`` bound each line in the buffer and ``owner`` is its text.
    ``hashes``, ``prints`` and ``points`` describe the line's key: the line
    stripped of white space and lower-cased, as two independent hashes and its
    length in code points.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        feeds = np.flatnonzero(data == 0x0A)
        cuts = np.concatenate([offsets[1:], feeds])
        order = np.argsort(np.concatenate([offsets[1:] * 2, feeds * 2 + 1]), kind="stable")
        self.end = cuts[order]
        is_last = (order < len(offsets) - 1)
        per_text = np.diff(np.searchsorted(feeds, offsets)) + 1
        self.owner = np.repeat(np.arange(len(offsets) - 1), per_text)
        self.start = np.empty_like(self.end)
        self.start[0:1] = 0
        self.start[1:] = self.end[:-1] + ~is_last[:-1]
        low = _LOWER[data]
        solid = np.flatnonzero(~_SPACE[low])
        first, last = np.searchsorted(solid, self.start), np.searchsorted(solid, self.end)
        full = last > first
        a, b = np.zeros_like(self.start), np.zeros_like(self.start)
        a[full], b[full] = solid[first[full]], solid[last[full] - 1] + 1
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        self.points = points[b] - points[a]
        self.hashes = RollingHash(low, 0)(a, b)
        self.prints = RollingHash(low, 1)(a, b).astype(np.uint32)


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Concatenated index ranges start[i] ... start[i]+length[i]-1."""
    total = int(length.sum())
    shift = np.repeat(start - (np.cumsum(length) - length), length)
    return np.arange(total) + shift
