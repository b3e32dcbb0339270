"""A minimal perfect hash over 64-bit keys, built and probed with array operations.

Each level hashes the keys still open into a bit array; keys that have a bit
to themselves are placed there and the rest go on to the next level. A key's
slot is the number of set bits before its own, so n keys fill slots 0..n-1 at
about three bits a key, without the keys being stored.
"""

from __future__ import annotations

import numpy as np

from .kernels import U64, mix

_ROOM = 1.5


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + U64(level * 0x9E3779B97F4A7C15 % 2**64)) % U64(size)).astype(np.int64)


class PerfectHash:
    """Slots for a set of distinct 64-bit keys; other keys get an arbitrary slot or -1."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = []
        total = 0
        for bits in levels:
            ones = np.bitwise_count(bits.view(U64)).astype(np.int64)
            self.before.append(total + np.cumsum(ones) - ones)
            total += int(ones.sum())

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = -(-int(len(keys) * _ROOM + 1) // 64) * 64
            at = _place(keys, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little"))
            keys = keys[~alone[at]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        out = np.full(len(keys), -1, np.int64)
        open_ = np.arange(len(keys))
        for level, (bits, before) in enumerate(zip(self.levels, self.before, strict=True)):
            at = _place(keys[open_], level, len(bits) * 8)
            word = bits.view(U64)[at >> 6]
            bit = (at & 63).astype(U64)
            hit = (word >> bit) & U64(1) == 1
            below = np.bitwise_count(word & ((U64(1) << bit) - U64(1)))
            out[open_[hit]] = (before[at >> 6] + below)[hit]
            open_ = open_[~hit]
        return out
