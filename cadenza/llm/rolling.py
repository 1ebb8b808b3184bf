"""Hashes of any substring from one pass over the bytes: prefix polynomial hashes modulo 2**64."""

from __future__ import annotations

import numpy as np

from cadenza.shipping import ship

ship(__name__)

BASE = 0x9E3779B97F4A7C15
# One odd random number for each byte value.
CODES = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64) | np.uint64(1)
TABLES: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, up to at least ``n``."""
    size = 1 << max(16, n.bit_length())
    if size not in TABLES:
        made = []
        for x in (BASE, pow(BASE, -1, 2**64)):
            factors = np.full(size, x, np.uint64)
            factors[0] = 1
            made.append(np.multiply.accumulate(factors))
        TABLES.clear()
        TABLES[size] = tuple(made)
    return TABLES[size]


class PrefixHashes:
    """``of(start, length)`` is the hash of ``data[start:start + length]``; arrays give arrays."""

    def __init__(self, data: np.ndarray):
        self.powers, self.inverse = tables(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(CODES[data] * self.powers[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, length) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.inverse[start]

    def every(self, length: int) -> np.ndarray:
        """The hashes of all substrings of one length."""
        return (self.sums[length:] - self.sums[: len(self.sums) - length]) * self.inverse[: len(self.sums) - length]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """The same hashes with their bits spread evenly, so that they can be compared as random numbers."""
    hashes = hashes ^ (hashes >> np.uint64(32))
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(29)
    return hashes
