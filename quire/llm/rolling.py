"""Hashes of any span of a byte string from one pass over it, in numpy."""

from __future__ import annotations

import numpy as np

BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Spans:
    """Hashes of spans of ``data`` (unsigned bytes): equal spans have equal hashes, wherever they start.

    Sums of values times powers of an odd base, modulo 2**64; dividing by the
    power at a span's start makes its hash independent of the place.
    """

    def __init__(self, data: np.ndarray, base: int = BASES[0]):
        values = mixed(np.arange(1, 257, dtype=np.uint64))[data]
        self.inverse = self.powers(pow(base, -1, 1 << 64), len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values * self.powers(base, len(data)), out=self.sums[1:])

    @staticmethod
    def powers(base: int, size: int) -> np.ndarray:
        factors = np.full(size, base, np.uint64)
        factors[:1] = 1
        return np.multiply.accumulate(factors)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def every(self, length: int) -> np.ndarray:
        """The hash at each start of a span of ``length`` bytes."""
        return mixed((self.sums[length:] - self.sums[:-length]) * self.inverse[:len(self.sums) - length])
