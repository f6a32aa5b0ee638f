"""Rolling hashes and sliding minima over bytes, vectorised with numpy.

All functions depend only on the bytes inside each window, so equal stretches of text
get equal results wherever they stand.
"""

from __future__ import annotations

import numpy as np

_SEEDED = np.random.Generator(np.random.PCG64(20240229))
#: A 64-bit value for every byte.
_BYTE_VALUES = _SEEDED.integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 5  # odd, and not 1 modulo 4, so that powers have long periods
_powers = np.ones((2, 1), np.uint64)


def _up_to(n: int) -> np.ndarray:
    """Powers 0 to ``n`` of the base and of its inverse, modulo 2^64; kept for later calls."""
    global _powers
    if _powers.shape[1] <= n:
        size = 1 << n.bit_length()
        both = np.array([[_BASE], [pow(_BASE, -1, 2**64)]], np.uint64)
        steps = np.repeat(both, size, axis=1)
        steps[:, 0] = 1
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over the whole value."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


class ByteHashes:
    """Hashes of any stretch of ``data`` (unsigned bytes), each in constant time."""

    def __init__(self, data: np.ndarray):
        self._sum(_BYTE_VALUES[data])

    def _sum(self, values: np.ndarray) -> None:
        powers = _up_to(len(values))
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[0, : len(values)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of ``data[start:end]`` for arrays (or slices' ranges) of bounds."""
        return mix((self.sums[end] - self.sums[start]) * _powers[1, start])

    def every(self, width: int) -> np.ndarray:
        """Hashes of all stretches of ``width`` bytes, by their start."""
        n = max(0, len(self.sums) - width)
        return mix((self.sums[width:] - self.sums[:n]) * _powers[1, :n])


class WordHashes(ByteHashes):
    """Hashes of any stretch of words, which are given by a 64-bit hash each."""

    def __init__(self, words: np.ndarray):
        self._sum(words)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of ``values[i : i + width]`` for every full window, by doubling window sizes."""
    if len(values) < width:
        return values[:0]
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest hash in every full window of ``width``; of ties the last.

    The positions never decrease, and depend only on the hashes inside the window.
    """
    low = np.uint64(2**32 - 1)
    ranked = (hashes & ~low) | (low - np.arange(len(hashes), dtype=np.uint64))
    return (low - (sliding_min(ranked, width) & low)).astype(np.int64)
