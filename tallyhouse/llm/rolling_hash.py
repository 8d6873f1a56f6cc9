"""Karp-Rabin rolling hashes over slices of a sequence."""

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


class RollingHash:
    """Hash any slice of ``symbols`` in constant time, using precomputed prefix sums.

    Equal slices have equal hashes regardless of position. Collisions are possible, so matches must be verified.
    """

    def __init__(self, symbols: np.ndarray):
        self._size = len(symbols)
        self._unshift = np.cumprod(np.full(self._size, _INVERSE, np.uint64))
        self._sums = np.zeros(self._size + 1, np.uint64)
        powers = np.cumprod(np.full(self._size, _BASE, np.uint64))
        np.cumsum(symbols.astype(np.uint64) * powers, out=self._sums[1:])

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return the 64-bit hash of each half-open range [start, end)."""
        raw_hashes = (self._sums[ends] - self._sums[starts]) * self._unshift[starts]
        return (raw_hashes ^ (raw_hashes >> np.uint64(32))) * np.uint64(_BASE)

    def windows(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of ``length`` symbols, ordered by start position."""
        return self.between(slice(max(self._size - length + 1, 0)), slice(length, None))
