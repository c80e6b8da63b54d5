"""Vectorized range minimum queries using a sparse table (Bender and Farach-Colton, 2000)."""

import numpy as np


class SparseTable:
    """Sparse table whose level ``k`` stores the minimum of the ``2**k`` values starting at each index."""

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        self._levels = np.tile(values, (max(1, self.size.bit_length()), 1))
        for level in range(1, len(self._levels)):
            half = 1 << level - 1
            prev_level = self._levels[level - 1]
            self._levels[level, :-half] = np.minimum(
                prev_level[:-half], prev_level[half:]
            )

    def minimum(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        """Return the minimum of each inclusive range ``[lefts[i], rights[i]]``."""
        levels = np.frexp(rights - lefts + 1)[1] - 1
        right_starts = rights + 1 - (1 << levels)
        return np.minimum(
            self._levels[levels, lefts], self._levels[levels, right_starts]
        )

    def next_below(self, indices: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return the first index at or after each index with a value below its threshold, or ``size``."""
        for level in reversed(range(len(self._levels))):
            step, minima = 1 << level, self._levels[level]
            can_skip = (indices + step <= self.size) & (
                minima.take(indices, mode="clip") >= thresholds
            )
            indices = indices + step * can_skip
        return indices

    def last_below(self, indices: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return the last index at or before each index with a value below its threshold, or -1."""
        for level in reversed(range(len(self._levels))):
            step, minima = 1 << level, self._levels[level]
            starts = indices - step + 1
            indices = indices - step * (
                (starts >= 0) & (minima.take(starts, mode="clip") >= thresholds)
            )
        return indices
