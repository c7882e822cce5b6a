"""A suffix array over integers, with vectorized construction and search."""

import numpy as np


class SuffixArray:
    """The suffixes of ``symbols`` in sorted ``order``. The last symbol must be a unique sentinel."""

    def __init__(self, symbols: np.ndarray):
        """Sort by prefix doubling; each pass re-sorts only the suffixes that are still tied."""
        size = len(symbols)
        self.symbols = symbols
        self.order = np.arange(size)
        rank = np.empty(size, np.int64)
        tied = np.arange(size)
        keys = symbols
        prefix_len = 1
        while len(tied):
            sort_idx = np.argsort(keys)
            self.order[tied] = suffixes = self.order[tied][sort_idx]
            keys = keys[sort_idx]
            is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
            rank[suffixes] = np.maximum.accumulate(tied * is_boundary[:-1])
            still_tied = ~(is_boundary[:-1] & is_boundary[1:])
            tied = tied[still_tied]
            suffixes = suffixes[still_tied]
            keys = rank[suffixes] * size + rank[suffixes + prefix_len]
            prefix_len *= 2

    def find(
        self, pattern: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each slice of ``pattern``, return the range of ``order`` whose suffixes start with it.

        All ranges are narrowed together by binary search, one symbol at a time. ``pattern`` must
        not contain the sentinel.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero((low < high) & (depth < lengths))
            targets = pattern[starts[active] + depth]
            low[active] = self._first_at_least(
                targets, depth, low[active], high[active]
            )
            high[active] = self._first_at_least(
                targets + 1, depth, low[active], high[active]
            )
        return low, high

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            too_low = self.symbols[self.order[mid] + depth] < targets[active]
            low[active[too_low]] = mid[too_low] + 1
            high[active[~too_low]] = mid[~too_low]
        return low
