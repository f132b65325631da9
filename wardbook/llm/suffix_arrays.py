"""A suffix array over integers, built and searched with vectorized NumPy operations."""

from collections.abc import Iterator

import numpy as np

# Terminates a symbol sequence. It matches nothing, not even itself, so no match can span it.
SEPARATOR = 0


class SuffixArray:
    """The suffixes of ``symbols`` in sorted ``order``. Symbols are positive or ``SEPARATOR``, and end with a separator."""

    def __init__(self, symbols: np.ndarray):
        """Sort suffixes by prefix doubling, re-sorting only ties in each pass (Larsson and Sadakane, 2007)."""
        size = len(symbols)
        order = np.argsort(symbols)
        keys = symbols[order]
        is_group_start = (np.diff(keys, prepend=-1) != 0) | (keys == SEPARATOR)
        unsorted_idx = np.arange(size)
        ranks = np.empty(size, np.int64)
        prefix_length = 1
        while len(unsorted_idx):
            ranks[order[unsorted_idx]] = np.maximum.accumulate(
                np.where(is_group_start, unsorted_idx, 0)
            )
            unsorted_idx = unsorted_idx[
                ~(is_group_start & np.append(is_group_start[1:], True))
            ]
            tied_suffixes = order[unsorted_idx]
            keys = ranks[tied_suffixes] * size + ranks[tied_suffixes + prefix_length]
            key_order = np.argsort(keys)
            order[unsorted_idx] = tied_suffixes[key_order]
            is_group_start = np.diff(keys[key_order], prepend=-1) != 0
            prefix_length *= 2
        self.symbols, self.order = symbols, order

    def search(
        self, query: np.ndarray, min_lengths: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Binary-search all suffixes of ``query`` together, one symbol at a time. ``query`` must end with a separator.

        Yields (start, length, low, high) by increasing length: ``query[start : start + length]`` occurs at
        ``order[low:high]``, and at least one of those matches can't be extended. Matches
        shorter than ``min_lengths[start]`` are not reported.
        """
        starts = np.flatnonzero(query != SEPARATOR)
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        length = 0
        while len(starts):
            targets = query[starts + length]
            next_low = self._first_at_least(targets, length, low, high)
            next_high = np.where(
                targets == SEPARATOR,
                next_low,
                self._first_at_least(targets + 1, length, next_low, high),
            )
            is_end = (length >= min_lengths[starts]) & (
                next_high - next_low < high - low
            )
            for start, lo, hi in zip(
                starts[is_end].tolist(), low[is_end].tolist(), high[is_end].tolist()
            ):
                yield start, length, lo, hi
            active = next_low < next_high
            starts = starts[active]
            low = next_low[active]
            high = next_high[active]
            length = length + 1

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Find each target's lower bound at offset ``depth``, in a range of suffixes that are equal before that offset."""
        low, high = low.copy(), high.copy()
        while len(active_ranges := np.flatnonzero(low < high)):
            mid = (low[active_ranges] + high[active_ranges]) // 2
            below_target = (
                self.symbols[self.order[mid] + depth] < targets[active_ranges]
            )
            low[active_ranges[below_target]] = mid[below_target] + 1
            high[active_ranges[~below_target]] = mid[~below_target]
        return low
