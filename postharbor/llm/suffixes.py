"""Suffix array data structures for in-memory use within a single task. All query methods are vectorized."""

from __future__ import annotations

import numpy as np


class SuffixArray:
    """A suffix array built by prefix doubling. The last symbol of the sequence must be unique.

    ``names[k][i]`` is the rank of the ``2**k`` symbols starting at ``i``: the first index in ``order`` whose
    suffix starts with them. Ranks are unique at the last level. Each level sorts only the suffixes still tied.
    """

    def __init__(self, symbols: np.ndarray):
        size = len(symbols)
        self.order = np.arange(size, dtype=np.int32)
        self.names: list[np.ndarray] = []
        ranks = np.empty(size, np.int32)
        tied = np.arange(size)
        keys = symbols
        while len(tied):
            by_key = np.argsort(keys)
            suffixes = self.order[tied] = self.order[tied][by_key]
            key_changed = np.diff(keys[by_key], prepend=-1, append=-1) != 0
            ranks = ranks.copy()
            ranks[suffixes] = np.maximum.accumulate(np.where(key_changed[:-1], tied, 0))
            self.names.append(ranks)
            still_tied = ~(key_changed[:-1] & key_changed[1:])
            tied = tied[still_tied]
            suffixes = suffixes[still_tied]
            keys = (
                ranks[suffixes].astype(np.int64) * size
                + ranks[suffixes + (1 << len(self.names) - 1)]
            )

    def occurrences(
        self, level: int, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ranges of ``order`` whose suffixes begin with the ``2**level`` symbols at ``starts``."""
        ranks = self.names[level]
        lo = ranks[starts].astype(np.int64)
        return lo, lo + np.bincount(ranks)[lo]

    def common_after(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length of the suffixes at each pair of distinct positions."""
        length = np.zeros(len(left), np.int64)
        for level in reversed(range(len(self.names))):
            ranks = self.names[level]
            length += (ranks[left + length] == ranks[right + length]) * (1 << level)
        return length

    def common_before(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common suffix length of the text before each pair of positions, for ``left < right``."""
        length = np.zeros(len(left), np.int64)
        for level in reversed(range(len(self.names))):
            ranks = self.names[level]
            lookback = length + (1 << level)
            is_match = ranks.take(left - lookback, mode="clip") == ranks.take(
                right - lookback, mode="clip"
            )
            length += (is_match & (lookback <= left)) * (1 << level)
        return length


class WaveletTree:
    """Answers range successor queries over an integer array in one step per bit.

    Uses the wavelet matrix layout: each level stores all left children before all right children, so
    one array of prefix counts per level maps any range to its two child ranges.
    """

    def __init__(self, values: np.ndarray):
        self._levels: list[tuple[int, np.ndarray]] = []
        for bit in reversed(range(int(values.max(initial=0)).bit_length())):
            is_set = values & (1 << bit) != 0
            zeros_before = np.zeros(len(values) + 1, np.int32)
            np.cumsum(~is_set, out=zeros_before[1:])
            self._levels.append((1 << bit, zeros_before))
            values = np.concatenate([values.compress(~is_set), values.compress(is_set)])

    def successor(
        self, lo: np.ndarray, hi: np.ndarray, min_value: np.ndarray
    ) -> np.ndarray:
        """Return the smallest value in ``values[lo:hi]`` that is at least ``min_value``, or -1 if there is none."""
        n_smaller = np.where(
            min_value >> len(self._levels) > 0,
            hi - lo,
            self._count_below(lo, hi, min_value),
        )
        return np.where(n_smaller < hi - lo, self._value_of_rank(lo, hi, n_smaller), -1)

    def _count_below(
        self, lo: np.ndarray, hi: np.ndarray, bound: np.ndarray
    ) -> np.ndarray:
        count = np.zeros(len(lo), np.int64)
        for bit_value, zeros_before in self._levels:
            go_right = bound & bit_value != 0
            count += go_right * (zeros_before[hi] - zeros_before[lo])
            lo = _child_position(zeros_before, lo, go_right)
            hi = _child_position(zeros_before, hi, go_right)
        return count

    def _value_of_rank(
        self, lo: np.ndarray, hi: np.ndarray, rank: np.ndarray
    ) -> np.ndarray:
        value = np.zeros(len(lo), np.int64)
        for bit_value, zeros_before in self._levels:
            left_count = zeros_before[hi] - zeros_before[lo]
            go_right = rank >= left_count
            value = value + go_right * bit_value
            rank = rank - go_right * left_count
            lo = _child_position(zeros_before, lo, go_right)
            hi = _child_position(zeros_before, hi, go_right)
        return value


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length of each suffix's longest match at an earlier position, and the index of the matching suffix.

    ``positions`` lists the suffixes' text positions in suffix order. ``lcp[i]`` is the longest common prefix
    length of suffixes ``i - 1`` and ``i``, with ``lcp[0] == 0``. The longest earlier match is at the previous or
    next smaller position in that order. Where the length is 0, the returned index is undefined.
    """
    # Matches cannot cross an LCP of 0, so the largest gap between zeros bounds the search distance.
    max_distance = int(
        np.diff(np.flatnonzero(lcp == 0), append=len(lcp)).max(initial=0)
    )
    prev_length, prev_idx = _find_previous_smaller(positions, lcp, max_distance)
    next_length, next_idx = _find_previous_smaller(
        positions[::-1], np.roll(lcp[::-1], 1), max_distance
    )
    next_length = next_length[::-1]
    next_idx = len(positions) - 1 - next_idx[::-1]
    return np.maximum(prev_length, next_length), np.where(
        prev_length >= next_length, prev_idx, next_idx
    )


def _find_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find each suffix's previous smaller position by binary lifting. Return the LCP with it and its index."""
    sparse_table = [(1, positions, lcp)]
    while 2 * sparse_table[-1][0] < max_distance:
        stride, *minima = sparse_table[-1]
        next_minima = (
            np.minimum(values, np.pad(values, (stride, 0), "edge")[:-stride])
            for values in minima
        )
        sparse_table.append((2 * stride, *next_minima))
    length, index = lcp, np.arange(len(positions)) - 1
    for stride, min_position, min_lcp in reversed(sparse_table):
        can_skip = min_position.take(index, mode="clip") > positions
        length = np.where(
            can_skip, np.minimum(length, min_lcp.take(index, mode="clip")), length
        )
        index = index - can_skip * stride
    return length, index


def _child_position(
    zeros_before: np.ndarray, index: np.ndarray, go_right: np.ndarray
) -> np.ndarray:
    return np.where(
        go_right, zeros_before[-1] + index - zeros_before[index], zeros_before[index]
    )
