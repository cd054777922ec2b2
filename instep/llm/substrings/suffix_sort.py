"""Mergesort suffixes, finding the longest common prefix (LCP) of each pair by binary search over prefix hashes.

Every step is vectorized, so all merges of the same width run together across all groups.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from instep.llm.batches import expand_counts, find_runs

HASH_BASE = 0x9E3779B97F4A7C15
_VERIFY_CHUNK_SIZE = 1 << 13

# Maps pairs of start offsets to the LCP length of their suffixes in bytes, capped at a limit.
CommonExtension = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class PrefixHashes:
    """Polynomial hashes, modulo 2**64, of all prefixes of a byte array. Any substring hash derives from two of them."""

    def __init__(self, data: np.ndarray, base: int = HASH_BASE):
        self._base = base
        self._powers = _powers(base, len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * self._powers[1:], out=self._sums[1:])

    def of_all(self, length: int) -> np.ndarray:
        """Return the hash of every substring of the given length."""
        shifted = self._sums[length:] - self._sums[:-length]
        return shifted * _powers(pow(self._base, -1, 1 << 64), len(shifted))

    def common_extension(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return each pair's LCP length, up to its limit, in O(log n) steps. A hash collision can overestimate it."""
        lcp = limits.copy()
        mismatched = np.flatnonzero(~self._agree(left, right)(limits))
        hashes_match = self._agree(left[mismatched], right[mismatched])
        limits = limits[mismatched]
        matched_len = 0
        for bit in reversed(range(int(limits.max(initial=0)).bit_length())):
            candidate_len = np.minimum(matched_len + (1 << bit), limits)
            matched_len = np.where(
                hashes_match(candidate_len), candidate_len, matched_len
            )
        lcp[mismatched] = matched_len
        return lcp

    def _agree(
        self, left: np.ndarray, right: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Return a predicate for pairwise hash equality at given lengths. Each side is scaled by the other's power."""
        sums = self._sums
        left_power = self._powers[left]
        right_power = self._powers[right]
        delta = sums[left] * right_power - sums[right] * left_power
        return (
            lambda lengths: sums[left + lengths] * right_power
            - sums[right + lengths] * left_power
            == delta
        )


class SuffixSorter:
    """Sorts suffixes of a byte array, comparing at most ``max_length`` bytes of each."""

    def __init__(self, data: np.ndarray, max_length: int, base: int = HASH_BASE):
        self._data = np.pad(data, (0, max_length + 1))
        self._suffixes = sliding_window_view(self._data, max_length + 1)
        self._hashes = PrefixHashes(data, base)

    def first_equal(
        self, groups: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """For each suffix, return the index of the first suffix in its group that equals it up to the limit.

        The limit must be constant within a group. Adjacent suffixes in the sorted order are compared byte by byte to
        determine equality and verify the order. If a hash collision corrupted the order, the sort is rerun using byte
        comparisons instead of hashes.
        """
        for lcp_fn in (self._hashes.common_extension, self._verified_extension):
            order = self.sort(groups, starts, limits, lcp_fn)
            successors = 1 + np.flatnonzero(groups[order[1:]] == groups[order[:-1]])
            curr = starts[order[successors]]
            prev = starts[order[successors - 1]]
            limit = limits[order[successors]]
            lcp = self._verified_extension(curr, prev, limit)
            if not self._precedes(curr, prev, lcp, limit).any():
                break
        run_starts = np.arange(len(order))
        run_starts[successors[lcp == limit]] = 0
        first_indices = np.empty_like(order)
        first_indices[order] = order[np.maximum.accumulate(run_starts)]
        return first_indices

    def sort(
        self,
        groups: np.ndarray,
        starts: np.ndarray,
        limits: np.ndarray,
        lcp_fn: CommonExtension,
    ) -> np.ndarray:
        """Return the concatenated suffix arrays of all groups, using a stable bottom-up mergesort."""
        order = np.argsort(groups, kind="stable")
        sizes = find_runs(groups[order])[1]
        group, position = expand_counts(sizes)
        unsorted, width = np.arange(len(order)), 1
        while len(unsorted := unsorted[sizes[group[unsorted]] > width]):
            is_right = position[unsorted] & width > 0
            left = unsorted[~is_right]
            right = unsorted[is_right]
            left_start = right - position[right] % width - width
            # Binary search the left run for the rank of each right-run suffix. The left run fills the remaining slots.
            suffix = starts[order[right]]
            limit = limits[order[right]]
            low = np.zeros_like(right)
            high = np.full_like(right, width)
            active = np.arange(len(right))
            while len(active := active[low[active] < high[active]]):
                mid = (low[active] + high[active]) // 2
                pair = suffix[active], starts[order[left_start[active] + mid]]
                is_less = self._precedes(
                    *pair, lcp_fn(*pair, limit[active]), limit[active]
                )
                high[active[is_less]], low[active[~is_less]] = (
                    mid[is_less],
                    mid[~is_less] + 1,
                )
            # Enforce non-decreasing ranks within a run, so the order stays a permutation even after a hash collision.
            ranks = np.maximum.accumulate(left_start + low) - left_start
            targets = right - width + ranks
            is_free = np.ones(len(order), bool)
            is_free[targets] = False
            order[targets], order[unsorted[is_free[unsorted]]] = (
                order[right],
                order[left],
            )
            width *= 2
        return order

    def _precedes(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        return (lcp < limits) & (self._data[left + lcp] < self._data[right + lcp])

    def _verified_extension(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        lcp = np.empty_like(limits)
        for start in range(0, len(left), _VERIFY_CHUNK_SIZE):
            chunk = slice(start, start + _VERIFY_CHUNK_SIZE)
            differs = self._suffixes[left[chunk]] != self._suffixes[right[chunk]]
            differs[:, -1] = True
            lcp[chunk] = np.minimum(differs.argmax(axis=1), limits[chunk])
        return lcp


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)
