"""Suffix mergesort that compares polynomial prefix hashes instead of bytes.

A binary search over prefix hashes finds the longest common prefix (LCP) of two suffixes, and the
next symbol determines their order, so a comparison takes logarithmic time. The result is verified
against the actual symbols.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np

from curbline.functions.runs import enumerate_runs

_PRIME = 2**31 - 1


@dataclass(frozen=True)
class SuffixArray:
    """Sorted suffix indices (`order`) and their LCP array (`shares`).

    Each LCP is relative to the previous suffix in the group, and is -1 for the first in a group.
    """

    order: np.ndarray
    shares: np.ndarray

    def classes(self, prefix_len: int) -> np.ndarray:
        """Return class ids, equal for suffixes in a group that share their first `prefix_len` symbols."""
        class_ids = np.empty(len(self.order), np.int64)
        class_ids[self.order] = np.cumsum(self.shares < prefix_len)
        return class_ids


def sort_suffixes(
    symbols: np.ndarray, sizes: np.ndarray, modulus: int = _PRIME
) -> SuffixArray:
    """Sort the suffixes within each group, retrying with a new base on a hash collision.

    Args:
        symbols: One row of positive symbols per suffix, padded with at least one zero.
        sizes: The number of consecutive rows in each group.
    """
    group_ids, positions = enumerate_runs(sizes)
    non_first_idx = np.flatnonzero(positions > 0)
    for attempt in count():
        base = int(np.random.default_rng(attempt).integers(2, modulus))
        suffixes = _Hashed.of(symbols, base, modulus)
        order = _mergesort(suffixes, positions, sizes[group_ids])
        previous = order[non_first_idx - 1]
        current = order[non_first_idx]
        lcp = np.full(len(order), -1)
        lcp[non_first_idx] = suffixes.common_extension(previous, current)
        if _verified(symbols[previous], symbols[current], lcp[non_first_idx]):
            return SuffixArray(order, lcp)


@dataclass(frozen=True)
class _Hashed:
    """`prefixes[i, n]` is the polynomial hash of the first `n` symbols of suffix `i`."""

    symbols: np.ndarray
    prefixes: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray, base: int, modulus: int) -> "_Hashed":
        powers = np.array(
            [pow(base, n, modulus) for n in range(symbols.shape[1] - 1)], np.int64
        )
        prefix_sums = np.zeros(symbols.shape, np.int64)
        np.cumsum(symbols[:, :-1] * powers, axis=1, out=prefix_sums[:, 1:])
        return cls(
            symbols,
            np.remainder(prefix_sums, modulus, out=prefix_sums).astype(np.int32),
        )

    def common_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair of suffixes, based on their prefix hashes."""
        width = self.symbols.shape[1]
        prefixes = self.prefixes.ravel()
        offset_a = a * width
        offset_b = b * width
        lcp = np.zeros(len(a), np.int64)
        for bit in reversed(range((width - 1).bit_length())):
            candidate = np.minimum(lcp + (1 << bit), width - 1)
            lcp = np.where(
                prefixes[offset_a + candidate] == prefixes[offset_b + candidate],
                candidate,
                lcp,
            )
        return lcp

    def precedes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        lcp = self.common_extension(a, b)
        next_a = self.symbols[a, lcp]
        next_b = self.symbols[b, lcp]
        return np.where(next_a == next_b, a < b, next_a < next_b)


def _mergesort(
    suffixes: _Hashed, place: np.ndarray, group_size: np.ndarray
) -> np.ndarray:
    """Run a bottom-up mergesort, vectorising each level's merges across all groups.

    Each suffix of a right run is ranked within the left run by binary search. The left run's
    suffixes then fill the remaining positions.
    """
    order, run_len = np.arange(len(place)), 1
    while run_len < group_size.max(initial=0):
        right = np.flatnonzero(place // run_len % 2 == 1)
        left_start = right - place[right] % run_len - run_len
        low = left_start.copy()
        high = left_start + run_len
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_less = suffixes.precedes(order[middle], order[right[active]])
            low[active[is_less]], high[active[~is_less]] = (
                middle[is_less] + 1,
                middle[~is_less],
            )
        # Ranks only decrease within a run on a hash collision; this keeps the result a permutation.
        target = np.maximum.accumulate(low) + place[right] % run_len
        merged = np.full(len(order), -1)
        merged[target] = order[right]
        merged[merged < 0] = np.delete(order, right)
        order, run_len = merged, 2 * run_len
    return order


def _verified(before: np.ndarray, after: np.ndarray, shares: np.ndarray) -> bool:
    """Check that adjacent suffixes are sorted and that their hash-based LCP lengths are exact."""
    mismatches = before != after
    mismatches[:, -1] = True
    pair_idx = np.arange(len(shares))
    is_sorted = before[pair_idx, shares] <= after[pair_idx, shares]
    return bool((mismatches.argmax(axis=1) == shares).all() and is_sorted.all())
