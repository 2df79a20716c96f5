"""Suffix merge sort with logarithmic-time comparisons.

A binary search over polynomial prefix hashes finds the longest common prefix (LCP) of two suffixes, and the next
symbol determines their order. The result is verified against the actual symbols; if a hash collision corrupted the
order, the sort is retried with another base. All merges at one level are vectorized together.
"""

from itertools import count
from typing import NamedTuple

import numpy as np

from shelfgap.llm.ragged import run_start_mask

MODULUS = (1 << 31) - 1


class SuffixArray(NamedTuple):
    """Suffix indices in sorted order, and the LCP length of each suffix with its predecessor.

    The LCP length is -1 for the first suffix of a group.
    """

    order: np.ndarray
    common: np.ndarray

    def classes(self, prefix_length: int) -> np.ndarray:
        """Return a class ID per suffix, shared by suffixes in a group whose first ``prefix_length`` symbols match."""
        class_ids = np.empty_like(self.order)
        class_ids[self.order] = np.cumsum(self.common < prefix_length)
        return class_ids


def suffix_symbols(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return one row per suffix, truncated to its length: byte values plus one, padded with at least one zero."""
    width = lengths.max() + 1
    shifted = np.concatenate((data + np.int16(1), np.zeros(width, np.int16)))
    symbols = np.lib.stride_tricks.sliding_window_view(shifted, width)[starts]
    symbols *= np.arange(width) < lengths[:, None]
    return symbols


def sort_suffixes(
    symbols: np.ndarray, groups: np.ndarray, modulus: int = MODULUS
) -> SuffixArray:
    """Sort the rows of ``suffix_symbols`` within each contiguous run of equal ``groups`` values."""
    is_first = run_start_mask(groups)
    for attempt in count():
        base = int(np.random.default_rng(attempt).integers(2, modulus))
        order = _merge_sort(_HashedSuffixes(symbols, base, modulus), is_first)
        sorted_symbols = symbols[order]
        is_mismatch = sorted_symbols[1:] != sorted_symbols[:-1]
        is_mismatch[:, -1] = True
        lcp = is_mismatch.argmax(axis=1)
        pair_indices = np.arange(len(order) - 1)
        is_sorted = is_first[1:] | (
            sorted_symbols[pair_indices, lcp] <= sorted_symbols[pair_indices + 1, lcp]
        )
        # Inconsistent comparisons can also assign two suffixes to the same position.
        if is_sorted.all() and np.bincount(order).max() == 1:
            return SuffixArray(order, np.where(is_first, -1, np.insert(lcp, 0, 0)))


class _HashedSuffixes:
    def __init__(self, symbols: np.ndarray, base: int, modulus: int):
        self.width = symbols.shape[1]
        # The sums fit in 64 bits without modular reduction, and skipping it gives fewer collisions.
        hashes = symbols * np.array(
            [pow(base, exponent, modulus) for exponent in range(self.width)], np.int64
        )
        self.symbols = symbols.ravel()
        self.hashes = np.cumsum(hashes, axis=1, out=hashes).ravel()

    def compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffixes pairwise: negative if ``left`` sorts first, zero if equal, positive otherwise."""
        left = left * self.width
        right = right * self.width
        lcp, max_lcp = np.zeros_like(left), self.width - 1
        for bit in reversed(range(max_lcp.bit_length())):
            candidate = np.minimum(lcp + (1 << bit), max_lcp)
            lcp = np.where(
                self.hashes[left + candidate - 1] == self.hashes[right + candidate - 1],
                candidate,
                lcp,
            )
        return self.symbols[left + lcp] - self.symbols[right + lcp]


def _merge_sort(suffixes: _HashedSuffixes, is_first: np.ndarray) -> np.ndarray:
    """Run a bottom-up merge sort, using binary search to find each suffix's position in the other half."""
    positions = np.arange(len(is_first))
    first_indices = np.flatnonzero(is_first)
    sizes = np.diff(first_indices, append=len(positions))
    group_start = np.repeat(first_indices, sizes)
    group_end = np.repeat(first_indices + sizes, sizes)
    order, width = positions.copy(), 1
    while width < sizes.max():
        left = positions - (positions - group_start) % (2 * width)
        middle = np.minimum(left + width, group_end)
        right = np.minimum(left + 2 * width, group_end)
        is_right = positions >= middle
        low = np.where(is_right, left, middle)
        high = np.where(is_right, middle, right)
        while len(active := np.flatnonzero(low < high)):
            probe = (low[active] + high[active]) // 2
            sorts_after = (
                suffixes.compare(order[active], order[probe]) + is_right[active] > 0
            )
            low[active[sorts_after]], high[active[~sorts_after]] = (
                probe[sorts_after] + 1,
                probe[~sorts_after],
            )
        order[positions + low - middle] = order.copy()
        width *= 2
    return order
