"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), for the items of a single task.

Large items are rounded up to a few sizes, so the optimal mix of bin configurations is a small linear program.
The actual items then replace the rounded ones, and the remaining items are packed by best-fit decreasing.
"""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict

import numpy as np

_TOLERANCE = 1e-9
# Every LP basis is a feasible packing, so stopping a stalled search may use extra bins but never drops items.
PIVOTS_PER_SIZE = 40


def assign_bins(
    lengths: np.ndarray, capacity: int, groups: int, small_share: float
) -> np.ndarray:
    """Return a zero-based bin index for each item. Items up to ``small_share`` of the capacity count as small."""
    large_items = np.flatnonzero(
        (lengths > small_share * capacity) & (lengths < capacity)
    )
    sizes, demands = round_up_by_group(lengths[large_items], groups)
    configurations, bin_counts = solve_configurations(sizes, demands, capacity)
    plan = [
        (np.repeat(sizes, configuration)[::-1].tolist(), int(bin_count + 1e-6))
        for configuration, bin_count in zip(configurations, bin_counts)
    ]
    bin_ids = np.full(len(lengths), -1)
    remaining_capacities = _fill_planned_slots(
        sorted(plan, reverse=True),
        _SizeIndexedPool(lengths[large_items].tolist(), large_items.tolist()),
        capacity,
        bin_ids,
    )
    _best_fit_decreasing(lengths, remaining_capacities, capacity, bin_ids)
    return bin_ids


def round_up_by_group(
    lengths: np.ndarray, groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split the sorted lengths into equal-count groups and return the distinct group maxima with their item counts."""
    sorted_lengths = np.sort(lengths)[::-1]
    group_size = max(1, -(-len(lengths) // groups))
    return np.unique(
        sorted_lengths[np.arange(len(lengths)) // group_size * group_size],
        return_counts=True,
    )


def solve_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the configurations (items per size) and fractional bin counts that meet demand with the fewest bins.

    Uses the simplex method with column generation (Gilmore and Gomory, 1961).
    """
    configurations = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    bin_counts = basis_inverse @ demands
    for _ in range(PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = basis_inverse.sum(axis=0)
        entering = _solve_pricing_knapsack(sizes, dual_prices, capacity)
        if entering @ dual_prices <= 1 + 1e-6:
            break
        direction = basis_inverse @ entering
        eligible_rows = np.flatnonzero(direction > _TOLERANCE)
        leaving = eligible_rows[
            np.argmin(bin_counts[eligible_rows] / direction[eligible_rows])
        ]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        basis_inverse[leaving], configurations[leaving] = pivot_row, entering
        bin_counts = np.maximum(basis_inverse @ demands, 0)
    return configurations, bin_counts


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack, vectorizing over capacities that differ by less than the smallest size."""
    step, padding = sizes[0], sizes[-1]
    best_values = np.concatenate((np.full(padding, -np.inf), np.zeros(capacity + step)))
    windows = np.lib.stride_tricks.sliding_window_view(best_values, step)
    for pos in range(padding + step, padding + capacity + 1, step):
        best_values[pos : pos + step] = (
            windows[pos - sizes] + dual_prices[:, None]
        ).max(axis=0, initial=0)

    configuration = np.zeros(len(sizes), np.int64)
    pos = padding + capacity
    while best_values[pos] > _TOLERANCE:
        size_idx = np.argmax(best_values[pos - sizes] + dual_prices)
        configuration[size_idx] += 1
        pos -= sizes[size_idx]
    return configuration


class _SizeIndexedPool:
    """A pool of ids indexed by size that supports popping the entry closest to a size limit."""

    def __init__(self, sizes: list[int], entry_ids: list[int]):
        self.sizes: list[int] = []
        self.things: dict[int, list[int]] = defaultdict(list)
        for size, entry_id in zip(sizes, entry_ids):
            self.add(size, entry_id)

    def add(self, size: int, entry_id: int) -> None:
        if not self.things[size]:
            insort(self.sizes, size)
        self.things[size].append(entry_id)

    def take_at_most(self, limit: int) -> tuple[int, int] | None:
        return self._take(bisect_right(self.sizes, limit) - 1)

    def take_at_least(self, limit: int) -> tuple[int, int] | None:
        return self._take(bisect_left(self.sizes, limit))

    def _take(self, size_idx: int) -> tuple[int, int] | None:
        if not 0 <= size_idx < len(self.sizes):
            return None
        size = self.sizes[size_idx]
        entry_id = self.things[size].pop()
        if not self.things[size]:
            del self.sizes[size_idx]
        return size, entry_id


def _fill_planned_slots(
    plan: list[tuple[list[int], int]],
    items: _SizeIndexedPool,
    capacity: int,
    bin_ids: np.ndarray,
) -> list[int]:
    """Fill the planned slots with actual items and return the remaining capacity of each bin.

    Each slot takes the longest item that leaves room for the bin's other slots, recovering space lost to rounding.
    """
    remaining_capacities: list[int] = []
    for slot_sizes, bin_count in plan:
        for _ in range(bin_count):
            slack = capacity - sum(slot_sizes)
            for slot_size in slot_sizes:
                slack += slot_size
                if entry := items.take_at_most(slack):
                    length, item = entry
                    bin_ids[item] = len(remaining_capacities)
                    slack -= length
            if slack < capacity:
                remaining_capacities.append(slack)
    return remaining_capacities


def _best_fit_decreasing(
    lengths: np.ndarray,
    remaining_capacities: list[int],
    capacity: int,
    bin_ids: np.ndarray,
) -> None:
    """Place each unassigned item, longest first, in the bin where it leaves the least remaining capacity."""
    open_bins = _SizeIndexedPool(
        remaining_capacities, list(range(len(remaining_capacities)))
    )
    n_bins = len(remaining_capacities)
    unassigned = np.flatnonzero(bin_ids < 0)
    unassigned = unassigned[np.argsort(-lengths[unassigned], kind="stable")]
    for item, length in zip(unassigned.tolist(), lengths[unassigned].tolist()):
        remaining_capacity, bin_id = open_bins.take_at_least(length) or (
            capacity,
            n_bins,
        )
        n_bins = max(n_bins, bin_id + 1)
        bin_ids[item] = bin_id
        open_bins.add(remaining_capacity - length, bin_id)
