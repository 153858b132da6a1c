"""A cutting-stock solver for a histogram of lengths, using column generation (Gilmore and Gomory, 1961).

A pattern specifies how many items of each length share a bin. The linear program minimises the number of bins needed
to cover the histogram. It is solved by the revised simplex method without enumerating patterns: a knapsack subproblem
over the dual prices finds improving ones. Runtime depends on the bin capacity, not on the number of items.
"""

from __future__ import annotations

import bisect
from collections import Counter

import numpy as np

Pattern = tuple[int, ...]

# The LP is considered solved once it is provably within one bin of the optimum, or within this relative gap.
_OPTIMALITY_GAP = 1e-4
_PRICINGS_PER_LENGTH = 2
_PIVOTS_PER_PRICING = 40
_EPSILON = 1e-9


def solve_cutting_stock(demand: dict[int, int], capacity: int) -> dict[Pattern, int]:
    """Return the number of bins to fill with each pattern so that the demand is met exactly.

    A pattern lists its lengths in descending order. The LP solution is rounded down, then up wherever enough items
    remain. The remaining items, fewer than one pattern per length, are packed by best-fit decreasing.
    """
    if not demand:
        return {}
    lengths = np.array(sorted(demand, reverse=True))
    if not 0 < lengths[-1] <= lengths[0] <= capacity:
        raise ValueError("every item must have a length, and fit into a bin")
    remaining = np.array([demand[length] for length in lengths])
    patterns, bin_counts = solve_relaxation(lengths, remaining, capacity)

    plan: Counter[Pattern] = Counter()
    floor_counts = np.floor(bin_counts + 1e-6).astype(np.int64)
    rounded_up = [
        (i, 1)
        for i in np.argsort(floor_counts - bin_counts)
        if bin_counts[i] - floor_counts[i] > 1e-6
    ]
    for i, target_bins in [*enumerate(floor_counts), *rounded_up]:
        pattern = patterns[i]
        n_bins = min(
            target_bins, (remaining[pattern > 0] // pattern[pattern > 0]).min()
        )
        if n_bins > 0:
            plan[tuple(np.repeat(lengths, pattern).tolist())] += int(n_bins)
            remaining -= n_bins * pattern
    return _pack_best_fit_decreasing(
        plan, np.repeat(lengths, remaining).tolist(), capacity
    )


def solve_relaxation(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation, returning the basis patterns (rows of counts per length) and fractional bin counts.

    `lengths` must be in descending order. Every basis meets the demand exactly, so hitting the pivot limit can only
    add padding.
    """
    basis = _first_fit_basis(lengths, demand, capacity)
    lower_bound = lengths @ demand / capacity
    for _ in range(_PRICINGS_PER_LENGTH * len(lengths)):
        candidates = _find_best_patterns(lengths, basis.prices, capacity)
        lower_bound = max(
            lower_bound, basis.prices @ demand / (candidates @ basis.prices).max()
        )
        if basis.uses.sum() - lower_bound <= max(_OPTIMALITY_GAP * lower_bound, 1):
            break
        for _ in range(_PIVOTS_PER_PRICING):
            candidate_values = candidates @ basis.prices
            if candidate_values.max() <= 1 + _EPSILON:
                break
            basis.enter(candidates[candidate_values.argmax()])
    # Apply one step of iterative refinement: with demand in the billions, rounding errors would leave many items over.
    bin_counts = basis.uses + basis.inverse @ (demand - basis.uses @ basis.patterns)
    return basis.patterns, np.maximum(bin_counts, 0)


class _Basis:
    """A simplex basis: as many patterns as lengths, the bin counts (`uses`) that meet demand, and the dual `prices`."""

    def __init__(self, demand: np.ndarray) -> None:
        self.patterns = np.eye(len(demand), dtype=np.int64)
        self.inverse = np.eye(len(demand))
        self.uses = demand.astype(float)
        self.prices = np.ones(len(demand))

    def enter(self, pattern: np.ndarray) -> int:
        """Pivot the pattern into the basis and return the index it replaces, chosen by the minimum ratio test."""
        direction = self.inverse[:, pattern > 0] @ pattern[pattern > 0]
        candidate_rows = np.flatnonzero(direction > 1e-7)
        pivot_index = candidate_rows[
            (
                (self.uses[candidate_rows] + _EPSILON) / direction[candidate_rows]
            ).argmin()
        ]
        step = self.uses[pivot_index] / direction[pivot_index]
        pivot_row = self.inverse[pivot_index] / direction[pivot_index]
        affected_rows = np.flatnonzero(np.abs(direction) > 1e-13)
        self.inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
        self.uses = np.maximum(self.uses - step * direction, 0)
        self.prices = self.prices - (direction.sum() - 1) * pivot_row
        (
            self.inverse[pivot_index],
            self.uses[pivot_index],
            self.patterns[pivot_index],
        ) = (pivot_row, step, pattern)
        return pivot_index


def _first_fit_basis(lengths: np.ndarray, demand: np.ndarray, capacity: int) -> _Basis:
    """Build an initial basis by first-fit decreasing, repeating each pattern until one of its lengths is exhausted."""
    basis = _Basis(demand)
    has_demand = np.ones(len(lengths), bool)
    while has_demand.any():
        pattern = np.zeros(len(lengths), np.int64)
        free_space = capacity
        while len(candidates := np.flatnonzero(has_demand & (lengths <= free_space))):
            pattern[candidates[0]], free_space = divmod(
                free_space, lengths[candidates[0]]
            )
        has_demand[basis.enter(pattern)] = False
    return basis


def _find_best_patterns(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Find the highest-value pattern containing each length, using one shared unbounded knapsack table."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for free_space in range(lengths[-1], capacity + 1):
        start = np.searchsorted(-lengths, -free_space)
        candidate_values = prices[start:] + best_value[free_space - lengths[start:]]
        if candidate_values[best_index := candidate_values.argmax()] > 0:
            best_value[free_space], last_item[free_space] = (
                candidate_values[best_index],
                start + best_index,
            )

    patterns = np.eye(len(lengths))
    remaining_capacities = capacity - lengths
    while len(active_rows := np.flatnonzero(last_item[remaining_capacities] >= 0)):
        items = last_item[remaining_capacities[active_rows]]
        patterns[active_rows, items] += 1
        remaining_capacities[active_rows] -= lengths[items]
    return patterns


def _pack_best_fit_decreasing(
    plan: Counter[Pattern], item_lengths: list[int], capacity: int
) -> dict[Pattern, int]:
    """Pack each item, longest first, into the fullest bin with enough free space, or into a new bin."""
    sorted_patterns = sorted((capacity - sum(pattern), pattern) for pattern in plan)
    for length in item_lengths:
        index = bisect.bisect_left(sorted_patterns, (length, ()))
        free_space, pattern = (
            sorted_patterns[index] if index < len(sorted_patterns) else (capacity, ())
        )
        if pattern:
            plan[pattern] -= 1
            if not plan[pattern]:
                del sorted_patterns[index]
        new_pattern = tuple(sorted((*pattern, length), reverse=True))
        if not plan[new_pattern]:
            bisect.insort(sorted_patterns, (free_space - length, new_pattern))
        plan[new_pattern] += 1
    return {pattern: plan[pattern] for _, pattern in sorted_patterns}
