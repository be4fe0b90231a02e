"""Bin-packing planner based on linear grouping (Fernandez de la Vega and Lueker, 1981).

The plan is built from a histogram of piece lengths, and identical bins are processed as a group.
Planning time and plan size therefore depend on the capacity rather than the number of pieces.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-9
_PIVOTS_PER_SIZE = 50


class Bins(NamedTuple):
    """A group of `count` identical bins, each with pieces of `lengths` and `free` capacity left."""

    free: int
    lengths: tuple[int, ...]
    count: int


def plan_bins(
    histogram: Mapping[int, int], capacity: int, n_groups: int, small_share: float
) -> list[Bins]:
    """Assign all pieces to bins, placing those no longer than `small_share * capacity` last."""
    remaining = Counter(histogram)
    large_lengths = sorted(
        length for length in remaining if length > small_share * capacity
    )
    sizes, demands = round_up_in_groups(
        {length: remaining[length] for length in large_lengths}, n_groups
    )
    bins = []
    for slots, count in optimal_configurations(sizes, demands, capacity):
        bins += _fill_slots(slots, count, large_lengths, remaining, capacity)
    return best_fit(bins, remaining, capacity)


def round_up_in_groups(
    histogram: Mapping[int, int], n_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split the sorted pieces into equal-count groups and round lengths up to the group maximum.

    Returns the distinct rounded sizes and the number of pieces of each size.
    """
    lengths = np.array(sorted(histogram), np.int64)
    cumulative_counts = np.cumsum(
        [histogram[length] for length in lengths], dtype=np.int64
    )
    group_ends = np.arange(1, n_groups + 1) * sum(histogram.values()) // n_groups
    group_ends = np.unique(group_ends[group_ends > 0])
    sizes = lengths[np.searchsorted(cumulative_counts, group_ends)]
    is_last = np.diff(sizes, append=0) != 0
    return sizes[is_last], np.diff(group_ends[is_last], prepend=0)


def optimal_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[tuple[int, ...], int]]:
    """Return bin configurations of `sizes` and their counts, minimising the number of bins.

    Solves the linear programme of Gilmore and Gomory (1961) by column generation and rounds the
    solution down. Starting from single-size bins, each pivot brings in the best configuration at
    the current dual prices.
    """
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + _TOLERANCE:
            break
        bin_counts, direction = inverse @ demands, inverse @ entering
        candidates = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidates[np.argmin(bin_counts[candidates] / direction[candidates])]
        pivot_row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        inverse[leaving], basis[:, leaving] = pivot_row, entering

    bin_counts = np.floor(inverse @ demands + _TOLERANCE).astype(np.int64).tolist()
    configurations = [
        tuple(np.repeat(sizes, column)[::-1].tolist()) for column in basis.T
    ]
    return sorted(
        (
            (slots, count)
            for slots, count in zip(configurations, bin_counts)
            if count > 0
        ),
        reverse=True,
    )


def best_fit(
    bins: list[Bins], histogram: Mapping[int, int], capacity: int
) -> list[Bins]:
    """Add pieces by best-fit decreasing: longest first, to the fullest bin that fits or a new one."""
    bins = sorted(bins)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            index = bisect_left(bins, (length,))
            target = bins.pop(index) if index < len(bins) else Bins(capacity, (), count)
            per_bin = min(target.free // length, count)
            n_bins = min(target.count, count // per_bin)
            insort(
                bins,
                Bins(
                    target.free - per_bin * length,
                    target.lengths + (length,) * per_bin,
                    n_bins,
                ),
            )
            if target.lengths and n_bins < target.count:
                insort(bins, target._replace(count=target.count - n_bins))
            count -= per_bin * n_bins
    return bins


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack problem and return the number of items of each size."""
    max_value = np.zeros(capacity + 1)
    for size, price in zip(sizes.tolist(), prices.tolist()):
        while size <= capacity and price > max_value[size]:
            np.maximum(
                max_value[size:], max_value[:-size] + price, out=max_value[size:]
            )
            size, price = 2 * size, 2 * price

    counts = np.zeros(len(sizes), np.int64)
    free = capacity
    while max_value[free] > 0:
        candidates = np.flatnonzero(sizes <= free)
        best = candidates[
            np.argmax(max_value[free - sizes[candidates]] + prices[candidates])
        ]
        counts[best] += 1
        free -= sizes[best]
    return counts


def _fill_slots(
    slots: tuple[int, ...],
    count: int,
    large_lengths: list[int],
    remaining: Counter,
    capacity: int,
) -> list[Bins]:
    """Fill the `slots` of `count` bins, updating `large_lengths` and `remaining` in place.

    Each slot takes the longest piece that fits in its size plus the rounding slack accumulated so
    far. This leaves only shorter pieces for later slots, so those pieces still fit.
    """
    bins = []
    while count:
        free, assigned = capacity - sum(slots), Counter()
        for size in slots:
            free += size
            candidates = (
                large_lengths[i]
                for i in reversed(range(bisect_right(large_lengths, free)))
            )
            if length := next(
                (n for n in candidates if remaining[n] > assigned[n]), None
            ):
                assigned[length] += 1
                free -= length
        if not assigned:
            break
        n_bins = min(
            count,
            *(remaining[length] // per_bin for length, per_bin in assigned.items()),
        )
        bins.append(Bins(free, tuple(assigned.elements()), n_bins))
        count -= n_bins
        for length, per_bin in assigned.items():
            remaining[length] -= per_bin * n_bins
            if not remaining[length]:
                large_lengths.remove(length)
    return bins
