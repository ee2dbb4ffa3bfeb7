"""Bin packing over a length histogram using the configuration linear program (Gilmore and Gomory, 1961).

A *pattern* is a multiset of lengths that fits in one bin. The LP minimizes the number of bins, allowing fractional
copies of patterns, while covering the demand for every length. Its size depends only on capacity, not on item count.
"""

import warnings
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain

import numpy as np

Pattern = tuple[int, ...]

_UPDATES_PER_PRICING = 100
_LEARNING_RATE = 0.2
# The solver has stalled if this many pricing rounds reduce the gap by less than this fraction of the allowed gap.
_STALL_PRICINGS, _STALL_SHARE = 100, 0.1
# Expressed as fractions of the item count of a pattern's scarcest length.
_ENTERING_SHARE, _LEAVING_SHARE = 0.01, 0.002


@dataclass(frozen=True)
class FractionalPacking:
    """An LP solution: fractional copies per pattern and a lower bound on the number of bins."""

    copies: dict[Pattern, float]
    lower_bound: float


def solve_packing_lp(
    histogram: Mapping[int, int],
    capacity: int,
    tolerance: float = 1e-3,
    max_pricings: int | None = None,
) -> FractionalPacking:
    """Solve the LP with multiplicative weights, to within ``tolerance`` or one bin of its lower bound.

    Each length has a weight that increases while the length is under-covered and decreases while it is over-covered.
    Each pattern's copies are scaled by the total weight of its items, so patterns whose value is below the cost of
    one bin decay. Between updates, a knapsack pricing step generates new patterns and a lower bound. The pattern pool
    is initialized with best-fit decreasing.

    Pricing continues while it reduces the optimality gap. If it stalls or reaches ``max_pricings`` before converging,
    a warning reports the gap and the best solution so far is returned. This may use extra bins but never drops items.
    """
    demand = np.zeros(capacity + 1)
    demand[list(histogram)] = list(histogram.values())
    weights = (demand > 0) * np.arange(capacity + 1) / capacity
    pool, lower_bound = pack_best_fit(histogram, capacity, {}), float(weights @ demand)
    best_pool = pool
    min_bins = np.inf
    best_fit_bins = sum(pool.values())
    previous_gap = np.inf
    mean_weights = np.zeros_like(weights)

    def get_allowed_gap() -> float:
        return max(1, lower_bound * tolerance)

    n_pricings, stalled = 0, False
    while min(min_bins, best_fit_bins) - lower_bound > get_allowed_gap():
        if stalled or n_pricings == max_pricings:
            status = f"{min(min_bins, best_fit_bins):.1f} bins against a lower bound of {lower_bound:.1f}"
            warnings.warn(
                f"the gap was still open after {n_pricings} pricings: {status}",
                stacklevel=2,
            )
            break
        candidates, max_value = _price_patterns(weights)
        lower_bound = max(lower_bound, float(weights @ demand) / max_value)
        entering = {
            pattern: _ENTERING_SHARE * _max_copies(pattern, histogram)
            for pattern in candidates
        }
        pool, weights, n_bins = _update_weights(entering | pool, weights, demand)
        if n_bins < min_bins:
            best_pool, min_bins = pool, n_bins
        n_pricings = n_pricings + 1
        mean_weights = mean_weights + weights / _STALL_PRICINGS
        if n_pricings % _STALL_PRICINGS == 0:
            # Weights may oscillate around the optimum, in which case their mean gives a tighter bound than any iterate.
            lower_bound = max(
                lower_bound,
                float(mean_weights @ demand) / _price_patterns(mean_weights)[1],
            )
            stalled = (
                min_bins - lower_bound
                >= previous_gap - _STALL_SHARE * get_allowed_gap()
            )
            previous_gap = min_bins - lower_bound
            mean_weights = np.zeros_like(weights)
    return FractionalPacking(best_pool, lower_bound)


def round_packing(
    packing: FractionalPacking, histogram: Mapping[int, int], capacity: int
) -> dict[Pattern, int]:
    """Round a fractional packing to integer pattern counts that cover the histogram exactly.

    Rounded counts are capped by the remaining items. Leftover items are packed into free space and new bins with
    best-fit decreasing. If best-fit decreasing alone uses fewer bins, its packing is returned instead.
    """
    remaining, bins = Counter(histogram), {}
    for pattern, copies in sorted(packing.copies.items(), key=lambda entry: -entry[1]):
        if rounded_copies := min(round(copies), int(_max_copies(pattern, remaining))):
            bins[pattern] = rounded_copies
            for length in pattern:
                remaining[length] -= rounded_copies
    packings = pack_best_fit(+remaining, capacity, bins), pack_best_fit(
        histogram, capacity, {}
    )
    return min(packings, key=lambda patterns: sum(patterns.values()))


def pack_best_fit(
    histogram: Mapping[int, int], capacity: int, bins: Mapping[Pattern, int]
) -> dict[Pattern, int]:
    """Pack items with best-fit decreasing, starting from the given ``bins``. Identical bins are filled as a group."""
    groups = sorted(
        (capacity - sum(pattern), pattern, copies) for pattern, copies in bins.items()
    )
    groups.append((capacity, (), sum(histogram.values())))
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            free_space, pattern, copies = groups.pop(bisect_left(groups, (length,)))
            items_per_bin = min(free_space // length, count)
            n_filled = min(copies, count // items_per_bin)
            insort(
                groups,
                (
                    free_space - items_per_bin * length,
                    pattern + (length,) * items_per_bin,
                    n_filled,
                ),
            )
            if n_filled < copies:
                insort(groups, (free_space, pattern, copies - n_filled))
            count -= items_per_bin * n_filled
    pattern_counts = Counter()
    for _, pattern, copies in groups:
        pattern_counts[_canonicalize_pattern(pattern)] += copies
    del pattern_counts[()]
    return dict(pattern_counts)


def _price_patterns(weights: np.ndarray) -> tuple[list[Pattern], float]:
    """Solve the knapsack pricing problem.

    Returns the best pattern containing each length, if its value is at least 1, and the maximum value of any pattern.
    """
    capacity = len(weights) - 1
    values, patterns = np.zeros(capacity + 1), [()]
    for size in range(1, capacity + 1):
        candidate_values = weights[size:0:-1] + values[:size]
        remainder = int(candidate_values.argmax())
        values[size] = candidate_values[remainder]
        patterns.append(
            (size - remainder, *patterns[remainder])
            if weights[size - remainder]
            else patterns[remainder]
        )
    eligible = np.flatnonzero((weights > 0) & (weights + values[::-1] >= 1 - 1e-9))
    return [
        _canonicalize_pattern((length, *patterns[capacity - length]))
        for length in eligible.tolist()
    ], float(values[-1])


def _update_weights(
    pool: Mapping[Pattern, float], weights: np.ndarray, demand: np.ndarray
) -> tuple[dict[Pattern, float], np.ndarray, float]:
    """Update copies and weights; return the active patterns, the weights and the bin count needed to cover demand."""
    sizes = list(map(len, pool))
    entries = np.repeat(np.arange(len(pool)), sizes) * len(demand) + np.fromiter(
        chain.from_iterable(pool), int
    )
    entries, counts = np.unique(entries, return_counts=True)
    pattern_ids, lengths = np.divmod(entries, len(demand))
    copies = np.array(list(pool.values()), float)

    def compute_coverage() -> np.ndarray:
        return np.bincount(lengths, counts * copies[pattern_ids], len(demand)).clip(
            1e-9
        )

    for _ in range(_UPDATES_PER_PRICING):
        demand_ratio = demand / compute_coverage()
        weights = weights * demand_ratio**_LEARNING_RATE
        copies = copies * np.bincount(
            pattern_ids, counts * (weights * demand_ratio)[lengths]
        )
    coverage = compute_coverage()
    is_active = (
        np.bincount(
            pattern_ids,
            counts * copies[pattern_ids] / coverage[lengths] > _LEAVING_SHARE,
        )
        > 0
    )
    items_per_bin = (len(demand) - 1) // np.arange(len(demand)).clip(1)
    n_bins = copies.sum() + ((demand - coverage).clip(0) / items_per_bin).sum()
    return (
        {
            pattern: n
            for pattern, n, active in zip(pool, copies.tolist(), is_active)
            if active
        },
        weights,
        float(n_bins),
    )


def _max_copies(pattern: Pattern, histogram: Mapping[int, int]) -> float:
    """Return the maximum fractional number of copies of ``pattern`` that the available items can fill."""
    return min(histogram[length] / count for length, count in Counter(pattern).items())


def _canonicalize_pattern(lengths: Pattern) -> Pattern:
    return tuple(sorted(lengths, reverse=True))
