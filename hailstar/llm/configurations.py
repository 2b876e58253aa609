"""Bin packing on a histogram of lengths, using the configuration linear program (LP).

A configuration is a multiset of lengths that fits in one bin. The LP minimizes the number of bins
needed to cover the histogram, allowing fractional counts of each configuration. Its size depends
only on the bin capacity, not on the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from itertools import takewhile
from math import ceil

import numpy as np

Configuration = tuple[int, ...]

# Each sweep covers the histogram once, warm-started from the previous sweep's prices. Entries are
# (maximum relative price decrease per step, fraction of a length's demand covered per step).
_SWEEP_SCHEDULE = ((0.1, 0.1), (0.03, 0.1), (0.01, 0.05), (0.002, 0.05))
_COVERAGE_THRESHOLD = 2.0
_ROUNDING_PASSES = 2


def best_configurations(prices: np.ndarray) -> list[tuple[float, Configuration]]:
    """Return the highest-value configuration containing each priced length, by descending value.

    ``prices`` is indexed by length up to the capacity. All lengths share one unbounded knapsack
    table.
    """
    capacity = len(prices) - 1
    best_values = np.zeros(capacity + 1)
    best_contents = [()]
    for size in range(1, capacity + 1):
        candidate_values = prices[1 : size + 1] + best_values[size - 1 :: -1]
        length = int(candidate_values.argmax()) + 1
        best_values[size] = candidate_values[length - 1]
        best_contents.append(
            best_contents[size - length] + ((length,) if prices[length] else ())
        )
    configuration_values = {
        tuple(sorted((length, *best_contents[capacity - length]), reverse=True)): float(
            prices[length] + best_values[capacity - length]
        )
        for length in np.flatnonzero(prices).tolist()
    }
    return sorted(
        ((value, lengths) for lengths, value in configuration_values.items()),
        reverse=True,
    )


def _sweep(
    demand: Mapping[int, int], prices: list[float], price_decay: float, step_size: float
) -> Counter:
    """Select configurations until they cover the demand's volume, lowering ``prices`` in place.

    Lengths that reach the coverage threshold are excluded, which bounds the number of steps
    regardless of the item counts.
    """
    remaining_volume = sum(length * count for length, count in demand.items())
    fractional_counts = Counter()
    remaining_coverage = [_COVERAGE_THRESHOLD] * len(prices)
    while remaining_volume > 0:
        candidates = best_configurations(
            np.where(np.array(remaining_coverage) > 0, prices, 0)
        )
        min_value = candidates[0][0] * (1 - price_decay)
        for _, lengths in takewhile(
            lambda candidate: candidate[0] >= min_value, candidates
        ):
            if sum(prices[length] for length in lengths) >= min_value:
                length_counts = Counter(lengths)
                max_bins = min(
                    demand[length] / count for length, count in length_counts.items()
                )
                fractional_counts[lengths] += step_size * max_bins
                remaining_volume -= step_size * max_bins * sum(lengths)
                for length, count in length_counts.items():
                    demand_fraction = max_bins * count / demand[length]
                    prices[length] *= 1 - price_decay * demand_fraction
                    remaining_coverage[length] -= step_size * demand_fraction
    return fractional_counts


def solve_relaxation(demand: Mapping[int, int], capacity: int) -> Counter:
    """Return fractional configuration counts that nearly cover ``demand`` with the fewest bins.

    Uses multiplicative weights: each length has a price, initialized to its size. Each step adds a
    small amount of a near-maximum-value configuration and lowers the prices of its lengths in
    proportion to the demand covered. Lengths that are hard to pack therefore keep high prices.
    """
    prices = [
        float(length) if length in demand else 0.0 for length in range(capacity + 1)
    ]
    for price_decay, step_size in _SWEEP_SCHEDULE:
        fractional_counts = _sweep(demand, prices, price_decay, step_size)
    return fractional_counts


def _best_fit(
    bins: Mapping[Configuration, int], remaining: Mapping[int, int], capacity: int
) -> Counter:
    """Pack the ``remaining`` items by best-fit decreasing, opening new bins as needed."""
    bin_groups = sorted(
        (capacity - sum(lengths), lengths, count) for lengths, count in bins.items()
    )
    for length, num_unpacked in sorted(remaining.items(), reverse=True):
        while num_unpacked:
            index = bisect_left(bin_groups, (length,))
            free_space, lengths, count = (
                bin_groups.pop(index)
                if index < len(bin_groups)
                else (capacity, (), num_unpacked)
            )
            items_per_bin = min(free_space // length, num_unpacked)
            bins_used = min(count, num_unpacked // items_per_bin)
            num_unpacked -= items_per_bin * bins_used
            insort(
                bin_groups,
                (
                    free_space - items_per_bin * length,
                    lengths + (length,) * items_per_bin,
                    bins_used,
                ),
            )
            if lengths and bins_used < count:
                insort(bin_groups, (free_space, lengths, count - bins_used))
    packed = Counter()
    for _, lengths, count in bin_groups:
        packed[tuple(sorted(lengths, reverse=True))] += count
    return packed


def plan_bins(histogram: Mapping[int, int], capacity: int) -> dict[Configuration, int]:
    """Return the number of bins per configuration, such that each item is packed exactly once.

    The LP relaxation's counts are rounded up, largest first, and capped by the available items.
    The LP is then re-solved for the remaining items, and any leftovers are packed by best fit.
    """
    if any(not 1 <= length <= capacity for length in histogram):
        raise ValueError(f"Lengths must be from 1 to {capacity}")
    remaining, bins = +Counter(histogram), Counter()
    for _ in range(_ROUNDING_PASSES):
        for lengths, fractional_count in solve_relaxation(
            remaining, capacity
        ).most_common():
            length_counts = Counter(lengths)
            count = min(
                ceil(fractional_count),
                *(
                    remaining[length] // items_per_bin
                    for length, items_per_bin in length_counts.items()
                ),
            )
            bins[lengths] += count
            remaining.subtract(
                {
                    length: count * items_per_bin
                    for length, items_per_bin in length_counts.items()
                }
            )
        remaining = +remaining
    return _best_fit(+bins, remaining, capacity)
