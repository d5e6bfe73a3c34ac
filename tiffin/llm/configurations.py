"""Bin packing of a length histogram using the configuration linear program (LP).

A configuration is one way to fill a sequence. The LP chooses how often to use each one so that
the demand for every length is covered by the fewest sequences. It is solved by multiplicative
weights (Garg and Könemann, 2007): each length has a price, and each step solves a knapsack for
the highest-priced configuration, increases its usage and lowers the prices of its lengths. Time
and memory depend on the capacity, not on the number of items in the histogram.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np

# The (length, item count) pairs that make up one sequence.
Configuration = tuple[tuple[int, int], ...]

# Each step covers this fraction of the demand for the bottleneck length in its configuration.
_STEP_SIZE = 1 / 6

# Exponential decay rate of a length's price as its demand is covered.
_DECAY = 0.05

# Between epochs, a length's price is multiplied by exp(_RISE * mean shortfall per item).
_EPOCHS, _RISE = 3, 1.0

# Number of lengths, ranked by price per token, that the knapsack may combine freely.
_CORE_LENGTHS = 12

# Stop early once a plan is within this relative gap of the lower bound on sequence count.
_TOLERANCE = 0.0005

# Scale factors to try on the fractional solution before rounding it down.
_SCALE_FACTORS = (1.0, 0.97, 0.9, 0.75, 0.5, 0.25)


def solve_bounded_knapsack(
    prices: np.ndarray, limits: np.ndarray, core: int
) -> Configuration:
    """Solve the bounded knapsack by dynamic programming. Both arrays are indexed by length.

    Returns the best configuration made of the `core` lengths with the highest price per
    token and at most one item of any other length.
    """
    capacity = len(prices) - 1
    lengths = np.flatnonzero(limits)[::-1]
    lengths = lengths[np.argsort(-prices[lengths] / lengths, kind="stable")]
    best_values, choices = np.zeros(capacity + 1), []
    for length in lengths[:core].tolist():
        remaining = min(int(limits[length]), capacity // length)
        copies = 1
        while remaining:
            size = copies * length
            candidate_values = best_values[:-size] + copies * prices[length]
            choices.append((length, copies, candidate_values > best_values[size:]))
            np.maximum(best_values[size:], candidate_values, out=best_values[size:])
            remaining -= copies
            copies = min(2 * copies, remaining)

    non_core = np.append(lengths[core:], 0)
    extra_length = int(
        non_core[np.argmax(prices[non_core] + best_values[capacity - non_core])]
    )
    selected = Counter([extra_length] if extra_length else [])
    slack = capacity - extra_length
    for length, copies, improved in reversed(choices):
        if slack >= copies * length and improved[slack - copies * length]:
            selected[length] += copies
            slack -= copies * length
    return tuple(sorted(selected.items(), reverse=True))


def _cover_demand(
    demand: np.ndarray, initial_prices: np.ndarray
) -> dict[Configuration, float]:
    prices = initial_prices.copy()
    uncovered = demand.copy()
    solution = defaultdict(float)
    while (limits := np.ceil(uncovered - 1e-3).clip(0)).any():
        configuration = solve_bounded_knapsack(prices, limits, _CORE_LENGTHS)
        lengths, copies = np.array(configuration).T
        step = max(_STEP_SIZE * (demand[lengths] / copies).min(), 1.0)
        step = min(step, (uncovered[lengths] / copies).min())
        solution[configuration] += step
        uncovered[lengths] -= step * copies
        prices[lengths] *= np.exp(-_DECAY * step * copies / demand[lengths])
    return solution


def generate_fractional_packings(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[dict[Configuration, float]]:
    """Yield one solution per epoch, mapping each configuration to its fractional usage count.

    Lengths that ended up in inefficient configurations start the next epoch at a higher price,
    so they are packed while complementary lengths are still available.
    """
    demand = np.zeros(capacity + 1)
    prices = np.arange(capacity + 1) / capacity
    demand[list(histogram)] = list(histogram.values())
    for _ in range(_EPOCHS):
        solution = _cover_demand(demand, prices)
        yield solution
        shortfall = np.zeros(capacity + 1)
        for configuration, usage in solution.items():
            lengths, copies = np.array(configuration).T
            shortfall[lengths] += usage * copies * (1 - prices[lengths] @ copies)
        prices *= np.exp(_RISE * shortfall / demand.clip(1))


def _total_tokens(configuration: Configuration) -> int:
    return sum(length * copies for length, copies in configuration)


def best_fit_decreasing(
    plan: Mapping[Configuration, int], histogram: Mapping[int, int], capacity: int
) -> Counter[Configuration]:
    """Add items to a plan, longest first, placing each in the fullest sequence that fits it.

    Identical sequences are filled in bulk, so the counts can be arbitrarily large.
    """
    bins_by_slack = defaultdict(list)
    sorted_slacks = []

    def add_bins(configuration: Configuration, slack: int, count: int) -> None:
        if count:
            if not bins_by_slack[slack]:
                insort(sorted_slacks, slack)
            bins_by_slack[slack].append((configuration, count))

    for configuration, count in plan.items():
        add_bins(configuration, capacity - _total_tokens(configuration), count)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            index = bisect_left(sorted_slacks, length)
            if index == len(sorted_slacks):
                slack, configuration, count = capacity, (), remaining
            else:
                slack = sorted_slacks[index]
                configuration, count = bins_by_slack[slack].pop()
                if not bins_by_slack[slack]:
                    del sorted_slacks[index]
            copies = min(slack // length, remaining)
            num_filled = min(count, remaining // copies)
            add_bins(
                (*configuration, (length, copies)), slack - copies * length, num_filled
            )
            if configuration:
                add_bins(configuration, slack, count - num_filled)
            remaining -= num_filled * copies

    packed = Counter()
    for bins in bins_by_slack.values():
        for configuration, count in bins:
            packed[configuration] += count
    return packed


def _round_solution(
    solution: Mapping[Configuration, float],
    scale: float,
    histogram: Mapping[int, int],
    capacity: int,
) -> Counter[Configuration]:
    plan, remaining = {}, dict(histogram)
    for configuration in sorted(solution, key=_total_tokens, reverse=True):
        available = min(remaining[length] // copies for length, copies in configuration)
        plan[configuration] = min(int(scale * solution[configuration]), available)
        for length, copies in configuration:
            remaining[length] -= plan[configuration] * copies
    return best_fit_decreasing(plan, remaining, capacity)


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Counter[Configuration]:
    """Return integer configuration counts that pack exactly the items in the histogram.

    Each fractional solution is scaled and rounded down, then best-fit decreasing packs the
    remaining items. The plan with the fewest sequences is returned.
    """
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    lower_bound = -(-_total_tokens(tuple(histogram.items())) // capacity)
    plans = []
    for solution in generate_fractional_packings(histogram, capacity):
        plans += [
            _round_solution(solution, scale, histogram, capacity)
            for scale in _SCALE_FACTORS
        ]
        if min(map(Counter.total, plans)) <= lower_bound * (1 + _TOLERANCE):
            break
    return min(plans, key=Counter.total)
