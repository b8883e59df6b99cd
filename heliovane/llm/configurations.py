"""Bin packing on a histogram of lengths, using the configuration linear program (Gilmore and Gomory, 1961).

A configuration is a multiset of lengths that fits in one sequence. The LP minimizes the number of sequences needed to
cover the demand for every length. Its size depends only on the capacity, not on the number of items in the histogram.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product

import numpy as np

Configuration = tuple[int, ...]

# A candidate configuration is accepted only if its value is at least this fraction of the best value.
_NEAR_BEST_RATIO = 0.99
# Relative increase in the initial per-token price of the longest items.
_LENGTH_BONUS = 0.1


@dataclass(frozen=True)
class PlannerSettings:
    """Tuning parameters for the planner; any values produce a complete, valid plan.

    The LP relaxation runs for about ``steps`` steps at ``learning_rate``. Each exact pricing step is supplemented with
    cheap candidates from groups of ``group_size`` lengths. The least-filled sequences are repacked by an exact search
    of up to ``exact_states`` states.
    """

    steps: int = 2000
    learning_rate: float = 0.01
    group_size: int = 48
    exact_states: int = 20_000


def plan_sequences(
    demand: Mapping[int, int],
    capacity: int,
    settings: PlannerSettings = PlannerSettings(),
) -> Counter[Configuration]:
    """Return the number of sequences to build per configuration so that ``demand`` is met exactly for every length.

    The plan never uses more sequences than best-fit decreasing, and is optimal for small inputs.
    """
    if any(not 0 < length <= capacity for length in demand):
        raise ValueError(f"Lengths must lie between 1 and {capacity}.")
    rounded = round_solution(
        solve_relaxation(demand, capacity, settings), demand, capacity
    )
    return repack_underfilled(rounded, capacity, settings.exact_states)


def solve_relaxation(
    demand: Mapping[int, int],
    capacity: int,
    settings: PlannerSettings = PlannerSettings(),
) -> dict[Configuration, float]:
    """Approximate the LP relaxation by multiplicative weights, returning fractional counts per configuration.

    Every length has a price. Each step adds a small amount of the highest-value configuration and decays the price of
    each length in it according to the fraction of its demand covered; fully covered lengths become inactive (Young,
    "Sequential and Parallel Algorithms for Mixed Packing and Covering", 2001). Initial prices are slightly superlinear
    in length, since long items are the hardest to place. One knapsack over all active lengths finds the best
    configuration. Knapsacks over small groups of lengths cost the same in total, and provide extra steps whenever
    they come close to that best value, which remains an upper bound because prices only decrease.
    """
    lengths = np.array(sorted(demand), dtype=np.int64)
    required = np.array([demand[length] for length in lengths], dtype=np.float64)
    remaining = required.copy()
    prices = lengths * (1 + _LENGTH_BONUS * lengths / capacity)
    step_sizes = required * min(
        len(lengths) / np.clip(required.sum(), 1, settings.steps), 1.0
    )
    solution: dict[Configuration, float] = Counter()
    rng = np.random.default_rng(0)
    while len(active := np.flatnonzero(remaining > 1e-9 * required)):
        groups, best_value = [active], None
        if (n_groups := len(active) // settings.group_size) > 1:
            groups += np.array_split(rng.permutation(active), n_groups)
        for group in groups:
            limits = np.ceil(remaining[group] - 1e-9 * required[group]).clip(0)
            candidate = solve_knapsack(lengths[group], prices[group], limits, capacity)
            best_value = best_value or candidate @ prices[group]
            if candidate @ prices[group] < _NEAR_BEST_RATIO * best_value:
                continue
            selected = group[candidate > 0]
            copies = candidate[candidate > 0]
            amount = min(
                max((step_sizes[selected] / copies).min(), 1.0),
                (remaining[selected] / copies).min(),
            )
            remaining[selected] -= amount * copies
            prices[selected] *= (1 - settings.learning_rate) ** (
                amount * copies / step_sizes[selected]
            )
            solution[
                tuple(
                    sorted(np.repeat(lengths[selected], copies).tolist(), reverse=True)
                )
            ] += amount
    return solution


def solve_knapsack(
    lengths: np.ndarray, prices: np.ndarray, limits: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve the bounded knapsack by dynamic programming, returning the count of each length, up to ``limits``."""
    best_values = np.zeros(capacity + 1)
    decisions = []
    for item, (length, price, limit) in enumerate(
        zip(lengths.tolist(), prices.tolist(), limits.tolist())
    ):
        # Binary decomposition: 0/1 choices over bundles of 1, 2, 4, ... copies cover every allowed count.
        remaining = int(min(limit, capacity // length))
        bundle = 1
        while remaining:
            size = bundle * length
            with_bundle = best_values[: capacity + 1 - size] + bundle * price
            decisions.append((item, bundle, size, with_bundle > best_values[size:]))
            np.maximum(best_values[size:], with_bundle, out=best_values[size:])
            remaining, bundle = remaining - bundle, min(2 * bundle, remaining - bundle)
    copies = np.zeros(len(lengths), dtype=np.int64)
    free_space = capacity
    for item, bundle, size, selected in reversed(decisions):
        if size <= free_space and selected[free_space - size]:
            copies[item] += bundle
            free_space -= size
    return copies


def round_solution(
    solution: Mapping[Configuration, float], demand: Mapping[int, int], capacity: int
) -> Counter[Configuration]:
    """Round the fractional solution down and pack the remaining items with best-fit decreasing.

    The solution is approximate, and its least-filled configurations consist of whatever demand remained at the end.
    Rounding therefore also tries discarding a fraction of those, up to all of them, and returns the shortest plan.
    """
    fullest_first = sorted(solution.items(), key=lambda entry: -sum(entry[0]))
    cumulative_amounts = np.cumsum([amount for _, amount in fullest_first])

    def build_plan(keep_fraction: float) -> Counter[Configuration]:
        plan, remaining = Counter(), Counter(demand)
        for (configuration, amount), cumulative in zip(
            fullest_first, cumulative_amounts
        ):
            copies = Counter(configuration)
            count = min(
                math.floor(amount + 1e-6),
                *(remaining[length] // n for length, n in copies.items()),
            )
            if count and cumulative - amount < keep_fraction * cumulative_amounts[-1]:
                plan[configuration] = count
                remaining.subtract({length: n * count for length, n in copies.items()})
        return pack_best_fit(plan, +remaining, capacity)

    return min(
        (
            build_plan(keep_fraction)
            for keep_fraction in (1.0, 0.98, 0.9, 0.75, 0.5, 0.0)
        ),
        key=Counter.total,
    )


def repack_underfilled(
    plan: Counter[Configuration], capacity: int, max_states: int
) -> Counter[Configuration]:
    """Optimally repack the plan's least-filled sequences, limiting the search to ``max_states`` sub-multisets."""
    item_counts, selected = Counter(), Counter()
    for configuration in (
        config for config in sorted(plan, key=sum) for _ in range(plan[config])
    ):
        combined = item_counts + Counter(configuration)
        if math.prod(count + 1 for count in combined.values()) > max_states:
            break
        item_counts, selected[configuration] = combined, selected[configuration] + 1
    return plan - selected + _pack_optimally(item_counts, capacity)


def _pack_optimally(item_counts: Counter[int], capacity: int) -> Counter[Configuration]:
    """Pack by dynamic programming over sub-multisets, minimizing the sequence count, then the last sequence's fill."""
    dp = {}
    for state in product(*(range(count + 1) for count in item_counts.values())):
        candidates = []
        for i, length in enumerate(item_counts):
            if state[i]:
                n_sequences, fill, *_ = dp[
                    prev_state := (*state[:i], state[i] - 1, *state[i + 1 :])
                ]
                cost = (
                    (n_sequences, fill + length)
                    if fill + length <= capacity
                    else (n_sequences + 1, length)
                )
                candidates.append((*cost, length, prev_state))
        dp[state] = min(candidates, default=(0, capacity, None, None))
    sequences = [[] for _ in range(dp[state][0])]
    while any(state):
        n_sequences, _, length, state = dp[state]
        sequences[n_sequences - 1].append(length)
    return Counter(tuple(sorted(sequence, reverse=True)) for sequence in sequences)


def pack_best_fit(
    plan: Mapping[Configuration, int], demand: Mapping[int, int], capacity: int
) -> Counter[Configuration]:
    """Add items to a plan using best-fit decreasing. Identical sequences are updated as a group."""
    groups = sorted(
        (capacity - sum(configuration), configuration, count)
        for configuration, count in plan.items()
    )
    for length, remaining in sorted(demand.items(), reverse=True):
        while remaining:
            best_index = bisect_left(groups, (length,))
            free_space, configuration, count = (
                groups.pop(best_index)
                if best_index < len(groups)
                else (capacity, (), 0)
            )
            per_sequence = min(free_space // length, remaining)
            n_filled = min(remaining // per_sequence, count or remaining)
            insort(
                groups,
                (
                    free_space - per_sequence * length,
                    configuration + (length,) * per_sequence,
                    n_filled,
                ),
            )
            if n_filled < count:
                insort(groups, (free_space, configuration, count - n_filled))
            remaining -= per_sequence * n_filled
    result: Counter[Configuration] = Counter()
    for _, configuration, count in groups:
        result[tuple(sorted(configuration, reverse=True))] += count
    return result
