"""Solve the bin-packing configuration linear program (LP) over a histogram of item lengths.

A configuration is a combination of lengths that fits in one sequence. The LP chooses how often to use
each, so that every length is covered with the fewest sequences (Gilmore and Gomory, 1961). Multiplicative
weights give each length a dual price, a knapsack finds the highest-value configurations at those prices,
and the fractional solution is rounded. Runtime depends on the capacity, not on the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Mapping

import numpy as np

# (length, copies) pairs, sorted by descending length.
Configuration = tuple[tuple[int, int], ...]

# The step size of the multiplicative updates in each pricing round. The last one determines the accuracy.
_LEARNING_RATES = np.geomspace(0.02, 0.001, 10)
_STEPS_PER_ROUND = 60
# The residual after rounding is re-solved, up to this many passes in total, while waste exceeds the tolerance.
_PASSES = 3
_WASTE_TOLERANCE = 0.001


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Counter[Configuration]:
    """Return the number of sequences per configuration, covering exactly the items in the histogram.

    The LP solution is rounded, capped by the available items, and the rest is packed by best-fit decreasing.
    """
    remaining = Counter(histogram)
    rounded = Counter()
    plans = []
    target_sequences = (
        _count_tokens(histogram.items()) / capacity * (1 + _WASTE_TOLERANCE) + 1
    )
    while (
        +remaining
        and len(plans) < _PASSES
        and all(plan.total() > target_sequences for plan in plans)
    ):
        solution = solve_lp_relaxation(+remaining, capacity)
        for configuration in sorted(
            solution,
            key=lambda configuration: (-solution[configuration], configuration),
        ):
            num_sequences = min(
                round(solution[configuration]),
                *(remaining[length] // copies for length, copies in configuration),
            )
            if num_sequences:
                rounded[configuration] += num_sequences
                remaining.subtract(
                    {length: copies * num_sequences for length, copies in configuration}
                )
        plans.append(pack_best_fit_decreasing(remaining, capacity, rounded))
    return min(plans, key=Counter.total, default=rounded)


def solve_lp_relaxation(
    histogram: Mapping[int, int], capacity: int
) -> dict[Configuration, float]:
    """Return fractional sequence counts per configuration that cover the histogram with a near-minimal total.

    A configuration's count grows with the amount by which its value exceeds the cost of one sequence.
    The price of a length is scaled up while it is under-covered, and down while it is over-covered.
    """
    demand = np.zeros(capacity + 1)
    demand[list(histogram)] = list(histogram.values())
    prices = np.arange(capacity + 1) / capacity
    initial_plan = pack_best_fit_decreasing(histogram, capacity)
    column_pool: dict[Configuration, int] = {}
    sparse_entries = np.zeros((3, 0), int)
    base_weights = np.zeros(0)
    for rate in _LEARNING_RATES:
        candidates = dict.fromkeys(
            [*initial_plan, *_find_best_configurations(prices, histogram, capacity)]
        )
        if new_columns := [
            configuration
            for configuration in candidates
            if configuration not in column_pool
        ]:
            column_pool.update(
                {
                    configuration: column
                    for column, configuration in enumerate(
                        new_columns, len(column_pool)
                    )
                }
            )
            sparse_entries = np.hstack(
                [
                    sparse_entries,
                    np.array(
                        [
                            (column_pool[items], *item)
                            for items in new_columns
                            for item in items
                        ]
                    ).T,
                ]
            )
            base_weights = np.append(
                base_weights,
                [
                    initial_plan[items] or 0.1 * min(histogram[i] / n for i, n in items)
                    for items in new_columns
                ],
            )
        columns, lengths, copies = np.ascontiguousarray(sparse_entries)
        for _ in range(_STEPS_PER_ROUND):
            values = np.bincount(columns, prices[lengths] * copies)
            solution = base_weights * np.exp(np.clip((values - 1) / rate, -200, 200))
            coverage = np.bincount(lengths, solution[columns] * copies, capacity + 1)
            prices *= (
                np.divide(demand, coverage, out=np.ones_like(demand), where=demand > 0)
                ** rate
            )
    return dict(zip(column_pool, solution.tolist()))


def pack_best_fit_decreasing(
    histogram: Mapping[int, int],
    capacity: int,
    initial_plan: Mapping[Configuration, int] | None = None,
) -> Counter[Configuration]:
    """Pack items, longest first, into the fullest sequence that fits them. Identical sequences are filled in bulk."""
    groups = sorted(
        (capacity - _count_tokens(items), items, count)
        for items, count in (initial_plan or {}).items()
    )
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            index = bisect_left(groups, (length,))
            free_space, items, count = (
                groups.pop(index) if index < len(groups) else (capacity, (), remaining)
            )
            copies = min(free_space // length, remaining)
            num_filled = min(count, remaining // copies)
            insort(
                groups,
                (
                    free_space - copies * length,
                    _add_pieces(items, length, copies),
                    num_filled,
                ),
            )
            if items and num_filled < count:
                insort(groups, (free_space, items, count - num_filled))
            remaining -= num_filled * copies
    plan = Counter()
    for _, items, count in groups:
        plan[items] += count
    return plan


def _find_best_configurations(
    prices: np.ndarray, histogram: Mapping[int, int], capacity: int
) -> list[Configuration]:
    """Find the highest-value configuration containing each length, using one bounded knapsack over all capacities."""
    best_values, bundles = np.zeros(capacity + 1), []
    for length, count in sorted(histogram.items(), reverse=True):
        # Binary splitting: bundles of 1, 2, 4, ... copies can sum to any count up to the number available.
        remaining = min(count, capacity // length)
        copies = 1
        while remaining:
            size = length * copies
            candidate_values = best_values[:-size] + prices[length] * copies
            is_better = candidate_values > best_values[size:]
            if is_better.any():
                np.maximum(best_values[size:], candidate_values, out=best_values[size:])
                bundles.append(
                    (length, copies, np.concatenate([np.zeros(size, bool), is_better]))
                )
            remaining -= copies
            copies = min(2 * copies, remaining)

    configurations = [{length: 1} for length in sorted(histogram)]
    free_space = capacity - np.array(sorted(histogram))
    for length, copies, is_selected in reversed(bundles):
        selected_indices = np.flatnonzero(is_selected[free_space])
        free_space[selected_indices] -= length * copies
        for index in selected_indices.tolist():
            configurations[index][length] = min(
                configurations[index].get(length, 0) + copies, histogram[length]
            )
    return [tuple(sorted(items.items(), reverse=True)) for items in configurations]


def _add_pieces(
    configuration: Configuration, length: int, copies: int
) -> Configuration:
    items = dict(configuration)
    return tuple(
        sorted({**items, length: items.get(length, 0) + copies}.items(), reverse=True)
    )


def _count_tokens(items: Iterable[tuple[int, int]]) -> int:
    return sum(length * copies for length, copies in items)
