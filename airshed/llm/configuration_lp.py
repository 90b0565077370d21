"""Bin packing over a length histogram using the configuration linear program (LP).

A configuration is one way to fill a sequence. The LP chooses how often to use each so that the demand for
every length is covered with the fewest sequences (Gilmore and Gomory, 1961). It is solved by multiplicative
weights: each length has a dual price, which is scaled up while the length is under-covered, and a
configuration's usage grows exponentially as its total price exceeds the cost of a sequence. Column
generation solves a knapsack problem over the prices. The running time depends only on the capacity.
"""

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

# (length, piece count) pairs, sorted by descending length.
Configuration = tuple[tuple[int, int], ...]

_PRICING_PASSES = 20
_UPDATES_PER_PASS = 40
_SHARPNESS = 20.0
_INITIAL_USAGE = 1e-3
_MIN_USAGE = 1e-5


def plan_sequences(demand: np.ndarray) -> Counter[Configuration]:
    """Return sequence counts per configuration that pack exactly ``demand[length]`` pieces of each length.

    The capacity is the last index of ``demand``.
    """
    remaining = demand.tolist()
    rounded_usage = Counter()
    for config, usage in sorted(
        solve_relaxation(demand).items(), key=lambda item: -item[1]
    ):
        if copies := min(
            round(usage), *(remaining[length] // count for length, count in config)
        ):
            rounded_usage[config] = copies
            for length, count in config:
                remaining[length] -= copies * count
    return pack_best_fit_decreasing(np.array(remaining), rounded_usage)


def solve_relaxation(demand: np.ndarray) -> dict[Configuration, float]:
    """Solve the LP relaxation for fractional configuration usage, with initial columns from best-fit decreasing."""
    capacity = len(demand) - 1
    usages = {
        config: float(usage)
        for config, usage in pack_best_fit_decreasing(demand, Counter()).items()
    }
    prices = np.where(demand > 0, np.arange(capacity + 1) / capacity, 0.0)
    for _ in range(_PRICING_PASSES if usages else 0):
        for config in _find_improving_configurations(prices):
            if max_copies := min(demand[length] // count for length, count in config):
                usages.setdefault(config, _INITIAL_USAGE * max_copies)
        usages, prices = _update_dual_prices(usages, prices, demand)
    return usages


def pack_best_fit_decreasing(
    demand: np.ndarray, initial_bins: Counter[Configuration]
) -> Counter[Configuration]:
    """Add pieces, longest first, to the fullest sequence they fit in. Identical sequences are filled in bulk."""
    capacity = len(demand) - 1
    bins = sorted(
        (capacity - _used_capacity(config), config, n)
        for config, n in initial_bins.items()
    )
    bins.append((capacity, (), int(demand.sum())))
    for length in np.flatnonzero(demand)[::-1].tolist():
        remaining = int(demand[length])
        while remaining:
            free_space, config, copies = bins.pop(bisect_left(bins, (length,)))
            pieces_per_bin = min(free_space // length, remaining)
            num_extended = min(copies, remaining // pieces_per_bin)
            remaining -= num_extended * pieces_per_bin
            insort(
                bins,
                (
                    free_space - pieces_per_bin * length,
                    (*config, (length, pieces_per_bin)),
                    num_extended,
                ),
            )
            if copies > num_extended:
                insort(bins, (free_space, config, copies - num_extended))
    packed = Counter()
    for _, config, copies in bins:
        if config:
            packed[
                _to_configuration(
                    [length for length, count in config for _ in range(count)]
                )
            ] += copies
    return packed


def _update_dual_prices(
    usages: dict[Configuration, float], prices: np.ndarray, demand: np.ndarray
) -> tuple[dict[Configuration, float], np.ndarray]:
    """Apply multiplicative updates to the dual prices so that the resulting usage covers the demand."""
    entries = [
        (config_idx, length, count)
        for config_idx, config in enumerate(usages)
        for length, count in config
    ]
    config_indices, lengths, counts = map(np.array, zip(*entries))
    old_usages = np.array(list(usages.values()))
    for _ in range(_UPDATES_PER_PASS):
        config_values = np.bincount(config_indices, counts * prices[lengths])
        new_usages = old_usages * np.exp(_SHARPNESS * (config_values - 1))
        covered = np.bincount(lengths, counts * new_usages[config_indices], len(demand))
        prices = np.minimum(
            prices * (demand / np.maximum(covered, _MIN_USAGE)) ** (1 / _SHARPNESS), 1
        )
    return {
        config: usage
        for config, usage in zip(usages, new_usages.tolist())
        if usage > _MIN_USAGE
    }, prices


def _find_improving_configurations(prices: np.ndarray) -> list[Configuration]:
    """Return the highest-value configuration containing each length, if its value exceeds the cost of a sequence."""
    capacity = len(prices) - 1
    best_value = np.zeros(capacity + 1)
    last_piece = [0] * (capacity + 1)
    for free_space in range(1, capacity + 1):
        candidate_values = prices[1 : free_space + 1] + best_value[free_space - 1 :: -1]
        last_piece[free_space] = int(candidate_values.argmax()) + 1
        best_value[free_space] = candidate_values[last_piece[free_space] - 1]

    configs = []
    has_positive_price = (prices > 0).tolist()
    for length in np.flatnonzero(
        (prices > 0) & (prices + best_value[::-1] > 1)
    ).tolist():
        pieces, free_space = [length], capacity - length
        while best_value[free_space] > 0:
            pieces += [last_piece[free_space]] * has_positive_price[
                last_piece[free_space]
            ]
            free_space -= last_piece[free_space]
        configs.append(_to_configuration(pieces))
    return configs


def _to_configuration(pieces: list[int]) -> Configuration:
    return tuple(sorted(Counter(pieces).items(), reverse=True))


def _used_capacity(config: Configuration) -> int:
    return sum(length * count for length, count in config)
