"""Bin packing over a histogram of lengths, using the configuration linear program (LP).

A configuration is a multiset of lengths that fits in one sequence. The LP determines how often to
use each configuration to cover all pieces with minimal waste (Gilmore and Gomory, 1961). The
running time depends only on the capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from itertools import compress

import numpy as np

Configuration = tuple[int, ...]

# A piece is excluded from the LP if the longest piece is more than this many times its length.
# These short pieces fill the remaining gaps afterwards.
MAX_LENGTH_RATIO = 16
PRICING_ROUNDS = 40
UPDATES_PER_ROUND = 20
# Wasted fraction of a sequence that scales a configuration's usage by 1/e, in the first and last round.
WASTE_SCALES = (1 / 16, 1 / 512)
# Configurations whose usage drops below this fraction of the total piece count are pruned from the pool.
USAGE_EPSILON = 1e-9
# Fractions of the total configuration usage to try rounding, taking the fullest configurations first.
ROUNDING_FRACTIONS = (1.0, 0.9, 0.75, 0.5, 0.25)


def price_configurations(values: np.ndarray, waste_cost: float) -> set[Configuration]:
    """Solve an unbounded knapsack to find the highest-value configuration containing each length.

    ``values`` is indexed by length from 0 to the capacity, with ``-inf`` for lengths that have no
    pieces. Each unit of unused capacity costs ``waste_cost``.
    """
    capacity = len(values) - 1
    best_value = np.zeros(capacity + 1)
    last_length = [0] * (capacity + 1)
    for space in range(1, capacity + 1):
        candidate_values = values[1 : space + 1] + best_value[space - 1 :: -1]
        length = int(candidate_values.argmax()) + 1
        best_value[space] = max(candidate_values[length - 1], -waste_cost * space)
        last_length[space] = (
            length if candidate_values[length - 1] > -waste_cost * space else 0
        )
    configurations = set()
    for length in np.flatnonzero(np.isfinite(values)).tolist():
        pieces, space = [length], capacity - length
        while last_length[space]:
            pieces.append(last_length[space])
            space -= last_length[space]
        configurations.add(tuple(sorted(pieces, reverse=True)))
    return configurations


def fractional_packing(demand: np.ndarray) -> dict[Configuration, float]:
    """Return near-optimal fractional configuration counts that cover ``demand[length]`` pieces.

    Uses multiplicative weights with column generation. Each length has a weight, and a
    configuration's usage is proportional to the product of its pieces' weights, penalized for
    waste. Weights increase for under-covered lengths and decrease for over-covered ones. Each
    pricing round adds the highest-value configurations under the current weights and raises the
    waste penalty, which progressively reduces waste.
    """
    capacity, has_demand = len(demand) - 1, demand > 0
    log_targets = np.log(np.where(has_demand, demand, 1) / demand.sum())
    # Weights are kept in log space. Usage is a fraction of the total piece count, so it is at most 1.
    log_weights = log_targets.copy()
    pool = feasible = set(pack_best_fit_decreasing(Counter(), demand))
    rng = np.random.RandomState(0)
    for scale in np.geomspace(*WASTE_SCALES, PRICING_ROUNDS):
        waste_cost = 1 / (scale * capacity)
        # Gumbel noise breaks ties, so pricing explores different, equally good configurations.
        values = np.where(
            has_demand, log_weights + rng.gumbel(size=len(log_weights)), -np.inf
        )
        configurations = sorted(
            pool | feasible | price_configurations(values, waste_cost)
        )
        piece_counts = np.array([len(pieces) for pieces in configurations])
        config_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
        lengths = np.concatenate(configurations)
        penalties = waste_cost * (capacity - np.bincount(config_indices, lengths))
        for _ in range(UPDATES_PER_ROUND):
            usage = np.exp(
                np.clip(
                    np.bincount(config_indices, log_weights[lengths]) - penalties,
                    -600,
                    600,
                )
            )
            coverage = (
                np.bincount(lengths, usage[config_indices], capacity + 1) + 1e-300
            )
            # Damp each update by the mean number of pieces in the configurations it affects.
            damping = (
                np.bincount(
                    lengths, (usage * piece_counts)[config_indices], capacity + 1
                )
                / coverage
            )
            log_weights += np.where(
                has_demand, (log_targets - np.log(coverage)) / np.maximum(damping, 1), 0
            )
        pool = set(compress(configurations, usage > USAGE_EPSILON))
    return dict(zip(configurations, usage * demand.sum()))


def pack_best_fit_decreasing(sequences: Counter, demand: np.ndarray) -> Counter:
    """Return ``sequences`` with ``demand`` added, longest piece first, each in the tightest fit."""
    capacity = len(demand) - 1
    bins_by_space, free_spaces = defaultdict(list), []

    def add_bins(pieces: Configuration, count: int) -> None:
        space = capacity - sum(pieces)
        if count:
            if not bins_by_space[space]:
                insort(free_spaces, space)
            bins_by_space[space].append((pieces, count))

    for pieces, count in sequences.items():
        add_bins(pieces, count)
    for length in np.flatnonzero(demand)[::-1].tolist():
        remaining = int(demand[length])
        while remaining:
            pieces, count, index = (), remaining, bisect_left(free_spaces, length)
            if index < len(free_spaces):
                pieces, count = bins_by_space[free_spaces[index]].pop()
                if not bins_by_space[free_spaces[index]]:
                    del free_spaces[index]
            pieces_per_bin = min(remaining, (capacity - sum(pieces)) // length)
            bins_filled = min(count, remaining // pieces_per_bin)
            add_bins(pieces + (length,) * pieces_per_bin, bins_filled)
            add_bins(pieces, count - bins_filled if pieces else 0)
            remaining -= pieces_per_bin * bins_filled
    packed = Counter()
    for pieces, count in (
        group for groups in bins_by_space.values() for group in groups
    ):
        packed[pieces] += count
    return packed


def _round_fractional_plan(
    usage: dict[Configuration, float], demand: np.ndarray, share: float
) -> Counter:
    """Round ``share`` of the total usage to whole sequences and pack the rest with best fit.

    Configurations are rounded from fullest to emptiest, carrying each fractional remainder over to
    the next. Counts are capped by the remaining demand.
    """
    remaining, sequences = demand.tolist(), Counter()
    configurations = sorted(
        usage, key=lambda pieces: (sum(pieces), pieces), reverse=True
    )
    cumulative_usage = np.cumsum([usage[pieces] for pieces in configurations])
    counts = np.diff(
        np.rint(np.minimum(cumulative_usage, share * cumulative_usage[-1])), prepend=0
    )
    for pieces, count in compress(zip(configurations, counts), counts):
        length_counts = Counter(pieces)
        count = int(
            min(
                count,
                *(
                    remaining[length] // copies
                    for length, copies in length_counts.items()
                )
            )
        )
        sequences[pieces] += count
        for length, copies in length_counts.items():
            remaining[length] -= count * copies
    return pack_best_fit_decreasing(sequences, np.array(remaining))


def plan_sequences(demand: np.ndarray) -> list[tuple[Configuration, int]]:
    """Return (configuration, sequence count) pairs that hold exactly ``demand[length]`` pieces.

    ``demand`` is indexed by length from 0 to the capacity, and ``demand[0]`` must be zero.
    """
    if not demand.any():
        return []
    is_long = np.arange(len(demand)) * MAX_LENGTH_RATIO >= np.flatnonzero(demand)[-1]
    usage = fractional_packing(demand * is_long)
    plans = (
        _round_fractional_plan(usage, demand, share) for share in ROUNDING_FRACTIONS
    )
    return sorted(min(plans, key=Counter.total).items(), reverse=True)
