"""Plan sequence packing from a length histogram using non-negative least squares (based on Krell et al., 2021).

A pattern is a list of lengths that share a sequence. All patterns of up to three lengths that fill a sequence exactly
are enumerated, and their repeat counts are fitted to the histogram and rounded. Residual pieces are packed with
best-fit decreasing. The cost depends on the sequence length, not on the number of documents.
"""

from bisect import bisect_left, insort
from collections import Counter
from itertools import pairwise
from typing import NamedTuple

import numpy as np

_PRICING_ROUNDS = 30
_STEPS_PER_PRICING_ROUND = 60
_REPACK_STAGES = 4
_PADDING_TOLERANCE = 0.001


class Pattern(NamedTuple):
    """A packing pattern for ``repeats`` sequences, each holding ``lengths[length]`` pieces of each length."""

    repeats: int
    lengths: Counter[int]


def plan_patterns(histogram: np.ndarray) -> list[Pattern]:
    """Return patterns that pack exactly ``histogram[length]`` pieces of each length. The last index is the capacity."""
    candidates = exact_patterns(histogram)
    fitted_counts = fit_repeat_counts(candidates, histogram)
    residuals, repeats = histogram.tolist(), Counter()
    active = np.flatnonzero(fitted_counts)
    rounded_down = [
        (index, int(fitted_counts[index]))
        for index in active[np.argsort(-fitted_counts[active], kind="stable")]
    ]
    fractions = fitted_counts % 1
    rounded_up = [
        (index, 1)
        for index in active[np.argsort(-fractions[active], kind="stable")]
        if fractions[index] >= 0.5
    ]
    for index, target_repeats in rounded_down + rounded_up:
        lengths = tuple(length for length in candidates[:, index].tolist() if length)
        feasible_repeats = min(
            target_repeats,
            *(residuals[length] // lengths.count(length) for length in lengths)
        )
        repeats[lengths] += feasible_repeats
        for length in lengths:
            residuals[length] -= feasible_repeats
    exact_plan = [
        Pattern(count, Counter(lengths))
        for lengths, count in sorted(repeats.items())
        if count
    ]
    return _pack_residuals(exact_plan, residuals)


def _pack_residuals(exact_plan: list[Pattern], residuals: list[int]) -> list[Pattern]:
    """Pack the residual pieces and return the complete plan.

    If the result needs too much padding, the exact patterns may hold the pieces that would fill the gaps. They are then
    repacked in stages, starting with those of the shortest pieces, and the plan with the fewest sequences is kept.
    """
    capacity, plan = len(residuals) - 1, exact_plan + best_fit_decreasing(residuals)
    total_tokens = sum(
        repeats * length * per_sequence
        for repeats, lengths in plan
        for length, per_sequence in lengths.items()
    )
    for start, end in pairwise(
        np.linspace(0, len(exact_plan), _REPACK_STAGES + 1, dtype=int)
    ):
        if (
            _count_sequences(plan)
            <= total_tokens / capacity * (1 + _PADDING_TOLERANCE) + 1
        ):
            break
        for repeats, lengths in exact_plan[start:end]:
            for length, per_sequence in lengths.items():
                residuals[length] += repeats * per_sequence
        plan = min(
            plan,
            exact_plan[end:] + best_fit_decreasing(residuals),
            key=_count_sequences,
        )
    return plan


def _count_sequences(plan: list[Pattern]) -> int:
    return sum(pattern.repeats for pattern in plan)


def exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return, as columns, all descending triples of observed lengths that exactly fill a sequence (0 is no piece)."""
    capacity = len(histogram) - 1
    is_available = histogram > 0
    is_available[0] = True
    lengths = np.flatnonzero(is_available).astype(np.int32)
    remainder = capacity - lengths[:, None] - lengths
    first, second = np.nonzero(
        (lengths[:, None] >= lengths) & (lengths >= remainder) & (remainder >= 0)
    )
    triples = np.stack(
        [lengths[first], lengths[second], remainder[first, second]]
    ).astype(np.intp)
    return triples[:, is_available[triples[2]]]


def fit_repeat_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative repeat counts so that the patterns' lengths approximate the histogram.

    The objective is the sum of squared residuals per length, measured in tokens. When not all pieces fit, this leaves
    the short ones over, which are easy to pack afterwards.

    The solution is sparse, so accelerated projected gradient descent runs on a small working set. Each round refreshes
    the set with the patterns of steepest descent for each length.
    """
    weights = np.linspace(0, 1, len(histogram)) ** 2

    def compute_weighted_residuals(
        active_patterns: np.ndarray, repeats: np.ndarray
    ) -> np.ndarray:
        return weights * (
            histogram
            - np.bincount(active_patterns.ravel(), np.tile(repeats, 3), len(histogram))
        )

    fitted_counts = np.zeros(patterns.shape[1])
    tie_breakers = 1 + 1e-9 * np.random.default_rng(0).random(len(fitted_counts))
    for _ in range(_PRICING_ROUNDS):
        working_set = fitted_counts > 0
        descent = (
            compute_weighted_residuals(
                patterns[:, working_set], fitted_counts[working_set]
            )[patterns].sum(axis=0)
            * tie_breakers
        )
        if descent.max(initial=0) < 0.01:
            break
        for lengths in patterns:
            max_descent = np.zeros(len(histogram))
            np.maximum.at(max_descent, lengths, descent)
            working_set |= (descent == max_descent[lengths]) & (descent > 0)
        active_patterns = patterns[:, working_set]
        weighted_counts = weights * np.bincount(
            active_patterns.ravel(), minlength=len(histogram)
        )
        step_size = 1 / weighted_counts[active_patterns].sum(axis=0)
        repeats = lookahead = fitted_counts[working_set]
        for iteration in range(_STEPS_PER_PRICING_ROUND):
            next_repeats = np.maximum(
                lookahead
                + step_size
                * compute_weighted_residuals(active_patterns, lookahead)[
                    active_patterns
                ].sum(axis=0),
                0,
            )
            repeats, lookahead = next_repeats, next_repeats + iteration / (
                iteration + 3
            ) * (next_repeats - repeats)
        fitted_counts[working_set] = repeats
    return fitted_counts


def best_fit_decreasing(histogram: list[int]) -> list[Pattern]:
    """Pack each piece, longest first, into the tightest-fitting sequence. Identical sequences are handled together."""
    capacity = len(histogram) - 1
    bins = [(capacity, Pattern(sum(histogram), Counter()))]
    for length in range(capacity, 0, -1):
        num_unpacked = histogram[length]
        while num_unpacked:
            free_space, pattern = bins.pop(
                bisect_left(bins, length, key=_remaining_capacity)
            )
            per_sequence = min(free_space // length, num_unpacked)
            num_sequences = min(pattern.repeats, num_unpacked // per_sequence)
            num_unpacked -= num_sequences * per_sequence
            extended_pattern = Pattern(
                num_sequences, pattern.lengths + Counter({length: per_sequence})
            )
            insort(
                bins,
                (free_space - per_sequence * length, extended_pattern),
                key=_remaining_capacity,
            )
            if num_sequences < pattern.repeats:
                insort(
                    bins,
                    (
                        free_space,
                        Pattern(pattern.repeats - num_sequences, pattern.lengths),
                    ),
                    key=_remaining_capacity,
                )
    return [pattern for _, pattern in bins if pattern.lengths]


def _remaining_capacity(entry: tuple[int, Pattern]) -> int:
    return entry[0]
