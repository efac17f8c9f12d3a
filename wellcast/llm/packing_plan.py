"""Build a sequence packing plan from a histogram of piece lengths.

Uses non-negative least squares histogram packing (Krell et al., "Efficient sequence packing
without cross-contamination", 2021). Runtime depends on sequence length, not corpus size.
"""

from bisect import bisect_left, insort
from typing import NamedTuple

import numpy as np

# Stop fitting when no pattern gains MIN_GAIN pieces, or after STEPS_PER_LENGTH steps per length.
MIN_GAIN = 0.01
STEPS_PER_LENGTH = 4

# Each shift is added to the fitted counts before flooring, and the best plan is kept. Lower shifts
# leave more short pieces in the residual to fill gaps, which helps on sparse histograms.
ROUNDING_SHIFTS = (0.5, 0.01, -0.5, -1.0, -2.0)


class Run(NamedTuple):
    """A run of equal-length pieces assigned to consecutive sequences, starting at ``offset``."""

    length: int
    pieces: int
    first_sequence: int
    per_sequence: int
    offset: int


def plan_packing(histogram: np.ndarray) -> tuple[list[Run], int]:
    """Pack ``histogram[n]`` pieces of each length ``n`` into sequences of ``len(histogram) - 1``.

    Pattern repeat counts are fitted to the histogram and rounded, then the residual pieces are
    packed with best-fit decreasing. Returns the runs (a few per length) and the number of
    sequences.
    """
    patterns = enumerate_exact_patterns(histogram)
    repeat_counts = fit_repeat_counts(patterns, histogram)
    plans = [
        _build_plan_from_patterns(histogram, patterns, repeat_counts + shift)
        for shift in ROUNDING_SHIFTS
    ]
    return min(plans, key=lambda plan: plan[1])


def _build_plan_from_patterns(
    histogram: np.ndarray, patterns: np.ndarray, repeat_counts: np.ndarray
) -> tuple[list[Run], int]:
    """Apply each pattern up to its floored repeat count while pieces remain, then pack the rest."""
    remaining = histogram.astype(np.int64)
    runs, num_sequences = [], 0
    for index in sorted(
        np.flatnonzero(repeat_counts >= 1), key=lambda index: -repeat_counts[index]
    ):
        lengths = [int(length) for length in patterns[index] if length]
        max_repeats = min(
            int(remaining[length]) // lengths.count(length) for length in lengths
        )
        if count := min(int(repeat_counts[index]), max_repeats):
            for slot, length in enumerate(lengths):
                runs.append(Run(length, count, num_sequences, 1, sum(lengths[:slot])))
                remaining[length] -= count
            num_sequences += count
    residual_runs, num_sequences = best_fit_decreasing(remaining, num_sequences)
    return runs + residual_runs, num_sequences


def enumerate_exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """List all exact-fit patterns of up to three observed lengths, longest first, zero-padded."""
    capacity = len(histogram) - 1
    usable = histogram > 0
    usable[0] = True
    patterns = [np.empty((0, 3), np.int64)]
    for longest in np.flatnonzero(usable):
        remainder = capacity - longest
        middle = np.arange((remainder + 1) // 2, min(longest, remainder) + 1)
        middle = middle[usable[middle] & usable[remainder - middle]]
        patterns.append(
            np.column_stack([np.full(len(middle), longest), middle, remainder - middle])
        )
    return np.concatenate(patterns)


def fit_repeat_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to the histogram by non-negative least squares.

    The Lawson-Hanson active-set method selects at most one pattern per length, which keeps the
    rounding loss small. The inverse Gram matrix of the selected patterns is updated incrementally
    as patterns are added and removed.
    """
    slots = np.ascontiguousarray(patterns.T)
    selected = np.empty(0, np.int64)
    counts = np.empty(0)
    gram_inv = np.empty((0, 0))

    def build_histogram(indices: np.ndarray, weights: np.ndarray) -> np.ndarray:
        piece_counts = np.bincount(
            patterns[indices].ravel(), np.repeat(weights, 3), len(histogram)
        )
        piece_counts[0] = 0
        return piece_counts

    for _ in range(STEPS_PER_LENGTH * len(histogram) if len(patterns) else 0):
        residual = histogram - build_histogram(selected, counts)
        gains = residual[slots[0]] + residual[slots[1]] + residual[slots[2]]
        best = gains.argmax()
        best_histogram = build_histogram(np.array([best]), np.ones(1))
        dot_products = best_histogram[patterns[selected]].sum(axis=1)
        direction = np.append(gram_inv @ dot_products, -1.0)
        schur_complement = (
            best_histogram @ best_histogram - dot_products @ direction[:-1]
        )
        if gains[best] < MIN_GAIN or schur_complement < 1e-9:
            break
        expanded_inv = np.outer(direction, direction / schur_complement)
        expanded_inv[:-1, :-1] += gram_inv
        selected = np.append(selected, best)
        counts = np.append(counts, 0.0)
        gram_inv = expanded_inv
        optimum = counts - direction * gains[best] / schur_complement
        while len(negative := np.flatnonzero(optimum < 0)):
            step_sizes = counts[negative] / (counts[negative] - optimum[negative])
            drop_index = negative[step_sizes.argmin()]
            counts += step_sizes.min() * (optimum - counts)
            pivot_column = gram_inv[drop_index] / gram_inv[drop_index, drop_index]
            optimum -= pivot_column * optimum[drop_index]
            gram_inv -= np.outer(pivot_column, gram_inv[drop_index])
            for values in (selected, counts, optimum, gram_inv, gram_inv.T):
                values[drop_index] = values[-1]
            selected = selected[:-1]
            counts = counts[:-1]
            optimum = optimum[:-1]
            gram_inv = gram_inv[:-1, :-1]
        counts = optimum
    return np.bincount(selected, counts, len(patterns))


def best_fit_decreasing(
    histogram: np.ndarray, num_sequences: int
) -> tuple[list[Run], int]:
    """Pack pieces, longest first, each into the fullest sequence that has room for it.

    New sequence ids start at ``num_sequences``. Consecutive sequences with equal free space are
    processed as one group, so runtime is independent of the piece counts.
    """
    capacity = len(histogram) - 1
    runs: list[Run] = []
    groups: list[tuple[int, int, int]] = []
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            if (best_fit := bisect_left(groups, (length,))) < len(groups):
                free_space, first_sequence, group_size = groups.pop(best_fit)
            else:
                free_space = capacity
                first_sequence = num_sequences
                group_size = -(-remaining // (capacity // length))
                num_sequences += group_size
            per_sequence = free_space // length
            num_placed = min(remaining, per_sequence * group_size)
            runs.append(
                Run(
                    length,
                    num_placed,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            remaining -= num_placed
            num_filled, remainder = divmod(num_placed, per_sequence)
            num_partial = int(remainder > 0)
            for pieces_added, count in (
                (per_sequence, num_filled),
                (remainder, num_partial),
                (0, group_size - num_filled - num_partial),
            ):
                if count:
                    insort(
                        groups,
                        (free_space - pieces_added * length, first_sequence, count),
                    )
                first_sequence += count
    return runs, num_sequences
