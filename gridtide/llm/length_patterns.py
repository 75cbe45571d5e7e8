"""Histogram-based sequence packing (Krell et al., 2021).

A pattern is a list of item lengths packed into one sequence. Non-negative least squares finds a
repeat count for each short pattern that fills a sequence exactly. Items left after rounding are
packed by best-fit decreasing. Time and memory depend on the capacity, not on the number of items.
"""

import bisect
from collections import defaultdict
from typing import NamedTuple

import numpy as np

from gridtide.llm.arrays import concat_ranges

_MAX_PATTERNS = 400_000
_SOLVER_STEPS = 120
# The solver is initialised with products of length frequencies. An empty slot counts as a common
# length; otherwise pairs would start with negligible weight against the far more numerous triples.
_PADDING_SHARE = 0.05


class PackingPattern(NamedTuple):
    lengths: tuple[int, ...]
    repeats: int


def plan_packing(histogram: np.ndarray) -> list[PackingPattern]:
    """Return patterns that pack exactly ``histogram[n]`` items of each length ``n >= 1``.

    The capacity of a sequence is the histogram's last index.
    """
    candidates = enumerate_exact_patterns(histogram)
    fitted, remaining = _round_repeats(
        candidates, fit_repeats(candidates, histogram), histogram
    )
    return fitted + pack_best_fit_decreasing(remaining)


def enumerate_exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return triples of observed lengths that fill a sequence exactly, with 0 for an empty slot.

    The pattern count is quadratic in the capacity, so long sequences use an evenly spaced subset.
    This gives the solver fewer choices, but every item is still packed.
    """
    capacity = len(histogram) - 1
    stride = 1 + capacity**2 // (12 * _MAX_PATTERNS)
    shortest = np.arange(capacity // 3 + 1)
    steps = np.where(shortest > 0, stride, 1)
    counts = ((capacity - shortest) // 2 - shortest) // steps + 1
    first = np.repeat(shortest, counts)
    second = first + np.repeat(steps, counts) * concat_ranges(0, counts)
    patterns = np.stack([capacity - first - second, second, first], axis=1)
    return patterns[((histogram[patterns] > 0) | (patterns == 0)).all(axis=1)]


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit repeat counts ``x >= 0`` minimising the sum of ``(used(x) - histogram)**2 / histogram``.

    Multiplicative updates (Daube-Witherspoon and Muehllehner, 1986) keep ``x`` non-negative and
    need only sparse products, whereas an active-set solver would factorise a dense matrix.
    """
    columns = np.ascontiguousarray(patterns.T)
    weights = np.divide(1, histogram, np.zeros(len(histogram)), where=histogram > 0)
    target = (weights * histogram)[columns].sum(axis=0)
    repeats = np.append(_PADDING_SHARE * histogram.sum(), histogram[1:])[columns].prod(
        axis=0
    )
    for _ in range(_SOLVER_STEPS):
        usage = weights * sum(
            np.bincount(column, repeats, len(histogram)) for column in columns
        )
        repeats *= target / sum(usage.take(column) for column in columns)
    return repeats


def pack_best_fit_decreasing(histogram: np.ndarray) -> list[PackingPattern]:
    """Pack items using best-fit decreasing, updating identical sequences in bulk."""
    capacity = len(histogram) - 1
    by_free_space: dict[int, list[PackingPattern]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_pattern(free_space: int, pattern: PackingPattern) -> None:
        if pattern.repeats and pattern.lengths:
            bisect.insort(free_spaces, free_space)
            by_free_space[free_space].append(pattern)

    for length in np.flatnonzero(histogram)[::-1].tolist():
        count = int(histogram[length])
        while count:
            best_index = bisect.bisect_left(free_spaces, length)
            free_space = (
                free_spaces.pop(best_index)
                if best_index < len(free_spaces)
                else capacity
            )
            lengths, n_available = (
                by_free_space[free_space].pop()
                if free_space < capacity
                else ((), count)
            )
            per_sequence = min(free_space // length, count)
            n_filled = min(n_available, count // per_sequence)
            add_pattern(free_space, PackingPattern(lengths, n_available - n_filled))
            add_pattern(
                free_space - per_sequence * length,
                PackingPattern(lengths + (length,) * per_sequence, n_filled),
            )
            count -= per_sequence * n_filled
    return [pattern for patterns in by_free_space.values() for pattern in patterns]


def _round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[list[PackingPattern], np.ndarray]:
    """Return patterns with integer repeats capped by available items, and the residual histogram.

    Rounding the cumulative sum instead of each value avoids losing the many small fractions.
    Patterns with long items go first, because short items are easier to pack later.
    """
    order = np.lexsort(-patterns.T[::-1])
    rounded = np.diff(np.rint(np.cumsum(repeats[order])), prepend=0).astype(np.int64)
    remaining, fitted = histogram.tolist(), []
    for row, target in zip(
        patterns[order[rounded > 0]].tolist(), rounded[rounded > 0].tolist()
    ):
        lengths = tuple(filter(None, row))
        n_repeats = min(
            target, *(remaining[length] // lengths.count(length) for length in lengths)
        )
        if n_repeats:
            fitted.append(PackingPattern(lengths, n_repeats))
            for length in lengths:
                remaining[length] -= n_repeats
    return fitted, np.array(remaining)
