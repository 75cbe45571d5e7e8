"""Voronoi partitioning by Jaccard distance, and an exact similarity join within a region.

Follows Jacox and Samet (2008) and Silva and Reed (2012). Each set is a primary member of its
nearest pivot's cell. If two sets within the join radius have different primary cells, the triangle
inequality puts each at most two radii further from the other's pivot than from its own. Sets in
that window are replicated to the other cell, and each cell joins its primary members with each
other and with its replicas.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from gridtide.llm.arrays import Ragged, iter_batch_slices, find_run_offsets

PIVOTS = 64
# Split a region only if its cells need at most this fraction of the unsplit region's comparisons.
WORTHWHILE_SHARE = 0.75

# Minimum pivot spacing, in radii. Windows of closer pivots would cover most of each other's cells.
_PIVOT_SPACING = 4
# Distance from every set to the virtual pivot of cell 0, in radii. That cell collects unrelated
# sets, which are equidistant from all pivots and would otherwise fall in every window.
_OUTER_DISTANCE = 3
_ELEMENTS_AT_ONCE = 2**18


class PivotComparison(NamedTuple):
    """Distance and match matrices, with one row per set and one column per pivot."""

    distances: np.ndarray
    linked: np.ndarray


def compare(sets: Ragged, pivots: Ragged, threshold: Fraction) -> PivotComparison:
    """Compute Jaccard distances and test similarity >= ``threshold`` using exact arithmetic."""
    num_pivots = len(pivots.sizes)
    elements, element_indices = np.unique(pivots.values, return_inverse=True)
    membership = np.zeros((len(elements), num_pivots), np.uint8)
    membership[element_indices, pivots.owners] = 1

    intersection = np.zeros((len(sets.sizes), num_pivots), np.int64)
    set_ids = sets.owners
    for batch in iter_batch_slices(sets.sizes, _ELEMENTS_AT_ONCE):
        start, end = sets.offsets[[batch.start, batch.stop]]
        positions = np.searchsorted(elements, sets.values[start:end])
        hits = np.flatnonzero(
            elements.take(positions, mode="clip") == sets.values[start:end]
        )
        run_starts = find_run_offsets(set_ids[start + hits])[:-1]
        counts = np.add.reduceat(
            membership[positions[hits]], run_starts, dtype=np.int32
        )
        intersection[set_ids[start + hits[run_starts]]] = counts
    union = sets.sizes[:, None] + pivots.sizes - intersection
    matches = intersection * threshold.denominator >= union * threshold.numerator
    return PivotComparison(1 - intersection / union, matches)


def select_cell_pivots(pivot_distances: np.ndarray, threshold: Fraction) -> list[int]:
    """Greedily select cell pivots that are far enough from all previously selected pivots."""
    selected = []
    for pivot, distances in enumerate(pivot_distances):
        if (distances[selected] > _PIVOT_SPACING * float(1 - threshold)).all():
            selected.append(pivot)
    return selected


def assign_cells(
    distances: np.ndarray, is_primary: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return two set-by-cell masks: all cell assignments and primary assignments.

    For any pair of primary members, only the one in the higher-numbered cell needs replicating.
    A replica in the parent region remains a replica in every cell whose window contains it.
    """
    radius = float(1 - threshold)
    distances = np.column_stack(
        [np.full(len(distances), _OUTER_DISTANCE * radius), distances]
    )
    cells = np.arange(distances.shape[1])
    nearest = distances.argmin(axis=1)[:, None]
    in_window = distances - distances.min(axis=1, keepdims=True) <= 2 * radius + 1e-9
    return (
        in_window & ((cells <= nearest) | ~is_primary[:, None]),
        (cells == nearest) & is_primary[:, None],
    )


def join_region(
    sets: Ragged, primary_mask: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Label each set with the lowest set index in its connected component.

    Every match involving a primary member is covered. Pivots are compared with their whole region
    and then removed, so each iteration makes progress even without a split. Regions that already
    form a single component are skipped.
    """
    components = np.arange(len(primary_mask))
    rng = np.random.default_rng(0)
    regions = [(rng.permutation(components), primary_mask)]
    while regions:
        members, is_primary = regions.pop()
        labels = components[members]
        if not is_primary[members].any() or labels.min() == labels.max():
            continue
        outside_largest = labels != np.bincount(labels).argmax()
        pivots = np.flatnonzero(outside_largest)[:PIVOTS]
        distances, matches = compare(
            sets.take(members), sets.take(members[pivots]), threshold
        )
        merge(components, members, matches)

        remaining = np.delete(np.arange(len(members)), pivots)
        if len(remaining) <= PIVOTS:
            regions.append((members[remaining], is_primary))
            continue
        cell_distances = distances[
            np.ix_(remaining, select_cell_pivots(distances[pivots], threshold))
        ]
        regions += _split_region(
            members[remaining], is_primary, cell_distances, threshold
        )
    return components


def merge(components: np.ndarray, members: np.ndarray, matches: np.ndarray) -> None:
    """Merge, in place, the components of the members flagged in each column of ``matches``."""
    for column in matches.T[matches.sum(axis=0) > 1]:
        labels = components[members[column]]
        if labels.min() < labels.max():
            components[np.isin(components, labels)] = labels.min()


def _split_region(
    members: np.ndarray,
    is_primary: np.ndarray,
    distances: np.ndarray,
    threshold: Fraction,
) -> list[tuple[np.ndarray, np.ndarray]]:
    in_cell, primary_in_cell = assign_cells(distances, is_primary[members], threshold)
    if (in_cell.sum(axis=0) ** 2).sum() > WORTHWHILE_SHARE * len(members) ** 2:
        return [(members, is_primary)]
    primary_masks = np.zeros((primary_in_cell.shape[1], len(is_primary)), bool)
    primary_masks[:, members] = primary_in_cell.T
    return [
        (members[cell], primary_mask)
        for cell, primary_mask in zip(in_cell.T, primary_masks)
    ]
