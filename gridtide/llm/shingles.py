"""Word shingle sets, and partition signatures that any two similar sets are guaranteed to share."""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from gridtide.llm.arrays import (
    Ragged,
    hash_rows,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)
from gridtide.llm.texts import hash_words


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles.

    A text shorter than ``shingle_words`` words yields one shingle, or none if it has no words.
    """
    words = hash_words(texts)
    counts = np.maximum(words.sizes - shingle_words + 1, words.sizes > 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], shingle_words - 1), 0)
    starts = concat_ranges(
        words.offsets[:-1] + (shingle_words - 1) * np.arange(len(counts)), counts
    )
    hashes = hash_rows(padded[starts + n] for n in range(shingle_words))
    offsets = sizes_to_offsets(counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return Ragged(hashes[distinct_indices], np.searchsorted(distinct_indices, offsets))


def compute_partition_signatures(
    sets: Ragged, threshold: Fraction
) -> tuple[Ragged, np.ndarray]:
    """Return each set's signatures and the minimum number it must share with any similar set.

    Similar sets differ in a bounded number of elements. When hashed into more partitions than that
    bound, they must have some identical partitions (Deng et al., 2015). Each set emits signatures
    for its largest partitions: as many as may differ, plus the required overlap. Two sets match at
    the smaller set's partition count, so each set emits signatures for every partition count that
    such a match could use.
    """
    sizes, (numer, denom) = sets.sizes, threshold.as_integer_ratio()
    max_diffs = sizes * (denom - numer) // numer
    min_match_sizes = -(-sizes * numer // denom)
    n_partitions = _partition_count(max_diffs)
    min_partitions = _partition_count(min_match_sizes * (denom - numer) // numer)

    set_id_chunks = [np.empty(0, np.int64)]
    signature_chunks = [np.empty(0, np.uint64)]
    while len(
        pending := np.flatnonzero((n_partitions >= min_partitions) & (sizes > 0))
    ):
        n_signatures = np.minimum(
            max_diffs[pending], 3 * n_partitions[pending] // 4
        ) + _min_shared_signatures(n_partitions[pending])
        signature_chunks.append(
            _hash_largest_partitions(
                sets.take(pending), n_partitions[pending], n_signatures
            )
        )
        set_id_chunks.append(np.repeat(pending, n_signatures))
        n_partitions = n_partitions // 2
    set_ids = np.concatenate(set_id_chunks)
    signatures = np.concatenate(signature_chunks)[
        np.argsort(set_ids, kind="stable")
    ].view(np.int64)
    return Ragged(
        signatures, sizes_to_offsets(np.bincount(set_ids, minlength=len(sizes)))
    ), _min_shared_signatures(min_partitions)


def _partition_count(max_diffs: np.ndarray) -> np.ndarray:
    """Return the smallest power of two ``n`` such that ``3 * n // 4 >= max_diffs``."""
    powers = 1 << np.arange(40)
    return powers[np.searchsorted(3 * powers // 4, max_diffs)]


def _min_shared_signatures(n_partitions: np.ndarray) -> np.ndarray:
    return 1 + n_partitions // 8


def _hash_largest_partitions(
    sets: Ragged, n_partitions: np.ndarray, n_signatures: np.ndarray
) -> np.ndarray:
    """Hash each set's ``n_signatures`` largest partitions, ordered consistently across sets."""
    offsets = sizes_to_offsets(n_partitions)
    partition_ids = sets.values.view(np.int64) & np.repeat(n_partitions - 1, sets.sizes)
    partition_ids += np.repeat(offsets[:-1], sets.sizes)
    checksums = (
        np.repeat(n_partitions, n_partitions) + concat_ranges(0, n_partitions)
    ).astype(np.uint64)
    np.add.at(checksums, partition_ids, sets.values)
    partition_sizes = np.bincount(partition_ids, minlength=len(checksums))
    order = np.argsort(
        (np.repeat(np.arange(len(n_partitions)), n_partitions) << 32) - partition_sizes,
        kind="stable",
    )
    return mix64(checksums[order[concat_ranges(offsets[:-1], n_signatures)]])
