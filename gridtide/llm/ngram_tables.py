"""N-gram counts, serialised for the shuffle and stored as memory-mapped sorted hash arrays."""

import functools
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard

from gridtide.llm.arrays import hash_rows, mix64, sizes_to_offsets, find_run_offsets
from gridtide.llm.workspace import is_mounted, map_arrays, save_arrays

_MERGE_BATCH_SIZE = 2**20
_MAX_OPEN_FILES = 2048
_HASHES_PER_DIRECTORY_ENTRY = 8


@dataclass(frozen=True)
class Sharding:
    """Assigns n-grams to shards.

    The shard key is the second-to-last word. An n-gram's prefix and suffix both contain that word,
    so a shard can aggregate them almost completely before the next shuffle. To avoid skew, n-grams
    keyed by a ``hot`` word are distributed across all shards by their full hash instead.
    """

    shards: int
    hot: np.ndarray

    def of(self, ngrams: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        shard_keys = _get_shard_keys(ngrams)
        shard_hashes = np.where(
            np.isin(shard_keys, self.hot), hashes, mix64(shard_keys)
        )
        return shard_hashes.astype(np.uint32) * np.uint64(self.shards) >> np.uint64(32)


class SortedHashes(NamedTuple):
    """A sorted hash index using under five bytes per hash, with a false positive rate near 1e-9.

    Attributes:
        directory: Start offset of each bucket of hashes that share the same prefix bits.
        remainders: The 32 bits of each hash that follow the prefix.
    """

    directory: np.ndarray
    remainders: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray) -> "SortedHashes":
        prefix_bits = (len(hashes) // _HASHES_PER_DIRECTORY_ENTRY).bit_length()
        buckets, remainders = _split_hashes(hashes, prefix_bits)
        return cls(
            _downcast(sizes_to_offsets(np.bincount(buckets, minlength=2**prefix_bits))),
            remainders,
        )

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input indices and stored positions of matches, by vectorised binary search."""
        buckets, targets = _split_hashes(hashes, (len(self.directory) - 2).bit_length())
        positions = self.directory[buckets].astype(np.int64)
        upper_bounds = self.directory[buckets + 1]
        upper_bounds = upper_bounds.astype(np.int64) - 1
        non_empty = positions <= upper_bounds
        for bit in reversed(range(int((upper_bounds - positions).max()).bit_length())):
            probes = np.minimum(positions + (1 << bit), upper_bounds)
            positions += (probes - positions) * (
                self.remainders.take(probes) <= targets
            )
        matches = np.flatnonzero(
            non_empty & (self.remainders.take(positions, mode="clip") == targets)
        )
        return matches, positions[matches]


class Tally(NamedTuple):
    """N-grams and their counts. Both have a column per n-gram, and a row per word or count."""

    words: np.ndarray
    counts: np.ndarray

    def summed(self) -> "Tally":
        """Sum the counts for each distinct n-gram and sort the result by hash."""
        hashes = hash_rows(self.words)
        sort_idx = np.argsort(hashes)
        starts = find_run_offsets(hashes[sort_idx])[:-1]
        totals = np.add.reduceat(
            self.counts.take(sort_idx, axis=1), starts, axis=1, dtype=np.uint64
        )
        return Tally(self.words.take(sort_idx[starts], axis=1), _downcast(totals))

    def packets(self, sharding: Sharding) -> Iterator[tuple[int, bytes]]:
        """Yield ``(shard, packet)`` pairs, compressed column-wise to a few bytes per n-gram."""
        shards = sharding.of(self.words, hash_rows(self.words))
        sort_idx = np.argsort(
            shards << np.uint64(32) | _get_shard_keys(self.words).astype(np.uint32)
        )
        arrays = [_downcast(array).take(sort_idx, axis=1) for array in self]
        header = bytes(
            size for array in arrays for size in (len(array), array.itemsize)
        )
        planes = np.concatenate([_to_byte_planes(array) for array in arrays])
        compressor = zstandard.ZstdCompressor(level=1)
        bounds = find_run_offsets(shards[sort_idx])
        for start, end in zip(bounds, bounds[1:]):
            payload = compressor.compress(planes[:, start:end].tobytes())
            yield int(shards[sort_idx[start]]), header + payload

    @classmethod
    def of_packets(cls, packets: Iterable[bytes]) -> "Tally":
        """Merge packets incrementally, so memory use scales with the number of distinct n-grams."""
        partials, num_pending = [], 0
        for packet in packets:
            partials.append(cls._unpacked(packet))
            num_pending += partials[-1].words.shape[1]
            if num_pending > max(_MERGE_BATCH_SIZE, partials[0].words.shape[1]):
                partials = [cls._joined(partials).summed()]
                num_pending = 0
        return cls._joined(partials).summed()

    @classmethod
    def _joined(cls, partials: list["Tally"]) -> "Tally":
        return cls(*(np.concatenate(arrays, axis=1) for arrays in zip(*partials)))

    @classmethod
    def _unpacked(cls, packet: bytes) -> "Tally":
        word_rows, word_size, count_rows, count_size = packet[:4]
        planes = np.frombuffer(zstandard.decompress(packet[4:]), np.uint8)
        planes = planes.reshape(word_rows * word_size + count_rows * count_size, -1)
        words, counts = (
            part.T.copy() for part in np.split(planes, [word_rows * word_size])
        )
        return cls(words.view(f"<u{word_size}").T, counts.view(f"<u{count_size}").T)

    def save(self, folder: str) -> str:
        """Write a summed tally as one shard, dictionary-encoding the low-cardinality counts."""
        codes, unique_hashes = pd.factorize(hash_rows(self.counts))
        codebook = np.empty((len(self.counts), len(unique_hashes)), np.int64)
        codebook[:, codes] = self.counts
        hash_index = SortedHashes.of(hash_rows(self.words))
        return save_arrays(
            folder, **hash_index._asdict(), codes=_downcast(codes), book=codebook.T
        )


class CountTable:
    """Looks up n-grams in the saved shards of one order, with one sorted pass per shard."""

    def __init__(self, locations: Mapping[int, str], sharding: Sharding, width: int):
        self._locations = locations
        self._sharding = sharding
        self._width = width
        # Cache multiple shards only if they can be memory-mapped; otherwise each one uses memory.
        can_mmap = all(map(is_mounted, locations.values()))
        self._open = functools.lru_cache(_MAX_OPEN_FILES if can_mmap else 1)(map_arrays)

    def find(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's counts and global index, or zeros and -1 if it is missing."""
        hashes = hash_rows(ngrams)
        shards = self._sharding.of(ngrams, hashes)
        sort_idx = np.argsort(shards << np.uint64(32) | hashes >> np.uint64(32))
        hashes = hashes[sort_idx]
        shards = shards[sort_idx]
        counts = np.zeros((len(hashes), self._width), np.int64)
        global_indices = np.full(len(hashes), -1)
        bounds = find_run_offsets(shards).tolist()
        for shard, start, end in zip(shards[bounds[:-1]].tolist(), bounds, bounds[1:]):
            if shard in self._locations:
                arrays = self._open(self._locations[shard])
                hash_index = SortedHashes(arrays["directory"], arrays["remainders"])
                matches, positions = hash_index.find(hashes[start:end])
                codebook = arrays["book"].reshape(-1, self._width)
                counts[start + matches] = codebook.take(
                    arrays["codes"].take(positions), axis=0
                )
                global_indices[start + matches] = to_global_index(
                    positions, shard, self._sharding
                )
        inverse_idx = np.empty_like(sort_idx)
        inverse_idx[sort_idx] = np.arange(len(sort_idx))
        return counts.take(inverse_idx, axis=0).T, global_indices.take(inverse_idx)


def to_global_index(
    positions: np.ndarray, shard: int, sharding: Sharding
) -> np.ndarray:
    """Convert positions within a shard to compact indices that are unique across all shards."""
    return positions * sharding.shards + shard


def _split_hashes(
    hashes: np.ndarray, prefix_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    truncated = hashes >> np.uint64(32 - prefix_bits)
    return (truncated >> np.uint64(32)).view(np.int64), truncated.astype(np.uint32)


def _get_shard_keys(ngrams: np.ndarray) -> np.ndarray:
    return ngrams[max(len(ngrams) - 2, 0)]


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)), copy=False)


def _to_byte_planes(array: np.ndarray) -> np.ndarray:
    """Split each row of integers into one row per byte position."""
    return np.ascontiguousarray(array.T).view(np.uint8).T
