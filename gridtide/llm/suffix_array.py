"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

Only a sample of the suffixes is fully ranked. For any two positions, some common offset smaller
than the cover's period moves both to sampled positions. Two suffixes that match up to that offset
can therefore be ordered by one rank comparison, however long their common prefix. The remaining
suffixes are sorted one bucket at a time, so the full suffix array is never materialized.
"""

from collections.abc import Callable, Iterator

import numpy as np

from gridtide.llm.arrays import sliding_int64_view

# A perfect difference cover: every remainder modulo the period is a difference of two members.
PERIOD, COVER = 31, (0, 1, 3, 8, 12, 18)

_STEPS_TO_COVER = np.array(
    [
        [
            next(
                n
                for n in range(PERIOD)
                if {(a + n) % PERIOD, (b + n) % PERIOD} <= set(COVER)
            )
            for b in range(PERIOD)
        ]
        for a in range(PERIOD)
    ]
)

# A sort key is a tie group id followed by this many bytes of text or rank.
_DIGIT_BYTES = 5
_DIGIT_BITS = 8 * _DIGIT_BYTES
_DEPTHS = range(0, PERIOD, _DIGIT_BYTES)
_MAX_TEXT_BYTES = 2 ** (65 - _DIGIT_BITS) * (PERIOD // len(COVER))


class SuffixSorter:
    """Sorts any subset of a text's suffixes. A suffix that is a prefix of another sorts first."""

    def __init__(self, text: np.ndarray):
        if len(text) > _MAX_TEXT_BYTES:
            raise ValueError(f"A text may have at most {_MAX_TEXT_BYTES} bytes")
        self._ahead = sliding_int64_view(text, ">u8", beyond=2 * PERIOD)
        # Sentinel ranks past the end are the lowest and descend, so shorter suffixes sort first.
        self._ranks = np.zeros(len(text) + PERIOD, np.int32)
        self._ranks[len(text) :] = np.arange(PERIOD)[::-1]
        sample = (np.arange(0, len(text), PERIOD)[:, None] + COVER).ravel()
        self._rank_sample(sample[sample < len(text)])

    def buckets(self, positions: np.ndarray, bucket_size: int) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``positions`` in ordered buckets of at most ``bucket_size``."""
        rng = np.random.default_rng(0)
        stack = [positions]
        while stack:
            bucket = stack.pop()
            if len(bucket) > bucket_size:
                before_pivot = self._precede(bucket, rng.choice(bucket))
                stack += [bucket[~before_pivot], bucket[before_pivot]]
            elif len(bucket):
                yield self._sorted(bucket)

    def _rank_sample(self, sample: np.ndarray) -> None:
        """Rank sampled suffixes by prefix doubling. Whole-period offsets stay within the sample."""
        ties, offset = self._by_prefix(sample), PERIOD
        self._ranks[ties.order] = ties.ranks() + PERIOD
        while ties.remain:
            ties.refine(lambda positions: self._ranks[positions + offset])
            self._ranks[ties.order] = ties.ranks() + PERIOD
            offset *= 2

    def _sorted(self, positions: np.ndarray) -> np.ndarray:
        ties = self._by_prefix(positions)
        while ties.remain:
            ties.refine(
                lambda tied: 1 + np.sign(self._compare_tied(tied, ties.pivots()))
            )
        return ties.order

    def _by_prefix(self, positions: np.ndarray) -> "_Ties":
        ties = _Ties(positions)
        for depth in _DEPTHS:
            ties.refine(lambda tied: self._digits(tied + depth))
        return ties

    def _precede(self, positions: np.ndarray, pivot: int) -> np.ndarray:
        before_pivot = np.zeros(len(positions), bool)
        tied = np.arange(len(positions))
        for depth in _DEPTHS:
            digits = self._digits(positions[tied] + depth)
            pivot_digit = self._digits(pivot + depth)
            before_pivot[tied] = digits < pivot_digit
            tied = tied[digits == pivot_digit]
        before_pivot[tied] = self._compare_tied(positions[tied], pivot) < 0
        return before_pivot

    def _compare_tied(self, left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
        """Compare suffixes that match for a full period. Negative means ``left`` sorts first."""
        offsets = _STEPS_TO_COVER[left % PERIOD, right % PERIOD]
        return self._ranks[left + offsets] - self._ranks[right + offsets]

    def _digits(self, positions: np.ndarray | int) -> np.ndarray:
        return self._ahead[positions] >> np.uint64(64 - _DIGIT_BITS)


def find_repeated_windows(
    text: np.ndarray, starts: np.ndarray, length: int, bucket_size: int = 2**16
) -> np.ndarray:
    """Return a mask over ``text`` of the ``starts`` whose ``length``-byte window equals another's.

    Suffixes with a common prefix are adjacent in the suffix array.
    """
    is_repeated = np.zeros(len(text), bool)
    int64_view = sliding_int64_view(text)
    previous = starts[:0]
    for bucket in SuffixSorter(text).buckets(starts, bucket_size):
        suffixes = np.concatenate([previous, bucket])
        left = suffixes[:-1]
        right = suffixes[1:]
        previous = bucket[-1:]
        for depth in (length - 8, *range(0, length - 8, 8)):
            is_equal = int64_view[left + depth] == int64_view[right + depth]
            left, right = left[is_equal], right[is_equal]
        is_repeated[left] = is_repeated[right] = True
    return is_repeated


class _Ties:
    """Partially sorted positions. Each refinement sorts all tie groups at once."""

    def __init__(self, positions: np.ndarray):
        self.order = positions.copy()
        self._begins = np.zeros(len(positions) + 1, bool)
        self._begins[[0, -1]] = True
        self._tied = np.arange(len(positions))

    @property
    def remain(self) -> bool:
        return len(self._tied) > 0

    def refine(self, get_digits: Callable[[np.ndarray], np.ndarray]) -> None:
        """Sort each tie group by the digits of its positions, and split it where they differ."""
        tied = self._tied
        positions = self.order[self._tied]
        keys = np.cumsum(self._begins[tied], dtype=np.uint64) << np.uint64(_DIGIT_BITS)
        keys |= get_digits(positions).astype(np.uint64, copy=False)
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        is_group_start = np.ones(len(tied) + 1, bool)
        is_group_start[1:-1] = keys[1:] != keys[:-1]
        self.order[tied], self._begins[tied] = (
            positions[sort_order],
            is_group_start[:-1],
        )
        self._tied = tied[~(is_group_start[:-1] & is_group_start[1:])]

    def ranks(self) -> np.ndarray:
        """Return the dense rank of each position in ``order``."""
        return np.cumsum(self._begins[:-1])

    def pivots(self) -> np.ndarray:
        """Return the pivot for each tied position: the middle element of its group."""
        bounds = np.flatnonzero(np.append(self._begins[self._tied], True))
        return np.repeat(
            self.order[self._tied[(bounds[:-1] + bounds[1:]) // 2]], np.diff(bounds)
        )
