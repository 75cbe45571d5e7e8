"""Exact substring deduplication across a corpus, using sharded suffix arrays.

A suffix array of the whole corpus does not fit on one machine, so it is sharded such that equal
substrings land in the same shard. Each text window has an anchor (minimizer), the minimum hash of
its shorter substrings. Equal windows have equal anchors and adjacent windows usually share one, so
whole text segments are partitioned by anchor. Segments with a unique anchor are filtered out before
the shuffle, and identical segments are deduplicated and counted. Anchors are only used for
partitioning: the suffix arrays detect duplicates by comparing the actual bytes.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    inline,
    length,
    lit,
    sha2,
    struct,
    substring,
    unhex,
)

from gridtide.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    sliding_int64_view,
    sizes_to_offsets,
    iter_batch_slices,
    concat_ranges,
    find_run_offsets,
    make_struct_array,
)
from gridtide.llm.suffix_array import find_repeated_windows
from gridtide.llm.texts import (
    temp_column_name,
    batched_udf,
    iter_column_slices,
    rebatch_by_key,
    with_struct_fields,
)
from gridtide.llm.workspace import Workspace, materialize_result

# Anchor lengths as fractions of the window. Short anchors yield fewer segments; longer ones split
# the hot keys caused by very common passages. The last, the full window, always succeeds.
_ANCHOR_SHARES = (0.32, 0.8, 0.96, 1)
_HASH_BATCH_SIZE = 2**15
_SHARD_BYTES = 2**19


def remove_repeated_substrings(
    docs: DataFrame,
    window: int = 200,
    as_text: bool = False,
    max_anchor_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Add ``spans`` (maximal repeated byte ranges in ``text``) and ``kept`` (the remaining bytes).

    With ``as_text``, ``kept`` is a string, and characters split by a span boundary are dropped.

    A byte is removed if it is in a substring of ``window`` UTF-8 bytes that also occurs elsewhere,
    in the same or another document. All occurrences are removed, so duplicate rows lose their whole
    text unless it is shorter than a window. Spans are half-open: ``[start, end)``. Null text is
    treated as empty, texts are never truncated, and no id column is required. Empty input gives an
    empty result, and existing ``spans`` and ``kept`` columns are overwritten. ``max_anchor_bytes``
    limits how much text one task sorts at once, and does not affect the result.
    """
    if window < 8:
        raise ValueError(f"The window must have at least 8 bytes, not {window}")
    content = coalesce(col("text").cast("binary"), lit(b""))
    texts = docs.select(
        _digest(content).alias("key"),
        content.alias("bytes"),
        lit(1).cast("long").alias("copies"),
    )
    anchor_lengths = sorted(
        {max(8, round(fraction * window)) for fraction in _ANCHOR_SHARES}
    )
    key_col = temp_column_name()
    spans_col = temp_column_name()
    with Workspace(docs.sparkSession) as workspace:
        finder = _RepeatFinder(workspace, window, max_anchor_bytes)
        spans = finder.spans(texts.filter(length("bytes") >= window), anchor_lengths)
        by_text = spans.groupBy(col("key").alias(key_col))
        spans = materialize_result(
            by_text.agg(collect_set(struct("start", "end")).alias(spans_col))
        )

    kept_type = "string" if as_text else "binary"

    @arrow_udf(
        f"struct<spans: array<struct<start: long, end: long>>, kept: {kept_type}>"
    )
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for contents, span_lists in batches:
            for row_slice in iter_column_slices(contents):
                yield _remove_spans(
                    Ragged.of_bytes(contents[row_slice]), span_lists[row_slice], as_text
                )

    joined = docs.withColumn(key_col, _digest(content)).join(spans, key_col, "left")
    return with_struct_fields(joined, remove_spans_udf(content, spans_col)).drop(
        key_col, spans_col
    )


class _RepeatFinder:
    """Finds repeated substrings in rows of ``key``, ``bytes`` and ``copies`` (occurrence count)."""

    def __init__(self, workspace: Workspace, window: int, max_anchor_bytes: int):
        self._work = workspace
        self._window = window
        self._max_anchor_bytes = max_anchor_bytes

    def spans(self, texts: DataFrame, anchor_lengths: Sequence[int]) -> DataFrame:
        """Return all repeated spans as rows of ``key``, ``start`` and ``end``. They may overlap."""
        workspace, window = self._work, self._window
        occurrences = self._segments_in_doubt(texts, anchor_lengths[0])
        distinct = occurrences.groupBy("anchor", "segment", "bytes").agg(
            F.sum("copies").alias("copies")
        )
        segments = workspace.table(distinct.withColumnRenamed("segment", "key"))

        bytes_per_anchor = segments.groupBy("anchor").agg(
            F.sum(length("bytes")).alias("load")
        )
        can_split = lit(len(anchor_lengths) > 1)
        hot_anchors = workspace.table(
            bytes_per_anchor.filter(can_split & (col("load") > self._max_anchor_bytes))
        )
        segment_spans = workspace.table(
            segments.join(hot_anchors, "anchor", "anti")
            .repartition("anchor")
            .sortWithinPartitions("anchor")
            .mapInArrow(
                lambda batches: _find_repeats_in_shards(batches, window),
                "key binary, start long, end long",
            )
        )
        if not hot_anchors.isEmpty():
            hot_segments = segments.join(hot_anchors, "anchor", "semi").drop("anchor")
            segment_spans = segment_spans.unionByName(
                workspace.table(self.spans(hot_segments, anchor_lengths[1:]))
            )
        workspace.release(segments)

        joined = occurrences.drop("bytes").join(
            segment_spans.withColumnRenamed("key", "segment"), "segment"
        )
        return joined.select(
            "key", *((col("at") + col(name)).alias(name) for name in ("start", "end"))
        )

    def _segments_in_doubt(self, texts: DataFrame, anchor_length: int) -> DataFrame:
        """Return the bytes, digest and source position of each segment with a non-unique anchor."""
        workspace, window = self._work, self._window
        plan_segments_udf = batched_udf(
            lambda contents: _plan_segments(
                Ragged.of_bytes(contents), window, anchor_length
            ),
            "array<struct<anchor: long, at: int, size: int>>",
        )
        segment_plans = workspace.table(
            texts.select("key", "copies", plan_segments_udf("bytes").alias("outline"))
        )
        segment_ranges = segment_plans.select("key", "copies", inline("outline"))
        anchor_counts = segment_ranges.groupBy("anchor").agg(
            F.sum("copies").alias("count")
        )
        shared_anchors = workspace.table(
            anchor_counts.filter(col("count") > 1).select("anchor")
        )
        candidates = workspace.table(
            segment_ranges.join(shared_anchors, "anchor", "semi")
            .groupBy("key")
            .agg(collect_set(struct("anchor", "at", "size")).alias("outline"))
        )
        workspace.release(segment_plans, shared_anchors)
        segments = texts.join(candidates, "key").mapInArrow(
            _extract_segments,
            "key binary, copies long, anchor long, at int, bytes binary",
        )
        occurrences = workspace.table(
            segments.withColumn("segment", _digest(col("bytes")))
        )
        workspace.release(candidates)
        return occurrences


def _digest(content: Column) -> Column:
    """Return the first 128 bits of the SHA-256 hash, used as the join key for a text or segment."""
    return unhex(substring(sha2(content, 256), 1, 32))


def _plan_segments(texts: Ragged, window: int, anchor_length: int) -> pa.Array:
    """Group each text's windows into runs with the same anchor and return their byte ranges."""
    hashes_per_window = window - anchor_length + 1
    anchors, anchor_repeats = _compute_minimizers(
        texts.values, anchor_length, hashes_per_window
    )
    is_run_start = np.zeros(len(anchors) + 1, bool)
    is_run_start[1:-1] = anchors[1:] != anchors[:-1]
    start_limits = np.maximum(texts.offsets[1:] - window + 1, texts.offsets[:-1])
    is_run_start[texts.offsets] = is_run_start[start_limits] = True

    # A run whose anchor repeats may contain duplicates, so split it to count the anchor twice.
    # One split per hashes_per_window positions keeps the segments of periodic text bounded.
    bounds = np.flatnonzero(is_run_start)
    repeat_positions = np.flatnonzero(anchor_repeats & ~is_run_start[:-1])
    run_starts = bounds[np.searchsorted(bounds, repeat_positions) - 1]
    block_starts = (
        repeat_positions - (repeat_positions - run_starts) % hashes_per_window
    )
    is_run_start[repeat_positions[find_run_offsets(block_starts)[:-1]]] = True

    bounds = np.flatnonzero(is_run_start)
    text_indices = np.searchsorted(texts.offsets, bounds[:-1], "right") - 1
    has_full_window = bounds[:-1] < start_limits[text_indices]
    starts = bounds[:-1][has_full_window]
    text_indices = text_indices[has_full_window]
    runs = make_struct_array(
        anchor=anchors[starts].view(np.int64),
        at=(starts - texts.offsets[text_indices]).astype(np.int32),
        size=(np.diff(bounds)[has_full_window] + window - 1).astype(np.int32),
    )
    return Ragged(runs, np.searchsorted(starts, texts.offsets)).to_lists()


def _compute_minimizers(
    data: np.ndarray, anchor_length: int, hashes_per_window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sliding minimum of ``hashes_per_window`` hashes, each of ``anchor_length`` bytes.

    Also return a mask of the positions whose minimizer equals the hash at the previous position.
    """
    anchors = np.empty(len(data), np.uint64)
    anchor_repeats = np.zeros(len(data) + 1, bool)
    int64_view = sliding_int64_view(data, beyond=anchor_length + hashes_per_window)
    for start in range(0, len(data), _HASH_BATCH_SIZE):
        end = min(start + _HASH_BATCH_SIZE, len(data))
        hashes = (
            int64_view[start : end + anchor_length + hashes_per_window] * GOLDEN_GAMMA
        )
        for shift in _doubling_shifts(8, anchor_length):
            hashes = (
                hashes[:-shift] ^ hashes[:-shift] >> np.uint64(29)
            ) * GOLDEN_GAMMA + hashes[shift:]
        min_hashes = hashes
        for shift in _doubling_shifts(1, hashes_per_window):
            min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
        anchors[start:end] = min_hashes[: end - start]
        anchor_repeats[start + 1 : end + 1] = (
            hashes[: end - start] == min_hashes[1 : end - start + 1]
        )
    return anchors, anchor_repeats[:-1]


def _doubling_shifts(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding aggregate from ``width`` to ``target_width``."""
    while width < target_width:
        shift = min(width, target_width - width)
        yield shift
        width += shift


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = Ragged.of_bytes(batch["bytes"])
        text_indices = pc.list_parent_indices(batch["outline"]).to_numpy()
        anchors, starts, sizes = (
            field.to_numpy() for field in batch["outline"].flatten().flatten()
        )
        for chunk in iter_batch_slices(sizes, _SHARD_BYTES):
            data = texts.values[
                concat_ranges(
                    texts.offsets[text_indices[chunk]] + starts[chunk], sizes[chunk]
                )
            ]
            yield pa.record_batch(
                {
                    "key": batch["key"].take(text_indices[chunk]),
                    "copies": batch["copies"].take(text_indices[chunk]),
                    "anchor": anchors[chunk],
                    "at": starts[chunk],
                    "bytes": Ragged(data, sizes_to_offsets(sizes[chunk])).to_binary(),
                }
            )


def _find_repeats_in_shards(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans in each segment. The input must be sorted by anchor."""
    for shard in rebatch_by_key(batches, "anchor", "bytes", _SHARD_BYTES):
        segments = Ragged.of_bytes(shard["bytes"])
        window_counts = segments.sizes - window + 1
        window_starts = concat_ranges(segments.offsets[:-1], window_counts)
        is_repeated = find_repeated_windows(segments.values, window_starts, window)
        is_repeated[
            window_starts[np.repeat(shard["copies"].to_numpy() > 1, window_counts)]
        ] = True

        run_starts, run_ends = (
            np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
        )
        segment_indices = np.searchsorted(segments.offsets, run_starts, "right") - 1
        base_offsets = segments.offsets[segment_indices]
        spans = {
            "start": run_starts - base_offsets,
            "end": run_ends - base_offsets + window - 1,
        }
        yield from pa.table(
            {"key": shard["key"].take(segment_indices), **spans}
        ).to_batches()


def _remove_spans(texts: Ragged, spans: pa.Array, as_text: bool) -> pa.StructArray:
    """Merge each text's adjacent or overlapping spans and remove them from the text."""
    text_indices = np.repeat(
        np.arange(len(spans)), pc.list_value_length(spans).fill_null(0)
    )
    # Pad each text by one position so that spans from adjacent texts are not merged.
    padded_offsets = texts.offsets + np.arange(len(texts.offsets))
    span_fields = spans.flatten().flatten()
    starts, ends = (
        np.sort(padded_offsets[text_indices] + field.to_numpy())
        for field in span_fields
    )
    has_gap = np.ones(len(starts) + 1, bool)
    has_gap[1:-1] = starts[1:] > ends[:-1]
    text_indices = text_indices[has_gap[:-1]]
    starts = starts[has_gap[:-1]] - padded_offsets[text_indices]
    ends = ends[has_gap[1:]] - padded_offsets[text_indices]

    keep_mask = np.ones(len(texts.values), bool)
    keep_mask[concat_ranges(texts.offsets[text_indices] + starts, ends - starts)] = (
        False
    )
    if as_text:
        keep_mask = _trim_to_utf8_boundaries(texts.values, keep_mask)
    n_removed_before = np.searchsorted(np.flatnonzero(~keep_mask), texts.offsets)
    remaining = Ragged(
        texts.values[keep_mask], texts.offsets - n_removed_before
    ).to_binary()
    span_offsets = np.searchsorted(text_indices, np.arange(len(texts.offsets)))
    return make_struct_array(
        spans=Ragged(
            make_struct_array(start=starts, end=ends), span_offsets
        ).to_lists(),
        kept=remaining.view(pa.string()) if as_text else remaining,
    )


def _trim_to_utf8_boundaries(data: np.ndarray, keep_mask: np.ndarray) -> np.ndarray:
    """Update the mask in place to drop partially kept UTF-8 characters (up to four bytes each)."""
    is_continuation = data[1:] & 0xC0 == 0x80
    for _ in range(3):
        split_positions = np.flatnonzero(
            is_continuation & (keep_mask[1:] != keep_mask[:-1])
        )
        keep_mask[split_positions] = keep_mask[split_positions + 1] = False
    return keep_mask
