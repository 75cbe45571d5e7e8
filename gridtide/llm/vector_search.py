"""Exact top-k inner product search using vector-approximation files (Weber et al., 1998).

Each file stores a block of vectors in both exact and quantized form. The quantization cells give
lower and upper bounds on every score. Exact vectors are then read from the memory-mapped file in
descending order of upper bound, until no remaining vector can enter the top k.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from gridtide.files import create_scratch_folder
from gridtide.llm.arrays import concat_ranges
from gridtide.llm.workspace import (
    materialize_result,
    map_arrays,
    save_arrays,
    ship_library,
)
from gridtide.operators.ordered import top_per_group
from gridtide.operators.sizing import get_split_count

_CELLS_PER_AXIS = 64
_BOUNDS_BATCH_SIZE = 2**21
_READ_BATCH_SIZE = 16
# Inner products of vectors below this squared norm cannot overflow 64 bits.
_MAX_SQUARED_LENGTH = 2.0**62
# Bounds are computed in floating point, so widen them by far more than their rounding error.
_BOUND_TOLERANCE = 1e-9

_HITS_SCHEMA = (
    "query_id long, query_key long, vec_id long, score long, vectors_read long"
)


@dataclass(frozen=True)
class VectorIndex:
    """A manifest of index files (``block`` number and ``location``) and the total block count."""

    files: DataFrame
    blocks: int


def build_index(vectors: DataFrame, block_components: int = 2**20) -> VectorIndex:
    """Build an index in shared scratch space from ``vec_id`` and the integer array ``vector``.

    Each file holds about ``block_components`` values. Rows are dropped if the ID, the vector or any
    component is null, or if scores could overflow 64 bits. Rows are deduplicated, shorter vectors
    are zero-padded, and other columns are ignored.
    """
    spark = vectors.sparkSession
    valid_df = _filter_valid_vectors(vectors)
    ship_library(spark)
    num_components = valid_df.agg(F.sum(size("vector") + 1)).first()[0] or 0
    num_blocks = 1 + num_components // block_components
    folder = create_scratch_folder(spark)

    def write_block(key: tuple, block: pa.Table) -> pa.Table:
        block = block.sort_by("vec_id")
        arrays = quantize_vectors(_to_matrix(block["vector"]))
        location = save_arrays(folder, ids=block["vec_id"].to_numpy(), **arrays)
        return pa.table({"block": [key[0]], "location": [location]})

    bucketed = valid_df.withColumn(
        "block", pmod(xxhash64("vec_id", "vector"), lit(num_blocks))
    )
    files = (
        bucketed.distinct()
        .groupBy("block")
        .applyInArrow(write_block, "block long, location string")
    )
    return VectorIndex(materialize_result(files), num_blocks)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    queries_per_task: int = 512,
    files_per_task: int = 1024,
) -> DataFrame:
    """Return each query's top ``k`` hits as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries have ``vec_id`` and ``vector`` columns and follow the rules of :func:`build_index`.
    Hits are ranked by inner product, with ties broken by the smaller ID. Rows with the query's own
    ID are excluded. If there are fewer than ``k`` candidates, all are returned.

    Each query batch searches every shard of up to ``files_per_task`` files, so a query and its hits
    are shuffled once per shard. Batch and shard sizes do not affect which hits are returned.
    ``vectors_read`` is the number of exact vectors read for the query in the hit's shard.
    """
    query_df = (
        _filter_valid_vectors(queries)
        .distinct()
        .withColumn("query_key", xxhash64("vec_id", "vector"))
    )
    query_df = materialize_result(query_df)
    num_batches = 1 + query_df.count() // queries_per_task
    num_tasks = get_split_count(query_df)
    # Use smaller shards only when there are too few query batches to keep all tasks busy.
    num_shards = max(
        math.ceil(index.blocks / files_per_task),
        min(index.blocks, num_tasks // num_batches),
    )

    def search_shard(batch: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_files(batch, shard.sort_by("block")["location"].to_pylist(), k)

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(count - 1)))

    # These groups are small but compute-heavy, so Spark must not size their partitions by bytes.
    def group_by_batch_and_shard(
        df: DataFrame, batch: Column, shard: Column
    ) -> GroupedData:
        keys = {"batch": batch, "shelf": shard}
        keyed_df = df.select("*", *(key.alias(name) for name, key in keys.items()))
        return keyed_df.repartition(
            min(num_batches * num_shards, num_tasks), *keys
        ).groupBy(*keys)

    query_groups = group_by_batch_and_shard(
        query_df, pmod("query_key", lit(num_batches)), explode_range(num_shards)
    )
    file_groups = group_by_batch_and_shard(
        index.files, explode_range(num_batches), col("block") % num_shards
    )
    hits = query_groups.cogroup(file_groups).applyInArrow(search_shard, _HITS_SCHEMA)
    top_k = top_per_group(
        hits, ["query_id", "query_key"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score", "vectors_read")


def quantize_vectors(vectors: np.ndarray) -> dict[str, np.ndarray]:
    """Return an index file's arrays: exact vectors, cell indices and lower and upper cell bounds.

    Each dimension is split into equal-frequency cells.
    """
    sorted_values = np.sort(vectors, axis=0)
    quantile_indices = np.arange(_CELLS_PER_AXIS) * len(vectors) // _CELLS_PER_AXIS
    lows = sorted_values[quantile_indices].T
    highs = np.maximum(lows, np.column_stack([lows[:, 1:] - 1, sorted_values[-1]]))
    cells = [
        np.searchsorted(low, values, "right") - 1
        for low, values in zip(lows, vectors.T)
    ]
    exact = vectors.astype(np.min_scalar_type(-np.abs(vectors).max() - 1))
    return {
        "vectors": exact,
        "cells": np.array(cells, np.uint8),
        "lows": lows,
        "highs": highs,
    }


class _CandidateQueue(NamedTuple):
    """Candidate row indices in a file, with an upper bound on the score of each."""

    rows: np.ndarray
    ceilings: np.ndarray


class _TopK:
    """Running top ``k`` for one query, used to prune most exact reads in subsequent files."""

    def __init__(self, k: int):
        self._k = k
        self.ids = self.scores = np.empty(0, np.int64)
        self.read = 0

    def reading_order(
        self, estimates: np.ndarray, margins: np.ndarray
    ) -> _CandidateQueue:
        """Return rows that could enter the top k, sorted by descending upper bound, then by ID."""
        k = self._k
        upper_bounds = np.floor(estimates + margins)
        is_full = len(self.ids) == k
        rows = np.flatnonzero(
            upper_bounds >= self.scores[-1] if is_full else upper_bounds > -np.inf
        )
        if len(rows) > k:
            kth_lower_bound = np.partition(estimates[rows] - margins[rows], -k)[-k]
            rows = rows[upper_bounds[rows] >= kth_lower_bound]
        rows = rows[np.argsort(-upper_bounds[rows], kind="stable")]
        return _CandidateQueue(rows, upper_bounds[rows])

    def read_until_certain(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        query: np.ndarray,
        queue: _CandidateQueue,
    ) -> None:
        offset = 0
        while offset < len(queue.rows) and self._admits(
            queue.ceilings[offset], ids[queue.rows[offset]]
        ):
            rows = queue.rows[offset : offset + max(_READ_BATCH_SIZE, offset // 2)]
            offset += len(rows)
            candidate_ids = np.append(self.ids, ids[rows])
            scores = np.append(self.scores, vectors[rows] @ query)
            top_indices = np.lexsort((candidate_ids, -scores))[: self._k]
            self.ids, self.scores = candidate_ids[top_indices], scores[top_indices]
        self.read += offset

    def _admits(self, score: float, vec_id: int) -> bool:
        if len(self.ids) < self._k:
            return True
        return score > self.scores[-1] or (
            score == self.scores[-1] and vec_id < self.ids[-1]
        )


def _search_files(batch: pa.Table, locations: list[str], k: int) -> pa.Table:
    collectors = [_TopK(k) for _ in range(len(batch))]
    for location in locations if collectors else ():
        _scan_file(map_arrays(location), batch, collectors)

    hits = [np.empty((0, 5), np.int64)]
    for *query, top_k in zip(
        batch["vec_id"].to_numpy(), batch["query_key"].to_numpy(), collectors
    ):
        hits.append(
            np.column_stack(
                np.broadcast_arrays(*query, top_k.ids, top_k.scores, top_k.read)
            )
        )
    return pa.table(
        list(np.concatenate(hits).T),
        [field.split()[0] for field in _HITS_SCHEMA.split(", ")],
    )


def _scan_file(
    file: dict[str, np.ndarray], batch: pa.Table, collectors: list[_TopK]
) -> None:
    ids = file["ids"]
    vectors = file["vectors"].reshape(len(ids), -1)
    cells = file["cells"].reshape(-1, len(ids))
    lows, highs = (
        np.take_along_axis(file[bound].reshape(len(cells), -1), cells, axis=1)
        for bound in ("lows", "highs")
    )
    midpoints = (lows + highs) / 2
    half_widths = (highs - lows) / 2 + _BOUND_TOLERANCE * (np.abs(lows) + np.abs(highs))

    queries = _to_matrix(batch["vector"], len(cells))[:, : len(cells)]
    query_ids = batch["vec_id"].to_numpy()
    chunk_size = 1 + _BOUNDS_BATCH_SIZE // len(ids)
    for start in range(0, len(queries), chunk_size):
        chunk = queries[start : start + chunk_size]
        for row, (estimates, margins) in enumerate(
            zip(chunk @ midpoints, np.abs(chunk) @ half_widths), start
        ):
            estimates[ids == query_ids[row]] = -np.inf
            queue = collectors[row].reading_order(estimates, margins)
            collectors[row].read_until_certain(ids, vectors, queries[row], queue)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return df.filter(col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_LENGTH))


def _to_matrix(lists: pa.ChunkedArray, min_width: int = 1) -> np.ndarray:
    sizes = pc.list_value_length(lists).to_numpy()
    matrix = np.zeros((len(sizes), max(sizes.max(), min_width)), np.int64)
    matrix[np.repeat(np.arange(len(sizes)), sizes), concat_ranges(0, sizes)] = (
        pc.list_flatten(lists)
    )
    return matrix
