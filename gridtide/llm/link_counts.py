"""Exact per-document counts of similar documents, without materialising the pairs.

Links never cross groups, and identical sets are deduplicated into one weighted node. Large groups
are hash-partitioned into chunks that are compared pairwise. The triangle inequality classifies
whole blocks of pairs as linked or unlinked, so only the remaining pairs are compared directly.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)

from gridtide.llm import voronoi
from gridtide.llm.arrays import Ragged, find_run_offsets
from gridtide.llm.texts import rebatch_by_key
from gridtide.llm.workspace import Workspace

_COUNT_BATCH_BYTES = 8 * 2**20
# Pairs whose distance bounds are this close to the radius are compared using exact arithmetic.
_ROUNDING_TOLERANCE = 1e-9


def with_link_counts(
    doc_nodes: DataFrame,
    members: DataFrame,
    workspace: Workspace,
    threshold: Fraction,
    capacity: int,
) -> DataFrame:
    """Add ``n_links`` to ``doc_nodes``, where documents with identical sets share a ``node``.

    ``members`` has ``root``, ``size`` and ``shingles`` for each node that links to another. A task
    holds about ``capacity`` shingles of a group at once.
    """
    doc_counts = workspace.table(
        doc_nodes.groupBy("node").agg(count("*").alias("copies"))
    )
    chunk_counts = members.groupBy("root").agg(
        ceil(2 * F.sum("size") / capacity).alias("chunks")
    )
    tiles = (
        members.join(doc_counts, "node")
        .join(workspace.table(chunk_counts), "root")
        .withColumn("chunk", pmod(xxhash64("node"), "chunks"))
        .withColumn("other", explode(sequence(lit(0), col("chunks") - 1)))
        .withColumn("tile", xxhash64("root", sort_array(array("chunk", "other"))))
    )
    tile_links = (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            lambda batches: _count_in_tiles(batches, threshold), "node long, links long"
        )
    )
    duplicate_links = doc_counts.select("node", (col("copies") - 1).alias("links"))
    totals = (
        tile_links.unionByName(duplicate_links)
        .groupBy("node")
        .agg(F.sum("links").alias("n_links"))
    )
    return doc_nodes.join(workspace.table(totals), "node")


def sum_linked_weights(
    queries: Ragged, targets: Ragged, weights: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """For each query set, sum the weights of the ``targets`` that meet the similarity threshold."""
    radius = float(1 - threshold)
    pivot = targets.take(np.arange(1))
    query_dist, target_dist = (
        voronoi.compare(s, pivot, threshold).distances[:, 0] for s in (queries, targets)
    )
    totals = np.zeros(len(query_dist), np.int64)
    order = np.argsort(target_dist)
    for start in range(0, len(order), voronoi.PIVOTS):
        block = order[start : start + voronoi.PIVOTS]
        min_dist, max_dist = target_dist[block[[0, -1]]]
        all_linked = query_dist + max_dist < radius - _ROUNDING_TOLERANCE
        none_linked = (
            np.maximum(min_dist - query_dist, query_dist - max_dist)
            > radius + _ROUNDING_TOLERANCE
        )
        totals[all_linked] += weights[block].sum()
        if len(unresolved := np.flatnonzero(~all_linked & ~none_linked)):
            linked = voronoi.compare(
                queries.take(unresolved), targets.take(block), threshold
            ).linked
            totals[unresolved] += linked @ weights[block]
    return totals


def _count_in_tiles(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile", "shingles", _COUNT_BATCH_BYTES):
        sets = Ragged.of_bytes(batch["shingles"], np.uint64)
        chunks, paired_chunks, doc_counts = (
            batch[name].to_numpy() for name in ("chunk", "other", "copies")
        )
        # Subtract the self-matches that occur when a chunk is paired with itself.
        link_counts = np.where(chunks == paired_chunks, -doc_counts, 0)
        offsets = find_run_offsets(batch["tile"].to_numpy())
        for tile in map(np.arange, offsets, offsets[1:]):
            for chunk in np.unique(chunks[tile]):
                query_rows = tile[paired_chunks[tile] == chunk]
                target_rows = tile[chunks[tile] == chunk]
                if len(query_rows):
                    join_sides = sets.take(query_rows), sets.take(target_rows)
                    link_counts[query_rows] += sum_linked_weights(
                        *join_sides, doc_counts[target_rows], threshold
                    )
        yield pa.record_batch({"node": batch["node"].to_numpy(), "links": link_counts})
