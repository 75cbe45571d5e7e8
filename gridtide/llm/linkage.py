"""Connected components for graphs with many small clusters, computed in few passes."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, pmod, xxhash64

from gridtide.llm.arrays import mix64
from gridtide.llm.workspace import Workspace

_EDGES_PER_TASK = 2**20


def find_connected_components(
    edges: DataFrame,
    workspace: Workspace,
    edges_per_task: int = _EDGES_PER_TASK,
    seed: int = 0,
) -> DataFrame:
    """Map each ``node`` connected by edges (``a``, ``b``) to the ``root`` of its component.

    Each task fully contracts its partition of the edges, and each node is assigned the
    lowest-hashed root that any task found for it. Remaining edges are contracted recursively. Each
    pass eliminates a constant fraction of the nodes, so the pass count is at worst logarithmic.
    """
    edges = workspace.table(edges.select("a", "b").filter(col("a") != col("b")))
    n_edges = edges.count()
    if not n_edges:
        return edges.toDF("node", "root")

    def contract_partition(partition: pa.Table) -> pa.Table:
        return _find_local_roots(
            partition["a"].to_numpy(), partition["b"].to_numpy(), seed
        )

    n_partitions = 1 + n_edges // edges_per_task
    partitioned = edges.withColumn(
        "share", pmod(xxhash64("a", "b"), lit(n_partitions))
    ).distinct()
    local_roots = partitioned.groupBy("share").applyInArrow(
        contract_partition, "node long, root long, rank long"
    )
    parents = workspace.table(
        local_roots.groupBy("node").agg(min_by("root", "rank").alias("root"))
    )
    contracted_edges = replace_with_roots(
        replace_with_roots(edges, "a", parents), "b", parents
    )
    parent_roots = find_connected_components(
        contracted_edges, workspace, edges_per_task, seed + 1
    )
    return workspace.table(replace_with_roots(parents, "root", parent_roots))


def replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving unmatched nodes unchanged."""
    root_lookup = roots.select(col("node").alias(column), col("root").alias("_root"))
    remapped = df.join(root_lookup, column, "left").withColumn(
        column, coalesce("_root", column)
    )
    return remapped.select(df.columns)


def _find_local_roots(a: np.ndarray, b: np.ndarray, seed: int) -> pa.Table:
    """Find roots by repeatedly hooking each tree to its lowest neighbour and compressing paths."""
    endpoints = np.concatenate([a, b])
    hashes = mix64(mix64(endpoints) + seed)
    ranks, first_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    roots = np.arange(len(ranks))
    edges = inverse.reshape(2, -1)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    nodes = endpoints[first_indices]
    signed_ranks = (ranks ^ np.uint64(1 << 63)).view(np.int64)
    return pa.table({"node": nodes, "root": nodes[roots], "rank": signed_ranks[roots]})
