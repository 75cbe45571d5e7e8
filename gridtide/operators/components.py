"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from gridtide.operators.joins import join_lookup
from gridtide.scratch import materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` label to ``nodes``, shared by ids connected by edges (``a``, ``b``).

    Each iteration merges every node into the lowest-hash node among itself and its neighbours.
    This removes a constant fraction of the nodes, so even a long chain needs only O(log n)
    iterations, each on a smaller table than the last.
    """
    parent_mappings = []
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        parents = _select_parents(edges, seed=len(parent_mappings))
        parent_mappings.append(parents)
        edges = _deduplicate_edges(
            _replace_with_parents(
                _replace_with_parents(edges, "a", parents), "b", parents
            )
        )

    nodes = nodes.withColumn("component", col("id"))
    if not parent_mappings:
        return nodes
    roots = parent_mappings.pop()
    for parents in reversed(parent_mappings):
        roots = materialize(_replace_with_parents(parents, "parent", roots))
    return _replace_with_parents(nodes, "component", roots)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.filter(col("a") != col("b")).distinct())


def _select_parents(edges: DataFrame, seed: int) -> DataFrame:
    a, b = (
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("id"))
        for endpoint in "ab"
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("id"), least(a, b).alias("offer")
    )
    return candidates.groupBy("id").agg(F.min("offer")["id"].alias("parent"))


def _replace_with_parents(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace each id in ``column`` with its parent, if it has one."""
    parent_lookup = parents.select(
        col("id").alias(column), col("parent").alias("_next")
    )
    joined = join_lookup(df, parent_lookup, [column])
    return joined.withColumn(column, coalesce("_next", column)).drop("_next")
