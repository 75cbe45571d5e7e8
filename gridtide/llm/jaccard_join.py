"""Exact near-duplicate grouping using a self-join in the Jaccard metric space.

1. Documents with identical shingle sets are deduplicated into one node.
2. Nodes are partitioned into candidate blocks that no link can cross. Pivots cannot do this step:
   unrelated texts are all at a distance near 1, so they fall in every pivot's window.
3. A block too large for one task is split recursively into Voronoi regions with their windows.
4. Each task self-joins its regions with the same recursion and emits links spanning each component.

A group of duplicates takes linear time: pairs are never enumerated, and sets that are already
connected are not compared. Steps 2 and 4 shuffle in multiple passes, releasing each pass's storage
before starting the next.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from gridtide.llm import voronoi
from gridtide.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    find_run_offsets,
    make_struct_array,
)
from gridtide.llm.link_counts import with_link_counts
from gridtide.llm.linkage import find_connected_components, replace_with_roots
from gridtide.llm.shingles import compute_partition_signatures, build_shingle_sets
from gridtide.llm.texts import temp_column_name, batched_udf, rebatch_by_key
from gridtide.llm.workspace import Workspace, materialize_result
from gridtide.operators.ordered import top_per_group
from gridtide.operators.sizing import estimate_size_bytes

_JOINED_AT_ONCE = 8 * 2**20
# Exploded signatures take more shuffle space than the texts, so they are matched in passes.
_SIGNATURE_BYTES_PER_PASS = 64 * 2**20
_MAX_SIGNATURE_PASSES = 4
_MIN_WAVE_SHINGLES = 2**24

_PROFILE = "struct<n_shingles: long, fingerprint: binary, quota: long, signatures: array<long>>"
_PLACED = (
    "region long, node long, size long, resident boolean, hub long, "
    "cells array<struct<cell: long, at_home: boolean>>"
)


def find_similarity_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    region_shingles: int = 2**21,
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``group`` per row.

    Two documents are linked if the Jaccard similarity of their shingle sets is >= ``threshold``.
    ``component_id`` is the minimum ``doc_id`` in the connected component. Texts are split on ASCII
    whitespace, with A-Z lower-cased, and are never truncated. Null texts and texts without words
    have no links. Duplicate rows are preserved. Rows with a null id are linked as usual but ignored
    when choosing ``component_id``; ``group`` uniquely identifies a group regardless of ids. Empty
    input gives an empty result, and other columns are ignored. ``region_shingles`` limits the
    shingles a task holds in memory and does not affect the result.

    ``count_links`` adds ``n_links``, the exact number of other rows that each row links to. Unlike
    grouping, this can take time quadratic in the number of distinct texts in a group.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("The threshold must be in (0, 1], and a shingle needs a word")
    ratio = Fraction(threshold).limit_denominator()
    with Workspace(docs.sparkSession) as workspace:
        metric_join = _MetricJoin(workspace, shingle_words, ratio)
        profiles = metric_join.profiles(docs)
        doc_nodes, nodes = metric_join.nodes(profiles)
        blocks = metric_join.islands(profiles, nodes)
        workspace.release(profiles, nodes)
        sets = metric_join.sets(docs, doc_nodes, blocks)
        members = sets.select("region", "node", "size", lit(True).alias("resident"))
        roots = find_connected_components(
            metric_join.links(members, sets.drop("region", "size"), region_shingles),
            workspace,
        )

        columns = ["doc_id", "text_hash", "n_shingles", "component_id", "group"]
        if count_links:
            doc_nodes = with_link_counts(
                doc_nodes, sets.join(roots, "node"), workspace, ratio, region_shingles
            )
            columns.append("n_links")
        grouped = workspace.table(
            replace_with_roots(doc_nodes, "node", roots).withColumnRenamed(
                "node", "group"
            )
        )
        component_ids = workspace.table(
            grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
        )
        return materialize_result(grouped.join(component_ids, "group").select(*columns))


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep exactly one document, with the lowest id, per :func:`find_similarity_groups` group."""
    key_col = temp_column_name()
    doc_key = struct("doc_id", "text_hash")
    min_key = min_by(doc_key, struct(col("doc_id").isNull(), doc_key))
    min_keys = groups.groupBy("group").agg(min_key.alias(key_col))
    # Match the key types exactly so that deduplication and the join share one shuffle of the texts.
    keyed_docs = docs.withColumn(
        key_col, struct("doc_id", _text_hash()).cast(min_keys.schema[key_col].dataType)
    )
    return (
        keyed_docs.dropDuplicates([key_col])
        .join(min_keys.hint("merge"), key_col, "semi")
        .drop(key_col)
    )


class _MetricJoin:
    def __init__(self, workspace: Workspace, shingle_words: int, threshold: Fraction):
        self._work = workspace
        self._shingle_words = shingle_words
        self._threshold = threshold

    def profiles(self, docs: DataFrame) -> DataFrame:
        """Compute each document's unique ``row`` id, shingle count, fingerprint and signatures."""
        shingle_words = self._shingle_words
        threshold = self._threshold
        profile_udf = batched_udf(
            lambda texts: _build_shingle_profiles(texts, shingle_words, threshold),
            _PROFILE,
        )
        return self._work.table(
            docs.select(
                "doc_id", _text_hash(), profile_udf("text").alias("profile")
            ).select(
                "doc_id",
                "text_hash",
                "profile.*",
                monotonically_increasing_id().alias("row"),
            )
        )

    def nodes(self, profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the document-to-node mapping and the nodes with their signature ``quota``."""
        by_fingerprint = profiles.filter(col("n_shingles") > 0).groupBy("fingerprint")
        nodes = self._work.table(
            by_fingerprint.agg(
                F.min("row").alias("node"), F.min("quota").alias("quota")
            )
        )
        doc_nodes = profiles.join(nodes, "fingerprint", "left").select(
            "doc_id",
            "text_hash",
            "n_shingles",
            "row",
            coalesce("node", "row").alias("node"),
        )
        return self._work.table(doc_nodes), nodes

    def islands(self, profiles: DataFrame, nodes: DataFrame) -> DataFrame:
        """Group candidate nodes into blocks so that any two linked nodes share a ``root``."""
        size_bytes = estimate_size_bytes(profiles)
        n_passes = min(
            1 + size_bytes // _SIGNATURE_BYTES_PER_PASS, _MAX_SIGNATURE_PASSES
        )
        edges = (
            _union_all(
                [self._matches(profiles, nodes, i, n_passes) for i in range(n_passes)]
            )
            .groupBy("node")
            .agg(
                F.sum("shared").alias("shared"),
                flatten(collect_list("hubs")).alias("hubs"),
            )
            .join(nodes, "node")
            .filter(col("shared") >= col("quota"))
            .select(col("node").alias("a"), explode(array_distinct("hubs")).alias("b"))
        )
        return find_connected_components(edges, self._work)

    def sets(
        self, docs: DataFrame, doc_nodes: DataFrame, blocks: DataFrame
    ) -> DataFrame:
        """Compute each candidate node's ``shingles``, using its block as the initial ``region``."""
        shingle_words = self._shingle_words
        shingles_udf = batched_udf(
            lambda texts: build_shingle_sets(texts, shingle_words).to_binary(), "binary"
        )
        candidates = doc_nodes.filter(col("row") == col("node")).join(blocks, "node")
        candidates = candidates.select(
            struct("doc_id", "text_hash").alias("key"),
            col("root").alias("region"),
            "node",
            col("n_shingles").alias("size"),
        )
        texts = docs.select(struct("doc_id", _text_hash()).alias("key"), "text")
        # The node table grows with the corpus, so joins with it must not rely on a broadcast.
        matched = (
            texts.hint("merge")
            .join(self._work.table(candidates), "key")
            .drop("key")
            .distinct()
        )
        sets = self._work.table(
            matched.withColumn("shingles", shingles_udf("text")).drop("text")
        )
        return sets.hint("merge")

    def links(self, members: DataFrame, sets: DataFrame, capacity: int) -> DataFrame:
        """Return links (``a``, ``b``) that span the connected components within each region.

        ``members`` has the columns ``region``, ``node``, ``size`` and the ``resident`` flag.
        """
        workspace = self._work
        wave_size = max(_total_size(members), _MIN_WAVE_SHINGLES)
        links, ready_members = [], []
        while True:
            region_sizes = members.groupBy("region").agg(F.sum("size").alias("load"))
            oversized = workspace.table(region_sizes.filter(col("load") > capacity))
            ready_members.append(members.join(oversized, "region", "anti"))
            if oversized.isEmpty():
                break
            assignments = self._place(
                members.join(oversized, "region").join(sets, "node"), capacity
            )
            links.append(
                assignments.select(col("node").alias("a"), col("hub").alias("b"))
            )
            members, tile_members = self._divide(assignments, capacity)
            ready_members.append(tile_members)
        return _union_all(
            [
                *self._join_in_waves(
                    workspace.table(_union_all(ready_members)), sets, wave_size
                ),
                *links,
            ]
        )

    def _matches(
        self, profiles: DataFrame, nodes: DataFrame, pass_index: int, n_passes: int
    ) -> DataFrame:
        """Count each node's ``shared`` signatures in one pass and collect their lowest node ids."""
        workspace = self._work
        pass_signatures = F.filter(
            "signatures", lambda signature: pmod(signature, lit(n_passes)) == pass_index
        )
        pass_profiles = profiles.select(
            col("row").alias("node"), pass_signatures.alias("signatures")
        )
        pass_profiles = workspace.table(
            pass_profiles.join(nodes.hint("merge"), "node", "semi")
        )
        exploded = pass_profiles.select(
            "node", explode("signatures").alias("signature")
        )
        hubs = exploded.groupBy("signature").agg(
            F.min("node").alias("b"), count("*").alias("uses")
        )
        hubs = workspace.table(hubs.filter(col("uses") > 1).drop("uses"))
        matches = workspace.table(
            exploded.join(hubs, "signature")
            .groupBy("node")
            .agg(count("*").alias("shared"), collect_set("b").alias("hubs"))
        )
        workspace.release(pass_profiles, hubs)
        return matches

    def _join_in_waves(
        self, members: DataFrame, sets: DataFrame, wave_size: int
    ) -> Iterator[DataFrame]:
        """Yield the links within regions, processing about ``wave_size`` shingles at a time.

        Tiling replicates each set once per chunk of its region, so processing all tiles at once
        would take space quadratic in the region's size.
        """
        threshold = self._threshold
        n_waves = max(round(_total_size(members) / wave_size), 1)
        for wave in range(n_waves):
            wave_members = members.filter(
                pmod(xxhash64("region"), lit(n_waves)) == wave
            )
            regions = wave_members.join(sets, "node").repartition("region")
            links = regions.sortWithinPartitions("region", "node").mapInArrow(
                lambda batches: _join_regions(batches, threshold), "a long, b long"
            )
            yield self._work.table(links.filter(col("a") != col("b")))

    def _place(self, members: DataFrame, capacity: int) -> DataFrame:
        """Sample pivots for each region and assign its members to Voronoi cells, in chunks."""
        threshold = self._threshold
        members = self._work.table(
            members.withColumn("chunks", _chunks("load", capacity))
        )
        pivots = top_per_group(
            members, ["region"], [xxhash64("region", "node")], voronoi.PIVOTS
        )
        pivots = pivots.withColumn(
            "chunk", explode(sequence(lit(0), col("chunks") - 1))
        )
        chunks = members.withColumn("chunk", pmod(xxhash64("node"), "chunks"))
        pivots = self._work.table(pivots)
        cogrouped = chunks.groupBy("region", "chunk").cogroup(
            pivots.groupBy("region", "chunk")
        )
        assignments = self._work.table(
            cogrouped.applyInArrow(
                lambda chunk, pivot_rows: _assign_members_to_cells(
                    chunk, pivot_rows, threshold
                ),
                _PLACED,
            )
        )
        self._work.release(members, pivots)
        return assignments

    def _divide(
        self, assignments: DataFrame, capacity: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return cell members for regions worth splitting, and tile members for the rest.

        Pivots cannot split a dense cluster. Its core members (those with a hub) are already
        connected, so tiles pair each non-core chunk with every chunk and skip core-to-core pairs.
        """
        total_size = F.sum("size").alias("load")
        non_core_size = F.sum(
            when(col("hub").isNull(), col("size")).otherwise(0)
        ).alias("loose")
        cost = col("loose").cast("double") * col("load")
        cell_members = assignments.select(
            "region", "node", "size", "hub", inline("cells")
        )
        cell_sizes = cell_members.groupBy("region", "cell").agg(
            total_size, non_core_size
        )
        plans = self._work.table(
            assignments.groupBy("region")
            .agg(total_size, non_core_size)
            .filter(col("loose") > 0)
            .join(
                cell_sizes.groupBy("region").agg(F.sum(cost).alias("split_cost")),
                "region",
            )
            .select(
                "region",
                (col("split_cost") <= voronoi.WORTHWHILE_SHARE * cost).alias("split"),
                _chunks("loose", capacity).alias("loose_chunks"),
                _chunks(col("load") - col("loose"), capacity).alias("core_chunks"),
            )
        )
        subregions = cell_members.join(plans.filter("split"), "region", "semi").select(
            xxhash64("region", "cell").alias("region"),
            "node",
            "size",
            col("at_home").alias("resident"),
        )

        node_hash = xxhash64("node")
        n_non_core_chunks = col("loose_chunks")
        in_core = col("hub").isNotNull()
        chunk_id = when(in_core, n_non_core_chunks + pmod(node_hash, "core_chunks"))
        chunk_id = chunk_id.otherwise(pmod(node_hash, n_non_core_chunks))
        n_paired_chunks = n_non_core_chunks + when(in_core, 0).otherwise(
            col("core_chunks")
        )
        tiles = (
            assignments.join(plans.filter(~col("split")), "region")
            .withColumn("other", explode(sequence(lit(0), n_paired_chunks - 1)))
            .withColumn(
                "region", xxhash64("region", sort_array(array(chunk_id, "other")))
            )
        )
        return self._work.table(subregions), tiles.select(subregions.columns)


def _text_hash() -> Column:
    """Hash the text for use in a composite join key with ``doc_id``, which may not be unique."""
    return xxhash64("text").alias("text_hash")


def _chunks(total_size: Column | str, capacity: int) -> Column:
    """Return the number of chunks needed for two chunks to fit within a task's ``capacity``."""
    return ceil(try_divide(total_size, lit(capacity / 2)))


def _total_size(members: DataFrame) -> int:
    return members.agg(F.sum("size")).first()[0] or 0


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    mid = len(dfs) // 2
    return _union_all(dfs[:mid]).unionByName(_union_all(dfs[mid:])) if mid else dfs[0]


def _build_shingle_profiles(
    texts: pa.Array, shingle_words: int, threshold: Fraction
) -> pa.StructArray:
    sets = build_shingle_sets(texts, shingle_words)
    signatures, quotas = compute_partition_signatures(sets, threshold)
    set_bytes = np.split(sets.values.view(np.uint8), 8 * sets.offsets[1:-1])
    return make_struct_array(
        n_shingles=sets.sizes,
        fingerprint=pa.array(map(xxhash.xxh3_128_digest, set_bytes), pa.binary()),
        quota=quotas,
        signatures=signatures.to_lists(),
    )


def _assign_members_to_cells(
    chunk: pa.Table, pivot_rows: pa.Table, threshold: Fraction
) -> pa.Table:
    """Assign each member its cells, and a ``hub`` if it links to the largest pivot component."""
    pivot_rows = pivot_rows.sort_by("position")
    pivots = Ragged.of_bytes(pivot_rows["shingles"], np.uint64)
    pivot_comparison = voronoi.compare(pivots, pivots, threshold)
    components = np.arange(len(pivot_rows))
    voronoi.merge(components, np.arange(len(pivot_rows)), pivot_comparison.linked)
    largest = np.bincount(components).argmax()

    sets = Ragged.of_bytes(chunk["shingles"], np.uint64)
    distances, linked = voronoi.compare(sets, pivots, threshold)
    cell_distances = distances[
        :, voronoi.select_cell_pivots(pivot_comparison.distances, threshold)
    ]
    in_cell, is_resident = voronoi.assign_cells(
        cell_distances, chunk["resident"].to_numpy(), threshold
    )
    cells = make_struct_array(cell=np.nonzero(in_cell)[1], at_home=is_resident[in_cell])
    hubs = np.full(len(chunk), pivot_rows["node"][largest].as_py())
    return (
        chunk.select(["region", "node", "size", "resident"])
        .append_column(
            "hub", pa.array(hubs, mask=~linked[:, components == largest].any(axis=1))
        )
        .append_column(
            "cells", Ragged(cells, sizes_to_offsets(in_cell.sum(axis=1))).to_lists()
        )
    )


def _join_regions(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "region", "shingles", _JOINED_AT_ONCE):
        sets = Ragged.of_bytes(batch["shingles"], np.uint64)
        nodes = batch["node"].to_numpy()
        is_resident = batch["resident"].to_numpy()
        roots = nodes.copy()
        offsets = find_run_offsets(batch["region"].to_numpy())
        for region in map(np.arange, offsets, offsets[1:]):
            components = voronoi.join_region(
                sets.take(region), is_resident[region], threshold
            )
            roots[region] = nodes[region[components]]
        yield pa.record_batch({"a": nodes, "b": roots})
