import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from gridtide.llm import jaccard_join, voronoi
from gridtide.llm.jaccard_join import deduplicate_by_group, find_similarity_groups
from gridtide.llm.linkage import find_connected_components
from gridtide.llm.shingles import compute_partition_signatures, build_shingle_sets
from gridtide.llm.workspace import Workspace
from tests.llm.corpus import EDGE_CASE_TEXTS, sort_rows, split_words, table
from tests.support import get_physical_plan

THRESHOLDS = [Fraction(9, 10), Fraction(4, 5), Fraction(1, 2), Fraction(1)]


def shingles(text, width):
    words = split_words(text)
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def links(texts, width, threshold):
    sets = [shingles(text, width) for text in texts]
    return [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if x and len(x & y) >= threshold * len(x | y)
    ]


def compute_connected_components(texts, width, threshold):
    labels = list(range(len(texts)))
    for a, b in links(texts, width, threshold):
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def generate_near_duplicates(seed, num_clusters, max_cluster_size):
    """Generate clusters in which each text is a few edits away from an earlier one.

    Some clusters share a common prefix.
    """
    rng = random.Random(seed)

    def generate_words(count):
        return [f"w{rng.randrange(10**6)}" for _ in range(count)]

    common_prefix, texts = generate_words(60), []
    for _ in range(num_clusters):
        cluster = [
            common_prefix[: rng.choice([0, 60])]
            + generate_words(rng.choice([3, 12, 25, 150]))
        ]
        for _ in range(rng.randrange(max_cluster_size)):
            words = list(rng.choice(cluster[-3:]))
            for _ in range(rng.randrange(1, 4)):
                index = rng.randrange(len(words))
                words[index : index + rng.randrange(2)] = generate_words(1)
            cluster.append(words)
        texts += map(" ".join, cluster)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("threshold", THRESHOLDS)
def test_similar_sets_meet_minimum_signature_overlap(threshold):
    texts = generate_near_duplicates(1, 25, 20) * 2
    signatures, min_overlaps = compute_partition_signatures(
        build_shingle_sets(pa.array(texts), 1), threshold
    )
    signature_sets = [set(values) for values in signatures.to_lists().to_pylist()]
    for a, b in links(texts, 1, threshold):
        assert len(signature_sets[a] & signature_sets[b]) >= max(
            min_overlaps[a], min_overlaps[b]
        )


@pytest.mark.parametrize("threshold", THRESHOLDS)
@pytest.mark.parametrize("pivots", [3, 64])
def test_join_region_matches_brute_force(monkeypatch, threshold, pivots):
    monkeypatch.setattr(voronoi, "PIVOTS", pivots)
    texts = generate_near_duplicates(2, 12, 70)
    sets = build_shingle_sets(pa.array(texts), 1)
    actual = voronoi.join_region(sets, np.ones(len(texts), bool), threshold)
    assert actual.tolist() == compute_connected_components(texts, 1, threshold)


def test_groups_match_brute_force_on_edge_cases(spark):
    tokens = [f"n{n}" for n in range(40_000)]
    at_threshold, below_threshold = (
        " ".join(f"{tag}{n}" for n in range(12)) for tag in "ab"
    )
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "one two",
        *generate_near_duplicates(3, 20, 6),
        *(at_threshold, at_threshold.rpartition(" ")[0]),
        *(below_threshold.rsplit(" ", n)[0] for n in (1, 2)),
        *(" ".join(tokens[:n]) for n in (40_000, 37_000, 20_000)),
    ]
    labels = compute_connected_components(texts, 3, Fraction(9, 10))
    expected = [(n, len(shingles(text, 3)), labels[n]) for n, text in enumerate(texts)]
    docs = table(spark, enumerate(texts)).withColumns(
        dict.fromkeys(["node", "row"], lit("mine"))
    )
    actual = find_similarity_groups(docs, 3, 0.9).select(
        "doc_id", "n_shingles", "component_id"
    )
    assert sorted(map(tuple, actual.collect())) == expected
    assert labels[-6] == labels[-7] and labels[-5] != labels[-4]


def test_oversized_regions_are_split_or_tiled(spark):
    texts = generate_near_duplicates(4, 6, 90)
    groups = find_similarity_groups(
        table(spark, enumerate(texts)), 1, 0.9, region_shingles=3000
    )
    actual = [row.component_id for row in sorted(groups.collect())]
    assert actual == compute_connected_components(texts, 1, Fraction(9, 10))


def test_signatures_and_tiles_are_shuffled_in_multiple_passes(
    spark, monkeypatch, written_plans
):
    monkeypatch.setattr(jaccard_join, "_SIGNATURE_BYTES_PER_PASS", 1)
    monkeypatch.setattr(jaccard_join, "_MIN_WAVE_SHINGLES", 1)
    boilerplate = " ".join(f"f{n}" for n in range(40))
    expected = [n - n % 2 for n in range(80)]
    texts = [
        f"{boilerplate} a{n // 2} b{n // 2} c{n // 2} d{n // 2} e{n}" for n in range(80)
    ]
    groups = find_similarity_groups(
        table(spark, enumerate(texts)), 1, 0.9, region_shingles=2400
    )
    assert [row.component_id for row in sorted(groups.collect())] == expected
    assert (
        sum("explode(signatures" in plan and "Join" in plan for plan in written_plans)
        == 4
    )
    # The only candidate component has a core and three non-core chunks, so each set is replicated
    # to four tiles.
    assert sum("MapInArrow" in plan for plan in written_plans) == 4


def test_deduplication_shuffles_texts_once(spark):
    docs = table(spark, [(1, "a b"), (2, "a b")])
    plan = get_physical_plan(deduplicate_by_group(docs, find_similarity_groups(docs)))
    assert (
        len(
            re.findall(
                r"Exchange\nInput .*\nArguments: hashpartitioning\((?!group)", plan
            )
        )
        == 2
    )


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    expected = [(2, "a b"), (2, "c"), (None, "d"), (7, None), (8, "")]
    rows = [*expected, (2, "a b"), (3, "A  b"), (None, "a b")]
    docs = table(spark, rows).withColumn("group", lit("mine"))
    deduplicated = deduplicate_by_group(docs, find_similarity_groups(docs))
    assert sort_rows(deduplicated.collect()) == sort_rows(
        (*row, "mine") for row in expected
    )


def test_empty_input_returns_no_groups(spark):
    assert find_similarity_groups(table(spark, [])).collect() == []


def test_connected_components_merge_across_tasks(spark):
    edges = (
        spark.range(120).filter("id != 70").selectExpr("id - 60 AS a", "id - 59 AS b")
    )
    with Workspace(spark) as workspace:
        roots = dict(
            find_connected_components(edges, workspace, edges_per_task=50).collect()
        )
    assert [roots[n] == roots[-60] for n in range(-60, 61)] == [True] * 71 + [
        False
    ] * 50
    assert len(set(roots.values())) == 2
