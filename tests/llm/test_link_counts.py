import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from gridtide.llm import voronoi
from gridtide.llm.jaccard_join import find_similarity_groups
from gridtide.llm.link_counts import sum_linked_weights
from gridtide.llm.shingles import build_shingle_sets
from tests.llm.corpus import EDGE_CASE_TEXTS, sort_rows, split_words, table


def make_word_sequence(start, count):
    return " ".join(f"w{n}" for n in range(start, start + count))


def build_adjacency_matrix(texts):
    """Return a boolean matrix of the text pairs with word-level Jaccard similarity >= 0.8."""
    sets = [set(split_words(text)) for text in texts]
    return np.array(
        [[5 * len(a & b) >= 4 * len(a | b) > 0 for b in sets] for a in sets]
    )


@pytest.mark.parametrize(
    "region_shingles", [2**21, 1500], ids=["whole groups", "chunks"]
)
def test_counts_match_brute_force_on_edge_cases(spark, region_shingles):
    # Sequences offset by two words have a Jaccard similarity of exactly 0.8.
    chain = [make_word_sequence(n, 18) for n in range(60)]
    cluster = [f"{make_word_sequence(1000, 40)} own{n % 70}" for n in range(100)]
    texts = [*chain, *cluster, *EDGE_CASE_TEXTS * 2, make_word_sequence(5000, 30_000)]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[5])]
    docs = table(spark, rows).withColumn("n_links", lit("mine"))
    actual = find_similarity_groups(docs, 1, 0.8, region_shingles, count_links=True)

    adjacency = build_adjacency_matrix([text for _, text in rows])
    expected = zip(
        (n for n, _ in rows), (adjacency.sum(axis=1) - adjacency.diagonal()).tolist()
    )
    assert sort_rows(actual.select("doc_id", "n_links").collect()) == sort_rows(
        expected
    )


def test_empty_input_returns_no_counts(spark):
    assert (
        find_similarity_groups(table(spark, []), count_links=True)
        .select("n_links")
        .collect()
        == []
    )


def test_pruning_by_bounds_preserves_counts():
    rng = random.Random(0)
    texts = [
        make_word_sequence(int(rng.expovariate(0.1)), rng.randrange(88, 93))
        for _ in range(400)
    ]
    texts.insert(0, make_word_sequence(2, 90))
    sets = build_shingle_sets(pa.array(texts), 1)
    weights = np.arange(len(texts))
    actual = sum_linked_weights(sets, sets, weights, Fraction(4, 5))
    assert actual.tolist() == (build_adjacency_matrix(texts) @ weights).tolist()


def test_dense_cluster_is_compared_only_with_its_pivot(monkeypatch):
    original_compare = voronoi.compare
    pivot_counts = []

    def compare_spy(sets, pivots, threshold):
        pivot_counts.append(len(pivots.sizes))
        return original_compare(sets, pivots, threshold)

    monkeypatch.setattr(voronoi, "compare", compare_spy)
    sets = build_shingle_sets(
        pa.array([f"{make_word_sequence(0, 40)} own{n}" for n in range(500)]), 1
    )
    assert set(
        sum_linked_weights(sets, sets, np.ones(500, np.int64), Fraction(4, 5))
    ) == {500}
    assert pivot_counts == [1, 1]
