import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from gridtide.llm.vector_search import build_index, search
from gridtide.session import overridden
from tests.llm.corpus import table

VECTORS_SCHEMA = {"vec_id": pa.int64(), "vector": pa.list_(pa.int64())}


def brute_force_top_k(rows, queries, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vec)), row_id)
            for row_id, vec in rows
            if row_id != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


def collect_hits(result_df):
    return sorted(map(tuple, result_df.drop("vectors_read").collect()))


def test_hits_match_brute_force_across_files_and_batches(spark):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-9, 10, (400, 6)).tolist()
    vectors[::3] = [[9, 9, 9, -9, 0, 1]] * len(vectors[::3])
    vectors += [[], [0] * 6, [5], [1] * 9, [2**30, -(2**30)], [2**30 + 1, -(2**30)]]
    rows = list(enumerate(vectors, -20))
    invalid_rows = [(None, [9] * 6), (900, None), (901, [9, None]), (902, [2**40])]
    vectors_df = table(
        spark, rows + rows[:5] + invalid_rows, VECTORS_SCHEMA
    ).withColumn("block", lit("mine"))
    queries = rows[::7] + rows[-6:]

    index = build_index(vectors_df, block_components=700)
    queries_df = table(spark, queries + queries[:2] + invalid_rows, VECTORS_SCHEMA)
    assert index.blocks > 2
    assert collect_hits(search(index, queries_df, 5, 20)) == sorted(
        set(brute_force_top_k(rows, queries, 5))
    )


def test_score_bounds_prune_most_exact_reads(spark):
    rows = list(
        enumerate(
            np.random.default_rng(1).normal(0, 32, (3000, 32)).astype(int).tolist()
        )
    )
    result_df = search(
        build_index(table(spark, rows, VECTORS_SCHEMA)),
        table(spark, rows[:9], VECTORS_SCHEMA),
        5,
    )
    assert collect_hits(result_df) == sorted(brute_force_top_k(rows, rows[:9], 5))
    assert result_df.agg(F.max("vectors_read")).first()[0] < 300


def test_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    vectors_df = table(spark, [(1, [2]), (2, [-3])], VECTORS_SCHEMA)
    empty_df = table(spark, [], VECTORS_SCHEMA)
    assert collect_hits(search(build_index(vectors_df), vectors_df, 5)) == [
        (1, 1, 2, -6),
        (2, 1, 1, -6),
    ]
    assert collect_hits(search(build_index(vectors_df), empty_df, 5)) == []
    assert collect_hits(search(build_index(empty_df), vectors_df, 5)) == []


@pytest.mark.parametrize("spread", [1, 40_000], ids=["many ties", "wide components"])
def test_maintains_running_top_k_across_files(spark, spread):
    vectors = np.random.default_rng(2).integers(-spread, spread + 1, (1500, 6))
    ids = np.arange(len(vectors))
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": ids, "vector": vectors.tolist()})
    )
    index = build_index(vectors_df, block_components=700)
    queries_df = vectors_df.filter("vec_id < 30")
    expected = []
    for query_id in range(30):
        scores = vectors @ vectors[query_id]
        ranked_ids = [i for i in np.lexsort((ids, -scores)).tolist() if i != query_id]
        expected += [
            (query_id, rank, i, int(scores[i]))
            for rank, i in enumerate(ranked_ids[:3], 1)
        ]

    with overridden(spark, {"spark.sql.shuffle.partitions": "1"}):
        for files_per_task in (1, 5, index.blocks):
            hits = search(index, queries_df, 3, 8, files_per_task).collect()
            assert sorted(hit[:4] for hit in hits) == expected
    # Searching each file independently would read at least three vectors per file.
    assert spread == 1 or max(hit.vectors_read for hit in hits) < 3 * index.blocks
