"""Tests for the named queries and the pipeline on sample, edge-case and empty tables."""

import random
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from gridtide.llm import queries, queries_sql
from tests.llm.corpus import sort_rows, write

DOCUMENTS_SCHEMA = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "n_chars": pa.int64(),
}
LABELS_SCHEMA = {"doc_id": pa.int64(), "toxic": pa.int32()}
EMBEDDINGS_SCHEMA = {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}


def read_column_by_doc_id(data_dir, table_name, column):
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(arrow_table["doc_id"].to_pylist(), arrow_table[column].to_pylist()))


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.url_verdicts, queries_sql.URL_PARTS_AND_RULES),
        (queries.document_quality, queries_sql.TEXT_MEASURES),
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS),
    ],
    ids=["urls", "quality", "near duplicates", "vectors"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as conn:
        for name in ("pages", "documents", "embeddings"):
            conn.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(sql)
        actual = query(spark, sample_dir).select(expected.columns).collect()
        assert actual and sort_rows(actual) == sort_rows(expected.fetchall())


def test_predicts_toxicity_for_held_out_documents(spark, sample_dir):
    labels = read_column_by_doc_id(sample_dir, "labels", "toxic")
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert all(row.held_out == (assign_fold(row.doc_id, 3) == 1) for row in rows)
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert confusion_matrix[1, 1] > 3 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1]
    )


def test_predicts_language_for_held_out_documents(spark, sample_dir):
    languages = read_column_by_doc_id(sample_dir, "documents", "lang")
    rows = queries.document_languages(spark, sample_dir).filter("held_out").collect()
    assert {row.doc_id for row in rows} == {
        doc_id for doc_id in languages if assign_fold(doc_id, 5) == 0
    }
    assert sum(row.lang_pred == languages[row.doc_id] for row in rows) > 0.97 * len(
        rows
    )


def test_trigram_model_beats_baseline_on_held_out_documents(spark, sample_dir):
    rows = queries.language_model_scores(spark, sample_dir).collect()
    assert all(row.held_out == (assign_fold(row.doc_id, 7) == 2) for row in rows)
    assert rows[0].train_tokens == sum(row.n_tokens for row in rows if not row.held_out)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_quantization_rounds_down_and_skips_non_finite_embeddings(spark, tmp_path):
    vectors = [
        [1.0, -0.001],
        [0.5, 0.5],
        [float("nan"), 1],
        [float("inf"), 1],
        [None, 1],
        None,
    ]
    write(tmp_path, "embeddings", enumerate(vectors), EMBEDDINGS_SCHEMA)
    actual = queries.nearest_vectors(spark, str(tmp_path)).collect()
    assert sort_rows(actual) == [(0, 1, 1, 256 * 128 - 128)]
