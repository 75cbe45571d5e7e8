"""Tests for the toxicity model, using synthetic toxic words that all start with "grumf"."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from gridtide.llm.recurrent import AttentiveGru
from gridtide.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity_model, score_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, table, words

LABELS_SCHEMA = {"doc_id": pa.int64(), "toxic": pa.int32()}


def generate_document(rng, toxic, length=None):
    tokens = words(rng, length or rng.randrange(10, 300))
    for suffix in words(rng, 3 * toxic):
        tokens.insert(rng.randrange(len(tokens)), f"grumf{suffix}")
    return " ".join(tokens)


def scores(spark, model, texts):
    docs_df = table(spark, enumerate(texts)).withColumn("toxicity", lit("mine"))
    return [
        row.toxicity
        for row in score_toxicity(docs_df, model).orderBy("doc_id").collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)]
    docs = [(doc_id, generate_document(rng, toxic)) for doc_id, toxic in labels]
    edge_case_docs = [
        docs[0],
        (None, "no id"),
        (300, None),
        (301, ""),
        (302, "no label"),
    ]
    edge_case_labels = [(0, 0), (None, 1), (300, 1), (301, 0), (302, None), (999, 1)]
    training_dfs = table(spark, docs + edge_case_docs), table(
        spark, labels + edge_case_labels, LABELS_SCHEMA
    )
    return fit_toxicity_model(*training_dfs, steps=90)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = AttentiveGru.random(3, 2, rng).weights
    network = AttentiveGru(
        {name: rng.normal(size=w.shape) for name, w in initial_weights.items()}
    )
    windows = rng.normal(size=(5, 4, 3))
    d_logits = rng.normal(size=4)
    gradients, d_windows = network.backward(
        network.forward(windows, learning=True)[1], d_logits
    )
    pairs = [
        (windows, d_windows),
        *((network.weights[name], grad) for name, grad in gradients.items()),
    ]
    for values, gradient in pairs:
        perturbation = 1e-7 * rng.normal(size=values.shape)
        base_logits = network.forward(windows)[0]
        values += perturbation
        finite_difference = (network.forward(windows)[0] - base_logits) @ d_logits
        assert finite_difference == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_classifies_held_out_texts(spark, model):
    rng, labels = random.Random(1), [False, True] * 40
    actual = scores(spark, model, [generate_document(rng, toxic) for toxic in labels])
    assert [score >= TOXICITY_THRESHOLD for score in actual] == labels


def test_detects_unseen_toxic_variants_anywhere_in_long_text(spark, model):
    clean = generate_document(random.Random(2), False, 60_000)
    toxic = " GRUMFZY, Grumfix! "
    actual = scores(
        spark, model, [clean, toxic + clean, clean + toxic + clean, clean + toxic]
    )
    assert [score >= TOXICITY_THRESHOLD for score in actual] == [
        False,
        True,
        True,
        True,
    ]


def test_edge_case_and_duplicate_texts_score_low(spark, model):
    actual = scores(spark, model, EDGE_CASE_TEXTS * 2)
    assert (
        actual == pytest.approx([actual[0]] * len(actual), rel=1e-4)
        and 0 <= actual[0] < 0.1
    )


def test_handles_empty_tables(spark, model):
    assert scores(spark, model, []) == []
    untrained_model = fit_toxicity_model(
        table(spark, []), table(spark, [], LABELS_SCHEMA)
    )
    assert scores(spark, untrained_model, [None, "grumf"]) == [0.5, 0.5]
