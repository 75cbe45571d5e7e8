import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, struct

from gridtide.llm.quality import fit_label_model, score_quality
from tests.llm.corpus import EDGE_CASE_TEXTS, sort_rows, generate_text, table

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(text):
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_metrics_match_brute_force_on_edge_cases(spark, written_plans):
    rng = random.Random(0)
    phrase = "a b c d e f g h i "
    numbers = " ".join(map(str, range(42)))
    texts = [
        *EDGE_CASE_TEXTS,
        *("x " * count for count in (7, 8, 9)),
        *(" ".join(rng.choices("01", k=40)) for _ in range(20)),
        *(numbers[: numbers.index(f" {count}")] for count in (19, 20)),
        *(f"{phrase}{filler} {phrase}" for filler in (numbers, numbers[2:])),
        "a\n \n \na\na \nb\r\nb\r\n#<|>&",
        generate_text(rng, 50_000) + " " + phrase * 2,
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    docs_df = table(spark, rows).withColumns(
        dict.fromkeys(["n_words", "votes", "a.b"], lit("mine"))
    )
    actual = score_quality(docs_df).select("doc_id", *METRIC_COLUMNS).collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, *compute_expected_metrics(text or "")) for doc_id, text in rows
    )
    assert "Python" not in written_plans[0] and "Exchange" not in written_plans[0]


def test_rejects_low_quality_text_and_keeps_prose_that_fails_one_rule(spark):
    rng = random.Random(1)
    corruptions = [
        lambda words: "### ".join(words),
        lambda words: "!! ".join(words).upper(),
        lambda words: " | ".join(
            word for word in words if word.islower() and len(word) > 5
        ),
        lambda words: " ".join(word for word in words for _ in range(5)),
    ]
    good_texts = [generate_text(rng, 100) for _ in range(40)] + [
        generate_text(rng, 100) + " $$$$$$$$$$$$$$$"
    ]
    bad_texts = [
        corrupt(generate_text(rng, 100).split()) for corrupt in corruptions * 2
    ]
    scored_rows = (
        score_quality(table(spark, enumerate(good_texts + bad_texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in scored_rows] == [True] * len(good_texts) + [
        False
    ] * len(bad_texts)
    assert scored_rows[len(good_texts) - 1].votes.symbols == -1


def test_label_model_recovers_accuracies_without_ground_truth(spark):
    rng = np.random.default_rng(0)
    accuracies = {"a": 0.95, "b": 0.8, "c": 0.7, "d": 0.55}
    labels = np.where(rng.random(20_000) < 0.7, 1, -1)
    votes = {
        name: np.where(rng.random(20_000) < accuracy, labels, -labels)
        * (rng.random(20_000) < 0.8)
        for name, accuracy in accuracies.items()
    }
    votes_df = spark.createDataFrame(pa.table(votes)).select(struct("*").alias("votes"))
    model = fit_label_model(votes_df)
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)


def test_handles_empty_table(spark):
    assert score_quality(table(spark, [])).collect() == []
