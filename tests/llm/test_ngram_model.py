import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from gridtide.llm.ngram_model import fit_ngram_model, score_texts
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, split_words, table


class ReferenceKneserNey:
    """Dictionary-based reference implementation of the standard Kneser-Ney recursion."""

    def __init__(self, texts, order):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.words = Counter(ngram[-1] for text in texts for ngram in self.ngrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            self.discounts[length] = [0, 0.5, 1, 1.5]
            if all(n[k] for k in (1, 2, 3, 4)):
                y = n[1] / (n[1] + 2 * n[2])
                estimates = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
                if min(estimates) > 0:
                    self.discounts[length] = [0, *estimates]
            counts = Counter(ngram[1:] for ngram in counts)

    def ngrams(self, text):
        tokens = ["begin"] * (self.order - 1) + split_words(text) + ["end"]
        return [
            tuple(tokens[n : n + self.order])
            for n in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        backoff_prob = self.probability(ngram[1:])
        next_counts = self.followers[ngram[:-1]]
        if not next_counts:
            return backoff_prob
        discounts = self.discounts[len(ngram)]
        count = next_counts.get(ngram[-1], 0)
        discount_mass = sum(discounts[min(n, 3)] for n in next_counts.values())
        return (count - discounts[min(count, 3)] + discount_mass * backoff_prob) / sum(
            next_counts.values()
        )

    def scores(self, text):
        counts = [self.words[ngram[-1]] for ngram in self.ngrams(text)]
        smoothed_total = self.words.total() + len(self.words) + 1
        return (
            len(counts),
            sum(map(bool, counts)),
            sum(math.log10((count + 1) / smoothed_total) for count in counts),
            sum(
                n * math.log10(self.probability(g))
                for g, n in Counter(self.ngrams(text)).items()
            ),
        )


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, order):
    rng = random.Random(order)
    training = [
        generate_text(rng, 40, syllables="a b c") for _ in range(60)
    ] + EDGE_CASE_TEXTS[:8] * 2
    training.append("hot pair " * 40_000)
    texts = (
        training
        + EDGE_CASE_TEXTS
        + [generate_text(rng, 40, syllables="a b c d") for _ in range(10)]
    )
    model = fit_ngram_model(
        table(spark, enumerate(training)), order, shard_tokens=15_000
    )
    docs = table(spark, enumerate(texts)).withColumn("n_tokens", lit("mine"))
    scored = score_texts(docs, model).orderBy("doc_id").collect()

    reference = ReferenceKneserNey(training, order)
    assert model.sharding.shards > 1 and len(model.sharding.hot) == 3
    for row, text in zip(scored, texts, strict=True):
        actual = row.n_tokens, row.n_known, row.unigram_log_prob, row.log_prob
        assert actual == pytest.approx(reference.scores(text))
        assert row.perplexity == pytest.approx(10 ** (-row.log_prob / row.n_tokens))


def test_probabilities_sum_to_one():
    reference = ReferenceKneserNey(
        [generate_text(random.Random(0), 2000, syllables="a b")], 3
    )
    for context in [
        ("begin", "begin"),
        (b"a", b"b"),
        (b"never", b"a"),
        (b"a", b"never"),
    ]:
        total = sum(
            reference.probability((*context, word))
            for word in [*reference.words, b"unknown"]
        )
        assert total == pytest.approx(1)


def test_handles_empty_training_and_scoring_input(spark):
    model = fit_ngram_model(table(spark, []))
    [row] = score_texts(table(spark, [(None, "two words")]), model).collect()
    assert (row.n_tokens, row.n_known, row.log_prob) == (3, 0, 0)
    assert score_texts(table(spark, []), model).collect() == []
