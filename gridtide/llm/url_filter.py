"""Allowing or blocking URLs: by rule where one fits, and otherwise by logistic regression.

Everything that touches the URL table is a built-in expression in its scan; nothing is shuffled.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    exp,
    greatest,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    sqrt,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from gridtide.functions.columns import nested_literal, let

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_NGRAM_LENGTHS = (3, 4, 5)
_TRAINING_STEPS = 150


class UrlRule(NamedTuple):
    """A verdict for a host and all its subdomains, where the URL's path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression on the character n-grams of host and path, one weight per hash bucket."""

    weights: np.ndarray
    bias: float

    def block_probability(self, host: Column, path: Column) -> Column:
        def evidence(weights: Column) -> Column:
            found = transform(
                _hash_ngram_features(host, path, len(self.weights)),
                lambda at: weights[at],
            )
            return let(found, _scaled_sum)

        weights = nested_literal(self.weights.round(4).tolist(), "array<double>")
        return 1 / (1 + exp(-let(weights, evidence) - self.bias))


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Judge each ``url``, adding ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.

    The longest rule that fits decides; of two equal rules, the blocking one. Without a rule, a URL
    is blocked if its score is above ``threshold``. The host follows the first ``://``, with A-Z
    lower-cased, and the path ends at ``?`` or ``#``. Both are empty if the URL is null or has no
    ``://``, which leaves it to the model's bias. URLs of any length are scored whole. Each row is
    judged alone, repeated or not, and input columns with the added names are replaced.
    """
    host, path = col("host"), col("path")
    rule = _match_longest_rule(host, path, rules)
    learned = when(col("block_score") > threshold, "block").otherwise("allow")
    return (
        pages.withColumns(_parse_url(col("url")))
        .withColumn("block_score", model.block_probability(host, path))
        .withColumns(
            {"rule": rule["name"], "verdict": coalesce(rule["verdict"], learned)}
        )
    )


def label_by_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """The URLs that a rule decides, as a labelled table from which a model can extend the rules."""
    verdict = _match_longest_rule(col("host"), col("path"), rules)["verdict"]
    parts = pages.select("url").withColumns(_parse_url(col("url")))
    return parts.select("url", (verdict == "block").alias("blocked")).dropna()


def fit_url_model(
    labelled: DataFrame,
    max_examples: int = 10_000,
    buckets: int = 2**14,
    penalty: float = 1e-5,
    max_example_chars: int = 512,
) -> UrlModel:
    """Learn from a table of ``url`` and the boolean ``blocked``.

    At most ``max_examples`` distinct rows reach the solver, chosen by hash among those whose host
    and path are within ``max_example_chars``; together the two bound its memory. Rows with a null
    do not count. ``penalty`` is the strength of the L2 term. With no example, every score is 0.5.
    """
    host, path = _parse_url(col("url")).values()
    examples = (
        labelled.select("url", "blocked")
        .dropna()
        .filter(length(host) + length(path) <= max_example_chars)
        .distinct()
        .orderBy(xxhash64("url"), "url", "blocked")
        .limit(max_examples)
        .select("blocked", _hash_ngram_features(host, path, buckets).alias("buckets"))
        .collect()
    )
    if not examples:
        return UrlModel(np.zeros(buckets), 0.0)
    sizes = np.array([len(example.buckets) for example in examples])
    rows = np.repeat(np.arange(len(examples)), sizes)
    columns = np.array(
        [bucket for example in examples for bucket in example.buckets], np.int64
    )
    scales = 1 / np.sqrt(np.maximum(sizes, 1))
    labels = np.array([example.blocked for example in examples])

    def gradient(parameters: np.ndarray) -> np.ndarray:
        weights, bias = parameters[:-1], parameters[-1]
        logits = np.bincount(rows, weights[columns], len(labels)) * scales + bias
        errors = (1 / (1 + np.exp(-logits)) - labels) / len(labels)
        slopes = (
            np.bincount(columns, (errors * scales)[rows], buckets) + penalty * weights
        )
        return np.append(slopes, errors.sum())

    # Nesterov's method. Feature vectors have about unit length, which makes 2 a safe step size.
    parameters = ahead = np.zeros(buckets + 1)
    for step in range(_TRAINING_STEPS):
        previous, parameters = parameters, ahead - 2 * gradient(ahead)
        ahead = parameters + step / (step + 3) * (parameters - previous)
    return UrlModel(parameters[:-1], float(parameters[-1]))


def _scaled_sum(weights: Column) -> Column:
    total = aggregate(weights, lit(0.0), lambda so_far, weight: so_far + weight)
    return total / sqrt(greatest(size(weights), lit(1)))


def _parse_url(url: Column) -> dict[str, Column]:
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    return {
        "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    )
    offers = (
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in ranked
    )
    return coalesce(*offers, lit(None).cast("struct<name: string, verdict: string>"))


def _hash_ngram_features(host: Column, path: Column, buckets: int) -> Column:
    """The bucket of every n-gram. Host and path are hashed apart, and both have end marks."""

    def of(name: str, part: Column) -> Column:
        marked = concat(lit("^"), part, lit("$"))
        grams = (
            regexp_extract_all(marked, lit(f"(?s)(?=(.{{{n}}}))"))
            for n in _NGRAM_LENGTHS
        )
        return transform(
            concat(*grams), lambda gram: pmod(F.hash(lit(name), gram), lit(buckets))
        )

    return concat(of("host", host), of("path", path))
