"""Document quality scoring by weak supervision (Dawid and Skene, 1979; Ratner et al., 2016).

Each rule votes good or bad, or abstains. Rule accuracies are estimated without labels from the
agreement between rules across the corpus, and documents are filtered on their posterior probability
of being good. A single failed rule therefore does not drop a document that the others rate as good.
Metrics, votes and scores all use built-in Spark expressions, and no text is shuffled.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    exp,
    get,
    inline,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from gridtide.functions.columns import let
from gridtide.llm.workspace import materialize_result

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_REPEAT_WINDOW = 8

# Prior accuracy of each rule, and the weight of that prior as a pseudo-count of votes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 10
# Accuracy is capped because the rules are less independent than the model assumes.
_ACCURACY_RANGE = (0.5, 0.98)
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each rule's accuracy when it does not abstain."""

    good_share: float
    accuracies: Mapping[str, float]

    def probability_good(self, votes: Column) -> Column:
        log_odds = lit(_logit(self.good_share))
        for name, accuracy in self.accuracies.items():
            log_odds += votes[name] * _logit(accuracy)
        return 1 / (1 + exp(-log_odds))


def rule_vote(good: Column | bool = False, bad: Column | bool = False) -> Column:
    """Return a rule's vote: -1 if ``bad`` is true, else 1 if ``good`` is true, else 0 (abstain)."""
    return when(lit(bad), -1).when(lit(good), 1).otherwise(0)


def default_rules() -> dict[str, Column]:
    """Return rules for space-delimited prose, using the columns of :func:`compute_text_metrics`."""

    def per_word(metric: str) -> Column:
        return try_divide(metric, "n_words")

    plain_ratio = per_word("n_plain_words")
    short_ratio = per_word("n_short_words")
    sentence_ratio = per_word("n_sentence_breaks")
    adjacent_dup_ratio = per_word("n_stutters")
    # Vocabulary size grows sublinearly with text length (Heaps' law).
    lexical_diversity = try_divide("n_distinct_words", F.pow("n_words", 0.8))
    # Text with consecutive duplicate words still has prose-like ratios, so withhold good votes.
    few_dups = adjacent_dup_ratio < 0.1
    is_run_on = (sentence_ratio == 0) & (col("n_words") > 80)
    return {
        "plain_words": rule_vote(
            good=few_dups & (plain_ratio > 0.8), bad=plain_ratio < 0.6
        ),
        "sentences": rule_vote(good=few_dups & (sentence_ratio > 0.02), bad=is_run_on),
        "function_words": rule_vote(
            good=few_dups & short_ratio.between(0.15, 0.7), bad=short_ratio < 0.08
        ),
        "symbols": rule_vote(bad=per_word("n_symbols") > 0.1),
        "shouting": rule_vote(bad=per_word("n_capital_runs") > 0.3),
        "exclamations": rule_vote(bad=per_word("n_exclamations") > 0.3),
        "word_length": rule_vote(bad=~per_word("word_chars").between(3, 10)),
        "stutters": rule_vote(bad=adjacent_dup_ratio > 0.2),
        "variety": rule_vote(bad=lexical_diversity < 0.8),
        "repeated_phrases": rule_vote(bad=per_word("n_repeat_words") > 0.2),
        "repeated_lines": rule_vote(bad=try_divide("n_dup_lines", "n_lines") > 0.3),
    }


def score_quality(
    docs: DataFrame,
    rules: Mapping[str, Column] | None = None,
    threshold: float = 0.5,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    keep_text: bool = True,
) -> DataFrame:
    """Add metrics for each ``text``, plus ``votes``, ``p_good``, ``base_failed`` and ``kept``.

    A document fails the base filter if it has fewer than ``min_words`` words or more than
    ``max_repeat_percent`` of its words are in repeated phrases, so null and empty texts fail. Other
    documents are marked ``kept`` if ``p_good`` is at least ``threshold``. Metrics are computed once
    per text, without truncation, and ``text`` is then dropped unless ``keep_text`` is true.
    Duplicate rows are counted and preserved, and empty input gives an empty result. Existing
    columns with the output names are overwritten.
    """
    rules = rules or default_rules()
    votes = struct(*(rule.alias(name) for name, rule in rules.items()))
    metrics_df = compute_text_metrics(docs).withColumn("votes", votes)
    metrics_df = materialize_result(
        metrics_df if keep_text else metrics_df.drop("text")
    )
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    p_good = fit_label_model(metrics_df).probability_good(col("votes"))
    return metrics_df.withColumns(
        {
            "p_good": p_good,
            "base_failed": base_failed,
            "kept": ~base_failed & (p_good >= threshold),
        }
    )


def fit_label_model(votes_df: DataFrame) -> LabelModel:
    """Estimate rule accuracies from the ``votes`` struct column by expectation-maximisation.

    The likelihood depends only on the frequency of each vote pattern. Spark counts the patterns,
    so at most ``3 ** num_rules`` rows are collected to the driver.
    """
    rule_names = votes_df.schema["votes"].dataType.names
    patterns = sorted(votes_df.groupBy("votes").count().collect())
    votes = np.array([pattern for pattern, _ in patterns]).reshape(-1, len(rule_names))
    counts = np.array([count for _, count in patterns])
    good_votes = (votes > 0) * counts[:, None]
    bad_votes = (votes < 0) * counts[:, None]
    total_votes = (good_votes + bad_votes).sum(axis=0) + _PRIOR_VOTES

    good_share = 0.5
    accuracies = np.full(len(rule_names), _PRIOR_ACCURACY)
    delta = 1.0
    while delta > _TOLERANCE:
        p_good = 1 / (1 + np.exp(-_logit(good_share) - votes @ _logit(accuracies)))
        correct_votes = (
            p_good @ good_votes
            + (1 - p_good) @ bad_votes
            + _PRIOR_ACCURACY * _PRIOR_VOTES
        )
        prev_params = np.append(accuracies, good_share)
        accuracies = np.clip(correct_votes / total_votes, *_ACCURACY_RANGE)
        good_share = (p_good @ counts + 1) / (counts.sum() + 2)
        delta = np.abs(np.append(accuracies, good_share) - prev_params).max()
    return LabelModel(
        float(good_share), dict(zip(rule_names, accuracies.tolist(), strict=True))
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Add count metrics for each ``text``. Words are split on ASCII whitespace; nulls have none.

    ``word_chars`` counts code points in words, ``n_dup_lines`` non-blank lines that duplicate an
    earlier line, ``n_repeat_words`` words covered by an 8-gram that occurs more than once, and
    ``n_stutters`` words that duplicate the previous word.
    """
    text = coalesce("text", lit(""))

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def build_metrics(words: Column, hashes: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeats(hashes),
            "n_distinct_words": size(array_distinct(hashes)),
            "n_stutters": size(
                F.filter(hashes, lambda word, i: word == get(hashes, i - 1))
            ),
            "n_plain_words": count_matches(r"(?<!\S)[\p{L}'’-]++[.,;:!?]?(?!\S)"),
            "n_short_words": count_matches(r" \p{L}{1,3}+(?= )"),
            "n_capital_runs": count_matches(r"\p{Lu}\p{Lu}++"),
            "n_sentence_breaks": count_matches(r"[.?!](?<=\p{Ll}.)\s\p{Lu}"),
            "n_exclamations": octet_length(text)
            - octet_length(replace(text, lit("!"))),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    def metrics_from_words(words: Column) -> Column:
        inputs = struct(
            transform(words, lambda word: xxhash64(word)).alias("hashes"),
            F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
                "lines"
            ),
        )
        return let(
            inputs,
            lambda fields: build_metrics(words, fields["hashes"], fields["lines"]),
        )

    metrics = let(regexp_extract_all(text, lit(_WORD_PATTERN), 0), metrics_from_words)
    metric_names = docs.select(metrics).schema[0].dataType.names
    # The inline generator evaluates the struct once, however many of its fields are used later.
    other_cols = (
        col(f"`{name.replace('`', '``')}`") for name in docs.drop(*metric_names).columns
    )
    return docs.select(*other_cols, inline(array(metrics)))


def _count_words_in_repeats(hashes: Column) -> Column:
    """Count the words covered by sliding windows that occur more than once."""

    def count_covered(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(_REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_hash, next_hash = (
                get(sorted_entries, i + step)["window"] for step in (-1, 1)
            )
            return (entry["window"] == prev_hash) | (entry["window"] == next_hash)

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_repeated_words(windows: Column) -> Column:
        entries = transform(
            windows, lambda w, i: struct(w.alias("window"), i.alias("start"))
        )
        starts = let(sort_array(entries), find_duplicate_starts)
        all_distinct = size(array_distinct(windows)) == size(windows)
        return when(all_distinct, 0).otherwise(let(starts, count_covered))

    window_starts = sequence(lit(1), size(hashes) - _REPEAT_WINDOW + 1)
    windows = transform(
        window_starts, lambda start: xxhash64(F.slice(hashes, start, _REPEAT_WINDOW))
    )
    return when(size(hashes) <= _REPEAT_WINDOW, 0).otherwise(
        let(windows, count_repeated_words)
    )


def _logit(probability):
    return np.log(probability / (1 - probability))
