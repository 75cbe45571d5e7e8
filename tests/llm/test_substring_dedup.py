import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from gridtide.llm.substring_dedup import remove_repeated_substrings
from gridtide.llm.suffix_array import COVER, PERIOD, SuffixSorter
from tests.llm.corpus import EDGE_CASE_TEXTS, sort_rows, generate_text, table


def brute_force_dedup(rows, window):
    contents = [(text or "").encode() for _, text in rows]
    counts = Counter(
        c[i : i + window] for c in contents for i in range(len(c) - window + 1)
    )
    for (doc_id, _), content in zip(rows, contents):
        dup_mask = [False] * len(content)
        for i in range(len(content) - window + 1):
            if counts[content[i : i + window]] > 1:
                dup_mask[i : i + window] = [True] * window
        runs = (
            list(run)
            for is_dup, run in groupby(range(len(content)), dup_mask.__getitem__)
            if is_dup
        )
        deduplicated = bytes(
            byte for byte, is_dup in zip(content, dup_mask) if not is_dup
        )
        yield doc_id, [(run[0], run[-1] + 1) for run in runs], deduplicated


def assert_matches_brute_force(spark, rows, window, **options):
    result = remove_repeated_substrings(table(spark, rows), window, **options).collect()
    actual = [
        (row.doc_id, list(map(tuple, row.spans)), bytes(row.kept)) for row in result
    ]
    assert sort_rows(actual) == sort_rows(brute_force_dedup(rows, window))


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.integers(0, 2), max_size=50), st.integers(1, 9), st.binary(max_size=3)
)
def test_concatenated_buckets_equal_suffix_array(pattern, repeats, tail):
    text = bytes(pattern) * repeats + tail
    sorter = SuffixSorter(np.frombuffer(text, np.uint8))
    buckets = [bucket.tolist() for bucket in sorter.buckets(np.arange(len(text)), 40)]
    assert sum(buckets, []) == sorted(range(len(text)), key=lambda i: text[i:])
    assert all(len(bucket) <= 40 for bucket in buckets)


def test_dedup_matches_brute_force_on_edge_cases(spark):
    rng = random.Random(1)
    passage, intra_doc_repeat, duplicate_text, cross_doc_text = (
        generate_text(rng, 90) for _ in range(4)
    )
    at_threshold = generate_text(rng, 60)[:200]
    below_threshold = generate_text(rng, 60)[:199]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(rng, n)}{passage}{generate_text(rng, 40 - n)}"
            for n in range(0, 41, 8)
        ),
        *(f"{sep}{at_threshold}{sep}{below_threshold}{sep}" for sep in "12"),
        f"{intra_doc_repeat}#{intra_doc_repeat}",
        "ab" * 101,
        "cd" * 100 + "c",
        "e" * 200,
        "f" * 201,
        "\x00" * 5000,
        cross_doc_text[:150],
        cross_doc_text[150:300],
        cross_doc_text[:300],
        f"é{passage}é",
        f"ũ{passage}è",
        generate_text(rng, 30_000) + passage,
    ]
    rows = [
        *enumerate(texts),
        (100, duplicate_text),
        (100, duplicate_text),
        (100, passage),
        (None, passage + "!"),
    ]
    assert_matches_brute_force(spark, rows, 200)


def test_frequent_passage_is_split_by_longer_anchors(spark):
    rng = random.Random(2)

    def generate_noise():
        return "".join(rng.choices("abc", k=rng.randrange(40)))

    passage = "a passage that all have"
    rows = [
        (i, generate_noise() + passage[: rng.randrange(8, 24)] + generate_noise())
        for i in range(150)
    ]
    assert_matches_brute_force(spark, rows, 20, max_anchor_bytes=100)


def test_preserves_extra_columns_and_overwrites_conflicting_columns(spark):
    docs_df = table(spark, [(1, "ßé12345678😀"), (2, "ßũ12345678😁")])
    docs_df = docs_df.withColumns(
        dict.fromkeys(["key", "bytes", "spans", "kept"], lit("mine"))
    )
    result_df = remove_repeated_substrings(docs_df, 8, as_text=True).select(
        "key", "bytes", "kept"
    )
    assert sort_rows(result_df.collect()) == [("mine", "mine", "ß")] * 2


def test_handles_empty_table_and_rejects_short_window(spark):
    assert remove_repeated_substrings(table(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least 8"):
        remove_repeated_substrings(table(spark, []), 7)
