import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from gridtide.llm.byte_tokenizer import encoder_of
from gridtide.llm.length_patterns import (
    pack_best_fit_decreasing,
    enumerate_exact_patterns,
    fit_repeats,
    plan_packing,
)
from gridtide.llm.packing import tokenize_into_pieces, assemble_sequences, pack_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    generate_text,
    table,
    get_vocabulary_path,
)

FRAGMENTS = [*" \n\t\r.'!<|9asé \u0085  　\x1cж日😀", "'re", "<|endoftext|>", " the"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return encoder_of(tokenizer.to_str().encode())


def count_sequences(plan):
    return sum(pattern.repeats for pattern in plan)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=4)
)
def test_chunked_encoding_matches_reference_tokenizer(tokenizer, encoder, texts):
    actual = encoder.encode(pa.array(texts, pa.string())).to_lists().to_pylist()
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**12]), min_size=1, max_size=40)
)
def test_packing_plan_includes_each_piece_exactly_once(counts):
    packed_counts = Counter()
    for lengths, repeats in plan_packing(np.array([0, *counts])):
        assert repeats > 0 and 0 < sum(lengths) <= len(counts)
        for length in lengths:
            packed_counts[length] += repeats
    assert packed_counts == Counter(dict(enumerate(counts, 1)))


def test_least_squares_uses_fewer_sequences_than_best_fit():
    histogram = np.bincount([4, 3, 3] * 600, minlength=11)
    assert fit_repeats(enumerate_exact_patterns(histogram), histogram) == pytest.approx(
        [600]
    )
    assert (
        count_sequences(plan_packing(histogram))
        == 600
        < count_sequences(pack_best_fit_decreasing(histogram))
    )


def test_packs_realistic_histogram_with_minimal_padding():
    lengths = np.random.default_rng(0).lognormal(6.4, 1, 100_000).astype(int) % 2048 + 1
    plan = plan_packing(np.bincount(lengths, minlength=2049))
    assert count_sequences(plan) <= 1.001 * lengths.sum() / 2048


def test_documents_round_trip_through_densely_packed_sequences(spark, tokenizer):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * n for n in (62, 63, 64, 127)),
        generate_text(rng, 5000),
    ]
    rows = [
        *enumerate(texts + [generate_text(rng, n) for n in range(40)]),
        (3, "one"),
        (None, "no id"),
    ]
    expected = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        bounds = pairwise([0, *reversed(range(len(ids), 0, -64))])
        expected += [
            (doc_id, i, start, ids[start:end]) for i, (start, end) in enumerate(bounds)
        ]

    docs_df = table(spark, rows).withColumn("length", lit("mine"))
    pieces_df = tokenize_into_pieces(
        docs_df, get_vocabulary_path("byte_bpe_50k.json"), capacity=64
    )
    packed_df = pack_pieces(
        pieces_df.withColumns(dict.fromkeys(["offset", "number"], lit("x"))), 64
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset :][: row.length],
        )
        for row in packed_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) == 64
    assert len(sequences) <= sum(map(len, sequences.values())) / 64 + 2


def test_handles_empty_table_and_rejects_invalid_input(spark):
    empty_df = tokenize_into_pieces(
        table(spark, []), get_vocabulary_path("byte_bpe_50k.json")
    )
    assert pack_pieces(empty_df).collect() == []
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            spark.sql("SELECT 1 doc_id, 0 piece, explode(array(9, NULL)) length"), 8
        )
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_into_pieces(table(spark, []), get_vocabulary_path("word_bpe_49k.json"))
