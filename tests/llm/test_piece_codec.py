import random
from itertools import pairwise

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from gridtide.llm.piece_codec import BacktrackingEncoder, PieceCodec
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table, get_vocabulary_path

TOKEN_IDS_SCHEMA = {"ids": pa.list_(pa.int32())}


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=get_vocabulary_path("piece_bpe_32k.model")
    )


@pytest.fixture(scope="module")
def codec(spark):
    return PieceCodec(spark, get_vocabulary_path("piece_bpe_32k.model"))


def apply_bpe_merges(text, scores):
    tokens = list(text)
    while scores.keys() & (pairs := [a + b for a, b in pairwise(tokens)]):
        _, merge_index = min(
            (-scores[pair], i) for i, pair in enumerate(pairs) if pair in scores
        )
        tokens[merge_index : merge_index + 2] = [pairs[merge_index]]
    return tokens


@settings(deadline=None, max_examples=400)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(0, 3)),
    st.text("aabbc"),
)
def test_backtracking_matches_bpe_merges_for_any_vocabulary(scores, text):
    assert BacktrackingEncoder(scores).split(text) == apply_bpe_merges(text, scores)


def test_encode_and_round_trip_match_sentencepiece(spark, codec, library):
    rng = random.Random(0)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(len(library))]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(" " * count + "x" for count in range(40)),
        *("".join(rng.choices(pieces, k=30)) for _ in range(1000)),
        *("".join(chr(rng.randrange(0x3000)) for _ in range(30)) for _ in range(200)),
        generate_text(rng, 50_000),
        "ab" * 50_000,
    ]
    docs_df = table(spark, enumerate(texts))
    encoded_df = docs_df.select("text", codec.encode("text"), codec.round_trip("text"))
    for text, ids, round_trip in encoded_df.collect():
        assert ids == round_trip.ids == library.encode(text or "")
        assert round_trip.decoded == library.decode(ids)


def test_decode_matches_sentencepiece_for_arbitrary_ids(spark, codec, library):
    rng = random.Random(1)
    token_ids = [0, 1, 2, 35, 131, 153, 200, 229, 243, 259, 264, 28705, 28708]
    id_lists = [rng.choices(token_ids, k=rng.randrange(6)) for _ in range(500)] + [
        None,
        [None, 264],
    ]
    decoded_df = table(spark, zip(id_lists), TOKEN_IDS_SCHEMA).select(
        "ids", codec.decode("ids")
    )
    for ids, text in decoded_df.collect():
        assert text == library.decode(
            [token_id for token_id in ids or [] if token_id is not None]
        )


def test_handles_empty_table_and_rejects_unknown_token_id(spark, codec):
    assert table(spark, []).select(codec.encode("text")).collect() == []
    with pytest.raises(PythonException, match="ids run from"):
        table(spark, [([32_000],)], TOKEN_IDS_SCHEMA).select(
            codec.decode("ids")
        ).collect()
