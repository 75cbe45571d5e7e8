"""Word-by-word byte-level BPE encoding that produces the same token ids as ``tokenizers``."""

import functools
import re
import string
from array import array
from itertools import pairwise

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from gridtide.files import read_bytes
from gridtide.llm.chunk_encoder import ChunkEncoder

# Runs of Latin or Cyrillic letters, which the pre-tokenizer regex never splits.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+")

# Final UTF-8 bytes that only occur in non-whitespace characters, in any script.
_VISIBLE_CHAR_END_BYTES = [
    *range(0x21, 0x7F),
    *range(0x8B, 0x9F),
    *range(0xA1, 0xA8),
    *range(0xB0, 0xC0),
]


def read_tokenizer(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file and validate that it uses the standard byte-level pre-tokenizer."""
    tokenizer_json = read_bytes(spark, path)
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    pre_tokenizer = tokenizer.pre_tokenizer
    is_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and tokenizer.normalizer is None
    )
    if not (
        is_byte_level and pre_tokenizer.use_regex and not pre_tokenizer.add_prefix_space
    ):
        raise ValueError(
            "Only byte-level tokenizers with the standard word pattern are supported"
        )
    return tokenizer_json


@functools.lru_cache(1)
def encoder_of(tokenizer_json: bytes) -> ChunkEncoder:
    """Build an encoder, cached per worker for reuse across tasks."""
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenize = tokenizer.model.tokenize
    alphabet = _build_byte_alphabet()

    def encode_chunk(chunk: str) -> bytes:
        # Skip pre-tokenization for plain words: it is several times slower than the BPE merges.
        if _PLAIN_WORD.fullmatch(chunk):
            ids = [
                token.id
                for token in tokenize(
                    chunk.encode().decode("latin-1").translate(alphabet)
                )
            ]
        else:
            ids = tokenizer.encode(chunk, add_special_tokens=False).ids
        return array("i", ids).tobytes()

    return ChunkEncoder(_cuts(tokenizer), lambda chunks: map(encode_chunk, chunks))


def _cuts(tokenizer: Tokenizer) -> np.ndarray:
    """Mark word-boundary byte pairs: non-whitespace then whitespace, or letter then punctuation."""
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[np.ix_(_VISIBLE_CHAR_END_BYTES, list(b" \n"))] = True
    is_boundary[
        np.ix_(list(string.ascii_letters.encode()), list(string.punctuation.encode()))
    ] = True
    for added_token in tokenizer.get_added_tokens_decoder().values():
        for left, right in pairwise(added_token.content.encode()):
            is_boundary[left, right] = False
    return is_boundary


def _build_byte_alphabet() -> str:
    """Map each byte to itself if printable, otherwise to the next character beyond Latin-1."""
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    replacements = (symbol for symbol in alphabet if ord(symbol) > 0xFF)
    return "".join(
        chr(byte) if chr(byte) in alphabet else next(replacements)
        for byte in range(256)
    )
