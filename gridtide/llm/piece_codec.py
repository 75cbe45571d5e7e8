"""Encoding and decoding with a SentencePiece BPE model, without simulating its merge queue.

A token sequence is a text's BPE encoding if and only if re-encoding each adjacent pair from its
characters yields the same pair. The encoder therefore takes the longest match at each position
and backtracks when adjacent pieces are incompatible. The ``sentencepiece`` package is only used
to read the model file.
"""

import functools
import math
import re
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, SparkSession

from gridtide.files import read_bytes
from gridtide.llm.arrays import Ragged, make_struct_array
from gridtide.llm.chunk_encoder import TOKEN_TYPE, ChunkEncoder
from gridtide.llm.texts import to_byte_strings, batched_udf

_SPACE_MARK = "▁"
_MAX_CACHED_PAIRS = 2**18
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")
# Sentinel bytes that never occur in UTF-8. Control ids emit the first, ending a run of byte pieces.
_BREAK, _STRAY = b"\xff", b"\xfe"


class PieceCodec:
    """Column functions for a BPE model with byte fallback and no input normalisation.

    Other model types raise ``ValueError``. The functions process each row independently, never
    truncate a text, and leave other columns unchanged.
    """

    def __init__(self, spark: SparkSession, model_path: str):
        model_bytes = read_bytes(spark, model_path)
        _validate_model_type(
            sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        )
        self._model = spark.sparkContext.broadcast(model_bytes)

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, without BOS or EOS. A null or empty text gives an empty array.

        Ties between merges with the same score go to the leftmost, as in SentencePiece.
        """
        model = self._model
        return batched_udf(
            lambda texts: _get_encoder(model.value).encode(texts), "array<int>"
        )(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, skipping null and control ids. A null array counts as empty.

        Each byte piece that is not part of a valid UTF-8 character decodes to U+FFFD. An
        out-of-range id raises an error.
        """
        model = self._model
        return batched_udf(
            lambda id_lists: _get_decoder(model.value).decode(id_lists), "string"
        )(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of a text's token ``ids`` and the text ``decoded`` from them.

        Unlike :meth:`encode` followed by :meth:`decode`, this uses only one Python worker per task.
        """
        model = self._model

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = _get_encoder(model.value).encode(texts)
            return make_struct_array(
                ids=ids, decoded=_get_decoder(model.value).decode(ids)
            )

        return batched_udf(
            encode_and_decode, "struct<ids: array<int>, decoded: string>"
        )(text)


class BacktrackingEncoder:
    """Splits text into the same pieces as applying BPE merges in descending score order."""

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        self._fit = functools.lru_cache(_MAX_CACHED_PAIRS)(self._survive_merging)
        pieces = {
            piece for piece in scores if len(piece) > 1 and self._survive_merging(piece)
        }
        self._next_shorter = {piece: _longest_prefix(piece, pieces) for piece in pieces}
        self._automaton = ahocorasick.Automaton()
        for piece in pieces:
            self._automaton.add_word(piece, (len(piece) - 1, piece))
        self._automaton.make_automaton()

    def split(self, text: str) -> list[str]:
        """Split text into pieces. An out-of-vocabulary character becomes its own piece."""
        longest_match = [*text, ""]
        for last_idx, (offset, piece) in (
            self._automaton.iter(text) if self._next_shorter else ()
        ):
            longest_match[last_idx - offset] = piece

        # Each prefix of the text has one valid encoding, so a failed position never needs a retry.
        failed_bitset = bytearray(len(text) // 8 + 1)
        is_valid_pair = self._fit
        next_shorter = self._next_shorter
        pieces, position, piece = [], 0, longest_match[0]
        while piece:
            end = position + len(piece)
            if not failed_bitset[end >> 3] >> (end & 7) & 1 and (
                not pieces or is_valid_pair(pieces[-1], piece)
            ):
                pieces.append(piece)
                position, piece = end, longest_match[end]
            elif piece in next_shorter:
                piece = next_shorter[piece]
            else:
                failed_bitset[position >> 3] |= 1 << (position & 7)
                piece = pieces.pop()
                position -= len(piece)
        return pieces

    def _survive_merging(self, *pieces: str) -> bool:
        """Return whether applying BPE merges to the pieces' characters reproduces the pieces."""
        parts = list("".join(pieces))
        while len(parts) > 1:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(parts)
            ]
            best = scores.index(max(scores))
            if scores[best] == -math.inf:
                break
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return tuple(parts) == pieces


class _Encoder:
    def __init__(self, model_bytes: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        vocab = {
            _get_surface_bytes(model, i).decode(): i
            for i in range(len(model))
            if _is_text_piece(model, i)
        }
        self._ids = {piece: _id_to_bytes(piece_id) for piece, piece_id in vocab.items()}
        self._byte_ids = [
            _id_to_bytes(model.piece_to_id(f"<0x{byte:02X}>")) for byte in range(256)
        ]
        self._splitter = BacktrackingEncoder(
            {piece: model.get_score(piece_id) for piece, piece_id in vocab.items()}
        )
        # It is safe to split at a character boundary if no piece contains the byte pair spanning it.
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for left, right in {
            pair for piece in vocab for pair in pairwise(piece.encode())
        }:
            can_split[left, right] = False
        self._chunks = ChunkEncoder(
            can_split, lambda chunks: map(self._encode_chunk, chunks)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(texts.cast(pa.binary()), _SPACE_MARK, " ")
        prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
        return self._chunks.encode(
            pc.if_else(pc.equal(texts, b""), texts, prefixed)
        ).to_lists()

    def _encode_chunk(self, chunk: str) -> bytes:
        get_id = self._ids.get
        return b"".join(
            [get_id(p) or self._spelled(p) for p in self._splitter.split(chunk)]
        )

    def _spelled(self, character: str) -> bytes:
        return b"".join(self._byte_ids[byte] for byte in character.encode())


class _Decoder:
    def __init__(self, model_bytes: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        piece_ids = range(len(model))
        self._visible = np.array([not model.is_control(i) for i in piece_ids])
        surfaces = [
            (
                _get_surface_bytes(model, i).replace(_BREAK, _STRAY)
                if self._visible[i]
                else _BREAK
            )
            for i in piece_ids
        ]
        # For the first piece of a text, strip the leading space that the encoder added.
        initial_surfaces = [
            surfaces[i].removeprefix(b" ") if _is_text_piece(model, i) else surfaces[i]
            for i in piece_ids
        ]
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.large_binary())
        self._control = model.bos_id()

    def decode(self, id_lists: pa.Array) -> pa.Array:
        id_lists = id_lists.fill_null([])
        ids = id_lists.flatten().fill_null(self._control).to_numpy().copy()
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._visible):
            raise ValueError(f"Piece ids run from 0 to {len(self._visible) - 1}")
        offsets = id_lists.offsets.to_numpy() - id_lists.offsets[0].as_py()
        visible_positions = np.flatnonzero(self._visible.take(ids))
        starts = np.searchsorted(visible_positions, offsets)
        ids[visible_positions[starts[:-1][np.diff(starts) > 0]]] += len(self._visible)
        surfaces = Ragged.of_bytes(self._surfaces.take(ids))
        texts = to_byte_strings(
            Ragged(surfaces.values, surfaces.offsets[offsets]).to_binary()
        )
        return pa.array(map(_decode_utf8_lossy, texts), pa.string(), size=len(texts))


@functools.lru_cache(1)
def _get_encoder(model_bytes: bytes) -> _Encoder:
    return _Encoder(model_bytes)


@functools.lru_cache(1)
def _get_decoder(model_bytes: bytes) -> _Decoder:
    return _Decoder(model_bytes)


def _validate_model_type(model: sentencepiece.SentencePieceProcessor) -> None:
    probe = "  ﬁ Ａ\t\n"
    preserves_input = model.normalize(probe) == f" {probe}".replace(" ", _SPACE_MARK)
    # BPE scores are integer ranks. Other models use log probabilities; user-defined pieces score 0.
    scores = [model.get_score(i) for i in range(len(model)) if _is_text_piece(model, i)]
    is_bpe = all(score.is_integer() for score in scores) and scores.count(0) <= 1
    if not (preserves_input and is_bpe and model.is_byte(model.piece_to_id("<0x00>"))):
        raise ValueError(
            "Only BPE models with byte fallback and no normalisation are supported"
        )


def _is_text_piece(model: sentencepiece.SentencePieceProcessor, piece_id: int) -> bool:
    return not (
        model.is_byte(piece_id)
        or model.is_control(piece_id)
        or model.is_unknown(piece_id)
    )


def _get_surface_bytes(
    model: sentencepiece.SentencePieceProcessor, piece_id: int
) -> bytes:
    piece = model.id_to_piece(piece_id)
    if model.is_byte(piece_id):
        return bytes([int(piece.strip("<>"), 16)])
    text = (
        piece.replace(_SPACE_MARK, " ")
        if _is_text_piece(model, piece_id)
        else model.decode([piece_id])
    )
    return text.encode()


def _id_to_bytes(piece_id: int) -> bytes:
    return piece_id.to_bytes(TOKEN_TYPE.itemsize, "little")


def _longest_prefix(piece: str, pieces: set[str]) -> str:
    prefixes = (piece[:length] for length in range(len(piece) - 1, 1, -1))
    return next((prefix for prefix in prefixes if prefix in pieces), piece[0])


def _decode_utf8_lossy(text: bytes) -> str:
    try:
        return text.decode()
    except UnicodeDecodeError:
        runs = (run.decode(errors="surrogateescape") for run in text.split(_BREAK))
        return _INVALID_BYTE_PATTERN.sub("�", "".join(runs))
