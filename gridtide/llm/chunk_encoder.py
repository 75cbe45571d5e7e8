"""Tokenisation with deduplication and caching of repeated text chunks."""

from collections.abc import Callable, Iterable
from itertools import compress

import numpy as np
import pyarrow as pa

from gridtide.llm.arrays import Ragged
from gridtide.llm.texts import to_byte_strings

TOKEN_TYPE = np.dtype("<i4")

_MAX_CACHED_CHUNKS = 650_000
_MAX_CACHED_CHUNK_BYTES = 32


class ChunkEncoder:
    """Splits texts at safe token boundaries and caches the token ids of recent short chunks.

    Args:
        split_table: ``split_table[a, b]`` is true if no token can span adjacent bytes ``a`` and
            ``b``, so the text on each side can be tokenised independently.
        encode_chunks: Returns each chunk's token ids as the bytes of a ``TOKEN_TYPE`` array.
    """

    def __init__(
        self,
        split_table: np.ndarray,
        encode_chunks: Callable[[list[str]], Iterable[bytes]],
    ):
        self._cuts = split_table.ravel()
        self._encode_chunks = encode_chunks
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> Ragged:
        """Return each text's token ids (empty for nulls). Invalid UTF-8 is decoded as U+FFFD."""
        data, offsets = Ragged.of_bytes(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = Ragged(data, chunk_offsets).to_binary().dictionary_encode()
        encoded = self._ids_of(to_byte_strings(chunks.dictionary)).take(chunks.indices)
        token_ids = Ragged.of_bytes(encoded, TOKEN_TYPE)
        return Ragged(
            token_ids.values, token_ids.offsets[np.searchsorted(chunk_offsets, offsets)]
        )

    def _ids_of(self, chunks: list[bytes]) -> pa.Array:
        if len(self._known) > _MAX_CACHED_CHUNKS:
            self._known.clear()
        encoded = list(map(self._known.get, chunks))
        cache_misses = list(
            compress(range(len(encoded)), (ids is None for ids in encoded))
        )
        new_ids = self._encode_chunks(
            [chunks[i].decode(errors="replace") for i in cache_misses]
        )
        for i, ids in zip(cache_misses, new_ids, strict=True):
            encoded[i] = ids
            if len(chunks[i]) <= _MAX_CACHED_CHUNK_BYTES:
                self._known[chunks[i]] = ids
        return pa.array(encoded, pa.large_binary())
