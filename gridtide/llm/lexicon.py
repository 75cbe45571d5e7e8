"""Word and character n-gram feature extraction and selection for text classification."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from gridtide.llm.arrays import (
    Ragged,
    sliding_int64_view,
    hash_spans,
    sizes_to_offsets,
    concat_ranges,
    find_run_offsets,
)
from gridtide.llm.texts import to_byte_strings, find_word_spans

_NGRAM_BYTE_LENGTHS = (4, 5, 6, 7)
_WORD_FLAG = np.uint64(1 << 63)
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])

# Cap per-text feature counts so that a single text cannot cause a feature to be selected.
_MAX_COUNT_PER_TEXT = 3


class Words(NamedTuple):
    """Lower-cased words, split on whitespace and ASCII punctuation.

    Attributes:
        texts: Each text as a list of word ids.
        features: Feature keys for the distinct words and their n-grams. A word's key is its hash
            with the top bit set; an n-gram's key is its bytes, with spaces as word boundaries.
        owners: The id of the word that each feature belongs to.
        distinct: The number of distinct words.
    """

    texts: Ragged
    features: np.ndarray
    owners: np.ndarray
    distinct: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        lowercased = [
            text.decode(errors="replace").lower() for text in to_byte_strings(texts)
        ]
        content = Ragged.of_bytes(pa.array(lowercased, pa.large_string()))
        starts, ends, offsets = find_word_spans(
            content, _IS_WORD_BYTE.take(content.values)
        )
        word_ids, hashes = pd.factorize(hash_spans(content.values, starts, ends))
        span_indices = np.empty(len(hashes), np.int64)
        span_indices[word_ids] = np.arange(len(word_ids))
        starts, sizes = starts[span_indices], (ends - starts)[span_indices]

        word_offsets = sizes_to_offsets(sizes + 1)
        padded = np.full(word_offsets[-1] + 1, 0x20, np.uint8)
        padded[concat_ranges(word_offsets[:-1] + 1, sizes)] = content.values[
            concat_ranges(starts, sizes)
        ]
        windows = sliding_int64_view(padded)
        features = [hashes | _WORD_FLAG]
        feature_word_ids = [np.arange(len(hashes), dtype=np.int32)]
        for length in _NGRAM_BYTE_LENGTHS:
            counts = np.maximum(sizes + 3 - length, 0)
            features.append(
                windows[concat_ranges(word_offsets[:-1], counts)]
                & np.uint64(256**length - 1)
            )
            feature_word_ids.append(np.repeat(feature_word_ids[0], counts))
        return cls(
            Ragged(word_ids, offsets),
            np.concatenate(features),
            np.concatenate(feature_word_ids),
            len(hashes),
        )

    def feature_counts(self) -> pd.Series:
        """Count features over each text's distinct words and sum the capped counts across texts."""
        feature_ids, keys = pd.factorize(self.features)
        features_by_word = Ragged(
            feature_ids[np.argsort(self.owners, kind="stable")],
            sizes_to_offsets(np.bincount(self.owners)),
        )
        text_word_pairs = pd.unique(self.texts.owners << 32 | self.texts.values)
        features = features_by_word.take(text_word_pairs & 0xFFFFFFFF)
        feature_text_pairs = np.sort(
            features.values << 32 | np.repeat(text_word_pairs >> 32, features.sizes)
        )
        offsets = find_run_offsets(feature_text_pairs)
        counts = np.minimum(np.diff(offsets), _MAX_COUNT_PER_TEXT)
        return pd.Series(
            np.bincount(feature_text_pairs[offsets[:-1]] >> 32, counts, len(keys)), keys
        )


@dataclass(frozen=True)
class Lexicon:
    """The features that have an embedding, and the log ratio of their rates in the two classes."""

    keys: pd.Index
    log_ratios: np.ndarray

    @classmethod
    def select(
        cls,
        negative: pd.Series,
        positive: pd.Series,
        max_features: int,
        min_statistic: float,
    ) -> "Lexicon":
        """Select the features most significantly overrepresented in the positive class (G-test)."""
        prior = (positive.sum() + 1) / (positive.sum() + negative.sum() + 2)
        pos_counts = positive.to_numpy()
        neg_counts = negative.reindex(positive.index, fill_value=0).to_numpy()
        pos_rate = pos_counts / (pos_counts + neg_counts)
        statistic = 2 * pos_counts * np.log(pos_rate / prior)
        statistic += (
            2 * neg_counts * np.log(np.maximum(1 - pos_rate, 1e-12) / (1 - prior))
        )
        significant = np.flatnonzero((pos_rate > prior) & (statistic >= min_statistic))
        selected = significant[
            np.lexsort((positive.index[significant], -statistic[significant]))[
                :max_features
            ]
        ]
        log_ratios = np.log((pos_counts / prior + 2) / (neg_counts / (1 - prior) + 2))
        return cls(positive.index[selected], log_ratios[selected])

    @property
    def is_word(self) -> np.ndarray:
        return self.keys.to_numpy(np.uint64) >= _WORD_FLAG

    def entries(self, words: Words) -> Ragged:
        """Return the lexicon indices of each distinct word's known features."""
        indices = self.keys.get_indexer(words.features)
        known = np.flatnonzero(indices >= 0)
        known = known[np.argsort(words.owners[known], kind="stable")]
        sizes = np.bincount(words.owners[known], minlength=words.distinct)
        return Ragged(indices[known], sizes_to_offsets(sizes))
