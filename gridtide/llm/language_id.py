"""Compression-based language identification using one Zstandard dictionary per language."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    length,
    lit,
    pmod,
    substr,
    when,
    xxhash64,
)

from gridtide.llm.arrays import make_struct_array
from gridtide.llm.texts import to_byte_strings, batched_udf, with_struct_fields
from gridtide.operators.ordered import top_per_group

UNDETERMINED = "und"

# Syllable-length matches distinguish languages, but the fastest compression levels skip them.
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_DFAST,
    "min_match": 4,
    "window_log": 20,
    "hash_log": 16,
    "chain_log": 16,
    "format": zstandard.FORMAT_ZSTD1_MAGICLESS,
    "write_content_size": False,
}
# Saving this many compressed bytes makes one language e times as likely as another.
_BYTES_PER_NAT = 2
# Sample each language from up to this many strata, so no single task gets all its candidates.
_MAX_STRATA = 64


@dataclass(frozen=True)
class LanguageModel:
    """Raw sample text for each language, ordered by descending language frequency."""

    dictionaries: Mapping[str, bytes]


def fit_language_model(
    labelled_docs: DataFrame,
    examples_per_language: int = 512,
    excerpt_chars: int = 384,
    max_languages: int = 256,
) -> LanguageModel:
    """Build compression dictionaries from a DataFrame with ``text`` and ``lang`` columns.

    Each dictionary holds the middle ``excerpt_chars`` characters of up to ``examples_per_language``
    texts. Excerpts are deduplicated and sampled by hash. Rows with a null language or no letters
    are ignored. To bound the model size, more than ``max_languages`` languages raise ``ValueError``.
    """
    valid_docs = labelled_docs.filter(col("lang").isNotNull() & _has_letter())
    counts = valid_docs.groupBy("lang").count().orderBy(desc("count"), "lang")
    languages = [row.lang for row in counts.take(max_languages + 1)]
    if len(languages) > max_languages:
        raise ValueError(f"There are more than {max_languages} languages")

    start = greatest((length("text") - excerpt_chars) / 2, lit(0)).cast("int") + 1
    excerpt = substr("text", start, lit(excerpt_chars)).cast("binary")
    excerpts = valid_docs.select("lang", excerpt.alias("excerpt")).distinct()
    n_strata = min(examples_per_language, _MAX_STRATA)
    excerpt_hash = xxhash64("excerpt")
    excerpts = excerpts.withColumns(
        {"draw": excerpt_hash, "stratum": pmod(excerpt_hash, lit(n_strata))}
    )
    sampled = top_per_group(
        excerpts, ["lang", "stratum"], ["draw"], examples_per_language // n_strata
    )
    samples_by_lang = {lang: [] for lang in languages}
    for row in sampled.collect():
        samples_by_lang[row.lang].append((row.draw, _lowercase_utf8(row.excerpt)))
    return LanguageModel(
        {
            lang: b" ".join(text for _, text in sorted(samples))
            for lang, samples in samples_by_lang.items()
        }
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.02
) -> DataFrame:
    """Add ``closest``, ``confidence``, ``margin`` and ``language`` for each ``text``.

    ``closest`` is the language whose dictionary compresses the full text best, with ties going to
    the more common language. ``confidence`` ranges from 0 to 1. ``margin`` is the bytes saved as a
    fraction of the second-best compressed size. ``language`` equals ``closest``, or ``und`` if the
    margin is below ``min_margin``. Both are ``und``, with zero scores, if the text is null or has
    no letters, or if the model has no languages. Rows are classified independently, including
    duplicates. Existing columns with the output names are overwritten.
    """
    broadcast_classifier = docs.sparkSession.sparkContext.broadcast(
        _LanguageClassifier(model)
    )
    classify_udf = batched_udf(
        lambda texts: broadcast_classifier.value.classify(texts),
        "struct<closest: string, confidence: double, margin: double>",
    )
    meets_margin = col("margin") >= min_margin
    return with_struct_fields(
        docs, classify_udf(when(_has_letter(), col("text")))
    ).withColumn("language", when(meets_margin, col("closest")).otherwise(UNDETERMINED))


@dataclass
class _LanguageClassifier:
    model: LanguageModel

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        parameters = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
        compressors = []
        for content in self.model.dictionaries.values():
            dictionary = zstandard.ZstdCompressionDict(
                content, zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=parameters)
            compressors.append(
                zstandard.ZstdCompressor(
                    dict_data=dictionary, compression_params=parameters
                )
            )
        return compressors

    def classify(self, texts: pa.Array) -> pa.StructArray:
        labels = pa.array([*self.model.dictionaries, UNDETERMINED])
        closest = np.full(len(texts), len(labels) - 1)
        confidence, margin = np.zeros((2, len(texts)))
        valid_rows = np.flatnonzero(texts.is_valid())
        if self.compressors and len(valid_rows):
            lowercased = [
                _lowercase_utf8(text) for text in to_byte_strings(texts.drop_null())
            ]
            sizes = np.array(
                [
                    [len(compressor.compress(text)) for text in lowercased]
                    for compressor in self.compressors
                ]
            )
            sorted_sizes = np.sort(sizes, axis=0)
            closest[valid_rows] = sizes.argmin(axis=0)
            confidence[valid_rows] = 1 / np.exp(
                (sorted_sizes[0] - sorted_sizes) / _BYTES_PER_NAT
            ).sum(axis=0)
            margin[valid_rows] = (
                1 - sorted_sizes[0] / sorted_sizes[1] if len(sorted_sizes) > 1 else 1
            )
        return make_struct_array(
            closest=labels.take(closest), confidence=confidence, margin=margin
        )


def _lowercase_utf8(text: bytes) -> bytes:
    return text.decode(errors="replace").lower().encode()


def _has_letter():
    return col("text").rlike(r"\p{L}")
