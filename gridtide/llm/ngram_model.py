"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1999), without pruning.

Spark counts the words, then the highest-order n-grams, and derives each lower order from the one
above it. Tasks pre-aggregate counts before each shuffle, and every shard is saved as a sorted array
of hashes. Scoring needs no shuffle: workers memory-map the shards and search them.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gridtide.files import create_scratch_folder
from gridtide.llm.arrays import Ragged, make_struct_array
from gridtide.llm.ngram_tables import CountTable, Sharding, Tally, to_global_index
from gridtide.llm.texts import (
    to_byte_strings,
    batched_udf,
    iter_column_slices,
    with_struct_fields,
    hash_words,
)
from gridtide.llm.workspace import Workspace

_END_HASH = np.uint64(0)
_BEGIN, _FIRST_WORD = 0, 2  # Id 1 is reserved for out-of-vocabulary words.
_COUNT_BATCH_BYTES = 4 * 2**20
_SCORE_BATCH_BYTES = 3 * 2**20
# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# A lower-order n-gram stores its own count plus four context statistics: the total count of its
# successors, and the number of successors with a count of 1, 2 and 3+.
_LOWER_ORDER_COUNTS = 5

_PACKET_SCHEMA = "shard int, packet binary"
_SAVED_SHARD_SCHEMA = f"{_PACKET_SCHEMA}, location string, summary array<long>"


@dataclass(frozen=True)
class Vocabulary:
    """Training words and their counts. A word's id is derived from its index in this table."""

    locations: Mapping[int, str]
    sharding: Sharding
    tokens: int
    size: int

    def table(self) -> CountTable:
        return CountTable(self.locations, self.sharding, 1)


@dataclass(frozen=True)
class NgramModel:
    """Shard locations for each order, starting at unigrams, and the global model parameters."""

    vocabulary: Vocabulary
    sharding: Sharding
    locations: Sequence[Mapping[int, str]]
    discounts: Sequence[np.ndarray]
    empty_context: np.ndarray


def fit_ngram_model(
    docs: DataFrame,
    order: int = 3,
    shard_tokens: int = 2**20,
    folder: str | None = None,
) -> NgramModel:
    """Count all n-grams in the ``text`` column and save the model to ``folder`` or scratch space.

    Texts are split on ASCII whitespace, A-Z is lower-cased, and an end token is appended to every
    text, including null and empty ones. Duplicate rows are all counted. ``shard_tokens`` bounds task
    memory and does not affect scores. Empty input yields a model that gives any text probability 1.
    """
    if order < 1:
        raise ValueError(f"The order must be at least 1, not {order}")
    texts = docs.select("text")
    folder = folder or create_scratch_folder(docs.sparkSession)
    with Workspace(docs.sparkSession) as workspace:
        vocabulary, hot_word_ids = _count_words(
            texts, workspace, folder, shard_tokens // 4
        )
        sharding = Sharding(1 + vocabulary.tokens // shard_tokens, hot_word_ids)

        def extract_ngrams(text_batches: Iterator[pa.Array]) -> Iterator[Tally]:
            vocab_table = vocabulary.table()
            for batch in text_batches:
                ids, positions = _pad_context(
                    _look_up_tokens(batch, vocab_table)[0], order
                )
                ngrams = np.stack(
                    [ids[positions - lag] for lag in reversed(range(order))]
                )
                yield Tally(ngrams, np.ones((1, len(positions)), np.uint8))

        packets_df, upstream_tables = (
            _compute_partial_counts(texts, extract_ngrams, sharding),
            [],
        )
        locations, discounts = [], []
        for _ in range(order):
            saved_df = workspace.table(
                _merge_and_save_shards(
                    packets_df,
                    sharding,
                    folder,
                    _count_of_counts,
                    _derive_lower_order_counts,
                )
            )
            workspace.release(*upstream_tables)
            shard_rows = (
                saved_df.where(col("location").isNotNull()).drop("packet").collect()
            )
            summary = sum(
                (np.array(row.summary) for row in shard_rows), np.zeros(6, np.int64)
            )
            locations.insert(0, _locations_by_shard(shard_rows))
            discounts.insert(0, _estimate_discounts(summary[1:5]))
            packets_df, upstream_tables = saved_df.where(col("packet").isNotNull()), [
                saved_df
            ]
    empty_context = np.array([*summary[:3], summary[3:].sum()])
    return NgramModel(vocabulary, sharding, locations, discounts, empty_context)


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Add ``log_prob`` (base 10) and ``perplexity`` for each ``text``, without truncation.

    Also adds ``n_tokens``, ``n_known`` (tokens seen in training) and ``unigram_log_prob``, a
    baseline with add-one smoothing. A null or empty text is scored as a single end token. Rows are
    scored independently, including duplicates. Existing columns with these names are overwritten.
    """
    scorer = _NgramScorer(model)
    score_udf = batched_udf(
        scorer.score,
        "struct<n_tokens: long, n_known: long, unigram_log_prob: double, log_prob: double>",
        _SCORE_BATCH_BYTES,
    )
    perplexity = F.pow(lit(10), -col("log_prob") / col("n_tokens"))
    return with_struct_fields(docs, score_udf("text")).withColumn(
        "perplexity", perplexity
    )


@dataclass
class _NgramScorer:
    model: NgramModel

    @cached_property
    def tables(self) -> list[CountTable]:
        """The vocabulary table, followed by one count table per n-gram order."""
        model = self.model
        widths = [_LOWER_ORDER_COUNTS] * (len(model.locations) - 1) + [1]
        ngram_tables = (
            CountTable(paths, model.sharding, n)
            for paths, n in zip(model.locations, widths)
        )
        return [model.vocabulary.table(), *ngram_tables]

    def score(self, texts: pa.Array) -> pa.StructArray:
        vocabulary = self.model.vocabulary
        tokens, counts = _look_up_tokens(texts, self.tables[0])
        unigram_probs = (counts + 1) / (vocabulary.tokens + vocabulary.size + 1)
        starts = tokens.offsets[:-1]
        return make_struct_array(
            n_tokens=tokens.sizes,
            n_known=np.add.reduceat(counts > 0, starts, dtype=np.int64),
            unigram_log_prob=np.add.reduceat(np.log10(unigram_probs), starts),
            log_prob=np.add.reduceat(np.log10(self._probabilities(tokens)), starts),
        )

    def _probabilities(self, tokens: Ragged) -> np.ndarray:
        """Interpolate each order with the one below, starting from the uniform distribution."""
        model = self.model
        ids, positions = _pad_context(tokens, len(model.locations))
        probabilities = np.full(len(ids), 1 / (model.vocabulary.size + 1))
        context_stats = np.broadcast_to(model.empty_context[:, None], (4, len(ids)))
        for order, discounts in enumerate(model.discounts, 1):
            ngram_stats = self._counts(ids, order)
            counts, (totals, *successor_counts) = ngram_stats[0], context_stats
            lower_probs = probabilities[order - 1 :]
            discounted = counts - np.append(0, discounts).take(counts, mode="clip")
            backoff_mass = sum(
                discount * n for discount, n in zip(discounts, successor_counts)
            )
            lower_probs[:] = (
                discounted + (backoff_mass + (totals == 0)) * lower_probs
            ) / np.maximum(totals, 1)
            context_stats = ngram_stats[1:, :-1]
        return probabilities[positions]

    def _counts(self, ids: np.ndarray, order: int) -> np.ndarray:
        """Look up the counts of every n-gram of the given ``order`` in ``ids``."""
        if order == 1:
            codes, unique_ids = pd.factorize(ids)
            return self.tables[1].find(unique_ids[None])[0].take(codes, axis=1)
        return self.tables[order].find(sliding_window_view(ids, order).T)[0]


def _count_words(
    texts: DataFrame, workspace: Workspace, folder: str, hot_threshold: int
) -> tuple[Vocabulary, np.ndarray]:
    """Return the vocabulary and the ids of the few words whose count exceeds ``hot_threshold``."""
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sharding = Sharding(num_partitions, np.array([], np.uint64))

    def count_tokens(text_batches: Iterator[pa.Array]) -> Iterator[Tally]:
        for batch in text_batches:
            hashes, counts = np.unique(_tokenize(batch).values, return_counts=True)
            yield Tally(hashes[None], counts[None])

    def summarize(shard: int, counts: np.ndarray) -> list[int]:
        hot_indices = to_global_index(
            np.flatnonzero(counts > hot_threshold), shard, sharding
        )
        return [int(counts.sum()), len(counts), *(hot_indices + _FIRST_WORD).tolist()]

    saved_df = workspace.table(
        _merge_and_save_shards(
            _compute_partial_counts(texts, count_tokens, sharding),
            sharding,
            folder,
            summarize,
        )
    )
    shard_rows = saved_df.collect()
    num_tokens, vocab_size = (
        sum(row.summary[field] for row in shard_rows) for field in (0, 1)
    )
    hot_word_ids = [
        _BEGIN,
        *(word_id for row in shard_rows for word_id in row.summary[2:]),
    ]
    return Vocabulary(
        _locations_by_shard(shard_rows), sharding, num_tokens, vocab_size
    ), np.array(hot_word_ids, np.uint64)


def _compute_partial_counts(
    texts: DataFrame,
    count_fn: Callable[[Iterator[pa.Array]], Iterator[Tally]],
    sharding: Sharding,
) -> DataFrame:
    """Apply ``count_fn`` to the texts, pre-aggregate each batch and emit per-shard packets."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (batch["text"] for batch in batches)
        text_batches = (
            text[rows]
            for text in columns
            for rows in iter_column_slices(text, _COUNT_BATCH_BYTES)
        )
        for tally in count_fn(text_batches):
            shards, packets = zip(*tally.summed().packets(sharding))
            yield pa.record_batch(
                {"shard": pa.array(shards, pa.int32()), "packet": packets}
            )

    return texts.mapInArrow(count_partition, _PACKET_SCHEMA)


def _merge_and_save_shards(
    packets_df: DataFrame,
    sharding: Sharding,
    folder: str,
    summarize_fn: Callable[[int, np.ndarray], list[int]],
    derive_fn: Callable[[Tally], Iterable[Tally]] = lambda tally: (),
) -> DataFrame:
    """Merge and save each shard, emitting its location and summary plus any derived packets."""

    def save_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        def make_batch(
            shards, packets=(None,), location=None, summary=None
        ) -> pa.RecordBatch:
            return pa.record_batch(
                {
                    "shard": pa.array(shards, pa.int32()),
                    "packet": pa.array(packets, pa.binary()),
                    "location": pa.array([location] * len(shards), pa.string()),
                    "summary": pa.array([summary] * len(shards), pa.list_(pa.int64())),
                }
            )

        shard = key[0].as_py()
        tally = Tally.of_packets(
            p for batch in batches for p in to_byte_strings(batch["packet"])
        )
        yield make_batch(
            [shard],
            location=tally.save(folder),
            summary=summarize_fn(shard, tally.counts[0]),
        )
        for derived in derive_fn(tally):
            yield make_batch(*zip(*derived.summed().packets(sharding)))

    partitioned_df = packets_df.select("shard", "packet").repartitionById(
        sharding.shards, "shard"
    )
    return partitioned_df.groupBy("shard").applyInArrow(save_shard, _SAVED_SHARD_SCHEMA)


def _derive_lower_order_counts(tally: Tally) -> Iterator[Tally]:
    """Yield continuation counts for n-gram suffixes and context statistics for their prefixes."""
    if len(tally.words) > 1:
        observed = np.flatnonzero(tally.counts[0])
        ngrams = tally.words.take(observed, axis=1)
        counts = tally.counts[0, observed]
        zeros = np.zeros(len(observed), np.uint8)
        if len(observed):
            yield Tally(ngrams[1:], np.stack([zeros + 1, zeros, zeros, zeros, zeros]))
            yield Tally(
                ngrams[:-1],
                np.stack([zeros, counts, counts == 1, counts == 2, counts > 2]),
            )


def _count_of_counts(_: int, counts: np.ndarray) -> list[int]:
    """Return the total count, then the number of n-grams with a count of 1, 2, 3, 4 and 5+."""
    histogram = np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)
    return [int(counts.sum()), *histogram[1:].tolist()]


def _estimate_discounts(histogram: np.ndarray) -> np.ndarray:
    """Estimate the three discounts from the number of n-grams with each count from 1 to 4."""
    if histogram.all():
        counts = np.arange(1, 4)
        ratio = histogram[0] / (histogram[0] + 2 * histogram[1])
        discounts = counts - (counts + 1) * ratio * histogram[1:] / histogram[:-1]
        if (discounts > 0).all():
            return discounts
    return np.array(_FALLBACK_DISCOUNTS)


def _locations_by_shard(shard_rows: list[Row]) -> dict[int, str]:
    return {row.shard: row.location for row in shard_rows}


def _tokenize(texts: pa.Array) -> Ragged:
    hashes, offsets = hash_words(texts)
    return Ragged(
        np.insert(hashes, offsets[1:], _END_HASH), offsets + np.arange(len(offsets))
    )


def _look_up_tokens(
    texts: pa.Array, vocab_table: CountTable
) -> tuple[Ragged, np.ndarray]:
    """Return the token ids of each text and each token's count in the training data."""
    hashes, offsets = _tokenize(texts)
    codes, unique_hashes = pd.factorize(hashes)
    counts, indices = vocab_table.find(unique_hashes[None])
    return (
        Ragged((indices + _FIRST_WORD).astype(np.uint64)[codes], offsets),
        counts[0][codes],
    )


def _pad_context(tokens: Ragged, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Left-pad each text with ``order - 1`` begin tokens; return the ids and token positions."""
    positions = np.arange(len(tokens.values)) + (order - 1) * (tokens.owners + 1)
    ids = np.full(positions[-1] + 1, _BEGIN, np.uint64)
    ids[positions] = tokens.values
    return ids, positions
