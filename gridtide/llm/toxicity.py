"""Toxicity scoring with a recurrent network over overlapping windows of text.

Each word is represented by its own embedding concatenated with the pooled embeddings of its
character n-grams, which generalize to inflected and misspelled forms. A text's score is the maximum
over its windows, so abuse is not diluted in long documents. Labels are per text, so training uses
the current highest-scoring window of each text (multiple-instance learning).
"""

import pickle
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from gridtide.llm.arrays import Ragged, hash_rows, sizes_to_offsets, concat_ranges
from gridtide.llm.lexicon import Lexicon, Words
from gridtide.llm.recurrent import Adam, AttentiveGru, sigmoid
from gridtide.llm.texts import batched_udf, iter_column_slices, hash_words
from gridtide.llm.workspace import ship_library

WINDOW_WORDS, STRIDE_WORDS = 128, 96
TOXICITY_THRESHOLD = 0.7

_EMBEDDING_WIDTH, _UNITS = 4, 8
_LEXICON_SIZE, _MIN_G_STATISTIC = 50_000, 20
_BATCH_TEXTS = 48
_ROUNDS = 3
_LEARNING_RATE = 0.03
_WEIGHT_DECAY = 0.02
_WINDOW_BATCH_SIZE = 1024
_SKETCH_SIZE = 16


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier made up of a lexicon, its embeddings and a recurrent network."""

    lexicon: Lexicon
    embeddings: np.ndarray
    network: AttentiveGru

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        windows = _Windows.of([Words.of(texts)], self.lexicon)
        max_logits = np.maximum.reduceat(self._logits(windows), windows.offsets[:-1])
        return sigmoid(max_logits.astype(np.float64))

    def _logits(self, windows: "_Windows") -> np.ndarray:
        vectors = self._vectors(windows.entries)
        starts = range(0, len(windows.words), _WINDOW_BATCH_SIZE)
        batches = (
            windows.words[start : start + _WINDOW_BATCH_SIZE].T for start in starts
        )
        return np.concatenate(
            [self.network.forward(vectors.take(b, axis=0))[0] for b in batches]
        )

    def _vectors(self, entries: Ragged) -> np.ndarray:
        slots, weights = self._pooling(entries)
        vectors = np.zeros((2 * len(entries.sizes), _EMBEDDING_WIDTH), np.float32)
        np.add.at(vectors, slots, self.embeddings[entries.values] * weights)
        return vectors.reshape(-1, 2 * _EMBEDDING_WIDTH)

    def _pooling(self, entries: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return each entry's slot (the n-gram or word half of a vector) and pooling weight."""
        slots = 2 * entries.owners + self.lexicon.is_word[entries.values]
        return slots, np.bincount(slots)[slots, None].astype(np.float32) ** -0.5

    def _gradients(self, words: np.ndarray, entries: Ragged, labels: np.ndarray):
        """Compute gradients of the mean cross-entropy loss for a batch of windows."""
        entries = entries.take(words.T.ravel())
        vectors = self._vectors(entries).reshape(WINDOW_WORDS, len(words), -1)
        logits, trace = self.network.forward(vectors, learning=True)
        d_logits = (sigmoid(logits) - labels) / len(labels)
        gradients, d_vectors = self.network.backward(trace, d_logits.astype(np.float32))
        slots, weights = self._pooling(entries)
        d_entries = d_vectors.reshape(-1, _EMBEDDING_WIDTH)[slots] * weights
        gradients["embeddings"] = np.zeros_like(self.embeddings)
        np.add.at(gradients["embeddings"], entries.values, d_entries)
        return gradients


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 for each ``text``, without truncation or a shuffle.

    Null and empty texts score the same as a text with no lexicon matches. Rows are scored
    independently, including duplicates. An existing ``toxicity`` column is overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = batched_udf(
        lambda texts: pa.array(broadcast_model.value.scores(texts)), "double"
    )
    return docs.withColumn("toxicity", score_udf("text"))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 2000,
    max_example_bytes: int = 16_384,
    steps: int = 240,
) -> ToxicityModel:
    """Train on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Samples up to ``examples_per_class`` documents per class by hash, drops those larger than
    ``max_example_bytes``, and trains in a single task. Null labels and texts are ignored, and a
    document with conflicting labels is treated as toxic. With no examples, every score is 0.5.
    """
    doc_labels = (
        labels.where(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = _sample_per_class(doc_labels, "doc_id", examples_per_class)
    texts = docs.select("doc_id", "text").where(
        octet_length("text") <= max_example_bytes
    )
    # Reapply the limit after the join, because doc_id is not necessarily unique.
    examples = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .select("toxic", "text")
        .distinct()
    )
    sample = _sample_per_class(examples, "text", examples_per_class)

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by("draw")
        model = train(table["text"].combine_chunks(), table["toxic"].to_numpy(), steps)
        return pa.table({"model": [pickle.dumps(model)]})

    ship_library(docs.sparkSession)
    model_row = sample.groupBy().applyInArrow(fit, "model binary").first()
    if model_row is None:
        return train(pa.array([], pa.string()), np.empty(0), steps)
    return pickle.loads(model_row.model)


def train(texts: pa.Array, labels: np.ndarray, steps: int) -> ToxicityModel:
    """Fit a model to in-memory texts. Training is deterministic."""
    rng = np.random.default_rng(0)
    class_texts = [
        _drop_near_duplicates(texts.filter(labels == label)) for label in (0, 1)
    ]
    words = [
        [Words.of(part[rows]) for rows in iter_column_slices(part)]
        for part in class_texts
    ]
    lexicon = Lexicon.select(
        *map(_merge_counts, words), _LEXICON_SIZE, _MIN_G_STATISTIC
    )
    embeddings = rng.normal(0, 0.05, (len(lexicon.keys), _EMBEDDING_WIDTH))
    embeddings = (embeddings + lexicon.log_ratios[:, None] / _EMBEDDING_WIDTH).astype(
        np.float32
    )
    network = AttentiveGru.random(2 * _EMBEDDING_WIDTH, _UNITS, rng)
    model = ToxicityModel(lexicon, embeddings, network)
    if not len(texts):
        return model

    windows = _Windows.of(words[0] + words[1], lexicon)
    labels = np.repeat([0, 1], [len(part) for part in class_texts])
    # Oversample the minority class without fully balancing the classes.
    sample_weights = np.bincount(labels)[labels] ** -0.5
    optimizer = Adam({**network.weights, "embeddings": embeddings}, _WEIGHT_DECAY)
    # The network starts untrained, so select each text's initial window by its word scores.
    word_scores = model._vectors(windows.entries).sum(axis=1).clip(0) ** 2
    top_windows = windows.highest(word_scores[windows.words].sum(axis=1))
    for round_index, round_steps in enumerate(
        np.array_split(np.arange(steps), _ROUNDS)
    ):
        if round_index:
            top_windows = windows.highest(model._logits(windows))
        for step in round_steps.tolist():
            batch = rng.choice(
                len(labels), _BATCH_TEXTS, p=sample_weights / sample_weights.sum()
            )
            gradients = model._gradients(
                top_windows[batch], windows.entries, labels[batch]
            )
            optimizer.step(gradients, _LEARNING_RATE * min(1, 2 * (1 - step / steps)))
    return model


@dataclass(frozen=True)
class _Windows:
    """Texts split into overlapping windows. Short texts are padded with word ID 0.

    Attributes:
        words: Word IDs for each window.
        offsets: Start offset of each text's windows. Every text has at least one window.
        entries: Lexicon indices for each word.
    """

    words: np.ndarray
    offsets: np.ndarray
    entries: Ragged

    @classmethod
    def of(cls, parts: list[Words], lexicon: Lexicon) -> "_Windows":
        entries = [lexicon.entries(part) for part in parts]
        id_offsets = 1 + sizes_to_offsets([part.distinct for part in parts])
        word_ids = np.concatenate(
            [*(p.texts.values + n for p, n in zip(parts, id_offsets)), [0]]
        )
        sizes = np.concatenate([part.texts.sizes for part in parts])

        max_starts = np.maximum(sizes - WINDOW_WORDS, 0)
        counts = 1 + -(-max_starts // STRIDE_WORDS)
        text_ids = np.repeat(np.arange(len(sizes)), counts)
        bounds = sizes_to_offsets(sizes)
        starts = bounds[text_ids] + np.minimum(
            STRIDE_WORDS * concat_ranges(0, counts), max_starts[text_ids]
        )
        positions = starts[:, None] + np.arange(WINDOW_WORDS)
        return cls(
            word_ids[np.where(positions < bounds[text_ids + 1, None], positions, -1)],
            sizes_to_offsets(counts),
            Ragged(
                np.concatenate([matches.values for matches in entries]),
                sizes_to_offsets(
                    np.concatenate([[0], *(matches.sizes for matches in entries)])
                ),
            ),
        )

    def highest(self, scores: np.ndarray) -> np.ndarray:
        """Return the word IDs of each text's highest-scoring window."""
        order = np.lexsort((scores, Ragged(scores, self.offsets).owners))
        return self.words[order[self.offsets[1:] - 1]]


def _sample_per_class(df: DataFrame, hash_col: str, count: int) -> DataFrame:
    """Sample up to ``count`` rows per class by lowest hash, adding the hash as ``draw``."""
    df = df.withColumn("draw", xxhash64(hash_col, "toxic"))
    clean, toxic = (
        df.where(col("toxic") == n).orderBy("draw").limit(count) for n in (0, 1)
    )
    return clean.union(toxic)


def _merge_counts(parts: list[Words]) -> pd.Series:
    counts = [part.feature_counts() for part in parts]
    empty_counts = pd.Series([], np.array([], np.uint64), float)
    return (
        pd.concat(counts).groupby(level=0, sort=False).sum() if counts else empty_counts
    )


def _drop_near_duplicates(texts: pa.Array) -> pa.Array:
    """Drop near-duplicate texts, whose words would otherwise all look predictive of their class."""
    words = hash_words(texts)
    seen, keep_mask = set(), []
    for text in np.split(words.values, words.offsets[1:])[:-1]:
        shingles = np.unique(hash_rows([text[:-2], text[1:-1], text[2:]]))
        sketch = set(shingles[:_SKETCH_SIZE].tolist())
        keep_mask.append(2 * len(sketch & seen) <= len(sketch))
        seen |= sketch
    return texts.filter(pa.array(keep_mask, pa.bool_()))
