"""Queries that apply each corpus operator to a full table, given a session and a data directory.

Vocabulary files are read from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    floor,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    when,
)

from gridtide.functions.numbers import is_finite
from gridtide.llm.jaccard_join import find_similarity_groups
from gridtide.llm.language_id import fit_language_model, identify_language
from gridtide.llm.ngram_model import fit_ngram_model, score_texts
from gridtide.llm.packing import tokenize_into_pieces, pack_pieces
from gridtide.llm.piece_codec import PieceCodec
from gridtide.llm.quality import score_quality
from gridtide.llm.substring_dedup import remove_repeated_substrings
from gridtide.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity_model, score_toxicity
from gridtide.llm.url_filter import UrlRule, filter_urls, fit_url_model, label_by_rules
from gridtide.llm.vector_search import build_index, search
from gridtide.operators.sizing import spread
from gridtide.sources.tables import table_path

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL. A model trained on rule labels classifies unmatched URLs."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url")
    model = fit_url_model(label_by_rules(pages, URL_RULES))
    classified = filter_urls(pages, URL_RULES, model)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a third of the labels."""
    held_out = _in_fold(1, of=3)
    labels = spark.read.parquet(table_path(data_dir, "labels")).filter(~held_out)
    docs = _load_documents(spark, data_dir)
    return score_toxicity(docs, fit_toxicity_model(docs, labels)).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    pieces = tokenize_into_pieces(
        _load_documents(spark, data_dir), vocabulary_path("byte_bpe_50k.json")
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    groups = find_similarity_groups(
        _load_documents(spark, data_dir), shingle_words=3, threshold=0.9
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 200-byte substrings and hash the remaining bytes."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return remove_repeated_substrings(
        _load_documents(spark, data_dir), window=200
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag low-margin predictions as rejected.

    A fifth of the documents are held out when building the dictionaries.
    """
    docs = _load_documents(spark, data_dir, "lang").withColumn(
        "held_out", _in_fold(0, of=5)
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id",
        "held_out",
        col("closest").alias("lang_pred"),
        col("confidence").alias("score"),
        "margin",
        (col("language") != col("closest")).alias("rejected"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, probability of good quality and filter decision."""
    return score_quality(_load_documents(spark, data_dir), keep_text=False).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "p_good",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's trigram log probability, holding out a seventh from training."""
    docs = _load_documents(spark, data_dir).withColumn("held_out", _in_fold(2, of=7))
    model = fit_ngram_model(docs.filter(~col("held_out")))
    return score_texts(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(model.vocabulary.tokens).cast("long").alias("train_tokens"),
        col("unigram_log_prob").alias("base_score"),
        col("log_prob").alias("score"),
        "perplexity",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product of every fiftieth embedding, excluding itself.

    Components are rounded down to multiples of 1/256 first, so that scores are exact integers.
    """
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    components = col("embedding").cast("array<double>")
    quantized = transform(components, lambda x: when(is_finite(x), floor(256 * x)))
    vectors = embeddings.select("vec_id", quantized.alias("vector"))
    hits = search(build_index(vectors), vectors.filter(col("vec_id") % 50 == 0), k=5)
    return hits.drop("vectors_read")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's SentencePiece token ids and decoded text."""
    codec = PieceCodec(spark, vocabulary_path("piece_bpe_32k.model"))
    round_tripped = _load_documents(spark, data_dir).select(
        "doc_id", codec.round_trip("text").alias("coded")
    )
    ids = col("coded.ids")
    return round_tripped.select(
        "doc_id",
        size(ids).cast("long").alias("n_tokens"),
        sha2(array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def _load_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return spread(docs.select("doc_id", "text", *extra_columns))


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership deterministically by the CRC32 of ``doc_id``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def vocabulary_path(filename: str) -> str:
    """Return a file's URI in ``TOKENIZER_DIR``. Schemeless paths are local, even on a cluster."""
    directory = os.environ["TOKENIZER_DIR"]
    return (
        f"{directory}/{filename}"
        if "://" in directory
        else f"file://{os.path.abspath(directory)}/{filename}"
    )
