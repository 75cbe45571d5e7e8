"""Pack tokenised documents into fixed-capacity training sequences, splitting as few as possible.

Spark tokenises the documents, builds a length histogram and numbers the pieces within each length.
The packing plan needs only the histogram; a piece's length and row number then determine its
sequence and offset.
"""

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from gridtide.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    concat_ranges,
    make_struct_array,
)
from gridtide.llm.byte_tokenizer import encoder_of, read_tokenizer
from gridtide.llm.length_patterns import PackingPattern, plan_packing
from gridtide.llm.texts import temp_column_name, batched_udf, with_struct_fields
from gridtide.llm.workspace import materialize_result, ship_library
from gridtide.operators.ordered import Ordering

SEQUENCE_TOKENS = 2048


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenise each ``text`` into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``tokenizer_path`` is a byte-level tokenizer file for the ``tokenizers`` package. ``eos_id`` is
    appended to every document, so a null or empty text yields just that token. Only documents
    longer than ``capacity`` are split: the first piece holds the remainder and the rest are full.
    ``ids`` holds little-endian 32-bit integers. Duplicate rows and rows with a null ``doc_id`` are
    processed like any other. Other input columns are dropped.
    """
    spark = docs.sparkSession
    tokenizer_bc = spark.sparkContext.broadcast(read_tokenizer(spark, tokenizer_path))
    tokenize_udf = batched_udf(
        lambda texts: _split_into_pieces(
            encoder_of(tokenizer_bc.value).encode(texts), capacity, eos_id
        ),
        "array<struct<piece: int, start: long, length: long, ids: binary>>",
    )
    return docs.select("doc_id", inline(tokenize_udf("text")))


def pack_pieces(pieces_df: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Pieces of equal length
    are assigned in ``doc_id`` and ``piece`` order; duplicate rows each get their own position.
    Raises ``ValueError`` if a length is null or outside 1 to ``capacity``. Empty input gives an
    empty result. Existing columns with the output names are overwritten.
    """
    spark = pieces_df.sparkSession
    ship_library(spark)
    pieces_df = materialize_result(pieces_df)
    length_bin = when(col("length").between(1, capacity), col("length")).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces_df.groupBy(length_bin).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces do not have a length from 1 to {capacity}"
        )

    slots_bc = spark.sparkContext.broadcast(_Slots.of(plan_packing(histogram)))

    @arrow_udf("struct<sequence_id: long, offset: long>")
    def assign_slots(lengths: pa.Array, row_numbers: pa.Array) -> pa.Array:
        return slots_bc.value.place(lengths.to_numpy(), row_numbers.to_numpy())

    temp_col = temp_column_name()
    keyed_df = pieces_df.select(
        "length", "doc_id", "piece", struct("*").alias(temp_col)
    )
    numbered_df = Ordering.of(pieces_df, ["length"], ["doc_id", "piece"]).numbered(
        keyed_df, "number"
    )
    assigned_df = numbered_df.select(
        f"{temp_col}.*", assign_slots("length", "number").alias(temp_col)
    )
    return with_struct_fields(assigned_df, col(temp_col)).drop(temp_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate pieces in offset order into rows of ``sequence_id``, ``doc_ids`` and ``ids``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed_df.groupBy("sequence_id").agg(
        pieces["doc_id"].alias("doc_ids"),
        aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )


@dataclass(frozen=True)
class _Slots:
    """The slots of all packing patterns, sorted by length. Each holds one piece per repeat."""

    lengths: np.ndarray
    pieces_before: np.ndarray
    first_sequences: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, plan: list[PackingPattern]) -> "_Slots":
        first_sequences = accumulate((pattern.repeats for pattern in plan), initial=0)
        slots = sorted(
            (length, first_seq_id, offset, repeats)
            for (lengths, repeats), first_seq_id in zip(plan, first_sequences)
            for length, offset in zip(lengths, accumulate(lengths, initial=0))
        )
        lengths, first_seq_ids, offsets, repeats = (
            np.array(slots, np.int64).reshape(-1, 4).T
        )
        return cls(lengths, sizes_to_offsets(repeats), first_seq_ids, offsets)

    def place(self, lengths: np.ndarray, row_numbers: np.ndarray) -> pa.StructArray:
        global_indices = (
            self.pieces_before[np.searchsorted(self.lengths, lengths)] + row_numbers - 1
        )
        slots = np.searchsorted(self.pieces_before, global_indices, "right") - 1
        sequence_ids = (
            self.first_sequences[slots] + global_indices - self.pieces_before[slots]
        )
        return make_struct_array(sequence_id=sequence_ids, offset=self.offsets[slots])


def _split_into_pieces(documents: Ragged, capacity: int, eos_id: int) -> pa.Array:
    ids = np.insert(documents.values, documents.offsets[1:], eos_id)
    piece_counts = documents.sizes // capacity + 1
    piece_indices = concat_ranges(0, piece_counts)
    ends = (
        np.repeat(documents.sizes % capacity + 1, piece_counts)
        + piece_indices * capacity
    )
    lengths = np.minimum(ends, capacity)
    pieces = make_struct_array(
        piece=piece_indices.astype(np.int32),
        start=ends - lengths,
        length=lengths,
        ids=Ragged(ids, sizes_to_offsets(lengths)).to_binary(),
    )
    return Ragged(pieces, sizes_to_offsets(piece_counts)).to_lists()
