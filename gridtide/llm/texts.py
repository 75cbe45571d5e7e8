"""Helpers for running vectorised Python over text columns in size-limited batches."""

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from gridtide.llm.arrays import Ragged, hash_spans, iter_batch_slices, find_run_offsets
from gridtide.llm.workspace import ship_library

BATCH_BYTES = 2 * 2**20


def batched_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    target_size: int = BATCH_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls ``func`` on batches of about ``target_size`` bytes or items.

    Texts and lists are never split. Rebatching limits memory use: Spark's own batches are many
    times larger, and intermediate arrays are a multiple of the input size.
    """
    ship_library(SparkSession.active())

    @arrow_udf(return_type)
    def apply_in_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_column_slices(batch, target_size):
                yield func(batch[row_slice])

    return apply_in_batches


def iter_column_slices(
    column: pa.Array, target_size: int = BATCH_BYTES
) -> Iterator[slice]:
    """Split a string, binary or list column into slices of about ``target_size`` bytes or items."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    return iter_batch_slices(length_func(column).fill_null(0).to_numpy(), target_size)


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key_col: str, content_col: str, target_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``key_col`` to about ``target_bytes``, never splitting a key group."""
    pending = []
    for batch in filter(len, batches):
        table = pa.concat_tables([*pending, pa.table(batch)])
        bounds = find_run_offsets(table[key_col].to_numpy())
        sizes = np.add.reduceat(
            pc.binary_length(table[content_col]).to_numpy(), bounds[:-1]
        )
        *complete, last = (
            table[bounds[s.start] : bounds[s.stop]]
            for s in iter_batch_slices(sizes, target_bytes)
        )
        yield from complete
        pending = [last]
    yield from pending


def to_byte_strings(strings: pa.Array) -> list[bytes]:
    """Convert the values to Python bytes, treating nulls as empty."""
    return (
        strings.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def find_word_spans(
    texts: Ragged, in_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts and ends of runs of ``in_word`` bytes, and each text's offset into them."""
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return starts, ends, np.searchsorted(starts, texts.offsets)


def hash_words(texts: pa.Array) -> Ragged:
    """Return a 64-bit hash of each word after lowercasing A-Z and splitting on ASCII whitespace."""
    content = Ragged.of_bytes(pc.ascii_lower(texts))
    data = content.values
    starts, ends, offsets = find_word_spans(
        content, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )
    return Ragged(hash_spans(data, starts, ends), offsets)


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )
