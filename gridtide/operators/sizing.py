"""DataFrame size estimation, skew detection and repartitioning."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, greatest, lit, rand

from gridtide.functions.columns import row_index_in_partition
from gridtide.scratch import cached

_MAX_SHARES = 4096
_SHARES_PER_TASK = 4
_SMALL_INPUT_BYTES_PER_CORE = 32 * 2**20
_SURE_CANDIDATES_PER_TASK = 1024
_INPUT_BYTES_PER_SORT = 8 * 2**20
# An estimate above this means that the optimizer does not know the size.
_UNKNOWN_BYTES = 2**55

SAMPLED_ROWS_PER_SHARE = 32


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, derived from its input file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a frame is within ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def get_split_count(df: DataFrame) -> int:
    """Return the number of equal splits for a DataFrame. A key that exceeds one split is hot.

    There are several splits per shuffle partition, so hash partitioning distributes them evenly.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(shuffle_partitions * _SHARES_PER_TASK, _MAX_SHARES)


def find_hot_keys(df: DataFrame, key: Column) -> list[int]:
    """Return the integer keys whose row count exceeds one split, using a one-pass top-k sketch."""
    num_splits = get_split_count(df)
    most_frequent = call_function(
        "approx_top_k", key, lit(num_splits), lit(8 * num_splits)
    )
    total, counts = df.agg(F.count("*"), most_frequent).first()
    return [
        value
        for value, count in counts
        if count > max(total / num_splits, SAMPLED_ROWS_PER_SHARE)
    ]


@contextmanager
def share_sample(df: DataFrame) -> Iterator[DataFrame]:
    """Sample up to ``SAMPLED_ROWS_PER_SHARE`` rows per split, for partitioning but never results.

    The input is scanned once. Each task keeps its n-th row as a candidate with a probability that
    decays as 1/n. This small candidate set gives a row count estimate and a uniform sample.
    """
    sample_size = get_split_count(df) * SAMPLED_ROWS_PER_SHARE
    weight = greatest(
        (row_index_in_partition() + 1) / _SURE_CANDIDATES_PER_TASK, lit(1)
    )
    weighted = df.withColumns({"_draw": rand(seed=0), "_weight": weight})
    with cached(weighted.filter(col("_draw") * col("_weight") < 1)) as candidates:
        total_weight, max_weight = candidates.agg(
            F.sum("_weight"), F.max("_weight")
        ).first()
        fraction = (
            min(sample_size / total_weight, 1 / max_weight) if total_weight else 1
        )
        yield candidates.filter(col("_draw") < fraction).drop("_draw", "_weight")


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before costly work. Large inputs are unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or estimate_size_bytes(df) > cores * _SMALL_INPUT_BYTES_PER_CORE:
        return df
    return df.repartition(cores) if len(df.inputFiles()) < cores else df


def repartition_for_sort(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by keys, scaling the partition count with input size so sorts fit in memory."""
    spark = df.sparkSession
    size_bytes = estimate_size_bytes(df)
    num_partitions = size_bytes // _INPUT_BYTES_PER_SORT
    if (
        num_partitions <= spark.sparkContext.defaultParallelism
        or size_bytes > _UNKNOWN_BYTES
    ):
        return df.repartition(*keys)
    max_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), _MAX_SHARES
    )
    return df.repartition(min(num_partitions, max_partitions), *keys)
