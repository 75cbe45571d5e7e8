"""Deterministic weighted sampling with replacement from tables of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    conv,
    greatest,
    lit,
    md5,
    struct,
    substring,
)

from gridtide.operators.joins import join_as_of
from gridtide.operators.ordered import Ordering
from gridtide.scratch import materialize


def add_weight_intervals(
    df: DataFrame, weight_col: str, order: Sequence[str]
) -> DataFrame:
    """Add cumulative weight bounds ``lo`` and ``hi``. Weights must be positive integers."""
    ordering = Ordering.of(df, [], order)
    cumulative = ordering.running(df, hi=(F.sum, col(weight_col).cast("long")))
    return cumulative.withColumn("lo", col("hi") - col(weight_col))


def sample_by_weight(draws: DataFrame, intervals: DataFrame) -> DataFrame:
    """Match each draw to the first row whose ``hi`` is at least ``u`` times the total weight.

    ``u`` lies in [0, 1). Draws are sorted together with the intervals rather than joined to them,
    which avoids skew when most draws select the same row.
    """
    intervals = materialize(intervals)
    total_weight = intervals.agg(F.max("hi")).first()[0] or 0
    payload = struct("lo", *intervals.drop("lo", "hi").columns)
    matched = join_as_of(
        draws.withColumn("target", greatest(ceil(col("u") * total_weight), lit(1))),
        intervals.select((col("lo") + 1).alias("target"), payload.alias("picked")),
        keys=[],
        at="target",
        value="picked",
    )
    return matched.select(*draws.columns, "picked.*").drop("lo")


def seeded_uniform(draw_id: Column | str, seed: int, hex_digits: int = 8) -> Column:
    """Return a value in [0, 1) from the MD5 of ``<seed>:<draw_id>``, regardless of partitioning."""
    digest = md5(concat_ws(":", lit(seed), draw_id))
    return conv(substring(digest, 1, hex_digits), 16, 10).cast("long") / float(
        16**hex_digits
    )
