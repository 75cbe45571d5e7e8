"""Sessionization: split each key's events wherever inactivity exceeds a given gap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from gridtide.functions.clock import period_index, add_seconds
from gridtide.operators.ordered import Ordering


def build_partial_sessions(
    events: DataFrame,
    key: str,
    time_col: str,
    gap_seconds: int,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Build one partial session, ``first_ts`` to ``last_ts``, per key and time bucket.

    Buckets are ``gap_seconds`` long, so a partial session never needs splitting.
    """
    buckets = events.groupBy(key, period_index(time_col, gap_seconds).alias("period"))
    return buckets.agg(
        F.min(time_col).alias("first_ts"),
        F.max(time_col).alias("last_ts"),
        *(F.sum(name).alias(name) for name in sum_cols),
    ).drop("period")


def merge_sessions(
    sessions: DataFrame, key: str, gap_seconds: int, sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge partial or complete sessions that overlap or are at most ``gap_seconds`` apart.

    ``previous_ts`` is the end of the key's previous session, or null for its first session.
    """
    # ``continues`` breaks ties on ``first_ts`` so that the row starting the session sorts first.
    sessions = sessions.withColumn("continues", lit(False))
    ordering = Ordering.of(sessions, [key], ["first_ts", "continues"])
    within_gap = col("first_ts") <= add_seconds("previous_ts", gap_seconds)
    flagged = ordering.preceding(sessions, previous_ts=(F.max, "last_ts")).withColumn(
        "continues", coalesce(within_gap, lit(False))
    )
    session_start = when(~col("continues"), struct("first_ts", "previous_ts"))
    return (
        ordering.running(flagged, opening=(F.max, session_start))
        .groupBy(key, "opening.first_ts", "opening.previous_ts")
        .agg(
            F.max("last_ts").alias("last_ts"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
    )
