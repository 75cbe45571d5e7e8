"""Write log maintenance: merging, building the by-city table, compaction and per-minute rollups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    max_by,
    timestamp_micros,
    unix_micros,
    when,
)

from gridtide.functions.clock import MINUTE, period_start
from gridtide.functions.numbers import finite_or_null, finite_sum
from gridtide.operators.ordered import Ordering
from gridtide.operators.sliding import POWER_WINDOW
from gridtide.schemas import ATTRIBUTES, WINDOW_KEY, WINDOW_WRITES
from gridtide.scratch import cached
from gridtide.serving.write_log import WriteLog, get_latest_writes
from gridtide.storage.store import by_city_table, by_time_table, with_city_attributes
from gridtide.storage.table import Table


def open_merged_log(spark: SparkSession, path: str) -> Table:
    """Open a by-time table whose rows include the id, batch and timestamp of their source write."""
    return by_time_table(spark, path, WINDOW_WRITES)


def merge_writes(writes: DataFrame, table: Table) -> None:
    """Idempotently upsert batches, in any order, into a table from :func:`open_merged_log`.

    Only rows with a new key or a higher ``write_id`` than the existing row are written.
    """
    existing = (
        table.read()
        .select(*WINDOW_KEY, col("write_id").alias("stored_id"))
        .hint("merge")
    )
    is_newer = col("stored_id").isNull() | (col("write_id") > col("stored_id"))
    table.append(
        get_latest_writes(writes)
        .join(existing, list(WINDOW_KEY), "left")
        .filter(is_newer)
    )


def build_by_city_table(writes: DataFrame, path: str) -> DataFrame:
    """Write the by-city table, applying each city's last-written attributes to all of its rows.

    Returns the table with each row's ``position`` within its city, newest first.
    """
    table = by_city_table(writes.sparkSession, path)
    table.replace(
        with_city_attributes(
            get_latest_writes(writes), writes, "write_id", "timewindow"
        )
    )
    df = table.read()
    newest_first = Ordering.of(df, ["city_id"], [-unix_micros("timewindow")])
    return newest_first.numbered(df, "position").select(
        "city_id", "timewindow", col("position").cast("int"), *ATTRIBUTES, "power"
    )


def compact_log(log: WriteLog, path: str) -> DataFrame:
    """Write the log's live rows to a separate table without modifying the log.

    Returns per-window counts of ``superseded``, ``expired`` and ``retained`` writes.
    """
    table = open_merged_log(log.writes.sparkSession, path)
    table.replace(log.live_rows())
    retained_stats = (
        table.read()
        .groupBy("timewindow")
        .agg(count("*").alias("retained"), finite_sum("power").alias("retained_power"))
    )
    dropped_stats = (
        log.writes.groupBy(*WINDOW_KEY)
        .agg(
            count("*").alias("writes"),
            max_by("written_at", "write_id").alias("written_at"),
        )
        .groupBy("timewindow")
        .agg(
            F.sum(col("writes") - 1).alias("superseded"),
            count_if(~log.unexpired).alias("expired"),
        )
    )
    return dropped_stats.join(retained_stats, "timewindow", "left").fillna(0)


def archive_minutes(
    df: DataFrame, path: str, window_seconds: int = POWER_WINDOW.length_seconds
) -> DataFrame:
    """Roll up window rows by city and minute, overwriting those minutes in the archive.

    Sliding windows overlap, so ``minute_power`` sums only the non-overlapping windows that cover
    the minute. Returns the full archive.
    """
    if MINUTE % window_seconds:
        raise ValueError(f"Windows of {window_seconds} s do not tile a minute")
    power = finite_or_null("power")
    is_aligned = col("timewindow") == period_start("timewindow", window_seconds)
    inclusive_end = timestamp_micros(unix_micros("timewindow") - 1)
    totals = df.groupBy(
        "city_id", period_start(inclusive_end, MINUTE).alias("minute_start")
    ).agg(
        count(power).alias("windows"),
        F.max(power).alias("peak_power"),
        finite_sum(when(is_aligned, power)).alias("minute_power"),
    )
    archive = Table(
        df.sparkSession,
        path,
        totals.schema,
        ["city_id", "minute_start"],
        time="minute_start",
    )
    with cached(totals):
        minutes = totals.select("minute_start").distinct()
        stale_rows = archive.read().join(minutes, "minute_start", "left_semi")
        archive.append(totals.filter(col("windows") > 0), removing=stale_rows)
    return archive.read()
