"""Simulates a dashboard polling the store while the main job is running."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, timestamp_micros

from gridtide.functions.clock import MICROS_PER_SECOND, MINUTE, period_index
from gridtide.operators.joins import join_lookup
from gridtide.operators.ordered import top_per_group
from gridtide.schemas import DOUBLE, LONG, TIMESTAMP, build_schema
from gridtide.scratch import materialize
from gridtide.sources.requests import HISTORY_LENGTH
from gridtide.storage.store import PowerStore
from gridtide.storage.table import Span, Table
from gridtide.streaming.power import PowerStream
from gridtide.streaming.replay import Replay

_POLLS = build_schema(
    polled_at=TIMESTAMP,
    city_id=LONG,
    timewindow=TIMESTAMP,
    power=DOUBLE,
    history_entries=LONG,
    history_power=DOUBLE,
)

# Lookback per history entry, long enough to cover the full history of high-traffic cities.
_RECENT_SECONDS_PER_ENTRY = 2


def replay_with_polls(
    messages: DataFrame, folder: str, poll_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Replay a stored topic through the main job in time order, polling the store periodically.

    Polls at the end of each period that contains a valid message, before any later message is
    read. Returns all poll results, which are also written to ``polls`` next to ``store``.
    """
    spark = messages.sparkSession
    job = PowerStream(PowerStore(spark, f"{folder}/store"))
    polls = Table(spark, f"{folder}/polls", _POLLS)
    replay = Replay(messages, period_index("msg_time", poll_seconds))
    with job.running(replay.stream) as query:
        for period in list(replay.waiting):
            start, end = (
                n * poll_seconds * MICROS_PER_SECOND for n in (period, period + 1)
            )
            replay.deliver(query)
            if (pane_span := job.panes.span()) and pane_span.last >= start:
                job.close_windows(until=end)
                polled_at = timestamp_micros(lit(end))
                polls.append(poll_store(job.store).withColumn("polled_at", polled_at))
    job.close_windows()
    return polls.read()


def poll_store(store: PowerStore, history_length: int = HISTORY_LENGTH) -> DataFrame:
    """Return each city in the store's latest window, with a summary of its history."""
    latest_window = store.newest_window()
    lookback = Span(first=latest_window).widened(
        before=history_length * _RECENT_SECONDS_PER_ENTRY
    )
    counts = store.by_city.read(lookback).groupBy("city_id").count()
    snapshot = store.snapshot(latest_window).select("city_id", "timewindow", "power")
    # Materialize so the join is planned with the snapshot's size, not that of its whole commit.
    snapshot = materialize(
        snapshot.join(counts, "city_id", "left").fillna({"count": 0})
    )
    series = join_lookup(
        store.by_city.read(), snapshot.select("city_id", "count"), ["city_id"], "inner"
    ).filter((col("count") < history_length) | lookback.holds("timewindow"))
    histories = (
        top_per_group(series, ["city_id"], [desc("timewindow")], history_length)
        .groupBy("city_id")
        .agg(count("*").alias("history_entries"), F.sum("power").alias("history_power"))
    )
    return snapshot.drop("count").join(histories, "city_id")
