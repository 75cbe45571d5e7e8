"""Backfill a store from a previous run's write log or from archived readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from gridtide.analytics.windows import aggregate_window_runs
from gridtide.operators.sliding import POWER_WINDOW, SlidingWindow
from gridtide.schemas import BY_TIME, WINDOW_KEY
from gridtide.scratch import cached
from gridtide.serving.write_log import get_latest_writes
from gridtide.sources.readings import (
    filter_rejected_readings,
    filter_usable_readings,
    validate_readings,
)
from gridtide.storage.store import PowerStore
from gridtide.storage.table import Span, publish


def import_writes(writes: DataFrame, store: PowerStore) -> None:
    """Upsert the latest write for each window and city from a write log into the store."""
    with cached(get_latest_writes(writes)) as latest_writes:
        store.write_windows(latest_writes)


def backfill(
    readings: DataFrame,
    cities: DataFrame,
    store: PowerStore,
    window: SlidingWindow = POWER_WINDOW,
) -> DataFrame:
    """Sum readings into event-time windows and upsert them idempotently.

    New rows fully replace existing ones, so pass all readings for the windows being backfilled.
    Returns the by-time table with an ``action`` column: ``inserted``, ``replaced`` or ``kept``.
    """
    rejected = filter_rejected_readings(validate_readings(readings, cities, clock="ts"))
    publish(rejected, store.quarantine_path("backfill"))

    existing = store.by_time.read()
    commit = store.write_runs(
        aggregate_window_runs(filter_usable_readings(readings), window).join(
            cities, "city_id"
        ),
        window,
    )
    if commit is None:
        return existing.withColumn("action", lit("kept"))
    written = store.by_time.scan([commit]).select(BY_TIME.names)
    overlap = Span.of(existing.filter(commit.span.holds("timewindow")), "timewindow")
    return _build_merge_report(
        existing, written, overlap.holds("timewindow") if overlap else lit(False)
    )


def _build_merge_report(
    existing: DataFrame, written: DataFrame, in_overlap: Column
) -> DataFrame:
    """Label rows with their merge action, joining only where the two time ranges overlap."""
    join_keys = list(WINDOW_KEY)
    # Force a sort-merge join: the files compress so well Spark would broadcast millions of keys.
    overlapping = existing.filter(in_overlap).hint("merge")
    existing_keys = overlapping.select(*join_keys, lit("replaced").alias("action"))
    unchanged = overlapping.join(written.filter(in_overlap), join_keys, "left_anti")
    unchanged = unchanged.unionByName(existing.filter(~in_overlap.eqNullSafe(True)))
    return (
        written.filter(in_overlap)
        .join(existing_keys, join_keys, "left")
        .unionByName(written.filter(~in_overlap), allowMissingColumns=True)
        .fillna({"action": "inserted"})
        .unionByName(unchanged.withColumn("action", lit("kept")))
    )
