"""Audits of the streaming job's output: incomplete commits, time series gaps and changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    lit,
    max_by,
    struct,
    unix_seconds,
    when,
)

from gridtide.functions.clock import add_seconds
from gridtide.operators.joins import join_lookup
from gridtide.operators.ordered import Ordering
from gridtide.operators.versions import latest_by_key
from gridtide.schemas import ATTRIBUTES, WINDOW_KEY
from gridtide.scratch import materialize
from gridtide.serving.write_log import get_latest_writes


def audit_commits(writes: DataFrame, pointers: DataFrame) -> DataFrame:
    """Check that each batch's data and pointer agree, since they are not written atomically."""
    write_stats = writes.groupBy("batch_id").agg(
        count("*").alias("writes"),
        (count("*") - count_distinct(*WINDOW_KEY)).alias("repeated_writes"),
        F.max("timewindow").alias("window_end"),
    )
    latest_pointers = pointers.groupBy("batch_id").agg(
        max_by("timewindow", "pointer_id").alias("pointer_window")
    )
    status = (
        when(col("window_end").isNull(), "no_data")
        .when(col("pointer_window").isNull(), "no_pointer")
        .when(col("window_end") != col("pointer_window"), "mismatch")
        .otherwise("committed")
    )
    batches = write_stats.join(latest_pointers, "batch_id", "full").fillna(
        {"writes": 0, "repeated_writes": 0}
    )
    return batches.withColumn("status", status)


def find_attribute_mismatches(writes: DataFrame) -> DataFrame:
    """Summarize stored windows that differ from the city's latest write, per city and attribute."""
    variants = materialize(
        get_latest_writes(writes)
        .groupBy("city_id", *ATTRIBUTES)
        .agg(
            count("*").alias("windows"),
            F.min("timewindow").alias("first_window"),
            F.max("timewindow").alias("last_window"),
            F.max("write_id").alias("write_id"),
        )
    )
    current_attributes = latest_by_key(variants, ["city_id"], "write_id").select(
        "city_id", struct(*ATTRIBUTES).alias("current")
    )
    mismatched_attributes = (
        when(~col(name).eqNullSafe(col("current")[name]), name) for name in ATTRIBUTES
    )
    return (
        join_lookup(variants, current_attributes, ["city_id"])
        .withColumn("attribute", explode(array(*mismatched_attributes)))
        .filter(col("attribute").isNotNull())
        .groupBy("city_id", "attribute")
        .agg(
            F.sum("windows").alias("windows"),
            F.min("first_window").alias("first_window"),
            F.max("last_window").alias("last_window"),
        )
    )


def find_series_gaps(writes: DataFrame) -> DataFrame:
    """Find the gaps in each city's time series.

    ``outage_windows`` counts the seconds of a gap for which no city has a row.
    """
    windows = writes.select(*WINDOW_KEY).distinct()
    time_ordering = Ordering.of(writes, ["city_id"], ["timewindow"])
    missing_count = unix_seconds("timewindow") - unix_seconds("before") - 1
    gaps = materialize(
        time_ordering.preceding(windows, before=(F.max, "timewindow")).filter(
            missing_count > 0
        )
    )

    stored_windows = _get_stored_windows(writes)
    for bound in ("before", "timewindow"):
        window_numbers = stored_windows.select(
            col("timewindow").alias(bound), col("number").alias(f"n_{bound}")
        )
        gaps = join_lookup(gaps, window_numbers, [bound])
    stored_count = col("n_timewindow") - col("n_before") - 1
    return gaps.select(
        "city_id",
        add_seconds("before", 1).alias("first_missing"),
        add_seconds("timewindow", -1).alias("last_missing"),
        missing_count.alias("missing_windows"),
        (missing_count - stored_count).alias("outage_windows"),
    )


def build_change_feed(writes: DataFrame) -> DataFrame:
    """Return the cities added, removed or changed in power between consecutive stored windows."""
    current_rows = get_latest_writes(writes).select(
        *WINDOW_KEY, "power", lit(True).alias("present")
    )
    window_pairs = _get_stored_windows(writes).select("before", "timewindow")
    previous_rows = join_lookup(
        current_rows.withColumnRenamed("timewindow", "before"),
        window_pairs,
        ["before"],
        "inner",
    )
    change_type = (
        when(col("old.present").isNull(), "appeared")
        .when(col("new.present").isNull(), "vanished")
        .when(~col("old.power").eqNullSafe(col("new.power")), "changed")
    )
    return (
        previous_rows.alias("old")
        .join(current_rows.alias("new"), list(WINDOW_KEY), "full")
        .select(
            *WINDOW_KEY,
            change_type.alias("change"),
            col("old.power").alias("old_power"),
            col("new.power").alias("new_power"),
        )
        .filter(col("change").isNotNull())
    )


def _get_stored_windows(writes: DataFrame) -> DataFrame:
    """Return distinct windows with a zero-based ``number`` and the previous window, ``before``."""
    windows = materialize(writes.select("timewindow").distinct())
    numbered = Ordering.of(windows, [], ["timewindow"]).preceding(
        windows, number=(F.sum, lit(1).cast("long")), before=(F.max, "timewindow")
    )
    return materialize(numbered.fillna({"number": 0}))
