"""Dashboard views: map markers, info panels, charts, and city activity status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    max_by,
    sequence,
    struct,
    unix_seconds,
    when,
)

from gridtide.functions.clock import millis_to_timestamp, add_seconds
from gridtide.functions.geo import marker_radius, has_valid_coordinates
from gridtide.functions.labels import count_label, format_measurement, time_label
from gridtide.operators.joins import join_lookup
from gridtide.operators.versions import latest_by_key
from gridtide.schemas import BY_CITY
from gridtide.scratch import materialize
from gridtide.serving.write_log import WriteLog
from gridtide.sources.requests import HISTORY_LENGTH


def build_markers(df: DataFrame) -> DataFrame:
    """Build a circle marker and a time label for each window row with valid coordinates."""
    return df.filter(has_valid_coordinates()).select(
        "timewindow",
        "city_id",
        "lat",
        "lon",
        marker_radius("power").alias("radius_m"),
        time_label("timewindow").alias("time_label"),
    )


def build_info_panels(df: DataFrame) -> DataFrame:
    """Return each row's city name with its power, population and area formatted for display."""
    return df.select(
        "city_id",
        "name",
        format_measurement("power", "kW").alias("power_label"),
        count_label("population").alias("population_label"),
        format_measurement("area", "km²").alias("area_label"),
    )


def get_last_known_rows(log: WriteLog) -> DataFrame:
    """Return each city's latest live row up to the pointer, marked ``active`` if at the pointer."""
    latest_rows = latest_by_key(
        _live_rows_up_to_pointer(log), ["city_id"], "timewindow"
    )
    return latest_rows.select(
        *BY_CITY.names, (col("timewindow") == log.pointer).alias("active")
    )


def find_inactive_cities(log: WriteLog) -> DataFrame:
    """Find cities with live rows before the pointer but none at it, and report their idle time."""
    city_activity = (
        _live_rows_up_to_pointer(log)
        .groupBy("city_id")
        .agg(F.max("timewindow").alias("last_window"), count("*").alias("windows_seen"))
    )
    idle_seconds = unix_seconds(log.pointer) - unix_seconds("last_window")
    return city_activity.filter(col("last_window") < log.pointer).select(
        "city_id", "last_window", idle_seconds.alias("idle_seconds"), "windows_seen"
    )


def build_dense_series(log: WriteLog, seconds: int = HISTORY_LENGTH) -> DataFrame:
    """Build a per-second series for each city up to the pointer, filling missing windows with 0."""
    start = add_seconds(log.pointer, 1 - seconds)
    timestamps = sequence(start, log.pointer, expr("INTERVAL 1 SECOND"))
    time_spine = (
        log.writes.select("city_id")
        .distinct()
        .withColumn("timewindow", explode(timestamps))
    )
    points = log.live_rows().filter(col("timewindow").between(start, log.pointer))
    is_present = col("write_id").isNotNull()
    return time_spine.join(points, ["city_id", "timewindow"], "left").select(
        "city_id",
        "timewindow",
        is_present.alias("present"),
        when(is_present, col("power")).otherwise(0.0).alias("power"),
    )


def build_final_maps(entries: DataFrame) -> DataFrame:
    """Build each session's final map state from the entries of its parseable snapshots.

    A marker takes its coordinates from its first entry and its name and size from its last. It is
    visible only if it appears in the session's last snapshot. First and last are computed as
    aggregates to avoid replaying a session sequentially in a single task.
    """
    response_order = struct("received_at", "response_id")
    order_cols = ("received_at", "response_id", "position")
    cities = (
        entries.filter(col("city_id").isNotNull())
        .groupBy("session_id", "city_id")
        .agg(
            F.min(struct(*order_cols, "lat", "lon")).alias("first"),
            F.max(struct(*order_cols, "name", "power")).alias("last"),
        )
    )
    sessions = entries.groupBy("session_id").agg(
        max_by(struct("response_id", "timestamp_ms"), response_order).alias("final")
    )
    return join_lookup(cities, materialize(sessions), ["session_id"]).select(
        "session_id",
        "city_id",
        "first.lat",
        "first.lon",
        "last.name",
        "last.power",
        marker_radius("last.power").alias("radius_m"),
        (col("last.response_id") == col("final.response_id")).alias("visible"),
        time_label(millis_to_timestamp(col("final.timestamp_ms"))).alias(
            "updated_label"
        ),
    )


def build_chart_series(entries: DataFrame) -> DataFrame:
    """Merge overlapping histories into one series per city, keeping each point's latest value."""
    arrival_order = struct("received_at", "response_id", "position")
    return (
        entries.filter(col("timewindow").isNotNull())
        .groupBy("city_id", "timewindow")
        .agg(
            max_by("power", arrival_order).alias("power"), count("*").alias("sightings")
        )
    )


def _live_rows_up_to_pointer(log: WriteLog) -> DataFrame:
    return log.live_rows().filter(col("timewindow") <= log.pointer)
