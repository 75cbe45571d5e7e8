"""Sliding-window power aggregates and derived reports. All functions take valid readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, max_by, stack, struct, when

from gridtide.functions.clock import add_seconds
from gridtide.operators.ordered import top_per_group
from gridtide.operators.sliding import (
    POWER_WINDOW,
    SlidingWindow,
    each_window,
    window_runs,
)


def aggregate_window_runs(
    readings: DataFrame,
    window: SlidingWindow = POWER_WINDOW,
    keys: Sequence[str] = ("city_id",),
) -> DataFrame:
    """Aggregate ``power`` and ``readings`` per key and run of windows with the same readings."""
    panes = readings.groupBy(*keys, window.pane("ts").alias("pane")).agg(
        F.sum("power_diff").alias("power"), F.count("*").alias("readings")
    )
    return window_runs(
        panes, keys, window, power=F.sum("power"), readings=F.sum("readings")
    )


def aggregate_city_windows(
    readings: DataFrame, window: SlidingWindow = POWER_WINDOW
) -> DataFrame:
    """Sum ``power`` and count ``readings`` per city and non-empty window."""
    return each_window(aggregate_window_runs(readings, window), window)


def compute_grid_totals(
    readings: DataFrame, window: SlidingWindow = POWER_WINDOW
) -> DataFrame:
    """Compute grid-wide totals per window; ``ramp`` is the power change over one window length."""
    totals = (
        aggregate_city_windows(readings, window)
        .groupBy("timewindow")
        .agg(
            F.sum("power").alias("power"),
            F.sum("readings").alias("readings"),
            F.count("*").alias("active_cities"),
        )
    )
    # Also emit each window's negated power one window length later to avoid computing totals twice.
    shifted_window = add_seconds("timewindow", window.length_seconds)
    metrics = struct("power", "readings", "active_cities")
    power = col("power")
    contributions = totals.select(
        stack(
            lit(2), "timewindow", metrics, power, shifted_window, lit(None), -power
        ).alias("timewindow", "own", "change")
    )
    return (
        contributions.groupBy("timewindow")
        .agg(F.max("own").alias("own"), F.sum("change").alias("ramp"))
        .filter(col("own").isNotNull())
        .select("timewindow", "own.*", "ramp")
    )


def rank_top_cities(
    readings: DataFrame,
    cities: DataFrame,
    count: int = 10,
    window: SlidingWindow = POWER_WINDOW,
) -> DataFrame:
    """Return the top ``count`` cities by power in each window, breaking ties by lowest id."""
    runs = aggregate_window_runs(readings, window)
    order_by = [desc("power"), "city_id"]
    # Prune early: a run outside the top ``count`` for its exact window range can never qualify.
    candidates = top_per_group(
        runs, ["first_window", "last_window"], order_by, count
    ).drop("position")
    top_cities = top_per_group(
        each_window(candidates, window), ["timewindow"], order_by, count
    )
    with_names = top_cities.join(cities.select("city_id", "name"), "city_id", "left")
    return with_names.select("timewindow", "position", "city_id", "name", "power")


def find_peak_loads(
    readings: DataFrame, window: SlidingWindow = POWER_WINDOW
) -> DataFrame:
    """Find each city's peak window and its power at the grid-wide peak; ties go to the earliest."""
    first_window = col("first_window")
    last_window = col("last_window")
    peak_window = max_by(first_window, struct("power", -first_window))
    grid_peak_window = lit(
        aggregate_window_runs(readings, window, keys=()).agg(peak_window).first()[0]
    ).cast("long")
    power_at_grid_peak = when(
        grid_peak_window.between(first_window, last_window), col("power")
    ).otherwise(0.0)
    return (
        aggregate_window_runs(readings, window)
        .groupBy("city_id")
        .agg(
            window.end(peak_window).alias("peak_window"),
            F.max("power").alias("peak_power"),
            window.end(grid_peak_window).alias("grid_peak_window"),
            F.sum(power_at_grid_peak).alias("power_at_grid_peak"),
        )
    )


def compare_arrival_and_event_windows(
    readings: DataFrame, window: SlidingWindow = POWER_WINDOW
) -> DataFrame:
    """Measure the difference between arrival-time and event-time windows for each city."""
    power, null = col("power_diff"), lit(None)
    pane_assignments = stack(
        lit(2), window.pane("ts"), power, null, window.pane("arrived_at"), null, power
    )
    aggregations = {"event": F.sum("event"), "arrival": F.sum("arrival")}
    panes = (
        readings.select("city_id", pane_assignments.alias("pane", *aggregations))
        .groupBy("city_id", "pane")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    run_length = col("last_window") - col("first_window") + 1
    has_event = col("event").isNotNull()
    has_arrival = col("arrival").isNotNull()
    abs_error = F.abs(coalesce("event", lit(0.0)) - coalesce("arrival", lit(0.0)))
    return (
        window_runs(panes, ["city_id"], window, **aggregations)
        .groupBy("city_id")
        .agg(
            F.sum(when(has_event, run_length).otherwise(0)).alias("event_windows"),
            F.sum(when(has_arrival, run_length).otherwise(0)).alias("arrival_windows"),
            F.sum(when(has_event & has_arrival, run_length).otherwise(0)).alias(
                "shared_windows"
            ),
            F.max(abs_error).alias("max_error"),
            F.sum(abs_error * run_length).alias("total_error"),
        )
    )
