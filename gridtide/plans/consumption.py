"""Batch consumption reports, computed from the readings by event time."""

from pyspark.sql import DataFrame, SparkSession

from gridtide.analytics import consumption, estimates, geography, samples, windows
from gridtide.sources.tables import read_table, read_usable_readings


def windowed_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate power per city over 15 s windows that slide by 1 s."""
    return windows.aggregate_city_windows(read_usable_readings(spark, data_dir))


def grid_total_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total power, ramp and active city count for each window."""
    return windows.compute_grid_totals(read_usable_readings(spark, data_dir))


def top_cities_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities by power in each window."""
    cities = read_table(spark, data_dir, "cities")
    return windows.rank_top_cities(read_usable_readings(spark, data_dir), cities)


def city_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's peak load and its load during the grid-wide peak."""
    return windows.find_peak_loads(read_usable_readings(spark, data_dir))


def arrival_vs_event_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare arrival-time and event-time window aggregates for each city."""
    return windows.compare_arrival_and_event_windows(
        read_usable_readings(spark, data_dir)
    )


def power_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up consumption by minute, hour and day, per city and across all cities."""
    return consumption.rollup_consumption(read_usable_readings(spark, data_dir))


def per_capita_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by per-capita power within each hour."""
    cities = read_table(spark, data_dir, "cities")
    return consumption.compute_per_capita_power(
        read_usable_readings(spark, data_dir), cities
    )


def running_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running total of meter increments for each city."""
    return consumption.compute_running_totals(read_usable_readings(spark, data_dir))


def trailing_power_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 15 s, 1 min and 1 h power totals for each second in which a city reports."""
    return consumption.compute_trailing_power(read_usable_readings(spark, data_dir))


def power_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes in which a city's power has a z-score above 3 against the preceding hour."""
    return consumption.detect_spikes(read_usable_readings(spark, data_dir))


def map_heat_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate power per minute into heatmap cells of 0.25, 1 and 4 degrees."""
    cities = read_table(spark, data_dir, "cities")
    return geography.build_heatmap_cells(read_usable_readings(spark, data_dir), cities)


def neighbourhood_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, total power and top consumer of each city's neighbours within 25 km."""
    cities = read_table(spark, data_dir, "cities")
    return geography.summarize_neighbourhoods(
        read_usable_readings(spark, data_dir), cities
    )


def approx_active_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, for each minute, how many distinct cities reported in the preceding hour."""
    return estimates.active_cities(read_usable_readings(spark, data_dir))


def approx_city_power_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 95th and 99th percentiles of window power for each city."""
    return estimates.window_power_quantiles(read_usable_readings(spark, data_dir))


def weighted_reading_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a 10% sample of the readings, weighted by power."""
    return samples.sample_readings(read_usable_readings(spark, data_dir))
