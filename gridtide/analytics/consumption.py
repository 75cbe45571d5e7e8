"""Consumption aggregates over periods longer than one window. All functions take valid readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    pmod,
    stddev_samp,
    struct,
    timestamp_seconds,
    when,
)

from gridtide.functions.clock import DAY, HOUR, MINUTE, period_index, period_start
from gridtide.functions.numbers import finite_or_null, floor_div
from gridtide.operators.ordered import Ordering
from gridtide.operators.sliding import explode_range_blocks
from gridtide.scratch import materialize

GRAIN_SECONDS = {"minute": MINUTE, "hour": HOUR, "day": DAY}


def city_power(readings: DataFrame) -> DataFrame:
    """Return the all-time total ``power`` for each city with readings."""
    return readings.groupBy("city_id").agg(F.sum("power_diff").alias("power"))


def aggregate_power_by_period(
    readings: DataFrame, period_seconds: int, period_col: str
) -> DataFrame:
    """Sum ``power`` per city and non-empty UTC period, with the period start in ``period_col``."""
    grouped = readings.groupBy(
        "city_id", period_start("ts", period_seconds).alias(period_col)
    )
    return grouped.agg(F.sum("power_diff").alias("power"))


def rollup_consumption(readings: DataFrame) -> DataFrame:
    """Roll up consumption by minute, hour and day, per city and overall (null ``city_id``)."""
    minute_totals = readings.groupBy(
        "city_id", period_start("ts", MINUTE).alias("minute")
    ).agg(
        F.sum("power_diff").alias("power"),
        count("*").alias("readings"),
        F.max("power_diff").alias("max_reading"),
    )
    period_structs = (
        struct(
            lit(grain).alias("grain"),
            period_start("minute", seconds).alias("period_start"),
        )
        for grain, seconds in GRAIN_SECONDS.items()
    )
    period_cols = ["grain", "period_start"]
    return (
        minute_totals.select("*", inline(array(*period_structs)))
        .groupingSets([[*period_cols, "city_id"], period_cols], *period_cols, "city_id")
        .agg(
            F.sum("power").alias("power"),
            F.sum("readings").alias("readings"),
            F.max("max_reading").alias("max_reading"),
        )
    )


def compute_per_capita_power(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute hourly power per capita and per km² for populated cities, ranked per capita."""
    power = col("power")
    area = finite_or_null("area")
    hourly_power = materialize(
        aggregate_power_by_period(readings, HOUR, "hour_start")
        .join(cities.filter(col("population") > 0), "city_id")
        .select(
            "hour_start",
            "city_id",
            "power",
            (power / col("population")).alias("per_person"),
            when(area > 0, power / area).alias("per_km2"),
        )
    )
    ranking = Ordering.of(hourly_power, ["hour_start"], [-col("per_person"), "city_id"])
    return ranking.numbered(hourly_power, "position")


def compute_running_totals(readings: DataFrame) -> DataFrame:
    """Compute each city's ``increment`` and ``running_total`` at every reading timestamp."""
    increments = readings.groupBy("city_id", "ts").agg(
        F.sum("power_diff").alias("increment")
    )
    time_ordering = Ordering.of(readings, ["city_id"], ["ts"])
    return time_ordering.running(increments, running_total=(F.sum, "increment"))


def compute_trailing_power(
    readings: DataFrame, horizons: Sequence[int] = (15, MINUTE, HOUR)
) -> DataFrame:
    """Compute trailing power sums per horizon at the end of each second in which a city reports.

    Spark re-aggregates a sliding frame for every row, which is fine for short horizons. The
    longest horizon uses two running sums instead: a prefix sum of the current block plus a
    suffix sum of the previous block.
    """
    *short_horizons, max_horizon = sorted(horizons)
    second, power = col("second"), col("power")
    per_second = readings.groupBy("city_id", period_index("ts", 1).alias("second")).agg(
        F.sum("power_diff").alias("power")
    )
    in_block = floor_div(second, max_horizon) == col("block")
    block_window = Window.partitionBy("city_id", "block")
    forward_window = block_window.orderBy(second)
    reverse_window = block_window.orderBy(
        pmod(second, lit(max_horizon)).desc(), in_block.desc()
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefix_sum = F.sum(when(in_block, power)).over(forward_window)
    suffix_sum = F.sum(when(in_block, 0.0).otherwise(power)).over(reverse_window)
    trailing_sums = {
        **{
            f"power_{n}s": F.sum(power).over(forward_window.rangeBetween(1 - n, 0))
            for n in short_horizons
        },
        f"power_{max_horizon}s": prefix_sum + suffix_sum,
    }
    return (
        explode_range_blocks(per_second, second, second + max_horizon - 1, max_horizon)
        .withColumns(trailing_sums)
        .filter(in_block)
        .select(
            "city_id", timestamp_seconds(second + 1).alias("timewindow"), *trailing_sums
        )
    )


def detect_spikes(
    readings: DataFrame,
    baseline_minutes: int = 60,
    min_samples: int = 10,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Return city-minutes whose z-score against the trailing baseline exceeds ``z_threshold``."""
    minute = period_index("minute_start", MINUTE)
    power = col("power")
    block_size = DAY // MINUTE
    baseline_window = (
        Window.partitionBy("city_id", "block")
        .orderBy(minute)
        .rangeBetween(-baseline_minutes, -1)
    )
    minute_totals = aggregate_power_by_period(readings, MINUTE, "minute_start")
    with_baseline = explode_range_blocks(
        minute_totals, minute, minute + baseline_minutes, block_size
    ).withColumns(
        {
            "baseline_mean": avg(power).over(baseline_window),
            "baseline_sd": stddev_samp(power).over(baseline_window),
            "enough": count(power).over(baseline_window) >= min_samples,
            "varied": F.min(power).over(baseline_window)
            < F.max(power).over(baseline_window),
        }
    )
    return (
        with_baseline.filter(floor_div(minute, block_size) == col("block"))
        .filter(col("enough") & col("varied"))
        .filter(power - col("baseline_mean") > z_threshold * col("baseline_sd"))
        .select("city_id", "minute_start", "power", "baseline_mean", "baseline_sd")
    )
