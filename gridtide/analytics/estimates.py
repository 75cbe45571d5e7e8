"""Approximate aggregates using mergeable sketches, whose size is bounded for any input volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    inline,
    lit,
    percentile_approx,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_micros,
)

from gridtide.analytics.windows import aggregate_city_windows
from gridtide.functions.clock import HOUR, MINUTE, period_start
from gridtide.operators.sliding import POWER_WINDOW, SlidingWindow

TRAILING_HOUR = SlidingWindow(HOUR, MINUTE)
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

# A theta sketch of 2**14 entries is exact up to that many cities, and within about 0.8% beyond.
_DISTINCT_SKETCH_BITS = 14

# A frequent-items sketch of m entries has a count error of at most 3.5 / m of all rows.
_FREQUENT_ITEMS_ERROR = 3.5


def active_cities(
    readings: DataFrame, window: SlidingWindow = TRAILING_HOUR
) -> DataFrame:
    """Return the exact count of valid readings and approximate distinct city count per window.

    A theta sketch keeps the smallest hashes, so duplicates and row order do not affect the result.
    """
    pane = col("pane")
    panes = readings.groupBy(window.pane("ts").alias("pane")).agg(
        count("*").alias("readings"),
        theta_sketch_agg("city_id", _DISTINCT_SKETCH_BITS).alias("sketch"),
    )
    merged_sketch = theta_union_agg("sketch", _DISTINCT_SKETCH_BITS)
    return (
        panes.withColumn("number", explode(sequence(pane, pane + window.panes - 1)))
        .groupBy(window.end(col("number")).alias("timewindow"))
        .agg(
            F.sum("readings").alias("readings"),
            theta_sketch_estimate(merged_sketch).alias("active_cities"),
        )
    )


def window_power_quantiles(
    readings: DataFrame, window: SlidingWindow = POWER_WINDOW
) -> DataFrame:
    """Estimate each city's p50, p95 and p99 power over the windows where it has valid readings."""
    window_power = aggregate_city_windows(readings, window).select(
        "city_id", col("power").alias("value")
    )
    return _aggregate_quantiles(window_power, "city_id", counted_as="windows")


def delay_quantiles(deliveries: DataFrame) -> DataFrame:
    """Estimate quantiles of event-to-arrival latency, in microseconds, per arrival minute."""
    delays = deliveries.filter(col("ts").isNotNull()).select(
        period_start("arrived_at", MINUTE).alias("minute_start"),
        (unix_micros("arrived_at") - unix_micros("ts")).alias("value"),
    )
    return _aggregate_quantiles(delays, "minute_start", counted_as="deliveries")


def find_heavy_hitter_cities(
    deliveries: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find every city with at least ``min_share`` of the traffic in each arrival hour.

    The result may include false positives, but none with less than half of ``min_share``.
    """
    threshold = min_share * 0.75
    allowed_error = min_share * 0.1
    candidates = call_function(
        "approx_top_k",
        col("city_id"),
        lit(int(2 / min_share)),
        lit(int(_FREQUENT_ITEMS_ERROR / allowed_error)),
    )
    return (
        deliveries.filter(col("city_id").isNotNull())
        .groupBy(period_start("arrived_at", HOUR).alias("hour_start"))
        .agg(candidates.alias("candidates"), count("*").alias("hour_readings"))
        .select(
            "hour_start",
            inline("candidates").alias("city_id", "readings"),
            "hour_readings",
        )
        .filter(col("readings") >= col("hour_readings") * threshold)
    )


def _aggregate_quantiles(df: DataFrame, group_col: str, counted_as: str) -> DataFrame:
    quantiles = percentile_approx("value", list(QUANTILES.values()), _QUANTILE_ACCURACY)
    return df.groupBy(group_col).agg(
        count("*").alias(counted_as),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )
