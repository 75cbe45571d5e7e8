"""Forecast each city's power for the next period from its last half hour of readings."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    timestamp_seconds,
    when,
)

from gridtide.functions.clock import period_index
from gridtide.scratch import materialize

# Inclusive lag ranges, in periods, for each city's mean power and mean reading count features.
_LAG_SPANS = ((1, 1), (2, 3), (4, 6))
_MAX_LAG = _LAG_SPANS[-1][1]

# Readings per period at the midpoint between noisy, low-volume cities (where averaging works best)
# and smooth, high-volume ones (where trend following does). Each regime has its own coefficients.
_BUSY_READINGS = 50.0

_FEATURE_COUNT = 4 * len(_LAG_SPANS)

# Residual floor per iteration, relative to the mean absolute change. Rows below it weigh equally.
_RESIDUAL_FLOORS = (1.0, 0.1, 0.1, 0.1)


def backtest_forecast(readings: DataFrame, period_seconds: int = 300) -> DataFrame:
    """Forecast the last full period from earlier valid readings, returning forecasts and actuals.

    A single linear model for all cities predicts the change from the previous period. It is fitted
    to all earlier periods by least absolute deviations, making it robust to surges and outages.
    """
    periods = materialize(
        readings.groupBy(
            "city_id", period_index("ts", period_seconds).alias("period")
        ).agg(F.sum("power_diff").alias("power"), count("*").alias("readings"))
    )
    target = lit(periods.agg(F.max("period") - 1).first()[0]).cast("long")
    examples = materialize(_build_examples(periods).filter(col("period") <= target))
    coefficients = _fit(examples.filter((col("period") < target) & col("has_history")))

    forecasts = examples.filter(col("period") == target).select(
        "city_id", "actual", "previous", _predict_power(coefficients).alias("forecast")
    )
    known_cities = periods.filter(col("period") < target).select("city_id").distinct()
    return (
        known_cities.withColumn(
            "period_start", timestamp_seconds(target * period_seconds)
        )
        .join(forecasts, "city_id", "left")
        .fillna(0.0, ["actual", "previous", "forecast"])
    )


def _build_examples(periods: DataFrame) -> DataFrame:
    """Return actual power per city and period, with features built only from earlier periods."""
    lag = col("lag")

    def lagged_mean(name: str, min_lag: int, max_lag: int) -> Column:
        total = F.sum(when(lag.between(min_lag, max_lag), col(name)).otherwise(0))
        return total / (max_lag - min_lag + 1)

    means = [
        lagged_mean(name, *span)
        for name in ("power", "readings")
        for span in _LAG_SPANS
    ]
    mean_readings = lagged_mean("readings", 1, _MAX_LAG)
    volume_weight = mean_readings / (mean_readings + _BUSY_READINGS)
    return (
        periods.withColumn("lag", explode(sequence(lit(0), lit(_MAX_LAG))))
        .groupBy("city_id", (col("period") + lag).alias("period"))
        .agg(
            lagged_mean("power", 0, 0).alias("actual"),
            lagged_mean("power", 1, 1).alias("previous"),
            array(*means, *(value * volume_weight for value in means)).alias(
                "features"
            ),
            (F.max(lag) > 0).alias("has_history"),
        )
    )


def _fit(examples: DataFrame) -> np.ndarray:
    """Fit by iteratively reweighted least squares. With no examples, return zeros (no change)."""
    change = col("actual") - col("previous")
    coefficients = np.zeros(_FEATURE_COUNT)
    mean_abs_change = examples.agg(avg(F.abs(change))).first()[0]
    if not mean_abs_change:
        return coefficients
    terms = [*(col("features")[index] for index in range(_FEATURE_COUNT)), change]
    for floor in _RESIDUAL_FLOORS:
        residual = F.abs(col("actual") - _predict_power(coefficients))
        normal_equations = (
            examples.withColumn(
                "weight", 1 / greatest(residual, lit(floor * mean_abs_change))
            )
            .select("*", posexplode("features").alias("row", "feature"))
            .groupBy("row")
            .agg(*(F.sum(col("weight") * col("feature") * term) for term in terms))
        )
        system = np.array(sorted(normal_equations.collect()))[:, 1:]
        coefficients = np.linalg.lstsq(system[:, :-1], system[:, -1], rcond=1e-12)[0]
    return coefficients


def _predict_power(coefficients: np.ndarray) -> Column:
    terms = (
        col("features")[index] * value
        for index, value in enumerate(coefficients.tolist())
    )
    # Floor the forecast at zero, or at the previous value if the city is already exporting power.
    return greatest(col("previous") + sum(terms), least("previous", lit(0.0)))
