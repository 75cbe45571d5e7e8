"""Weighted sampling of cities by population and of readings by power."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit

from gridtide.operators.sampling import (
    sample_by_weight,
    seeded_uniform,
    add_weight_intervals,
)
from gridtide.scratch import materialize

DEFAULT_SEED = 42

# Integers up to 2**52 are exact as doubles; 13 hex digits give each draw the same 52 bits.
_WEIGHT_BITS = 52


def build_population_intervals(cities: DataFrame) -> DataFrame:
    """Return each populated city's cumulative population interval (``lo``, ``hi``) in id order."""
    inhabited = _filter_inhabited(cities)
    total_population = inhabited.agg(F.sum("population")).scalar()
    return add_weight_intervals(inhabited, "population", ["city_id"]).select(
        "city_id", "lo", "hi", total_population.alias("total_population")
    )


def sample_cities(
    cities: DataFrame, draws_per_city: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample populated cities with replacement, weighted by population."""
    inhabited = _filter_inhabited(cities)
    draws = _generate_draws(
        cities.sparkSession, inhabited.count() * draws_per_city, seed, hex_digits=8
    )
    return sample_by_weight(
        draws, add_weight_intervals(inhabited, "population", ["city_id"])
    )


def sample_readings(
    readings: DataFrame, readings_per_draw: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample valid, positive readings with replacement, weighted by power.

    Summing ``draw_weight`` over any subset of the sample estimates that subset's consumption.
    """
    columns = ["seq", "ts", "city_id", "power_diff"]
    reading_counts = materialize(
        readings.filter(col("power_diff") > 0).groupBy(*columns).count()
    )
    power = col("power_diff") * col("count")
    eligible_count, total_power = reading_counts.agg(
        F.sum("count"), F.sum(power)
    ).first()
    draw_count = -(-(eligible_count or 0) // readings_per_draw)

    # Integer weights give the same sum in any order, which keeps the sample deterministic.
    scale = math.ldexp(1.0, _WEIGHT_BITS - math.frexp(total_power or 1.0)[1])
    weighted = reading_counts.select(*columns, ceil(power * scale).alias("weight"))
    draws = _generate_draws(
        readings.sparkSession, draw_count, seed, hex_digits=_WEIGHT_BITS // 4
    )
    draw_weight = lit(total_power / draw_count if draw_count else None).cast("double")
    return sample_by_weight(
        draws, add_weight_intervals(weighted, "weight", columns)
    ).select("draw_id", *columns, draw_weight.alias("draw_weight"))


def _filter_inhabited(cities: DataFrame) -> DataFrame:
    return cities.filter(col("population") > 0).select("city_id", "population")


def _generate_draws(
    spark: SparkSession, draw_count: int, seed: int, hex_digits: int
) -> DataFrame:
    uniform = seeded_uniform("id", seed, hex_digits)
    return spark.range(draw_count).select(
        col("id").alias("draw_id"), uniform.alias("u")
    )
