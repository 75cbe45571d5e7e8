"""Validate raw meter readings and enrich them with city master data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from gridtide.functions.numbers import is_finite
from gridtide.operators.joins import join_lookup
from gridtide.schemas import ATTRIBUTES


def filter_usable_readings(readings: DataFrame) -> DataFrame:
    """Return readings with a timestamp, a city ID and a finite value. Duplicates are kept."""
    has_time_and_city = col("ts").isNotNull() & col("city_id").isNotNull()
    return readings.filter(has_time_and_city & is_finite("power_diff"))


def with_master_data(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Enrich each reading with city attributes and a ``known`` flag that is true on a match."""
    joined = join_lookup(readings, cities.withColumn("known", lit(True)), ["city_id"])
    return joined.select(
        *readings.columns, col("known").isNotNull().alias("known"), *ATTRIBUTES
    )


def validate_readings(readings: DataFrame, cities: DataFrame, clock: str) -> DataFrame:
    """Add master data and a rejection ``reason``, if any. ``clock`` names the timestamp column."""
    reason = (
        when(col(clock).isNull(), "no_time")
        .when(col("city_id").isNull(), "no_city")
        .when(~is_finite("power_diff"), "bad_power")
        .when(~col("known"), "unknown_city")
    )
    return with_master_data(readings, cities).withColumn("reason", reason)


def filter_rejected_readings(validated: DataFrame) -> DataFrame:
    """Return readings that failed validation, with their original columns and the ``reason``."""
    return validated.filter(col("reason").isNotNull()).drop("known", *ATTRIBUTES)
