"""Streaming jobs that deduplicate readings, enrich them and aggregate them per city."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by, struct

from gridtide.functions.clock import add_seconds
from gridtide.operators.sliding import POWER_WINDOW
from gridtide.schemas import (
    ATTRIBUTE_TYPES,
    BOOLEAN,
    DOUBLE,
    LONG,
    METER_READINGS,
    TIMESTAMP,
    build_schema,
)
from gridtide.sources.readings import filter_usable_readings, with_master_data
from gridtide.streaming.job import StreamJob

_ENRICHED = build_schema(
    seq=LONG,
    ts=TIMESTAMP,
    city_id=LONG,
    power_diff=DOUBLE,
    known=BOOLEAN,
    **ATTRIBUTE_TYPES
)
_TOTALS = build_schema(
    city_id=LONG,
    readings=LONG,
    total_power=DOUBLE,
    last_ts=TIMESTAMP,
    last_power=DOUBLE,
)


class ReadingDeduplicator(StreamJob):
    """Keeps the earliest delivery of each reading, no matter how late a duplicate arrives.

    ``dropDuplicates`` would keep whichever delivery is read first. Deduplicating without a time
    limit costs one small state row per reading.
    """

    output_mode = "update"
    keeps_state = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.readings = self.table("readings", METER_READINGS, keys=["seq"])

    def transform(self, deliveries: DataFrame) -> DataFrame:
        """Select the earliest delivery for each ``seq``.

        Tied deliveries are exact duplicates, so each column can be aggregated independently.
        """
        earliest_values = (
            min_by(name, "arrived_at").alias(name)
            for name in ("ts", "city_id", "power_diff")
        )
        return deliveries.groupBy("seq").agg(
            *earliest_values, F.min("arrived_at").alias("arrived_at")
        )

    def write_batch(self, batch: DataFrame, label: str) -> None:
        """Upsert the batch's readings."""
        self.readings.append(batch, label)


class ReadingEnricher(StreamJob):
    """Enriches each reading with its city's attributes, flagging those from unknown cities."""

    def __init__(self, spark: SparkSession, folder: str, cities: DataFrame):
        super().__init__(spark, folder)
        self.cities = cities
        self.readings = self.table("readings", _ENRICHED)

    def write_batch(self, batch: DataFrame, label: str) -> None:
        """Join the batch to the city master data and append the result.

        Joining per micro-batch allows skewed city keys to be detected and redistributed.
        """
        self.readings.append(with_master_data(batch, self.cities), label)


class CityTotalsAggregator(StreamJob):
    """Tracks each city's running total and latest reading, using one state row per city."""

    output_mode = "update"
    keeps_state = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.totals = self.table("totals", _TOTALS, keys=["city_id"])

    def transform(self, readings: DataFrame) -> DataFrame:
        """Aggregate per city, using event time so late data never replaces a newer reading."""
        latest_reading = F.max(struct("ts", "seq", "power_diff"))
        return (
            filter_usable_readings(readings)
            .groupBy("city_id")
            .agg(
                count("*").alias("readings"),
                F.sum("power_diff").alias("total_power"),
                latest_reading["ts"].alias("last_ts"),
                latest_reading["power_diff"].alias("last_power"),
            )
        )

    def write_batch(self, batch: DataFrame, label: str) -> None:
        """Upsert the cities that changed."""
        self.totals.append(batch, label)

    def with_activity(
        self, within_seconds: int = POWER_WINDOW.length_seconds
    ) -> DataFrame:
        """Return the totals with an ``active`` flag for each city.

        A city is active if it reported within ``within_seconds`` of the latest reading overall.
        This is computed at read time because a city can become inactive without its row changing.
        """
        totals = self.totals.read()
        latest_ts = totals.agg(F.max("last_ts")).scalar()
        return totals.withColumn(
            "active", add_seconds("last_ts", within_seconds) > latest_ts
        )
