"""Publish meter readings to the topic."""

from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gridtide.operators.sizing import fits_broadcast, spread
from gridtide.scratch import cached
from gridtide.session import run_concurrently
from gridtide.sources.messages import encode_readings
from gridtide.sources.readings import filter_rejected_readings, validate_readings
from gridtide.sources.topics import Topic
from gridtide.storage.table import WRITE_SETTINGS, Table
from gridtide.streaming.job import StreamJob


def publish_readings(
    readings: DataFrame,
    cities: DataFrame,
    topic: Topic,
    quarantine_path: str,
    label: str = "",
    by_city: bool = False,
) -> None:
    """Publish each reading with a known city and a finite value, enriched with city attributes.

    Rejected readings go to ``quarantine_path`` with a reason. Messages have no keys, so a rerun
    publishes duplicates unless it uses the same ``label`` and a folder-backed topic. With
    ``by_city``, messages are sorted by city within each partition so their attributes compress.
    """
    spark = readings.sparkSession
    # With a broadcast join, rescanning is cheaper than caching the enriched readings.
    maybe_cached = nullcontext if fits_broadcast(cities) else cached
    with maybe_cached(
        validate_readings(spread(readings), cities, clock="arrived_at")
    ) as validated:
        accepted, rejected = validated.filter(
            col("reason").isNull()
        ), filter_rejected_readings(validated)
        if by_city:
            accepted = accepted.sortWithinPartitions("city_id", "arrived_at")
        run_concurrently(
            spark,
            WRITE_SETTINGS,
            lambda: Table(spark, quarantine_path, rejected.schema).append(
                rejected, label
            ),
            lambda: topic.publish(encode_readings(accepted), label),
        )


class ReadingsProducer(StreamJob):
    """Streaming job that publishes readings, resuming with unsent readings after a restart."""

    def __init__(self, cities: DataFrame, topic: Topic, folder: str):
        super().__init__(cities.sparkSession, folder)
        self.cities = cities
        self.topic = topic

    def write_batch(self, batch: DataFrame, label: str) -> None:
        """Publish one micro-batch."""
        publish_readings(
            batch, self.cities, self.topic, f"{self.folder}/quarantine", label
        )
