"""End-to-end pipeline in which each stage reads the previous stage's output."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from gridtide.jobs.master import load_cities
from gridtide.jobs.producer import publish_readings
from gridtide.operators.ordered import top_per_group
from gridtide.scratch import materialize
from gridtide.session import overridden
from gridtide.sources.requests import HISTORY_LENGTH
from gridtide.sources.topics import FolderTopic
from gridtide.storage.store import RETENTION_SECONDS, PowerStore
from gridtide.storage.table import ROW_GROUP_BYTES
from gridtide.streaming.power import PowerStream

# Use small input splits for tasks that sort: rows decompress to many times their on-disk size.
_SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": str(ROW_GROUP_BYTES)}


def run_pipeline(
    city_lines: DataFrame,
    readings: DataFrame,
    folder: str,
    ttl_seconds: int = RETENTION_SECONDS,
    history_length: int = HISTORY_LENGTH,
) -> DataFrame:
    """Load the master file, publish and consume readings, apply the TTL, and return all histories.

    An interrupted run can be restarted with the same ``folder`` without publishing duplicates.
    """
    spark = readings.sparkSession
    store = PowerStore(spark, f"{folder}/store")
    topic = FolderTopic(f"{folder}/topic")

    load_cities(city_lines, store)
    cities = store.cities.read()
    quarantine_path = store.quarantine_path("readings")
    with overridden(spark, _SMALL_SPLIT_SETTINGS):
        publish_readings(
            readings, cities, topic, quarantine_path, label="all-readings", by_city=True
        )
        PowerStream(store).catch_up(topic.subscribe(spark))
    store.expire(ttl_seconds)

    series = store.by_city.read()
    latest_rows = top_per_group(
        series, ["city_id"], [desc("timewindow")], history_length
    )
    with overridden(spark, _SMALL_SPLIT_SETTINGS):
        return materialize(
            latest_rows.select("city_id", "position", "timewindow", "name", "power")
        )
