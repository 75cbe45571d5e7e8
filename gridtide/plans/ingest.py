"""Ingestion queries: master data loads, topic publishing and decoding, and data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridtide.analytics import estimates, feed, samples
from gridtide.files import create_scratch_folder
from gridtide.jobs.decoder import decode_topic
from gridtide.jobs.master import load_cities
from gridtide.jobs.producer import publish_readings
from gridtide.jobs.repair import repair_feed
from gridtide.schemas import ATTRIBUTES
from gridtide.sources.messages import filter_accepted_messages, decode_messages
from gridtide.sources.readings import filter_usable_readings, with_master_data
from gridtide.sources.tables import read_table
from gridtide.sources.topics import FolderTopic
from gridtide.storage.store import PowerStore


def city_master_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the master file into a new store and return its cities table."""
    store = PowerStore(spark, create_scratch_folder(spark))
    load_cities(read_table(spark, data_dir, "city_file_lines"), store)
    return store.cities.read()


def city_master_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a newer master file into a copy of the cities table and return the action per city."""
    store = PowerStore(spark, create_scratch_folder(spark))
    store.cities.append(read_table(spark, data_dir, "cities"))
    return load_cities(read_table(spark, data_dir, "city_file_lines"), store)


def readings_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading with city attributes and flag whether it matched the master table."""
    readings = read_table(spark, data_dir, "meter_readings")
    return with_master_data(readings, read_table(spark, data_dir, "cities"))


def readings_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the readings to a topic and return each raw message with its decoded fields."""
    scratch_dir = create_scratch_folder(spark)
    topic = FolderTopic(f"{scratch_dir}/topic")
    readings = read_table(spark, data_dir, "meter_readings")
    publish_readings(
        readings,
        read_table(spark, data_dir, "cities"),
        topic,
        f"{scratch_dir}/quarantine",
    )
    return decode_messages(topic.read(spark)).select(
        "msg_time",
        col("msg_key").isNotNull().alias("has_key"),
        col("msg_value").cast("string").alias("payload"),
        "city_id",
        *ATTRIBUTES,
        "power_diff",
    )


def readings_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings, impute missing values and aggregate by city and 15-minute period."""
    return repair_feed(
        read_table(spark, data_dir, "meter_readings"), create_scratch_folder(spark)
    )


def messages_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into a typed reading, or report its rejection reason."""
    return decode_topic(
        read_table(spark, data_dir, "topic_messages"), create_scratch_folder(spark)
    )


def cumulative_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative population interval for each city with a positive population."""
    return samples.build_population_intervals(read_table(spark, data_dir, "cities"))


def weighted_city_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic, population-weighted sample of cities, ten times the city count."""
    return samples.sample_cities(read_table(spark, data_dir, "cities"))


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw readings by arrival minute and defect type."""
    raw_readings = read_table(spark, data_dir, "meter_readings")
    return feed.count_defects_per_minute(
        raw_readings, read_table(spark, data_dir, "cities")
    )


def city_traffic_vs_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reading counts to population, labelling each city silent, unknown or reporting."""
    readings = filter_usable_readings(read_table(spark, data_dir, "meter_readings"))
    return feed.compare_traffic_to_population(
        readings, read_table(spark, data_dir, "cities")
    )


def city_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each city's attributes from its messages."""
    return feed.build_attribute_history(_read_topic_readings(spark, data_dir))


def message_master_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attributes that differ between a city's messages and the master table."""
    cities = read_table(spark, data_dir, "cities")
    return feed.detect_master_drift(_read_topic_readings(spark, data_dir), cities)


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay percentiles per minute, for choosing a late-data grace period."""
    return estimates.delay_quantiles(read_table(spark, data_dir, "meter_readings"))


def approx_heavy_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter cities (at least 1% of an hour's readings), with approximate counts."""
    return estimates.find_heavy_hitter_cities(
        read_table(spark, data_dir, "meter_readings")
    )


def _read_topic_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_accepted_messages(
        decode_messages(read_table(spark, data_dir, "topic_messages"))
    )
