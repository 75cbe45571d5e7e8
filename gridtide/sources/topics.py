"""Message topics backed by Kafka or by a directory of Parquet files."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    shiftleft,
)

from gridtide.schemas import TOPIC_MESSAGES
from gridtide.sources.tables import stream_files
from gridtide.storage.table import Table

_OFFSET_BITS = 47
_BATCH_MESSAGES_PER_CORE = 500_000


class Topic(Protocol):
    """Interface for publishing and subscribing to messages."""

    def publish(self, messages: DataFrame, label: str = "") -> None:
        """Publish ``(msg_time, msg_key, msg_value)`` rows; ``label`` is the idempotency key."""

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the earliest offset, each with a unique ``msg_offset``."""


@dataclass(frozen=True)
class FolderTopic:
    """A file-backed topic. Each call to :meth:`publish` is committed atomically."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame, label: str = "") -> None:
        """Append messages with monotonically increasing offsets, which may have gaps."""
        table = self._table(messages.sparkSession)
        last_offset = -1
        if latest_commits := table.commits()[-1:]:
            max_offset = coalesce(F.max("msg_offset"), lit(last_offset))
            last_offset = table.scan(latest_commits).agg(max_offset).first()[0]
        offsets = monotonically_increasing_id() + last_offset + 1
        table.append(messages.withColumn("msg_offset", offsets), label)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream the files in the topic directory."""
        return stream_files(spark, self.path, TOPIC_MESSAGES, **self.options)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        return self._table(spark).read()

    def _table(self, spark: SparkSession) -> Table:
        return Table(spark, self.path, TOPIC_MESSAGES)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame, label: str = "") -> None:
        """Publish with at-least-once delivery, as Spark's Kafka sink cannot deduplicate by label."""
        to_kafka_records(messages).write.save(
            format="kafka", topic=self.name, **self._options()
        )

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream all partitions of the topic."""
        options = self.consumer_options(spark.sparkContext.defaultParallelism)
        return from_kafka_records(spark.readStream.load(format="kafka", **options))

    def consumer_options(self, cores: int) -> dict[str, str]:
        """Return source options, defaulting to earliest offsets and batches sized to the cluster."""
        defaults = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(_BATCH_MESSAGES_PER_CORE * cores),
        }
        return defaults | self._options()

    def _options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def open_topic(location: str, options: Mapping[str, str] | None = None) -> Topic:
    """``kafka://<servers>/<name>`` is a Kafka topic; any other location is a folder.

    ``options`` go to Spark's source, such as ``kafka.group.id`` or ``maxBytesPerTrigger``.
    """
    if not location.startswith("kafka://"):
        return FolderTopic(location, options or {})
    servers, _, topic_name = location.removeprefix("kafka://").partition("/")
    if not servers or not topic_name:
        raise ValueError(f"Expected kafka://<servers>/<name>, not {location}")
    return KafkaTopic(servers, topic_name, options or {})


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema of Spark's Kafka sink. Kafka assigns the timestamp."""
    return messages.select(col("msg_key").alias("key"), col("msg_value").alias("value"))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source rows to messages, packing the partition into the offset's high bits."""
    partition_bits = shiftleft(col("partition").cast("long"), _OFFSET_BITS)
    return records.select(
        (partition_bits + col("offset")).alias("msg_offset"),
        col("timestamp").alias("msg_time"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )
