"""Consume a topic as a named consumer group and archive its messages for replay."""

from collections.abc import Mapping
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from gridtide.operators.joins import join_lookup
from gridtide.schemas import INT, LONG, TOPIC_MESSAGES, build_schema
from gridtide.sources.topics import FolderTopic
from gridtide.storage.table import Table
from gridtide.streaming.job import StreamJob
from gridtide.streaming.replay import Replay

BATCH_MESSAGES = 10_000_000

_PROGRESS = build_schema(
    batch_no=LONG,
    run_no=INT,
    first_offset=LONG,
    last_offset=LONG,
    messages=LONG,
    lag=LONG,
)

# Batches are limited by message count. An extra byte limit would split them out of offset order.
_UNLIMITED_FILES_OPTIONS = {"maxFilesPerTrigger": str(2**31 - 1)}


class ConsumerGroup:
    """Copies a stored topic to an archive in offset order, in batches of bounded size.

    Each batch is archived before its ``progress`` row is written. Restarts resume from the archive,
    so a failure between the two writes neither loses nor duplicates messages. Each group has its
    own folder, and therefore its own offset. The main job can read :attr:`topic` directly.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.archive = Table(spark, f"{folder}/{name}/archive", TOPIC_MESSAGES)
        self.progress = Table(spark, f"{folder}/{name}/progress", _PROGRESS)
        self.topic = FolderTopic(self.archive.path)

    def consume(
        self,
        messages: DataFrame,
        batch_limit: int = BATCH_MESSAGES,
        start_offset: int | None = None,
        max_batches: int | None = None,
        options: Mapping[str, str] | None = None,
    ) -> Self:
        """Archive messages after the group's committed offset, up to ``max_batches`` batches.

        A new group starts at ``start_offset``, by default the earliest. ``options`` are passed to
        the streaming source.
        """
        latest_batch = self.archive.scan(self.archive.commits()[-1:])
        committed_offset = latest_batch.agg(F.max("msg_offset")).first()[0]
        if committed_offset is not None:
            messages = messages.filter(col("msg_offset") > committed_offset)
        elif start_offset is not None:
            messages = messages.filter(col("msg_offset") >= start_offset)

        last_run = self.progress.read().agg(F.max("run_no")).first()[0] or 0
        replay = Replay.by_offset(
            messages, batch_limit, **{**(options or {}), **_UNLIMITED_FILES_OPTIONS}
        )
        run = _ConsumerRun(self, replay.folder, last_run + 1, lag=messages.count())
        run.record_progress()
        with run.running(replay.stream) as query:
            for _ in replay.waiting[:max_batches]:
                replay.deliver(query)
        return self

    def archived(self) -> DataFrame:
        """Return every archived message joined with the progress row of its batch."""
        messages = self.archive.versions().withColumnRenamed("commit", "batch_no")
        return join_lookup(messages, self.progress.read(), ["batch_no"])


class _ConsumerRun(StreamJob):
    """A single run of a consumer group. Its checkpoint does not outlive the replay it reads."""

    def __init__(self, group: ConsumerGroup, folder: str, number: int, lag: int):
        super().__init__(group.archive.spark, folder)
        self._group = group
        self._number = number
        self._lag = lag

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        archive = self._group.archive
        if commit := archive.append(batch_df, label):
            self._lag -= archive.scan([commit]).count()
            self.record_progress()

    def record_progress(self) -> None:
        """Write the progress row for the latest archived batch, unless it already exists."""
        archive = self._group.archive
        for commit in archive.commits()[-1:]:
            progress_df = archive.scan([commit]).agg(
                lit(commit.number).cast(LONG).alias("batch_no"),
                lit(self._number).alias("run_no"),
                F.min("msg_offset").alias("first_offset"),
                F.max("msg_offset").alias("last_offset"),
                count("*").alias("messages"),
                lit(self._lag).cast(LONG).alias("lag"),
            )
            self._group.progress.append(progress_df, commit.label)
