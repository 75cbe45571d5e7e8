"""The main job in processing time: each window is written once, after it closes."""

from contextlib import AbstractContextManager
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, struct, when
from pyspark.sql.streaming import StreamingQuery

from gridtide.operators.sliding import POWER_WINDOW, SlidingWindow
from gridtide.schemas import ATTRIBUTES
from gridtide.sources.messages import REJECTED_MESSAGES, decode_messages
from gridtide.storage.store import RETENTION_SECONDS, PowerStore
from gridtide.storage.table import Span, Table
from gridtide.streaming.job import StreamJob
from gridtide.streaming.power import EARLIEST_MESSAGE
from gridtide.streaming.replay import Replay


class LiveStream(StreamJob):
    """Aggregates messages by processing time, closing windows even when the topic is idle.

    Timestamps are assigned on receipt and never decrease, so no message is late and the watermark
    drops nothing.
    """

    keeps_state = True

    def __init__(
        self,
        store: PowerStore,
        window: SlidingWindow = POWER_WINDOW,
        ttl_seconds: int = RETENTION_SECONDS,
    ):
        super().__init__(store.spark, f"{store.folder}/live")
        self.store = store
        self.window = window
        self.ttl_seconds = ttl_seconds
        self.rejected = Table(
            self.spark, store.quarantine_path("live_messages"), REJECTED_MESSAGES
        )
        self.tables += [self.rejected, *store.window_tables]

    def transform(self, messages: DataFrame) -> DataFrame:
        """Sum power per window, pre-aggregating into panes so that fewer rows are expanded.

        Invalid messages pass through as separate groups, so the topic is read and decoded once.
        Heartbeat rows with a null city advance the watermark.
        """
        window = self.window
        length = f"{window.length_seconds} seconds"
        slide = f"{window.slide_seconds} seconds"
        heartbeat = self.spark.readStream.load(format="rate", numPartitions=1).select()
        rejected_message = when(col("status") != "ok", struct(*REJECTED_MESSAGES.names))
        aggregates = F.sum("power").alias("power"), F.min("earliest").alias("earliest")
        is_first_window = col("window.end") == window.end(
            window.pane("earliest.msg_time")
        )
        return (
            decode_messages(messages)
            .withColumn("rejected", rejected_message)
            .unionByName(heartbeat, allowMissingColumns=True)
            .withColumn("msg_time", current_timestamp())
            .withColumns(
                {
                    "power": col("power_diff"),
                    "earliest": struct(*EARLIEST_MESSAGE.names),
                }
            )
            .withWatermark("msg_time", "0 seconds")
            .groupBy("city_id", "rejected", F.window("msg_time", slide))
            .agg(*aggregates)
            .groupBy("city_id", "rejected", F.window("window", length, slide))
            .agg(*aggregates)
            .select(
                col("window.end").alias("timewindow"),
                "city_id",
                "power",
                *(f"earliest.{name}" for name in ATTRIBUTES),
                when(is_first_window, col("rejected")).alias("rejected"),
            )
        )

    def write_batch(self, batch: DataFrame, label: str) -> None:
        """Quarantine invalid messages, write newly closed windows and purge expired ones."""
        # Filter here: in the streaming plan, Spark would drop the heartbeat before the watermark.
        window_count, rejected_count = batch.agg(
            count("city_id"), count("rejected")
        ).first()
        if rejected_count:
            self.rejected.append(
                batch.dropna(subset="rejected").select("rejected.*"), label
            )
        if window_count:
            self.store.write_windows(batch.dropna(subset="city_id"), label)
        self.store.purge(self.retained())

    def retained(self) -> Span:
        """Return the time span of the windows that are currently within the TTL."""
        return self.store.retained(self.ttl_seconds, datetime.now(UTC))

    def running(self, messages: DataFrame) -> AbstractContextManager[StreamingQuery]:
        """Return a context manager that runs the query with one micro-batch per slide interval."""
        return super().running(messages, every_seconds=self.window.slide_seconds)

    def run_until_idle(self, messages: DataFrame) -> None:
        """Run until the topic has been idle long enough for its last window to be written."""
        with self.running(messages) as query:
            self._await_idle(query)

    def play(self, replay: Replay) -> None:
        """Process a replay's chunks in separate micro-batches, then run until idle."""
        with self.running(replay.release()) as query:
            last_batch_id = None
            while replay.waiting and not query.awaitTermination(
                self.window.slide_seconds / 4
            ):
                if (
                    progress := query.lastProgress
                ) and progress.batchId != last_batch_id:
                    last_batch_id = progress.batchId
                    replay.release()
            self._await_idle(query)

    def _await_idle(self, query: StreamingQuery) -> None:
        window_length = timedelta(seconds=self.window.length_seconds)
        last_received_at = datetime.now(UTC)
        while not query.awaitTermination(self.window.slide_seconds / 4):
            for progress in query.recentProgress:
                times = {
                    key: datetime.fromisoformat(ts)
                    for key, ts in progress.eventTime.items()
                }
                if progress.sources[0].numInputRows and "max" in times:
                    last_received_at = max(last_received_at, times["max"])
                elif (
                    times.get("watermark", last_received_at)
                    >= last_received_at + window_length
                ):
                    return
