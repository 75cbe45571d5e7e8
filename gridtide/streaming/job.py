"""Base class for streaming jobs: checkpointing, triggers and idempotent micro-batch writes."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from concurrent.futures import Future
from contextlib import contextmanager, nullcontext
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gridtide.scratch import cached
from gridtide.session import local_defaults, overridden
from gridtide.storage.table import Table

# Keep state on executor disks rather than on the heap, unless the session overrides this.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_UNLIMITED = 2**31 - 1


class StreamJob(ABC):
    """A streaming query together with the folder that holds its tables and its checkpoint.

    Every write is labelled with its query and batch IDs, so a batch that Spark replays after a
    failure performs only the missing writes. The checkpoint is stored next to the tables because
    the job would reprocess all input without it.

    Attributes:
        output_mode: The streaming output mode of :meth:`transform`.
        keeps_state: Whether :meth:`transform` uses Spark's state store.
        tables: The tables that the job purges and compacts as it runs.
    """

    output_mode = "append"
    keeps_state = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.tables: list[Table] = []
        self._between_batches = threading.Event()
        self._between_batches.set()

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming plan from the inputs. By default, pass a single input through."""
        (stream,) = streams
        return stream

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        """Write one batch to the job's tables, passing ``label`` to every write."""

    def start(
        self, *streams: DataFrame, every_seconds: int | None = None
    ) -> StreamingQuery:
        """Start the query with the given trigger interval, or with ``availableNow`` if None."""
        trigger = {"availableNow": True}
        if every_seconds is not None:
            trigger = {"processingTime": f"{every_seconds} seconds"}
        query_id = Future()
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(
                lambda df, batch_id: self._on_batch(df, query_id.result(), batch_id)
            )
        )
        defaults = _STATE_DEFAULTS | local_defaults(self.spark)
        settings = {
            key: self.spark.conf.get(key, value) for key, value in defaults.items()
        }
        with overridden(self.spark, settings):
            query = writer.start()
        query_id.set_result(query.id)
        return query

    def catch_up(self, *streams: DataFrame) -> Self:
        """Process all currently available input and block until done."""
        self.start(*streams).awaitTermination()
        return self

    def run(self, *streams: DataFrame, every_seconds: int | None = None) -> None:
        """Run indefinitely at the given trigger interval or, without one, process available input."""
        if every_seconds:
            self.start(*streams, every_seconds=every_seconds).awaitTermination()
        else:
            self.catch_up(*streams)

    @contextmanager
    def running(
        self, *streams: DataFrame, every_seconds: int = 0
    ) -> Iterator[StreamingQuery]:
        """Run the query in a ``with`` block, triggering at the given interval or as input arrives."""
        query = self.start(*streams, every_seconds=every_seconds)
        try:
            yield query
        finally:
            self.stop(query)

    def stop(self, query: StreamingQuery) -> None:
        """Stop the query gracefully, waiting for the in-flight batch to finish."""
        self._between_batches.wait()
        query.stop()

    def table(self, name: str, schema: StructType, **table_options) -> Table:
        """Register and return a table inside the job's folder."""
        self.tables.append(
            Table(self.spark, f"{self.folder}/{name}", schema, **table_options)
        )
        return self.tables[-1]

    def tidy(self) -> None:
        """Purge superseded commits, then merge recent ones.

        Purging first gives readers one batch to finish before merged commits are deleted.
        """
        for table in self.tables:
            table.purge()
            table.merge_recent()

    def _on_batch(self, batch_df: DataFrame, query_id: str, batch_id: int) -> None:
        label = f"{query_id[:8]}-{batch_id}"
        self._between_batches.clear()
        try:
            # Skip maintenance for a replayed batch, which must still find its own commits.
            if not any(table.has(label) for table in self.tables):
                self.tidy()
            with (
                self._read_through(batch_df)
                if self.keeps_state
                else nullcontext(batch_df)
            ) as df:
                self.write_batch(df, label)
        finally:
            self._between_batches.set()

    @contextmanager
    def _read_through(self, batch_df: DataFrame) -> Iterator[DataFrame]:
        """Materialize a stateful batch once; Spark commits state only when it is fully consumed."""
        # This coalesce keeps all partitions; it only drops a sort order that Spark fails to cache.
        with cached(batch_df.coalesce(_UNLIMITED)) as df:
            df.write.format("noop").mode("append").save()
            # Stateful queries disable AQE, but the downstream writes need it to size files.
            with overridden(
                df.sparkSession,
                {_AQE_ENABLED_KEY: self.spark.conf.get(_AQE_ENABLED_KEY)},
            ):
                yield df
