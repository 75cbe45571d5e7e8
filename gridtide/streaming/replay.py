"""Replays a stored topic as a stream, one chunk at a time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from gridtide.files import (
    OwnFolder,
    list_folder,
    make_folder,
    create_scratch_folder,
    write_files,
)
from gridtide.functions.numbers import floor_div
from gridtide.operators.ordered import add_global_row_number
from gridtide.schemas import TOPIC_MESSAGES
from gridtide.sources.tables import stream_files


class Replay:
    """Stages messages in a scratch folder and releases them to a file stream in chunks.

    Each chunk is one ``instalment`` partition. Unless the source ``options`` override it, the
    default byte limit per micro-batch applies, so a large chunk spans several batches.

    Attributes:
        waiting: Sorted IDs of the chunks that have not been released yet.
        stream: Streaming DataFrame of the released messages.
    """

    def __init__(self, messages: DataFrame, chunk_col: Column, **options: str):
        self._spark = spark = messages.sparkSession
        self.folder = create_scratch_folder(spark)
        chunked = messages.select(*TOPIC_MESSAGES.names, chunk_col.alias("instalment"))
        staging_dir = f"{self.folder}/held"
        write_files(
            chunked.hint("rebalance", "instalment"),
            staging_dir,
            partitions=["instalment"],
        )
        chunk_ids = (
            name.partition("instalment=")[2] for name in list_folder(spark, staging_dir)
        )
        self.waiting = sorted(int(chunk_id) for chunk_id in chunk_ids if chunk_id)
        make_folder(spark, f"{self.folder}/released")
        self.stream = stream_files(
            spark, f"{self.folder}/released", TOPIC_MESSAGES, **options
        )

    @classmethod
    def by_offset(cls, messages: DataFrame, size: int, **options: str) -> "Replay":
        """Create a replay with ``size`` messages per chunk, in offset order."""
        numbered, _ = add_global_row_number(messages, ["msg_offset"])
        return cls(numbered, floor_div(col("position") - 1, size), **options)

    @classmethod
    def in_parts(cls, messages: DataFrame, max_chunks: int) -> "Replay":
        """Create a replay with at most ``max_chunks`` equally sized chunks, in offset order."""
        return cls.by_offset(messages, max(-(-messages.count() // max_chunks), 1))

    def release(self, count: int = 1) -> DataFrame:
        """Release up to ``count`` pending chunks and return the stream."""
        for chunk_id in self.waiting[:count]:
            chunk_dir = OwnFolder(
                self._spark, f"{self.folder}/held/instalment={chunk_id}"
            )
            chunk_dir.rename(f"{self.folder}/released/{chunk_id}")
        del self.waiting[:count]
        return self.stream

    def deliver(self, query: StreamingQuery) -> None:
        """Release the next chunk and block until the running query has processed it."""
        self.release()
        # The first call may return early because of a file listing that began before the release.
        query.processAllAvailable()
        query.processAllAvailable()
