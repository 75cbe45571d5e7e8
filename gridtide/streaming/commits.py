"""Stream-stream join of window writes with the pointer writes that commit them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, collect_set, explode
from pyspark.sql.types import StructType

from gridtide.functions.clock import period_index, add_seconds
from gridtide.operators.joins import join_lookup
from gridtide.schemas import DOUBLE, LONG, TIMESTAMP, build_schema
from gridtide.scratch import cached
from gridtide.storage.table import Commit, Span, Table
from gridtide.streaming.job import StreamJob

_POINTERS = build_schema(batch_id=LONG, written_at=TIMESTAMP)
_WRITES = build_schema(
    write_id=LONG,
    batch_id=LONG,
    written_at=TIMESTAMP,
    timewindow=TIMESTAMP,
    city_id=LONG,
    power=DOUBLE,
)
_COMMITTED = StructType([*_WRITES, *build_schema(committed_at=TIMESTAMP)])


class CommittedWindows(StreamJob):
    """Classifies window writes by whether their batch wrote its pointer within the deadline.

    A write stays in ``uncommitted`` until a pointer moves it to ``committed``. State never expires,
    so either stream may lag by any amount, and ``uncommitted`` is complete after each batch.
    """

    def __init__(self, spark: SparkSession, folder: str, deadline_seconds: int = 60):
        super().__init__(spark, folder)
        self.deadline_seconds = deadline_seconds
        self.committed = self.table(
            "committed", _COMMITTED, keys=["write_id"], time="written_at"
        )
        self.uncommitted = self.table(
            "uncommitted", _WRITES, keys=["write_id"], time="written_at"
        )
        self.pointers = self.table("pointers", _POINTERS, time="written_at")

    def transform(self, writes: DataFrame, pointers: DataFrame) -> DataFrame:
        """Union the two streams. Pointer writes are the rows with a null ``write_id``."""
        return writes.select(_WRITES.names).unionByName(
            pointers.select(_POINTERS.names), allowMissingColumns=True
        )

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        """Classify new writes, and re-evaluate earlier ones that a new pointer may commit."""
        is_pointer = col("write_id").isNull()
        writes = batch_df.filter(~is_pointer)
        pending_writes = writes.limit(0)
        if pointer_commit := self.pointers.append(batch_df.filter(is_pointer), label):
            pending_writes = self._affected(self.uncommitted, pointer_commit)
            # An out-of-order pointer can give a committed write an earlier commit time.
            committed_writes = self._affected(self.committed, pointer_commit)
            writes = writes.unionByName(pending_writes).unionByName(committed_writes)
        span = Span.of(writes, "written_at")
        if span is None:
            return
        with cached(self._with_commit_times(writes, span)) as classified:
            is_pending = col("committed_at").isNull()
            self.committed.append(classified.filter(~is_pending), label)
            self.uncommitted.append(
                classified.filter(is_pending), label, removing=pending_writes
            )

    def _affected(self, table: Table, pointer_commit: Commit) -> DataFrame:
        batch_ids = self.pointers.scan([pointer_commit]).select("batch_id").distinct()
        candidates = table.read(
            pointer_commit.span.widened(before=self.deadline_seconds)
        )
        return join_lookup(candidates, batch_ids, ["batch_id"], "inner").select(
            _WRITES.names
        )

    def _with_commit_times(self, writes: DataFrame, span: Span) -> DataFrame:
        """Add ``committed_at``, the earliest pointer time within each write's deadline.

        Each write joins to one array: its batch's pointer times in the same period and the next.
        """
        written_at = col("written_at")
        deadline = self.deadline_seconds
        period = period_index(written_at, deadline)
        pointer_times = (
            self.pointers.read(span.widened(after=deadline))
            .withColumn("period", explode(array(period, period - 1)))
            .groupBy("batch_id", "period")
            .agg(collect_set(written_at).alias("times"))
        )
        cutoff = add_seconds(written_at, deadline)
        valid_times = F.filter("times", lambda ts: ts.between(written_at, cutoff))
        writes = writes.withColumn("period", period)
        joined = join_lookup(writes, pointer_times, ["batch_id", "period"])
        return joined.select(
            *_WRITES.names, array_min(valid_times).alias("committed_at")
        )
