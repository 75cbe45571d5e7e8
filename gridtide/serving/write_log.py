"""Reconstruct a store's state from its write log."""

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    timestamp_micros,
    unix_micros,
    unix_millis,
    when,
)

from gridtide.functions.clock import to_epoch_micros
from gridtide.operators.versions import latest_by_key
from gridtide.schemas import POINTER_WRITES, WINDOW_KEY, WINDOW_WRITES
from gridtide.sources.tables import read_table
from gridtide.storage.store import RETENTION_SECONDS, PowerStore, retained_span
from gridtide.storage.table import Table


def get_latest_writes(writes: DataFrame) -> DataFrame:
    """Return the latest write for each window and city."""
    return latest_by_key(writes, WINDOW_KEY, "write_id")


@dataclass(frozen=True)
class WriteLog:
    """A log of window writes and pointer writes with a shared TTL.

    Attributes:
        pointers: Pointer writes; required only to resolve the pointer.
        ttl_seconds: Time to live of each write; None disables expiry.
        as_of: Reference time for the TTL; defaults to the time of the latest window write.
    """

    writes: DataFrame
    pointers: DataFrame | None = None
    ttl_seconds: int | None = RETENTION_SECONDS
    as_of: datetime | None = None

    @classmethod
    def from_tables(
        cls, spark: SparkSession, data_dir: str, **ttl_options
    ) -> "WriteLog":
        """Load the log from the ``window_writes`` and ``pointer_writes`` tables in ``data_dir``."""
        table_names = ("window_writes", "pointer_writes")
        return cls(
            *(read_table(spark, data_dir, name) for name in table_names), **ttl_options
        )

    @classmethod
    def from_store(cls, store: PowerStore, **ttl_options) -> "WriteLog":
        """Build the log from a store, using each window's end time as its write time."""
        pointers = _read_with_commit_metadata(store.pointer).withColumn(
            "pointer_id", unix_micros("timewindow")
        )
        writes = _read_with_commit_metadata(store.by_time).withColumn(
            "write_id", col("commit")
        )
        return cls(
            writes.select(WINDOW_WRITES.names),
            pointers.select(POINTER_WRITES.names),
            **ttl_options
        )

    @cached_property
    def unexpired(self) -> Column:
        """Whether a write's ``written_at`` is within the TTL."""
        as_of_micros = None if self.ttl_seconds is None else self._as_of_micros()
        if as_of_micros is None:
            return lit(True)
        return retained_span(as_of_micros, self.ttl_seconds).holds("written_at")

    @cached_property
    def pointer(self) -> Column:
        """The window referenced by the latest pointer write; null if that is missing or expired.

        Collected once and used as a literal, so filters on it are pushed down to the Parquet scan.
        """
        if self.pointers is None:
            raise ValueError("This log was opened without its pointer writes")
        window_micros = when(self.unexpired, unix_micros("timewindow"))
        latest_row = (
            self.pointers.orderBy(desc("pointer_id")).select(window_micros).first()
        )
        return timestamp_micros(lit(latest_row[0] if latest_row else None).cast("long"))

    @property
    def pointer_ms(self) -> Column:
        """The pointer as returned to clients: epoch milliseconds, or 0 if it is null."""
        return coalesce(unix_millis(self.pointer), lit(0).cast("long"))

    def live_rows(self, writes: DataFrame | None = None) -> DataFrame:
        """Return each key's latest row unless expired. Expiry never restores an overwritten row.

        Pass ``writes`` filtered to specific windows or cities to avoid processing the whole log.
        """
        return get_latest_writes(self.writes if writes is None else writes).filter(
            self.unexpired
        )

    def latest_snapshot(self) -> DataFrame:
        """Return the live rows of the window referenced by the pointer."""
        return self.live_rows().filter(col("timewindow") == self.pointer)

    def _as_of_micros(self) -> int | None:
        if self.as_of is not None:
            return to_epoch_micros(self.as_of)
        return self.writes.agg(unix_micros(F.max("written_at"))).first()[0]


def _read_with_commit_metadata(table: Table) -> DataFrame:
    metadata_columns = {"batch_id": col("commit"), "written_at": col("timewindow")}
    return table.scan(table.commits()).withColumns(metadata_columns)
