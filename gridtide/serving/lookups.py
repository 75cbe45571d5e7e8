"""Point lookups for the four API routes, pruned to the store files that can match."""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, to_json

from gridtide.serving.dashboard import build_info_panels
from gridtide.serving.documents import (
    city_struct,
    collect_history_entries,
    iter_snapshot_json,
)
from gridtide.sources.requests import HISTORY_LENGTH
from gridtide.storage.store import RETENTION_SECONDS, PowerStore
from gridtide.storage.table import Span


class StoreReader:
    """Read-only view of a store's unexpired windows, up to the pointer at construction time.

    The TTL is measured back from ``as_of``, which defaults to the pointer. The four route methods
    return their JSON document as text chunks to be streamed in order.
    """

    def __init__(
        self,
        store: PowerStore,
        ttl_seconds: int = RETENTION_SECONDS,
        as_of: datetime | None = None,
    ):
        self._store = store
        pointer_micros = store.newest_window() or 0
        cutoff_micros = store.retained(ttl_seconds, as_of).first
        self._visible = Span(cutoff_micros, pointer_micros)
        self.pointer_ms = (
            pointer_micros // 1000 if pointer_micros >= cutoff_micros else 0
        )

    def latest_timestamp(self) -> Iterator[str]:
        """Yield the pointer as JSON, in epoch milliseconds, or 0 if it is missing or expired."""
        yield f'{{"timestamp":{self.pointer_ms}}}'

    def snapshot_at(self, timestamp_ms: int) -> Iterator[str]:
        """Return the snapshot of the window ending exactly at ``timestamp_ms``; empty if none."""
        return iter_snapshot_json(timestamp_ms, self.window(timestamp_ms))

    def latest_snapshot(self) -> Iterator[str]:
        """Return the snapshot of the window referenced by the pointer."""
        return self.snapshot_at(self.pointer_ms)

    def city_history(self, city_id: int, limit: int = HISTORY_LENGTH) -> Iterator[str]:
        """Return a city's latest windows, with the attributes of its latest write to any window.

        ``limit`` counts windows that have a reading, not seconds.
        """
        if limit < 1:
            raise ValueError(f"The limit must be at least 1, not {limit}")
        document = struct(
            max_by(city_struct(), struct("commit", "timewindow")).alias("city"),
            F.slice(collect_history_entries(), 1, limit).alias("power"),
        )
        return iter(
            self._store.series(city_id, self._visible).agg(to_json(document)).first()
        )

    def city_panel(self, city_id: int) -> DataFrame:
        """Return a city's info panel, or no rows if the city is not in the latest snapshot."""
        return build_info_panels(
            self.window(self.pointer_ms).filter(col("city_id") == city_id)
        )

    def window(self, timestamp_ms: int) -> DataFrame:
        """Return the rows of the window ending exactly at ``timestamp_ms``."""
        window_micros = timestamp_ms * 1000
        if self._visible.meets(Span(window_micros, window_micros)):
            return self._store.snapshot(window_micros)
        return self._store.snapshot(0).limit(0)
