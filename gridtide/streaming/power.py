"""The main job: aggregates messages into sliding-window power per city."""

from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, struct, when

from gridtide.functions.clock import MICROS_PER_SECOND, period_start
from gridtide.operators.sliding import POWER_WINDOW, SlidingWindow, window_runs
from gridtide.schemas import (
    ATTRIBUTE_TYPES,
    DOUBLE,
    LONG,
    POINTER,
    TIMESTAMP,
    build_schema,
)
from gridtide.session import run_concurrently
from gridtide.sources.messages import REJECTED_MESSAGES, split_messages
from gridtide.storage.store import PowerStore, retained_span
from gridtide.storage.table import WRITE_SETTINGS, Commit, Span, Table
from gridtide.streaming.job import StreamJob
from gridtide.streaming.panes import read_neighbouring_panes

# Structs compare field by field, so min() returns all fields of the earliest message.
EARLIEST_MESSAGE = build_schema(msg_time=TIMESTAMP, msg_offset=LONG, **ATTRIBUTE_TYPES)
_PANES = build_schema(
    city_id=LONG, pane_start=TIMESTAMP, power=DOUBLE, earliest=EARLIEST_MESSAGE
)
_TOTALS = build_schema(city_id=LONG, expired_power=DOUBLE)
_RETENTION_SUMMARY_COLUMNS = "city_id by_time_rows by_city_rows oldest_window retained_power expired_power".split()

# Expiry rewrites the retained rows, so defer it until data is overdue by this fraction of the TTL.
_EXPIRY_SLACK = 0.25


class PowerStream(StreamJob):
    """Aggregates the topic into a store, using each message's broker timestamp as event time.

    A window is written when it closes: once a message ``grace_seconds`` past its end has been
    seen, or when a bounded input ends. The store's pointer therefore refers to a complete window.
    Per-second sums are persisted in a table rather than in watermarked state, so arbitrarily late
    messages are still counted by rewriting their windows. Each window takes its attributes from
    its earliest message.

    If ``ttl_seconds`` is set, windows that end that long before the latest one are purged while
    the job runs, and only their total per city is kept.
    """

    def __init__(
        self,
        store: PowerStore,
        window: SlidingWindow = POWER_WINDOW,
        grace_seconds: int = 0,
        ttl_seconds: int | None = None,
    ):
        super().__init__(store.spark, f"{store.folder}/stream")
        self.store = store
        self.window = window
        self.grace_seconds = grace_seconds
        self.ttl_seconds = ttl_seconds
        self.panes = self.table("panes", _PANES, time="pane_start")
        self.closed = self.table("closed", POINTER, time="timewindow")
        self.dropped = self.table("dropped", _TOTALS)
        self.rejected = Table(
            self.spark, store.quarantine_path("messages"), REJECTED_MESSAGES
        )
        self.tables += [self.rejected, *store.window_tables]

    def write_batch(self, batch: DataFrame, label: str) -> None:
        """Quarantine invalid messages and write the windows that valid ones close or update."""
        with split_messages(batch) as (accepted, rejected):
            commit, _ = run_concurrently(
                batch.sparkSession,
                WRITE_SETTINGS,
                lambda: self.panes.append(self._to_panes(accepted), label),
                lambda: self.rejected.append(rejected, label),
            )
        if commit:
            self._write(
                self.panes.span().widened(after=-self.grace_seconds).last, label, commit
            )

    def catch_up(self, *streams: DataFrame) -> Self:
        """Process all available input, then close the remaining windows."""
        super().catch_up(*streams)
        self.close_windows()
        self._expire(slack=0)
        self.tidy()
        return self

    def tidy(self) -> None:
        """Expire overdue data, then run the standard table maintenance."""
        self._expire(_EXPIRY_SLACK)
        super().tidy()

    def close_windows(self, until: int | None = None) -> None:
        """Close windows up to ``until`` (epoch microseconds), or all. Call between batches."""
        if span := self.panes.span():
            last_window_end = span.widened(after=self.window.length_seconds).last
            until = last_window_end if until is None else min(until, last_window_end)
            self._write(until, f"closing-{self.panes.commits()[-1].number}-{until}")

    def accounts(self) -> DataFrame:
        """Summarise the data retained in each layout and the expired power for every city seen."""
        by_time = self.store.by_time.read().groupBy("city_id")
        retained = by_time.agg(
            count("*").alias("by_time_rows"),
            F.min("timewindow").alias("oldest_window"),
            F.sum("power").alias("retained_power"),
        )
        by_city = self.store.by_city.read().groupBy("city_id")
        return (
            self._plus_expired(self.panes.read())
            .join(retained, "city_id", "left")
            .join(by_city.agg(count("*").alias("by_city_rows")), "city_id", "left")
            .select(_RETENTION_SUMMARY_COLUMNS)
            .fillna(0)
        )

    def _write(self, until: int, label: str, commit: Commit | None = None) -> None:
        """Write open windows up to ``until`` and rewrite closed ones affected by ``commit``."""
        window = self.window
        closed_span = self.closed.span()
        closed_until = closed_span.last if closed_span else Span().first
        if commit is None and until <= closed_until:
            return
        until = max(until, closed_until)
        pending_span = Span(closed_until + 1, until).widened(
            before=window.length_seconds
        )
        panes = read_neighbouring_panes(self.panes, commit, window, pending_span)
        runs = window_runs(
            panes.withColumn("pane", window.pane("pane_start")),
            ["city_id"],
            window,
            power=F.sum("power"),
            earliest=F.min("earliest"),
            fresh=F.max("fresh"),
        )
        first_unwritten = when(~col("fresh"), window.ended_by(closed_until) + 1)
        first_retained = lit(self._last_expired() + 1)
        clipped_runs = runs.select(
            "city_id",
            greatest("first_window", first_unwritten, first_retained).alias(
                "first_window"
            ),
            least("last_window", lit(window.ended_by(until))).alias("last_window"),
            "power",
            *(f"earliest.{name}" for name in ATTRIBUTE_TYPES),
        )
        changed_runs = clipped_runs.filter(col("first_window") <= col("last_window"))
        self.store.write_runs(changed_runs, window, label)
        if until > closed_until:
            self.closed.mark(Span(until, until))

    def _retained(self) -> Span:
        """Return the retention span, measured back from the last window containing a message."""
        span = self.panes.span()
        if self.ttl_seconds is None or span is None:
            return Span()
        return retained_span(
            span.widened(after=self.window.length_seconds).last, self.ttl_seconds
        )

    def _last_expired(self) -> int:
        return self.window.ended_by(self._retained().first - 1)

    def _expire(self, slack: float) -> None:
        """Purge expired data. The commit label prevents double-counting panes on a retry."""
        retained = self._retained()
        stored = self.store.by_city.span()
        if retained == Span():
            return
        label = f"expiry-{self.panes.commits()[-1].number}"
        cutoff = retained.first - slack * self.ttl_seconds * MICROS_PER_SECOND
        if (
            slack
            and not self.dropped.has(label)
            and (stored is None or stored.first >= cutoff)
        ):
            return
        required_span = retained.widened(before=self.window.length_seconds)
        if self.panes.span().first < required_span.first:
            expired_panes = self.panes.read(Span(last=required_span.first - 1))
            self.dropped.replace(self._plus_expired(expired_panes), label)
            self.panes.compact(required_span)
        for table in self.store.window_tables:
            if (span := table.span()) and span.first < retained.first:
                table.compact(retained)

    def _plus_expired(self, panes: DataFrame) -> DataFrame:
        """Return the dropped-pane totals plus each pane's power, once per expired window."""
        pane_lag = self._last_expired() + 1 - self.window.pane("pane_start")
        num_expired = least(greatest(pane_lag, lit(0)), lit(self.window.panes))
        increments = panes.select(
            "city_id", (col("power") * num_expired).alias("expired_power")
        )
        by_city = self.dropped.read().unionByName(increments).groupBy("city_id")
        return by_city.agg(F.sum("expired_power").alias("expired_power"))

    def _to_panes(self, readings: DataFrame) -> DataFrame:
        pane_start = period_start("msg_time", self.window.slide_seconds).alias(
            "pane_start"
        )
        return readings.groupBy("city_id", pane_start).agg(
            F.sum("power_diff").alias("power"),
            F.min(struct(*EARLIEST_MESSAGE.names)).alias("earliest"),
        )
