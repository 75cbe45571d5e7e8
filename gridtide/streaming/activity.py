"""Per-city sessionization and inactivity alerts that tolerate out-of-order readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack, timestamp_micros

from gridtide.functions.clock import add_seconds
from gridtide.operators.sliding import POWER_WINDOW
from gridtide.operators.spells import merge_sessions, build_partial_sessions
from gridtide.schemas import DOUBLE, LONG, TIMESTAMP, build_schema
from gridtide.scratch import cached
from gridtide.sources.readings import filter_usable_readings
from gridtide.storage.table import Span
from gridtide.streaming.job import StreamJob

_SESSIONS = build_schema(
    city_id=LONG, first_ts=TIMESTAMP, last_ts=TIMESTAMP, readings=LONG, power=DOUBLE
)
_ARRIVAL_SESSIONS = build_schema(
    city_id=LONG, first_ts=TIMESTAMP, last_ts=TIMESTAMP, previous_ts=TIMESTAMP
)
_ALERTS = build_schema(city_id=LONG, last_seen=TIMESTAMP, resumed_at=TIMESTAMP)


class ActivitySessions(StreamJob):
    """Groups each city's readings into sessions with no gap longer than ``gap_seconds``.

    Open sessions are stored in the output table. Spark's session windows would withhold them until
    the watermark passes, drop late readings, and shuffle all readings of a city to one task.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_seconds: int = POWER_WINDOW.length_seconds,
    ):
        super().__init__(spark, folder)
        self.gap_seconds = gap_seconds
        self.sessions = self.table(
            "sessions", _SESSIONS, keys=["city_id", "last_ts"], time="last_ts"
        )

    def transform(self, readings: DataFrame) -> DataFrame:
        """Select usable readings, with columns aliased to match the session aggregates."""
        return filter_usable_readings(readings).select(
            "city_id", "ts", lit(1).alias("readings"), col("power_diff").alias("power")
        )

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        """Upsert the batch's sessions, replacing the stored sessions they extend or merge."""
        gap = self.gap_seconds
        sum_cols = ["readings", "power"]
        with cached(
            build_partial_sessions(batch_df, "city_id", "ts", gap, sum_cols)
        ) as partials:
            span = Span.of(partials, "first_ts")
            if span is None:
                return
            with cached(self._within_reach(partials, span)) as stored:
                merged = merge_sessions(
                    partials.unionByName(stored), "city_id", gap, sum_cols
                )
                with cached(merged):
                    self.sessions.append(merged, label, removing=stored)

    def _within_reach(self, partials: DataFrame, span: Span) -> DataFrame:
        city_bounds = partials.groupBy("city_id").agg(
            add_seconds(F.min("first_ts"), -self.gap_seconds).alias("reach_from"),
            add_seconds(F.max("last_ts"), self.gap_seconds).alias("reach_to"),
        )
        return (
            self.sessions.read(Span(first=span.first).widened(before=self.gap_seconds))
            .join(city_bounds, "city_id")
            .filter(col("last_ts") >= col("reach_from"))
            .filter(col("first_ts") <= col("reach_to"))
            .select(_SESSIONS.names)
        )


class SilenceAlerts(StreamJob):
    """Raises an alert when a city is inactive for too long, and closes it when data resumes.

    The clock is the latest arrival time across the feed. State is stored as arrival sessions in
    ``spells``: one row per city, plus one for each inactivity gap that has ended. A batch rewrites
    only its own cities' sessions, and detects newly inactive cities from recently ended sessions.
    """

    def __init__(self, spark: SparkSession, folder: str, silence_seconds: int = 300):
        super().__init__(spark, folder)
        self.silence_seconds = silence_seconds
        self.alerts = self.table("alerts", _ALERTS, keys=["city_id", "last_seen"])
        self.spells = self.table(
            "spells", _ARRIVAL_SESSIONS, keys=["city_id", "last_ts"], time="last_ts"
        )

    def transform(self, deliveries: DataFrame) -> DataFrame:
        """Treat every delivery as activity. One without a city still advances the clock."""
        return deliveries.select("city_id", "arrived_at")

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        """Upsert the alerts that the batch raises or closes, and delete those it invalidates."""
        gap = self.silence_seconds
        with cached(
            build_partial_sessions(batch_df, "city_id", "arrived_at", gap)
        ) as partials:
            batch_span = Span.of(partials, "last_ts")
            stored_span = self.spells.span()
            if batch_span is None or self.spells.has(label):
                return
            previous_clock = stored_span.last if stored_span else Span().first
            clock = Span(previous_clock, max(previous_clock, batch_span.last))
            batch_cities = partials.select("city_id").distinct()
            timed_out = self.spells.read(
                Span(clock.first, clock.last - 1).widened(gap, -gap)
            )
            with (
                cached(
                    self.spells.read().join(batch_cities, "city_id", "left_semi")
                ) as stored,
                cached(partials.unionByName(stored.drop("previous_ts"))) as combined,
                cached(
                    merge_sessions(combined, "city_id", gap).select(
                        _ARRIVAL_SESSIONS.names
                    )
                ) as merged,
            ):
                old_alerts = self._silences(stored, clock.first)
                new_alerts = self._silences(merged, clock.last)
                inactive = timed_out.join(batch_cities, "city_id", "left_anti").dropna(
                    subset="city_id"
                )
                alert_updates = new_alerts.subtract(old_alerts).unionByName(
                    inactive.select("city_id", col("last_ts").alias("last_seen")), True
                )
                # Write alerts first: once sessions are committed, a replay cannot recompute the diff.
                self.alerts.append(
                    alert_updates, label, removing=old_alerts.subtract(new_alerts)
                )
                self.spells.append(
                    merged.subtract(stored), label, removing=stored.subtract(merged)
                )

    def _silences(self, sessions: DataFrame, clock: int) -> DataFrame:
        gap_bounds = stack(lit(2), "last_ts", lit(None), "previous_ts", "first_ts")
        return (
            sessions.select("city_id", gap_bounds.alias("last_seen", "resumed_at"))
            .dropna(subset=["city_id", "last_seen"])
            .groupBy("city_id", "last_seen")
            .agg(F.max("resumed_at").alias("resumed_at"))
            .filter(
                add_seconds("last_seen", self.silence_seconds)
                < timestamp_micros(lit(clock))
            )
        )
