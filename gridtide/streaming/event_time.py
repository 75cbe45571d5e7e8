"""Event-time sliding windows, each of which closes a grace period after its end."""

import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from gridtide.functions.clock import period_start, add_seconds
from gridtide.operators.sliding import (
    POWER_WINDOW,
    SlidingWindow,
    each_window,
    window_runs,
)
from gridtide.schemas import (
    DOUBLE,
    LONG,
    METER_READINGS,
    TIMESTAMP,
    WINDOW_KEY,
    build_schema,
)
from gridtide.sources.readings import filter_usable_readings
from gridtide.streaming.job import StreamJob
from gridtide.streaming.panes import add_panes

_WINDOWS = build_schema(timewindow=TIMESTAMP, city_id=LONG, power=DOUBLE, readings=LONG)
_PANES = build_schema(
    city_id=LONG, pane_start=TIMESTAMP, missed_windows=LONG, power=DOUBLE, readings=LONG
)
_SUM_COLUMNS = ("power", "readings", "fresh")
_LATE_READINGS = StructType([*METER_READINGS, *build_schema(missed_windows=LONG)])


class EventTimeWindows(StreamJob):
    """Aggregates a reading into each of its windows that was still open at its ``arrived_at``.

    With Spark's watermark, lateness would depend on batch order, and one meter clock running ahead
    would close windows for all meters. Using ``arrived_at`` makes replays deterministic.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        grace_seconds: int = 10,
        window: SlidingWindow = POWER_WINDOW,
    ):
        super().__init__(spark, folder)
        self.grace_seconds = grace_seconds
        self.window = window
        self.windows = self.table(
            "windows", _WINDOWS, keys=WINDOW_KEY, time="timewindow"
        )
        self.late_readings = self.table("late_readings", _LATE_READINGS)
        self.panes = self.table("panes", _PANES, time="pane_start")

    def transform(self, readings: DataFrame) -> DataFrame:
        """Add ``missed_windows``: how many of a usable reading's windows had closed on arrival."""
        window = self.window
        num_closed = window.pane(
            add_seconds("arrived_at", -self.grace_seconds)
        ) - window.pane("ts")
        num_missed = least(greatest(num_closed, lit(0)), lit(window.panes))
        return filter_usable_readings(readings).withColumn("missed_windows", num_missed)

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        """Record late readings, then upsert every window that the batch contributes to."""
        window = self.window
        num_missed = col("missed_windows")
        self.late_readings.append(batch_df.filter(num_missed > 0), label)
        pane_start = period_start("ts", window.slide_seconds).alias("pane_start")
        new_panes = (
            batch_df.filter(num_missed < window.panes)
            .groupBy("city_id", pane_start, num_missed)
            .agg(F.sum("power_diff").alias("power"), count("*").alias("readings"))
        )
        panes = add_panes(self.panes, new_panes, label, window)
        if panes is not None:
            self.windows.append(each_window(self._changed_runs(panes), window), label)

    def _changed_runs(self, panes: DataFrame) -> DataFrame:
        """Return the totals of the window runs that the batch changed.

        On-time panes are summed directly. Late panes are collected into an array and included only
        from the first window that was still open when they arrived.
        """
        window = self.window
        is_late = col("missed_windows") > 0
        panes = panes.withColumns(
            {"pane": window.pane("pane_start"), "fresh": col("fresh").cast("long")}
        )
        first_open_window = (col("pane") + col("missed_windows")).alias("pane")
        # An empty pane starts a new run at the first window that a late pane contributes to.
        boundary_panes = panes.filter(is_late).select("city_id", first_open_window)
        runs = window_runs(
            panes.unionByName(boundary_panes, allowMissingColumns=True).select(
                "city_id",
                "pane",
                when(is_late, struct(first_open_window, *_SUM_COLUMNS)).alias("late"),
                *(
                    when(~is_late, col(name)).otherwise(0).alias(name)
                    for name in _SUM_COLUMNS
                ),
            ),
            ["city_id"],
            window,
            late=collect_list("late"),
            **{name: F.sum(name) for name in _SUM_COLUMNS},
        )
        included = F.filter("late", lambda pane: pane["pane"] <= col("first_window"))
        totals = {
            name: aggregate(included[name], name, operator.add) for name in _SUM_COLUMNS
        }
        return runs.withColumns(totals).filter(col("fresh") > 0).drop("late")
