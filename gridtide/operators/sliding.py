"""Sliding-window aggregates that avoid shuffling a copy of each row for each of its windows.

Windows are indexed by their end time, in slides since the epoch. Rows are pre-aggregated into
*panes*, one per key and slide. A key's result changes only when a pane enters or leaves the window,
so it is computed once per *run* of identical windows, and runs are exploded after the last shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    timestamp_seconds,
    when,
)

from gridtide.functions.clock import MICROS_PER_SECOND, period_index
from gridtide.functions.numbers import floor_div
from gridtide.operators.sizing import repartition_for_sort

# Time block size, in window lengths. Partitioning by key and block spreads a hot key across tasks.
_WINDOW_LENGTHS_PER_BLOCK = 64


@dataclass(frozen=True)
class SlidingWindow:
    """Windows that end at every multiple of the slide, start inclusive and end exclusive."""

    length_seconds: int
    slide_seconds: int

    def __post_init__(self) -> None:
        length = self.length_seconds
        slide = self.slide_seconds
        if not 0 < slide <= length or length % slide:
            raise ValueError(
                f"A length of {length} s is not a positive multiple of {slide} s"
            )

    @property
    def panes(self) -> int:
        """The number of panes per window, which is also the number of windows containing a row."""
        return self.length_seconds // self.slide_seconds

    def pane(self, timestamp: Column | str) -> Column:
        """Return the pane index of ``timestamp``: the index of the first window containing it."""
        return period_index(timestamp, self.slide_seconds) + 1

    def end(self, window_index: Column) -> Column:
        """Return the end timestamp of the window with the given index."""
        return timestamp_seconds(window_index * self.slide_seconds)

    def ended_by(self, epoch_micros: int) -> int:
        """Return the index of the last window that ends at or before ``epoch_micros``."""
        return epoch_micros // (self.slide_seconds * MICROS_PER_SECOND)


# Default window for summing a city's power. Jobs can override it.
POWER_WINDOW = SlidingWindow(length_seconds=15, slide_seconds=1)


def window_runs(
    panes: DataFrame, keys: Sequence[str], window: SlidingWindow, **aggregates: Column
) -> DataFrame:
    """Aggregate panes into runs of windows, from ``first_window`` through ``last_window``.

    ``panes`` contains the keys, ``pane`` and the value columns. The aggregates must ignore nulls.
    Empty windows are omitted.
    """
    block_size = window.panes * _WINDOW_LENGTHS_PER_BLOCK
    pane = col("pane")
    is_entry = col("enters")
    edge = col("edge")
    value_cols = [name for name in panes.columns if name not in (*keys, "pane")]
    blocks = explode_range_blocks(panes, pane, pane + window.panes - 1, block_size)
    pane_events = (
        repartition_for_sort(blocks, *keys, "block")
        .withColumn("enters", explode(lit([True, False])))
        .withColumn("edge", when(is_entry, pane).otherwise(pane + window.panes))
        .withColumns({name: when(is_entry, col(name)) for name in value_cols})
    )
    window_spec = Window.partitionBy(*keys, "block").orderBy("edge")
    frame = window_spec.rangeBetween(1 - window.panes, Window.currentRow)
    block_start = col("block") * block_size
    runs = pane_events.select(
        *keys,
        greatest(edge, block_start).alias("first_window"),
        (least(lead(edge).over(window_spec), block_start + block_size) - 1).alias(
            "last_window"
        ),
        F.max(is_entry).over(frame).alias("occupied"),
        *(aggregate.over(frame).alias(name) for name, aggregate in aggregates.items()),
    )
    has_windows = col("first_window") <= col("last_window")
    return runs.filter(col("occupied") & has_windows).drop("occupied")


def each_window(
    runs: DataFrame, window: SlidingWindow, backwards: bool = False
) -> DataFrame:
    """Explode runs into one row per window, with the window end time in ``timewindow``."""
    bound_cols = (
        ("last_window", "first_window")
        if backwards
        else ("first_window", "last_window")
    )
    other_cols = runs.drop(*bound_cols).columns
    exploded = runs.withColumn("number", explode(sequence(*bound_cols)))
    return exploded.select(window.end(col("number")).alias("timewindow"), *other_cols)


def explode_range_blocks(
    df: DataFrame, first: Column, last: Column, block_size: int
) -> DataFrame:
    """Replicate each row for every ``block`` that overlaps the range [``first``, ``last``]."""
    return df.withColumn(
        "block",
        explode(sequence(floor_div(first, block_size), floor_div(last, block_size))),
    )
