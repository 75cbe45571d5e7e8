"""The power store: master data, window sums in two layouts, and a pointer to the latest window."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    max_by,
    pmod,
    timestamp_micros,
    xxhash64,
)
from pyspark.sql.types import StructType

from gridtide import schemas
from gridtide.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    to_epoch_micros,
    period_index,
)
from gridtide.operators.joins import join_lookup
from gridtide.operators.sizing import fits_broadcast
from gridtide.operators.sliding import SlidingWindow, each_window
from gridtide.operators.versions import latest_by_key
from gridtide.scratch import cached, materialize
from gridtide.session import overridden, run_concurrently
from gridtide.storage.table import WRITE_SETTINGS, Commit, Span, Table, rebalance_by

# Default TTL for window rows and the pointer.
RETENTION_SECONDS = 3600

# Part of the on-disk layout: changing this breaks lookups in existing stores.
_CITY_BUCKETS = 16


class PowerStore:
    """The city, by-time, by-city and pointer tables under one root directory.

    ``by_time`` and ``by_city`` hold the same sums, partitioned and sorted for the two access
    patterns. ``pointer`` is written last, so it only references windows committed to both.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.cities = Table(spark, f"{folder}/cities", schemas.CITIES, keys=["city_id"])
        self.by_time = by_time_table(spark, f"{folder}/by_time")
        self.by_city = by_city_table(spark, f"{folder}/by_city")
        self.pointer = Table(
            spark, f"{folder}/pointer", schemas.POINTER, time="timewindow"
        )
        self.window_tables = (self.pointer, self.by_time, self.by_city)

    def create(self) -> None:
        """Create any tables that do not exist yet."""
        for table in (self.cities, *self.window_tables):
            table.create()

    def quarantine_path(self, name: str) -> str:
        """Return the path where this store's ingestion jobs quarantine invalid input."""
        return f"{self.folder}/quarantine/{name}"

    def write_windows(self, df: DataFrame, label: str = "") -> Commit | None:
        """Upsert window rows into both layouts, advance the pointer and return the by-time commit.

        Empty input is a no-op. Retrying an interrupted call with the same ``label`` performs only
        the missing writes.
        """
        return self._write(df, lambda table: table.append(df, label), label)

    def write_runs(
        self, runs: DataFrame, window: SlidingWindow, label: str = ""
    ) -> Commit | None:
        """Like :meth:`write_windows`, but for run-length encoded windows.

        The runs are shuffled once for both layouts and sorted by their first window. Only then
        are they exploded into window rows, which are written directly to the files.
        """
        first_window_end = window.end(col("first_window"))
        runs = runs.select(
            *schemas.CITIES.names, "first_window", "last_window", "power"
        )
        runs = rebalance_by(runs, _partition_keys(first_window_end))

        def upsert(table: Table) -> Commit | None:
            sorted_runs = runs.withColumn(
                "timewindow", first_window_end
            ).sortWithinPartitions(*table.order)
            df = each_window(
                sorted_runs.drop("timewindow"), window, backwards=table is self.by_city
            )
            return table.append_arranged(df, label)

        with overridden(runs.sparkSession, WRITE_SETTINGS), cached(runs):
            return self._write(runs, upsert, label)

    def move_pointer(self, label: str = "") -> None:
        """Advance the pointer to the latest window committed to both layouts."""
        spans = [table.span() for table in (self.by_time, self.by_city)]
        if all(spans):
            latest_window = timestamp_micros(lit(min(last for _, last in spans))).alias(
                "timewindow"
            )
            self.pointer.append(
                self.spark.range(1, numPartitions=1).select(latest_window), label
            )

    def newest_window(self) -> int | None:
        """Return the pointer in epoch microseconds, or None before the first write."""
        span = self.pointer.span()
        return span.last if span else None

    def retained(
        self, ttl_seconds: int = RETENTION_SECONDS, as_of: datetime | None = None
    ) -> Span:
        """Return the span of unexpired windows at ``as_of``, which defaults to the pointer."""
        as_of_micros = to_epoch_micros(as_of) if as_of else self.newest_window()
        return (
            Span() if as_of_micros is None else retained_span(as_of_micros, ttl_seconds)
        )

    def snapshot(self, window_micros: int) -> DataFrame:
        """Read all cities for a single window, pruning the other hour partitions."""
        hour = window_micros // (HOUR * MICROS_PER_SECOND)
        return self.by_time.read(Span(window_micros, window_micros), window_hour=hour)

    def series(self, city_id: int, span: Span | None = None) -> DataFrame:
        """Read one city's windows, each with its ``commit``, pruning the other buckets."""
        city_key = lit(city_id).cast("long")
        bucket_rows = self.by_city.versions(span, city_bucket=_city_bucket(city_key))
        return bucket_rows.filter(col("city_id") == city_key)

    def all_series(self) -> DataFrame:
        """Read all by-city rows, each with the attributes of its city's latest window."""
        all_versions = self.by_city.scan(self.by_city.commits())
        enriched = with_city_attributes(
            self.by_city.read(), all_versions, "timewindow", "commit"
        )
        return enriched.select(schemas.BY_CITY.names)

    def expire(
        self, ttl_seconds: int = RETENTION_SECONDS, as_of: datetime | None = None
    ) -> list[str]:
        """Compact each window table into one commit that holds only the retained windows.

        Returns the superseded directories. Must not run while another job is writing to the store.
        """
        retained = self.retained(ttl_seconds, as_of)
        superseded_dirs = []
        for table in self.window_tables:
            table.compact(retained)
            superseded_dirs += table.replaced_folders()
        return superseded_dirs

    def purge(self, retained: Span) -> None:
        """Reclaim storage from fully expired commits written by this application."""
        for table in self.window_tables:
            table.purge(retained)

    def _write(
        self, df: DataFrame, upsert: Callable[[Table], Commit | None], label: str
    ) -> Commit | None:
        write_actions = lambda: upsert(self.by_time), lambda: upsert(self.by_city)
        commit, _ = run_concurrently(df.sparkSession, WRITE_SETTINGS, *write_actions)
        if commit:
            self.move_pointer(label)
        return commit


def by_time_table(
    spark: SparkSession, path: str, schema: StructType = schemas.BY_TIME
) -> Table:
    """Return the window table partitioned by hour and sorted by minute.

    Within a minute, rows are clustered by city so that repeated attributes are stored only once.
    """
    return Table(
        spark,
        path,
        schema,
        keys=schemas.WINDOW_KEY,
        time="timewindow",
        partitions={"window_hour": period_index("timewindow", HOUR)},
        order=[period_index("timewindow", MINUTE), "city_id", "timewindow"],
        together=_partition_keys(col("timewindow")),
    )


def by_city_table(spark: SparkSession, path: str) -> Table:
    """Return the window table hash-partitioned and sorted by city, latest window first."""
    return Table(
        spark,
        path,
        schemas.BY_CITY,
        keys=schemas.WINDOW_KEY,
        time="timewindow",
        partitions={"city_bucket": _city_bucket(col("city_id"))},
        order=["city_id", desc("timewindow")],
        together=[_city_bucket(col("city_id"))],
    )


def with_city_attributes(
    df: DataFrame, source: DataFrame, *version_columns: str
) -> DataFrame:
    """Replace each row's city attributes with those of the city's latest version in ``source``."""
    order_column, *tiebreakers = version_columns
    # Grouping by name keeps the aggregation buffer numeric, which avoids a sort-based aggregate.
    numeric_aggs = [
        max_by(name, order_column).alias(name)
        for name in schemas.ATTRIBUTES
        if name != "name"
    ]
    candidates = source.groupBy("city_id", "name", *tiebreakers).agg(
        F.max(order_column).alias(order_column), *numeric_aggs
    )
    latest_attributes = materialize(
        latest_by_key(candidates, ["city_id"], *version_columns).select(
            schemas.CITIES.names
        )
    )
    if not fits_broadcast(latest_attributes):
        latest_attributes = latest_attributes.hint("shuffle_hash")
    return join_lookup(df.drop(*schemas.ATTRIBUTES), latest_attributes, ["city_id"])


def retained_span(as_of_micros: int, ttl_seconds: int = RETENTION_SECONDS) -> Span:
    """Return the span of unexpired windows: those ending after ``as_of_micros`` minus the TTL."""
    return Span(first=as_of_micros + 1).widened(before=ttl_seconds)


def _partition_keys(timewindow: Column) -> list[Column]:
    """Return the hour and city bucket; rows sharing both map to one partition in each layout."""
    return [period_index(timewindow, HOUR), _city_bucket(col("city_id"))]


def _city_bucket(city_id: Column) -> Column:
    return pmod(xxhash64(city_id), lit(_CITY_BUCKETS))
