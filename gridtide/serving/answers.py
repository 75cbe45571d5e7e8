"""Batch evaluation of snapshot and history requests.

A request with no matches still produces a result, because the client still receives a document.
In numbered output it appears as a placeholder row with ``position`` 0. The log is filtered to the
requested keys before deduplication, so the cost scales with the requests rather than the log.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    first,
    least,
    lit,
    max_by,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    unix_millis,
    when,
)

from gridtide.functions.numbers import finite_or_null, finite_sum
from gridtide.operators.joins import join_lookup
from gridtide.operators.ordered import Ordering, add_global_row_number
from gridtide.operators.sizing import spread
from gridtide.schemas import ATTRIBUTES
from gridtide.scratch import cached, materialize
from gridtide.serving.write_log import WriteLog

_ENTRY = ["city_id", *ATTRIBUTES, "power"]


def query_snapshots(log: WriteLog, requests: DataFrame) -> DataFrame:
    """Return the rows of the window at each distinct ``timestamp_ms``, numbered by city id."""
    requests = materialize(requests.select("timestamp_ms").distinct())
    with cached(
        requested_windows(log, requests).select("timestamp_ms", *_ENTRY)
    ) as matched:
        numbered = Ordering.of(matched, ["timestamp_ms"], ["city_id"]).numbered(
            matched, "position"
        )
        unmatched = requests.join(
            matched.select("timestamp_ms").distinct(), "timestamp_ms", "left_anti"
        )
        snapshots = numbered.unionByName(unmatched, allowMissingColumns=True)
        return materialize(
            snapshots.select("timestamp_ms", _position(col("position")), *_ENTRY)
        )


def query_latest_snapshot(log: WriteLog) -> DataFrame:
    """Return the snapshot at the pointer in the :func:`query_snapshots` format, without a join."""
    snapshot, row_count = add_global_row_number(
        log.latest_snapshot().select(_ENTRY), ["city_id"]
    )
    if not row_count:
        snapshot = snapshot.agg(*(first(name).alias(name) for name in snapshot.columns))
    return snapshot.select(
        log.pointer_ms.alias("timestamp_ms"), _position(col("position")), *_ENTRY
    )


def requested_windows(log: WriteLog, requests: DataFrame) -> DataFrame:
    """Return the live rows whose window end matches a ``timestamp_ms`` in ``requests``."""
    writes = log.writes.withColumn("timestamp_ms", unix_millis("timewindow"))
    return log.live_rows(join_lookup(writes, requests, ["timestamp_ms"], "left_semi"))


def requested_cities(log: WriteLog, requests: DataFrame) -> DataFrame:
    """Return the live rows inner-joined to ``requests``, which must be unique on ``city_id``."""
    return log.live_rows(join_lookup(log.writes, requests, ["city_id"], "inner"))


def query_histories(log: WriteLog, requests: DataFrame) -> DataFrame:
    """Return the latest ``points`` for each distinct ``city_id`` and ``row_limit``, newest first.

    ``city`` holds the attributes of the city's latest live write. A city has about one live row
    per second of the TTL, regardless of traffic. Its array is built once, capped at the largest
    requested limit, and then sliced for each request.
    """
    requests = materialize(requests.select("city_id", "row_limit").distinct())
    max_limits = requests.groupBy("city_id").agg(F.max("row_limit").alias("longest"))
    newest_first = Window.partitionBy("city_id").orderBy(desc("timewindow"))
    point = struct(unix_millis("timewindow").alias("timestamp_ms"), "power")
    histories = materialize(
        requested_cities(log, max_limits)
        .withColumn(
            "point", when(F.row_number().over(newest_first) <= col("longest"), point)
        )
        .groupBy("city_id")
        .agg(
            max_by(struct(*ATTRIBUTES), struct("write_id", "timewindow")).alias("city"),
            sort_array(collect_list("point"), asc=False).alias("points"),
        )
    )
    points = coalesce("points", array())
    return join_lookup(spread(requests), histories, ["city_id"]).withColumn(
        "points", F.slice(points, 1, least("row_limit", size(points)))
    )


def explode_histories(histories: DataFrame) -> DataFrame:
    """Explode histories into one numbered row per point."""
    points = histories.select("*", posexplode_outer("points").alias("index", "point"))
    return points.select(
        "city_id", "row_limit", _position(col("index") + 1), "point.*", "city.*"
    )


def summarize_snapshots(snapshots: DataFrame) -> DataFrame:
    """Count the entries in each snapshot and sum their finite power values."""
    return snapshots.groupBy("timestamp_ms").agg(
        count("city_id").alias("entries"), finite_sum("power").alias("total_power")
    )


def summarize_histories(histories: DataFrame) -> DataFrame:
    """Count the entries in each history and sum their finite power values."""
    finite_powers = array_compact(transform("points.power", finite_or_null))
    return histories.select(
        "city_id",
        "row_limit",
        size("points").cast("long").alias("entries"),
        aggregate(finite_powers, lit(0.0), lambda total, power: total + power).alias(
            "total_power"
        ),
    )


def _position(row_number: Column) -> Column:
    return coalesce(row_number.cast("int"), lit(0)).alias("position")
