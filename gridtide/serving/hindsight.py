"""Point-in-time reconstruction of past request results from the write log."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    bit_count,
    bit_xor,
    bitwise_not,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    size,
    stack,
    struct,
    timestamp_seconds,
    unix_millis,
    unix_seconds,
    when,
)

from gridtide.functions.clock import MINUTE, period_index, add_seconds
from gridtide.functions.numbers import finite_or_null, floor_div
from gridtide.operators.joins import join_as_of, join_lookup
from gridtide.operators.ordered import RunningAggregate, Ordering
from gridtide.scratch import materialize
from gridtide.storage.store import RETENTION_SECONDS

_SECONDS_PER_BLOCK = 10


def get_pointers_as_of(
    polls: DataFrame, pointers: DataFrame, ttl_seconds: int = RETENTION_SECONDS
) -> DataFrame:
    """Return the pointer's window and its age as of each poll, or 0 and null if none was live."""
    pointer_writes = pointers.select(
        col("written_at").alias("requested_at"),
        struct("pointer_id", "written_at", "timewindow").alias("pointer"),
    )
    joined = join_as_of(
        polls.select("request_id", "requested_at"),
        pointer_writes,
        [],
        "requested_at",
        "pointer",
    )
    is_live = col("requested_at") < add_seconds("pointer.written_at", ttl_seconds)
    window_ms = when(is_live, unix_millis("pointer.timewindow"))
    return joined.select(
        "request_id",
        coalesce(window_ms, lit(0)).alias("timestamp_ms"),
        (unix_millis("requested_at") - window_ms).alias("age_ms"),
    )


def get_histories_as_of(
    requests: DataFrame, writes: DataFrame, ttl_seconds: int = RETENTION_SECONDS
) -> DataFrame:
    """Return the entry count, time range and total power of the history each request received.

    Joining requests to all writes for their city would be quadratic for a hot key. Instead, each
    request reads one summary per minute of windows, newest first, and reads individual windows only
    in the minute where it reaches its limit: about 120 lookups, regardless of limit or traffic.
    """
    requests = requests.select(
        "request_id", "city_id", col("requested_at").alias("at"), "row_limit"
    )
    changes = materialize(_build_visibility_changelog(writes, ttl_seconds))
    minutes = materialize(
        _select_minutes_within_limit(
            _get_visible_minutes(requests, changes, ttl_seconds)
        )
    )

    seconds = col("seconds")
    partial_aggs = minutes.select(
        "request_id",
        size(seconds).alias("entries"),
        array_max(seconds).alias("newest"),
        array_min(seconds).alias("oldest"),
        when(col("whole"), col("power")).alias("power"),
    )
    partial_aggs = partial_aggs.unionByName(
        _get_window_power_as_of(minutes.filter(~col("whole")), changes), True
    )
    summaries = partial_aggs.groupBy("request_id").agg(
        F.sum("entries").alias("entries"),
        timestamp_seconds(F.max("newest")).alias("newest_window"),
        timestamp_seconds(F.min("oldest")).alias("oldest_window"),
        F.sum("power").alias("total_power"),
    )
    request_keys = requests.select("request_id", "city_id")
    return request_keys.join(summaries, "request_id", "left").fillna(
        {"entries": 0, "total_power": 0.0}
    )


def _build_visibility_changelog(writes: DataFrame, ttl_seconds: int) -> DataFrame:
    """Emit a row when a write becomes visible (``sign`` 1) and on its expiry or overwrite (-1)."""
    last_write_first = Ordering.of(
        writes, ["city_id", "timewindow"], [bitwise_not("write_id")]
    )
    versions = last_write_first.preceding(writes, overwritten_at=(F.min, "written_at"))
    valid_from = col("written_at")
    valid_to = least("overwritten_at", add_seconds(valid_from, ttl_seconds))
    second = unix_seconds("timewindow")
    return versions.filter(valid_from < valid_to).select(
        "city_id",
        second.alias("second"),
        floor_div(second, MINUTE).alias("minute"),
        coalesce(finite_or_null("power"), lit(0.0)).alias("power"),
        stack(lit(2), valid_from, lit(1), valid_to, lit(-1)).alias("at", "sign"),
    )


def _get_visible_minutes(
    requests: DataFrame, changes: DataFrame, ttl_seconds: int
) -> DataFrame:
    """Return the visible-window bitmask (``shown``) and total ``power`` per request and minute."""
    # A write is visible for at most one TTL, so only in its own TTL-sized period and the next.
    period = period_index("at", ttl_seconds)
    visibility_ranges = (
        changes.filter(col("sign") > 0)
        .withColumn("period", explode(array(period, period + 1)))
        .groupBy("city_id", "period", "minute")
        .agg(
            F.min("at").alias("opens"),
            add_seconds(F.max("at"), ttl_seconds).alias("closes"),
        )
    )
    bucketed_requests = requests.withColumn("period", period)
    probes = (
        join_lookup(
            bucketed_requests,
            materialize(visibility_ranges),
            ["city_id", "period"],
            "inner",
        )
        .filter(col("at").between(col("opens"), col("closes")))
        .select(*requests.columns, "minute")
    )
    # Changes have a null request id and sort first, so a request sees changes at its own timestamp.
    block_totals = materialize(_compute_block_totals(changes))
    timeline = materialize(probes).unionByName(block_totals, allowMissingColumns=True)
    slot_aggs = _latest_by_slot(
        "block", MINUTE // _SECONDS_PER_BLOCK, struct("step", "power")
    )
    states = Ordering.of(timeline, ["city_id", "minute"], ["at", "request_id"]).running(
        timeline, shown=(bit_xor, _second_bitmask(col("second"))), **slot_aggs
    )
    visible_minutes = states.filter(col("request_id").isNotNull() & (col("shown") != 0))
    return visible_minutes.withColumn("power", _total_power(slot_aggs))


def _compute_block_totals(changes: DataFrame) -> DataFrame:
    """Compute each time block's visible ``power`` after every change, sequenced by ``step``."""
    changes = changes.withColumn("block", floor_div("second", _SECONDS_PER_BLOCK))
    version = struct("at", "sign", when(col("sign") > 0, col("power")).alias("power"))
    slot_aggs = _latest_by_slot("second", _SECONDS_PER_BLOCK, version)
    states = Ordering.of(changes, ["city_id", "block"], ["at"]).running(
        changes, step=(F.sum, lit(1).cast("long")), **slot_aggs
    )
    output_cols = "city_id", "minute", "block", "second", "at", "step"
    return states.select(*output_cols, _total_power(slot_aggs).alias("power"))


def _latest_by_slot(
    index_col: str, num_slots: int, version: Column
) -> dict[str, RunningAggregate]:
    """Build running aggregates for the latest version per slot (``index_col`` mod ``num_slots``).

    Totals are always recomputed from the slots, because subtracting an overwritten value from a
    running sum would leave floating-point error behind.
    """
    slot = pmod(index_col, lit(num_slots))
    return {f"slot_{n}": (F.max, when(slot == n, version)) for n in range(num_slots)}


def _total_power(slot_cols: Iterable[str]) -> Column:
    return sum(coalesce(f"{slot}.power", lit(0.0)) for slot in slot_cols)


def _select_minutes_within_limit(visible_minutes: DataFrame) -> DataFrame:
    """Select the minutes within each request's row limit and the ``seconds`` included from each."""
    newer_minutes = (
        Window.partitionBy("request_id")
        .orderBy(desc("minute"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    window_count = bit_count("shown")
    minute_start = col("minute") * MINUTE
    remaining_limit = col("row_limit") - coalesce(
        F.sum(window_count).over(newer_minutes), lit(0)
    )
    visible_seconds = F.filter(
        sequence(minute_start + MINUTE - 1, minute_start),
        lambda second: col("shown").bitwiseAND(_second_bitmask(second)) != 0,
    )
    return (
        visible_minutes.withColumn("room", remaining_limit)
        .filter(col("room") > 0)
        .withColumn(
            "seconds",
            F.slice(visible_seconds, 1, least("room", window_count).cast("int")),
        )
        .withColumn("whole", window_count <= col("room"))
        .select("request_id", "city_id", "at", "seconds", "whole", "power")
    )


def _get_window_power_as_of(minutes: DataFrame, changes: DataFrame) -> DataFrame:
    """Look up the power for each selected second in ``minutes`` as of the request time."""
    probes = minutes.select(
        "request_id", "city_id", "at", explode("seconds").alias("second")
    )
    versions = changes.filter(col("sign") > 0).withColumn(
        "version", struct("at", "power")
    )
    joined = join_as_of(probes, versions, ["city_id", "second"], "at", "version")
    return joined.select("request_id", "version.power")


def _second_bitmask(second: Column) -> Column:
    bit_position = pmod(second, lit(MINUTE)).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_position)
