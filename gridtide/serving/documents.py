"""Builders for the nested response documents sent to clients.

* snapshot: ``{"timestamp": ms, "power": [{"city": CITY, "power": kW}, ...]}``, by city id
* history: ``{"city": CITY, "power": [{"timestamp": ms, "power": kW}, ...]}``, newest first

``CITY`` holds ``cityId`` and the attributes. Null and non-finite values are omitted from the JSON.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    format_string,
    lit,
    sort_array,
    stack,
    struct,
    to_json,
    transform,
    unix_millis,
    when,
)

from gridtide.functions.columns import row_index_in_partition
from gridtide.functions.numbers import finite_or_null
from gridtide.functions.strict_json import json_safe_attributes
from gridtide.operators.ordered import top_per_group
from gridtide.operators.versions import latest_by_key
from gridtide.serving.write_log import get_latest_writes
from gridtide.sources.requests import BY_CITY, HISTORY_LENGTH


def city_struct() -> Column:
    """Build the ``CITY`` struct from a row's city id and attributes."""
    return struct(col("city_id").alias("cityId"), *json_safe_attributes())


def collect_snapshot_entries() -> Column:
    """Aggregate rows with a non-null ``city_id`` into a snapshot's ``power`` array."""
    entries = collect_list(when(col("city_id").isNotNull(), _snapshot_entry()))
    return sort_array(entries).alias("power")


def collect_history_entries() -> Column:
    """Aggregate window rows into a history's ``power`` array."""
    entries = collect_list(_history_entry(unix_millis("timewindow"), col("power")))
    return sort_array(entries, asc=False).alias("power")


def render_snapshot_fragments(snapshots: DataFrame) -> DataFrame:
    """Render numbered snapshot rows as ``text`` fragments that concatenate into JSON Lines.

    Entries are serialized before the shuffle. The task that writes a document only sorts its
    fragments, spilling to disk if needed, so a document of any size is written contiguously
    without being held in memory.
    """
    position = col("position")
    prefix = format_string('{"timestamp":%d,"power":[', "timestamp_ms")
    entry = concat(
        when(position == 1, prefix).otherwise(","), to_json(_snapshot_entry())
    )
    row_fragment = when(position == 0, concat(prefix, lit("]}"))).otherwise(entry)
    suffix = when(position == 1, "]}")
    fragments = stack(lit(2), position, row_fragment, lit(None), suffix).alias(
        "place", "text"
    )
    line_break = when((row_index_in_partition() > 0) & (col("place") <= 1), "\n")
    return (
        snapshots.select("timestamp_ms", fragments)
        .dropna(subset="text")
        .repartition("timestamp_ms")
        .sortWithinPartitions("timestamp_ms", asc_nulls_last("place"))
        .select(concat_ws("", line_break, "text").alias("text"))
    )


def iter_snapshot_json(timestamp_ms: int, df: DataFrame) -> Iterator[str]:
    """Yield one window's rows as chunks of a JSON document for streaming to a client."""
    entries = df.orderBy("city_id").select(to_json(_snapshot_entry()))
    yield f'{{"timestamp":{timestamp_ms},"power":['
    for index, (entry,) in enumerate(entries.toLocalIterator()):
        yield f",{entry}" if index else entry
    yield "]}"


def build_history_documents(histories: DataFrame) -> DataFrame:
    """Build one document per requested city and limit, along with its request ``url``.

    An empty history has no ``city``, even for a city in the master table.
    """
    entries = transform(
        "points", lambda point: _history_entry(point["timestamp_ms"], point["power"])
    )
    return histories.select("*", "city.*").select(
        format_string(f"/api/{BY_CITY}/%d?limit=%d", "city_id", "row_limit").alias(
            "url"
        ),
        when(col("city").isNotNull(), city_struct()).alias("city"),
        entries.alias("power"),
    )


def build_all_snapshots(writes: DataFrame) -> DataFrame:
    """Build one complete document per stored window, with one entry per active city."""
    by_window = get_latest_writes(writes).groupBy(
        unix_millis("timewindow").alias("timestamp")
    )
    return by_window.agg(collect_snapshot_entries())


def build_all_histories(writes: DataFrame, length: int = HISTORY_LENGTH) -> DataFrame:
    """Build one document per city from its latest stored windows and last-written attributes."""
    latest_windows = top_per_group(
        get_latest_writes(writes), ["city_id"], [desc("timewindow")], length
    )
    histories = latest_windows.groupBy("city_id").agg(collect_history_entries())
    cities = latest_by_key(writes, ["city_id"], "write_id", "timewindow").drop("power")
    return cities.join(histories, "city_id").select(
        city_struct().alias("city"), "power"
    )


def _snapshot_entry() -> Column:
    return struct(city_struct().alias("city"), finite_or_null("power").alias("power"))


def _history_entry(timestamp_ms: Column, power: Column) -> Column:
    return struct(timestamp_ms.alias("timestamp"), finite_or_null(power).alias("power"))
