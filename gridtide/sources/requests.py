"""Route and validate requests to the read service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, substring_index, when

from gridtide.functions.columns import evaluate_once

# The four routes under /api/, and the default limit for history requests.
RECENT = "recent"
MOST_RECENT_TIMESTAMP = "most-recent-timestamp"
BY_TIMESTAMP = "by-timestamp"
BY_CITY = "by-city"
HISTORY_LENGTH = 60

ROUTES = (RECENT, MOST_RECENT_TIMESTAMP, BY_TIMESTAMP, BY_CITY)
REJECTED = "rejected"


def route_requests(requests: DataFrame) -> DataFrame:
    """Add each request's ``route``, path parameter (``number``) and, for histories, ``row_limit``.

    Invalid requests get the route ``rejected`` and a ``reason``.
    """
    path = col("url_path")
    limit_text = col("limit_text")
    route = col("route")
    has_path_param = route.isin(BY_TIMESTAMP, BY_CITY)
    is_known_path = is_poll() | path.rlike(
        rf"\A/api/({BY_TIMESTAMP}|{BY_CITY})/[0-9]+\z"
    )
    route_name = substring_index(substring_index(path, "/", 3), "/", -1)
    limit = when(limit_text.isNull(), HISTORY_LENGTH).when(
        limit_text.rlike(r"\A0*+[1-9][0-9]*\z"), limit_text.try_cast("int")
    )
    reason = (
        when(route.isNull(), "unknown_path")
        .when(has_path_param & col("number").isNull(), "number_too_large")
        .when((route == BY_CITY) & col("row_limit").isNull(), "bad_limit")
    )
    return (
        requests.withColumn("route", evaluate_once(when(is_known_path, route_name)))
        .withColumn(
            "number",
            when(has_path_param, substring_index(path, "/", -1).try_cast("long")),
        )
        .withColumn("row_limit", when(route == BY_CITY, limit))
        .withColumn("reason", evaluate_once(reason))
        .withColumn("route", when(col("reason").isNull(), route).otherwise(REJECTED))
    )


def is_poll() -> Column:
    """Return whether a request polls the latest window rather than a specific time or city."""
    return col("url_path").isin(f"/api/{RECENT}", f"/api/{MOST_RECENT_TIMESTAMP}")


def filter_snapshot_requests(routed: DataFrame) -> DataFrame:
    """Return valid snapshot requests with their ``timestamp_ms``."""
    return routed.filter(col("route") == BY_TIMESTAMP).withColumnRenamed(
        "number", "timestamp_ms"
    )


def filter_history_requests(routed: DataFrame) -> DataFrame:
    """Return valid history requests with their ``city_id`` and ``row_limit``."""
    return routed.filter(col("route") == BY_CITY).withColumnRenamed("number", "city_id")


def rejected_requests(routed: DataFrame) -> DataFrame:
    """Return invalid requests with their original columns and the rejection ``reason``."""
    return routed.filter(col("route") == REJECTED).drop("route", "number", "row_limit")
