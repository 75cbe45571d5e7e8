"""Clean the raw feed and aggregate consumption into 15-minute periods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count_if,
    struct,
    unix_micros,
    when,
)

from gridtide.functions.clock import MINUTE, period_start
from gridtide.functions.numbers import finite_or_null, finite_sum
from gridtide.operators.ordered import Ordering
from gridtide.scratch import materialize
from gridtide.storage.table import publish


def repair_feed(
    raw_feed: DataFrame, folder: str, period_seconds: int = 15 * MINUTE
) -> DataFrame:
    """Write ``quarantine``, ``readings`` and ``periods`` under ``folder``, and return the periods.

    Deduplicates readings, keeping the first arrival, and imputes missing values from neighbouring
    readings. Measured and estimated power are summed separately. The job is idempotent.
    """
    ranked = Ordering.of(raw_feed, ["seq"], ["arrived_at"]).numbered(
        raw_feed, "delivery"
    )
    reason = (
        when(col("delivery") > 1, "resent")
        .when(col("ts").isNull(), "no_time")
        .when(col("city_id").isNull(), "no_city")
    )
    validated = materialize(ranked.withColumn("reason", reason).drop("delivery"))
    publish(validated.dropna(subset="reason"), f"{folder}/quarantine")
    imputed = impute_missing_values(
        validated.filter(col("reason").isNull()).drop("reason")
    )
    readings = publish(imputed, f"{folder}/readings")

    kind_filters = {
        name: col("kind") == name for name in ("measured", "estimated", "unresolved")
    }
    period = period_start("ts", period_seconds).alias("period_start")
    periods = readings.groupBy("city_id", period).agg(
        *(count_if(is_kind).alias(name) for name, is_kind in kind_filters.items()),
        finite_sum(when(kind_filters["measured"], col("power_diff"))).alias(
            "measured_power"
        ),
        finite_sum(when(kind_filters["estimated"], col("power_diff"))).alias(
            "estimated_power"
        ),
    )
    return publish(periods, f"{folder}/periods")


def impute_missing_values(readings: DataFrame) -> DataFrame:
    """Impute null or non-finite values with the mean of the city's previous and next measurements.

    There is no limit on the gap size. If only one neighbour exists, its value is used. ``kind`` is
    ``measured``, ``estimated``, or ``unresolved`` if the city has no valid measurements.
    """
    value = finite_or_null("power_diff")
    measurement = when(value.isNotNull(), struct("ts", "seq", "power_diff"))
    ascending = Ordering.of(readings, ["city_id"], ["ts", "seq"])
    descending = Ordering.of(
        readings, ["city_id"], [-unix_micros("ts"), bitwise_not("seq")]
    )
    with_neighbours = descending.preceding(
        materialize(ascending.preceding(readings, before=(F.max, measurement))),
        after=(F.min, measurement),
    )
    prev_value = col("before.power_diff")
    next_value = col("after.power_diff")
    estimate = coalesce(prev_value / 2 + next_value / 2, prev_value, next_value)
    kind = when(value.isNotNull(), "measured").when(estimate.isNotNull(), "estimated")
    return with_neighbours.withColumns(
        {"power_diff": coalesce(value, estimate), "kind": kind.otherwise("unresolved")}
    ).drop("before", "after")
