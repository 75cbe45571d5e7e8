"""Data quality reports on incoming readings and the city attributes in messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from gridtide.functions.clock import MINUTE, period_start, add_seconds
from gridtide.functions.numbers import finite_or_null, is_finite
from gridtide.operators.joins import join_lookup
from gridtide.operators.ordered import Ordering
from gridtide.operators.sliding import POWER_WINDOW
from gridtide.schemas import ATTRIBUTES
from gridtide.scratch import materialize
from gridtide.sources.readings import with_master_data


def count_defects_per_minute(
    deliveries: DataFrame,
    cities: DataFrame,
    late_seconds: int = POWER_WINDOW.length_seconds,
) -> DataFrame:
    """Count raw readings per arrival minute, in total and by defect type."""
    arrived_at = col("arrived_at")
    defect_conditions = {
        "no_time": col("ts").isNull(),
        "no_city": col("city_id").isNull(),
        "unknown_city": col("city_id").isNotNull() & ~col("known"),
        "bad_power": ~is_finite("power_diff"),
        "negative_power": finite_or_null("power_diff") < 0,
        "late": arrived_at > add_seconds("ts", late_seconds),
        "early": arrived_at < col("ts"),
    }
    minute = period_start(arrived_at, MINUTE).alias("minute_start")
    defect_counts = (
        with_master_data(deliveries, cities)
        .groupBy(minute)
        .agg(
            count("*").alias("deliveries"),
            *(
                count_if(condition).alias(name)
                for name, condition in defect_conditions.items()
            ),
        )
    )
    # Count duplicates as total minus first deliveries, which avoids ranking rows within each seq.
    first_deliveries = deliveries.groupBy("seq").agg(
        F.min(arrived_at).alias("arrived_at")
    )
    duplicate_count = col("deliveries") - coalesce("count", lit(0))
    return (
        defect_counts.join(
            first_deliveries.groupBy(minute).count(), "minute_start", "left"
        )
        .withColumn("repeats", duplicate_count)
        .drop("count")
    )


def compare_traffic_to_population(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Compare each city's valid reading count with the count expected from its population share."""
    reading_counts = readings.groupBy("city_id").agg(count("*").alias("readings"))
    population = when(col("population") > 0, col("population")).alias("inhabitants")
    master = cities.select("city_id", population, lit(True).alias("known"))
    joined = materialize(
        master.join(reading_counts, "city_id", "full").fillna({"readings": 0})
    )
    readings_per_capita = joined.filter(col("inhabitants").isNotNull()).agg(
        F.sum("readings") / F.sum("inhabitants")
    )
    status = (
        when(col("known").isNull(), "unknown")
        .when(col("readings") == 0, "silent")
        .otherwise("reporting")
    )
    return joined.select(
        "city_id",
        status.alias("status"),
        "readings",
        (col("inhabitants") * readings_per_capita.scalar()).alias("expected_readings"),
    )


def build_attribute_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of city attributes from accepted messages.

    Consecutive messages with equal attributes form one version with its own validity interval.
    """
    messages = materialize(
        messages.select(
            "city_id", "msg_time", "msg_offset", struct(*ATTRIBUTES).alias("city")
        )
    )
    message_ordering = Ordering.of(messages, ["city_id"], ["msg_time", "msg_offset"])
    version_starts = materialize(
        message_ordering.preceding(
            messages,
            earlier=(F.sum, lit(1).cast("long")),
            previous=(F.max, struct("msg_time", "msg_offset", "city")),
        )
        .filter(~col("city").eqNullSafe(col("previous.city")))
        .select(
            "city_id", "msg_time", "city", coalesce("earlier", lit(0)).alias("earlier")
        )
    )
    # Each version ends where the next starts; a sentinel row closes the city's last version.
    end_sentinels = messages.groupBy("city_id").agg(count("*").alias("earlier"))
    boundaries = version_starts.unionByName(end_sentinels, allowMissingColumns=True)
    numbered = Ordering.of(version_starts, ["city_id"], ["earlier"]).numbered(
        boundaries, "number"
    )
    is_start = col("version") == col("number")
    versions = (
        numbered.withColumn("version", explode(array("number", col("number") - 1)))
        .groupBy("city_id", col("version").cast("int").alias("version"))
        .agg(
            F.max(when(is_start, col("msg_time"))).alias("valid_from"),
            F.max(when(~is_start, col("msg_time"))).alias("valid_to"),
            *(
                F.max(when(is_start, col("city")[name])).alias(name)
                for name in ATTRIBUTES
            ),
            (F.max("earlier") - F.min("earlier")).alias("messages"),
        )
    )
    return versions.filter(col("messages") > 0)


def detect_master_drift(messages: DataFrame, cities: DataFrame) -> DataFrame:
    """Summarize accepted messages that differ from the master data, per city and attribute."""
    variants = materialize(
        messages.groupBy("city_id", *ATTRIBUTES).agg(
            count("*").alias("messages"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
    )
    master = cities.select("city_id", struct(*ATTRIBUTES).alias("master"))
    comparisons = (
        struct(
            lit(name).alias("attribute"),
            col(name).cast("string").alias("value"),
            col(name).eqNullSafe(col("master")[name]).alias("agrees"),
        )
        for name in ATTRIBUTES
    )
    return (
        join_lookup(variants, master, ["city_id"], "inner")
        .select("*", inline(array(*comparisons)))
        .filter(col("value").isNotNull() & ~col("agrees"))
        .groupBy("city_id", "attribute")
        .agg(
            F.sum("messages").alias("messages"),
            count_distinct("value").alias("variants"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
