"""Distinguish meter faults from demand changes, using inspection reports as training labels.

Baselines vary by city: some routinely have missing values, low resolution or high latency. Features
therefore compare each minute with its city's median, and include neighbouring minutes because
faults persist over time. A random forest is trained on the inspected minutes.
"""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_max,
    array_position,
    asinh,
    avg,
    coalesce,
    col,
    count_if,
    element_at,
    get,
    lit,
    ln,
    percentile_approx,
    stddev,
    struct,
    try_divide,
    unix_micros,
)

from gridtide.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    period_index,
    period_start,
)
from gridtide.functions.numbers import finite_or_null, floor_div
from gridtide.operators.joins import join_lookup
from gridtide.operators.sliding import explode_range_blocks
from gridtide.operators.versions import latest_by_key
from gridtide.scratch import materialize

FINDINGS = ["normal", "demand", "stuck", "broken", "drift"]
FAULTS = FINDINGS[2:]

_MINUTE_KEY = ["city_id", "minute_start"]
_NEIGHBOUR_MINUTES = 2
_MINUTES_PER_BLOCK = 1440


def classify_faults(
    deliveries: DataFrame, inspections: DataFrame, num_trees: int = 40
) -> DataFrame:
    """Predict ``finding`` and ``fault_probability`` for each city and minute with deliveries.

    The latest report for each minute is used as its label and returned as ``inspected``. If there
    are no conclusive reports to train on, every minute is classified as normal.
    """
    reports = latest_by_key(inspections, _MINUTE_KEY, "inspection_id")
    reports = reports.select(*_MINUTE_KEY, col("finding").alias("inspected"))
    minutes = materialize(
        _build_minute_features(deliveries).join(reports, _MINUTE_KEY, "left")
    )
    minutes = minutes.withColumn("features", array_to_vector("features"))
    label = array_position(lit(FINDINGS), col("inspected")) - 1
    examples = minutes.withColumn("label", label).filter(col("label") >= 0)

    if examples.isEmpty():
        predictions = minutes.withColumn("chances", array(lit(1.0)))
    else:
        classifier = RandomForestClassifier(
            numTrees=num_trees, maxDepth=10, maxBins=64, seed=0
        )
        predictions = classifier.fit(examples).transform(minutes)
        predictions = predictions.withColumn("chances", vector_to_array("probability"))
    top_class = array_position("chances", array_max("chances")).cast("int")
    fault_probs = (
        coalesce(get("chances", FINDINGS.index(name)), lit(0.0)) for name in FAULTS
    )
    return predictions.select(
        *_MINUTE_KEY,
        "inspected",
        element_at(lit(FINDINGS), top_class).alias("finding"),
        sum(fault_probs).alias("fault_probability"),
    )


def _build_minute_features(deliveries: DataFrame) -> DataFrame:
    """Build a feature array for each city and minute.

    Each metric contributes its raw value, its deviation from the city's median, and the mean
    deviations over the preceding and following windows.
    """
    metrics = _minute_aggregates()
    minutes = materialize(
        deliveries.filter(col("city_id").isNotNull())
        .groupBy("city_id", "seq", "ts", "power_diff")
        .agg(F.min("arrived_at").alias("arrived_at"))
        .groupBy("city_id", period_start("arrived_at", MINUTE).alias("minute_start"))
        .agg(*(finite_or_null(metric).alias(name) for name, metric in metrics.items()))
    )
    medians = (percentile_approx(name, 0.5).alias(name) for name in metrics)
    baselines = materialize(
        minutes.groupBy("city_id").agg(struct(*medians).alias("usual"))
    )

    minute = col("minute")
    radius = _NEIGHBOUR_MINUTES
    time_window = Window.partitionBy("city_id", "block").orderBy(minute)
    frames = time_window.rangeBetween(-radius, -1), time_window.rangeBetween(1, radius)
    features = []
    for name in metrics:
        deviation = col(name) - col(f"usual.{name}")
        features += [
            col(name),
            deviation,
            *(avg(deviation).over(frame) for frame in frames),
        ]
    feature_array = array(*(coalesce(feature, lit(0.0)) for feature in features))

    joined_df = join_lookup(minutes, baselines, ["city_id"])
    joined_df = joined_df.withColumn("minute", period_index("minute_start", MINUTE))
    return (
        explode_range_blocks(
            joined_df, minute - radius, minute + radius, _MINUTES_PER_BLOCK
        )
        .withColumn("features", feature_array)
        .filter(col("block") == floor_div(minute, _MINUTES_PER_BLOCK))
        .select(*_MINUTE_KEY, "features")
    )


def _minute_aggregates() -> dict[str, Column]:
    """Return per-minute aggregate expressions, scaled so that differences are comparable."""
    value = finite_or_null("power_diff")
    count = F.count("*")
    delay = (unix_micros("arrived_at") - unix_micros("ts")) / MICROS_PER_SECOND
    median = percentile_approx(value, 0.5)
    return {
        "traffic": ln(count),
        "unreadable": count_if(value.isNull() | col("ts").isNull()) / count,
        "negative": count_if(value < 0) / count,
        "repeated": try_divide(
            F.count(value) - approx_count_distinct(value), count - 1
        ),
        "level": asinh(median),
        "spread": asinh(stddev(asinh(value))),
        "peak": asinh(F.max(F.abs(value))),
        "least_delay": F.min(delay),
        "usual_delay": percentile_approx(delay, 0.5),
        "delay_spread": asinh(F.max(delay) - F.min(delay)),
    }
