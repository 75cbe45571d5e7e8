"""Anomaly scores that separate likely meter faults from real changes in demand.

Demand affects the number and magnitude of a city's readings, so neither is scored. A fault shows
up as readings that are invalid, are stuck on one value, or stop while the rest of the feed
continues. Baseline rates are estimated from the feed itself, and each symptom is scored as a
surprisal in nats: a score of s occurs by chance about once in e**s city-minutes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    ln,
    struct,
    try_divide,
    when,
)

from gridtide.functions.clock import MINUTE, period_start, add_seconds
from gridtide.functions.numbers import finite_or_null, is_finite
from gridtide.operators.joins import join_lookup
from gridtide.operators.ordered import Ordering
from gridtide.operators.sliding import POWER_WINDOW
from gridtide.scratch import materialize

ALERT_SCORE = 12.0

# Gaps are scored against this fraction of a city's usual traffic, the lower bound on real demand.
_MIN_DEMAND_RATIO = 0.2

# Probability that a healthy meter reports the same value twice in a row.
_COINCIDENCE_RATE = 0.01


def score_meter_faults(
    deliveries: DataFrame, cities: DataFrame, alert_score: float = ALERT_SCORE
) -> DataFrame:
    """Score each minute in which a city reported, and each reporting gap as a single interval.

    A row covers arrival times in [``minute_start``, ``ends_at``). ``expected_deliveries`` is the
    city's usual share of the feed's traffic in that interval. ``symptom`` is the highest-scoring
    symptom, and is null unless ``fault_score`` reaches ``alert_score``.
    """
    observed = materialize(_aggregate_observed_minutes(deliveries))
    defect_rates = observed.agg(
        *(
            ((F.sum(name) + 1) / (F.sum("deliveries") + 2)).alias(name)
            for name in _defect_conditions()
        )
    ).first()
    intervals = _with_expected_deliveries(observed, cities)

    delivery_count = col("deliveries")
    symptom_scores = {
        name: _excess_log_likelihood_ratio(
            col(name), delivery_count, lit(rate).cast("double")
        )
        for name, rate in defect_rates.asDict().items()
    }
    symptom_scores["stuck"] = col("repeated_values") * -ln(lit(_COINCIDENCE_RATE))
    symptom_scores["silent"] = when(
        delivery_count == 0, col("expected_deliveries") * _MIN_DEMAND_RATIO
    )
    top_symptom = greatest(
        *(
            struct(score.alias("score"), lit(name).alias("symptom"))
            for name, score in symptom_scores.items()
        )
    )
    score = col("strongest.score")
    return intervals.withColumn("strongest", top_symptom).select(
        "city_id",
        "minute_start",
        "ends_at",
        "deliveries",
        "expected_deliveries",
        score.alias("fault_score"),
        when(score >= alert_score, col("strongest.symptom")).alias("symptom"),
    )


def _defect_conditions() -> dict[str, Column]:
    value = finite_or_null("power_diff")
    arrived_at = col("arrived_at")
    return {
        "unreadable": col("ts").isNull() | ~is_finite("power_diff"),
        "negative": value < 0,
        "zero": value == 0,
        "clock_ahead": arrived_at < col("ts"),
        "delayed": arrived_at > add_seconds("ts", POWER_WINDOW.length_seconds),
    }


def _aggregate_observed_minutes(deliveries: DataFrame) -> DataFrame:
    """Count deliveries and defects per city and minute, deduplicating within each minute."""
    minute = period_start("arrived_at", MINUTE).alias("minute_start")
    deduplicated = (
        deliveries.filter(col("city_id").isNotNull())
        .groupBy("city_id", minute, "seq", "ts", "power_diff")
        .agg(F.min("arrived_at").alias("arrived_at"))
    )
    value = finite_or_null("power_diff")
    repeat_count = when(F.min(value) == F.max(value), count(value) - 1).otherwise(0)
    return deduplicated.groupBy("city_id", "minute_start").agg(
        count("*").alias("deliveries"),
        repeat_count.alias("repeated_values"),
        *(
            count_if(condition).alias(name)
            for name, condition in _defect_conditions().items()
        ),
    )


def _with_expected_deliveries(observed: DataFrame, cities: DataFrame) -> DataFrame:
    """Add a row per reporting gap while the feed was active, and each row's expected deliveries."""
    feed = materialize(
        observed.groupBy("minute_start").agg(F.sum("deliveries").alias("traffic"))
    )
    running_traffic = materialize(
        Ordering.of(feed, [], ["minute_start"]).running(
            feed, traffic_so_far=(F.sum, "traffic")
        )
    )
    shares = _compute_traffic_shares(observed, cities)
    minute_end = add_seconds("minute_start", MINUTE)
    active_minutes = join_lookup(
        join_lookup(observed, running_traffic, ["minute_start"]), shares, ["city_id"]
    )
    active_minutes = materialize(active_minutes.withColumn("ends_at", minute_end))

    # A sentinel row after the feed's last minute closes each city's trailing gap.
    sentinels = shares.withColumns(
        {
            "minute_start": feed.agg(F.max(minute_end)).scalar(),
            "traffic_so_far": feed.agg(F.sum("traffic")).scalar(),
            "traffic": lit(0),
        }
    )
    timeline = Ordering.of(active_minutes, ["city_id"], ["minute_start"]).preceding(
        active_minutes.unionByName(sentinels, allowMissingColumns=True),
        silent_since=(F.max, "ends_at"),
        traffic_by_then=(F.max, "traffic_so_far"),
    )
    gap_traffic = (
        col("traffic_so_far") - col("traffic") - coalesce("traffic_by_then", lit(0))
    )
    gaps = timeline.select(
        "city_id",
        "share",
        coalesce("silent_since", feed.agg(F.min("minute_start")).scalar()).alias(
            "minute_start"
        ),
        col("minute_start").alias("ends_at"),
        gap_traffic.alias("traffic"),
    ).filter(col("traffic") > 0)
    intervals = active_minutes.unionByName(gaps, allowMissingColumns=True).fillna(0)
    return intervals.withColumn("expected_deliveries", col("share") * col("traffic"))


def _compute_traffic_shares(observed: DataFrame, cities: DataFrame) -> DataFrame:
    """Return each city's traffic share, or its population share if it never reports."""
    traffic = observed.groupBy("city_id").agg(F.sum("deliveries").alias("deliveries"))
    populated_cities = cities.filter(col("population") > 0)
    share = coalesce(
        col("deliveries") / observed.agg(F.sum("deliveries")).scalar(),
        col("population") / populated_cities.agg(F.sum("population")).scalar(),
    )
    all_cities = traffic.join(populated_cities, "city_id", "full")
    return materialize(all_cities.select("city_id", share.alias("share")))


def _excess_log_likelihood_ratio(hits: Column, trials: Column, rate: Column) -> Column:
    """Return the binomial log-likelihood ratio if hits exceed what ``rate`` predicts, else 0."""
    misses, expected = trials - hits, trials * rate
    miss_term = when(misses > 0, misses * ln(try_divide(misses, trials - expected)))
    log_ratio = hits * ln(try_divide(hits, expected)) + coalesce(miss_term, lit(0.0))
    return when(hits > expected, log_ratio).otherwise(0.0)
