"""Tests that sketches and samples stay within their error bounds of the exact results."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col

from gridtide.analytics import estimates, samples
from gridtide.plans import consumption, consumption_sql, ingest, ingest_sql
from gridtide.sources.tables import read_usable_readings
from tests.support import assert_matches_sql, collect_sql_tuples, collect_tuples


def assert_quantiles(rows, sorted_values):
    assert [row[0] for row in rows] == [key for key, _ in sorted_values]
    for (_, count, *approx_quantiles), (_, values) in zip(
        rows, sorted_values, strict=True
    ):
        assert count == len(values)
        assert approx_quantiles == sorted(approx_quantiles)
        for value, quantile in zip(
            approx_quantiles, estimates.QUANTILES.values(), strict=True
        ):
            min_rank = max(math.ceil(count * (quantile - 0.005)), 1)
            assert (
                value
                in values[min_rank - 1 : math.floor(count * (quantile + 0.005)) + 1]
            )


def test_active_city_estimate_is_exact_at_low_cardinality(spark, data_dir):
    estimated_df = consumption.approx_active_cities(spark, data_dir)
    assert_matches_sql(estimated_df, consumption_sql.EXACT_ACTIVE_CITIES, data_dir)


def test_high_cardinality_estimate_ignores_duplicates_and_row_order(spark):
    readings = spark.range(200_000).selectExpr(
        "id AS city_id", "timestamp_seconds(id % 180) AS ts"
    )
    baseline = collect_tuples(estimates.active_cities(readings))
    with_duplicates = collect_tuples(
        estimates.active_cities(readings.union(readings).repartition(5))
    )
    assert all(
        estimate == pytest.approx(city_count, rel=0.05)
        for _, city_count, estimate in baseline
    )
    assert [row[2] for row in with_duplicates] == [row[2] for row in baseline]


def test_window_power_quantiles(spark, data_dir):
    rows = collect_tuples(consumption.approx_city_power_quantiles(spark, data_dir))
    assert_quantiles(
        rows, collect_sql_tuples(consumption_sql.SORTED_WINDOW_POWERS, data_dir)
    )


def test_delay_quantiles(spark, data_dir):
    rows = collect_tuples(ingest.approx_arrival_delay(spark, data_dir))
    assert_quantiles(
        rows, collect_sql_tuples(ingest_sql.SORTED_DELAYS_PER_MINUTE, data_dir)
    )


def test_heavy_hitter_cities(spark, data_dir):
    reported = {
        row[:2]: row[2:]
        for row in collect_tuples(ingest.approx_heavy_cities(spark, data_dir))
    }
    for hour, city_id, count, total in collect_sql_tuples(
        ingest_sql.HOURLY_CITY_TRAFFIC, data_dir
    ):
        if actual := reported.pop((hour, city_id), None):
            assert count >= 0.005 * total
            assert actual == (pytest.approx(count, abs=0.005 * total), total)
        else:
            assert count < 0.01 * total
    assert not reported


def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    deliveries = spark.range(300_000).selectExpr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS city_id",
        "timestamp_seconds(0) AS arrived_at",
    )
    ((_, city_id, count, _),) = collect_tuples(
        estimates.find_heavy_hitter_cities(deliveries)
    )
    assert (city_id, count) == (-1, pytest.approx(3000, abs=300))


def test_readings_are_sampled_in_proportion_to_power(spark, data_dir):
    eligible = collect_sql_tuples(consumption_sql.POSITIVE_READINGS, data_dir)
    sample = collect_tuples(consumption.weighted_reading_sample(spark, data_dir))
    sampled_readings = [row[1:5] for row in sample]
    (weight,) = {row[5] for row in sample}
    assert [row[0] for row in sample] == list(range(math.ceil(len(eligible) / 10)))
    assert set(sampled_readings) <= set(eligible)
    assert weight * len(sample) == pytest.approx(sum(row[3] for row in eligible))

    for key_func in (
        lambda row: row[2],
        lambda row: row[1].hour,
        lambda row: row[3] // 10,
    ):
        observed, expected = Counter(map(key_func, sampled_readings)), Counter()
        for row in eligible:
            expected[key_func(row)] += row[3] / weight
        assert all(
            abs(observed[key] - e) <= 6 * math.sqrt(e) + 6
            for key, e in expected.items()
        )


def test_sample_depends_on_seed_but_not_row_order(spark, odd_dir):
    inexact_power = col("power_diff") / 7
    readings = read_usable_readings(spark, odd_dir).withColumn(
        "power_diff", inexact_power
    )
    baseline, shuffled, reseeded = (
        collect_tuples(samples.sample_readings(df, seed=seed).drop("draw_weight"))
        for df, seed in [(readings, 1), (readings.repartition(5), 1), (readings, 2)]
    )
    assert baseline == shuffled != reseeded
