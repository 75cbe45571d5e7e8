"""Tests that the generic operators match reference results and spread hot keys across partitions."""

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, spark_partition_id

from gridtide import schemas
from gridtide.analytics.windows import aggregate_city_windows, rank_top_cities
from gridtide.operators.components import connected_components
from gridtide.operators.joins import join_as_of, join_lookup
from gridtide.operators.ordered import Ordering, add_global_row_number, top_per_group
from gridtide.operators.proximity import find_overlapping_circles
from gridtide.operators.sampling import sample_by_weight, add_weight_intervals
from gridtide.operators.sizing import share_sample
from gridtide.operators.sliding import SlidingWindow, each_window
from gridtide.operators.versions import latest_by_key
from gridtide.schemas import DOUBLE, LONG, build_schema
from gridtide.session import overridden
from gridtide.sources.tables import read_usable_readings
from tests.example import CITIES, READINGS, EXPECTED_WINDOWS
from tests.support import at, make_df, get_physical_plan, collect_tuples

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where 50% of the keys are 0, 10% are null and the rest are evenly distributed."""
    return spark.range(20_000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 <> 1 THEN id % 499 END AS key",
        "CASE WHEN id % 7 <> 0 THEN hash(id) % 100 END AS value",
    )


def get_max_partition_share(df):
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(Counter(partition_ids).values()) / len(partition_ids)


def test_windows_are_start_inclusive_skip_gaps_and_extend_past_last_reading(spark):
    windows = aggregate_city_windows(make_df(spark, READINGS, schemas.METER_READINGS))
    assert collect_tuples(windows.drop("readings")) == EXPECTED_WINDOWS


@pytest.mark.parametrize(("length", "slide"), [(1, 1), (3, 1), (60, 20)])
def test_window_aggregates_match_builtin_sliding_windows(spark, odd_dir, length, slide):
    readings = read_usable_readings(spark, odd_dir)
    expected_df = (
        readings.groupBy(
            F.window("ts", f"{length} seconds", f"{slide} seconds"), "city_id"
        )
        .agg(F.sum("power_diff"), F.count("*"))
        .withColumn("window", col("window.end"))
    )
    assert collect_tuples(
        aggregate_city_windows(readings, SlidingWindow(length, slide))
    ) == collect_tuples(expected_df)


@pytest.mark.parametrize(("length", "slide"), [(15, 0), (15, 2), (0, 1), (-15, -1)])
def test_window_length_must_be_positive_multiple_of_slide(length, slide):
    with pytest.raises(ValueError, match="multiple"):
        SlidingWindow(length, slide)


def test_window_aggregation_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir
):
    plan = get_physical_plan(
        aggregate_city_windows(read_usable_readings(spark, sample_dir))
    )
    assert "LessThan(power_diff,Infinity)" in plan
    assert "ReadSchema: struct<ts:timestamp,city_id:bigint,power_diff:double>" in plan


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_aggregates_match_builtin_window_functions(skewed, keys):
    ordering = Ordering.of(skewed, keys, ["value", "id"])
    actual_df = ordering.running(
        ordering.numbered(skewed, "position"), total=(F.sum, "value")
    )
    actual_df = ordering.preceding(actual_df, highest=(F.max, "id"))
    window_spec = Window.partitionBy(*keys).orderBy("value", "id")
    expected_df = skewed.select(
        "*",
        row_number().over(window_spec),
        F.sum("value").over(window_spec),
        F.max("id").over(window_spec.rowsBetween(Window.unboundedPreceding, -1)),
    )
    assert collect_tuples(actual_df) == collect_tuples(expected_df)


def test_range_boundaries_are_computed_in_one_pass(spark, skewed):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    assert Ordering.of(
        skewed.mapInArrow(count_rows, skewed.schema), ["key"], ["id"]
    ).hot_groups
    assert rows_read.value == 20_000


def test_sample_is_not_biased_by_row_position_or_partition_size(spark):
    df = spark.range(0, 100_000, 1, 1).union(spark.range(100_000, 200_000, 1, 20))
    with share_sample(df) as sample:
        quartile_counts = Counter(
            row_id // 50_000 for (row_id,) in collect_tuples(sample)
        )
    assert quartile_counts == pytest.approx(dict.fromkeys(range(4), 256), rel=0.25)
    with share_sample(df.limit(0)) as sample:
        assert sample.collect() == []


def test_range_boundaries_from_another_dataframe_do_not_change_results(skewed):
    proxy_df = skewed.filter("id > 15000").withColumn("key", col("key") % 3)
    numbered_df = Ordering.of(proxy_df, ["key"], ["id"]).numbered(skewed, "position")
    expected_df = skewed.select(
        "*", row_number().over(Window.partitionBy("key").orderBy("id"))
    )
    assert collect_tuples(numbered_df) == collect_tuples(expected_df)


@pytest.mark.parametrize("keys", [["key"], []])
def test_row_numbering_spreads_hot_key_across_partitions(spark, skewed, keys):
    with overridden(spark, NO_AQE_OR_BROADCAST_CONF):
        numbered_df = Ordering.of(skewed, keys, ["id"]).numbered(skewed, "position")
        assert get_max_partition_share(numbered_df) < 0.3


def test_lookup_join_is_broadcast_within_threshold_and_salted_otherwise(spark, skewed):
    lookup = spark.range(400).selectExpr("id AS key", "id * 2 AS double")
    expected = collect_tuples(skewed.join(lookup, "key", "left"))
    assert "BroadcastHashJoin" in get_physical_plan(
        join_lookup(skewed, lookup, ["key"])
    )
    with overridden(spark, NO_AQE_OR_BROADCAST_CONF):
        joined_df = join_lookup(skewed, lookup, ["key"])
        assert "Broadcast" not in get_physical_plan(joined_df)
        assert collect_tuples(joined_df) == expected
        assert get_max_partition_share(joined_df) < 0.3


def test_as_of_join_matches_latest_event_at_or_before_probe_time(spark):
    events = [(1, 10, 100), (1, 20, 200), (2, 5, 50)]
    probes = [(1, 9), (1, 10), (1, 19), (1, 99), (3, 10)]
    joined_df = join_as_of(
        make_df(spark, probes, build_schema(key=LONG, at=LONG)),
        make_df(spark, events, build_schema(key=LONG, at=LONG, value=LONG)),
        ["key"],
        "at",
        "value",
    )
    assert [value for _, _, value in collect_tuples(joined_df)] == [
        None,
        100,
        100,
        200,
        None,
    ]


def test_latest_by_key_partially_deduplicates_before_shuffle(skewed):
    plan = get_physical_plan(latest_by_key(skewed, ["key"], "id"))
    assert "row_number(), 1, Partial" in plan


def test_top_per_group_requires_positive_limit(skewed):
    with pytest.raises(ValueError, match="at least 1"):
        top_per_group(skewed, ["key"], ["id"], 0)


def test_weighted_sampling_includes_upper_bound_and_maps_zero_to_first_city(spark):
    intervals = add_weight_intervals(
        make_df(spark, CITIES, schemas.CITIES), "population", ["city_id"]
    )
    draws = make_df(
        spark, [(0.0,), (0.125,), (0.1251,), (0.5,), (0.9999,)], build_schema(u=DOUBLE)
    )
    assert [row[1] for row in collect_tuples(sample_by_weight(draws, intervals))] == [
        1,
        1,
        2,
        2,
        3,
    ]


def test_connected_components_handles_long_chains_and_isolated_nodes(spark):
    edges = (
        spark.range(300).filter("id % 100 <> 99").selectExpr("id AS a", "id + 1 AS b")
    )
    members = connected_components(spark.range(302), edges).groupBy("component")
    actual = collect_tuples(members.agg(F.min("id"), F.count("*")).drop("component"))
    assert actual == [(0, 100), (100, 100), (200, 100), (300, 1), (301, 1)]


def circles_intersect(circle_a, circle_b):
    (lat_a, lon_a), (lat_b, lon_b) = (
        map(math.radians, circle[1:3]) for circle in (circle_a, circle_b)
    )
    haversine = (
        math.sin((lat_a - lat_b) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    )
    return (
        2 * 6_371_000 * math.asin(min(1, math.sqrt(haversine)))
        <= circle_a[3] + circle_b[3]
    )


@pytest.mark.parametrize(
    "radii", [[12_500], [0, 40, 3000, 12_500, 60_000] * 30 + [3e7]]
)
def test_overlaps_match_brute_force_without_enumerating_pairs_in_dense_groups(
    spark, radii
):
    rng = random.Random(1)
    coordinates = [(50.0, 8.0)] * 150
    coordinates += [(rng.gauss(50, 0.01), rng.gauss(8.2, 0.01)) for _ in range(150)]
    coordinates += [(rng.gauss(50, 0.3), rng.gauss(8, 0.3)) for _ in range(100)]
    coordinates += [
        (rng.gauss(0, 0.1), rng.gauss(0, 0.1) % 360 - 180) for _ in range(30)
    ]
    coordinates += [(rng.uniform(89.7, 90), rng.uniform(-180, 180)) for _ in range(30)]
    circles = [
        (index, *lat_lon, rng.choice(radii))
        for index, lat_lon in enumerate(coordinates)
    ]
    schema = build_schema(id=LONG, lat=DOUBLE, lon=DOUBLE, radius_m=DOUBLE)

    overlaps = find_overlapping_circles(make_df(spark, circles, schema), crowd=16)
    members = overlaps.members.withColumnRenamed("id", "other")
    pairs_df = overlaps.reaches.join(members, "group")
    pairs = collect_tuples(pairs_df.select("id", "other"))

    brute_force_pairs = [
        (a, b)
        for a, b in itertools.product(circles, repeat=2)
        if circles_intersect(a, b)
    ]
    assert len(set(pairs)) == len(pairs)
    assert set(pairs) >= {(a[0], b[0]) for a, b in brute_force_pairs if b[3] <= a[3]}
    assert set(pairs) <= {(a[0], b[0]) for a, b in brute_force_pairs}
    assert overlaps.reaches.filter("holds_self").count() == len(circles)
    assert overlaps.reaches.count() < len(brute_force_pairs) / 4


def test_global_row_numbers_are_consecutive_across_range_partitions(spark):
    shuffled_df = spark.range(500).selectExpr("id * 7919 % 500 AS value")
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered_df, count = add_global_row_number(shuffled_df, ["value"])
    assert count == 500 and len(numbered_df.inputFiles()) > 1
    assert collect_tuples(numbered_df) == [(value, value + 1) for value in range(500)]


def test_ranking_explodes_only_top_n_candidate_runs(spark, monkeypatch):
    exploded_run_counts = []

    def each_window_spy(runs, window):
        exploded_run_counts.append(runs.count())
        return each_window(runs, window)

    monkeypatch.setattr("gridtide.analytics.windows.each_window", each_window_spy)
    rows = [(n, at(n % 2 * 5), n, float(n // 4), at(0)) for n in range(200)]
    readings = make_df(spark, rows, schemas.METER_READINGS)
    top_cities = rank_top_cities(
        readings, make_df(spark, CITIES, schemas.CITIES), count=3
    )
    expected_ranges = [
        (1, 5, (196, 198, 192)),
        (6, 15, (196, 197, 198)),
        (16, 20, (197, 199, 193)),
    ]
    assert collect_tuples(top_cities.select("timewindow", "position", "city_id")) == [
        (at(window_end), position, city_id)
        for first, last, city_ids in expected_ranges
        for window_end in range(first, last + 1)
        for position, city_id in enumerate(city_ids, start=1)
    ]
    assert exploded_run_counts == [6]
