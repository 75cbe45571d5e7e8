"""Tests for the models against NumPy reference implementations, held-out periods and injected faults."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from gridtide import schemas
from gridtide.models.fault_findings import FAULTS, classify_faults
from gridtide.models.forecast import backtest_forecast
from gridtide.models.load_shapes import cluster_load_shapes
from gridtide.models.meter_faults import score_meter_faults
from gridtide.models.regions import fit_power_centres
from gridtide.models.size_law import expected_power
from gridtide.plans import models, models_sql
from gridtide.sources.tables import read_table, read_usable_readings
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    make_df,
    collect_sql_tuples,
    collect_tuples,
)


def make_readings_df(spark, measurements):
    rows = [
        (seq, at(second), city_id, power, at(second))
        for seq, (second, city_id, power) in enumerate(measurements)
    ]
    return make_df(spark, rows, schemas.METER_READINGS)


def compute_kmeans_cost(points, num_clusters, seed):
    centroids = np.random.default_rng(seed).choice(points, num_clusters, replace=False)
    for _ in range(30):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        for cluster in set(distances.argmin(axis=1)):
            centroids[cluster] = points[distances.argmin(axis=1) == cluster].mean(
                axis=0
            )
    return distances.min(axis=1).sum() + 1e-12


def test_load_centres_match_numpy_reference(spark, data_dir):
    city_ids, power, lat, lon = np.array(
        collect_sql_tuples(models_sql.WEIGHTED_POSITIONS, data_dir)
    ).T
    points = np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1
    )
    centroids = points[np.lexsort([city_ids, -power])[:8]]
    for _ in range(10):
        nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
        for cluster in set(nearest):
            weighted_sum = power[nearest == cluster] @ points[nearest == cluster]
            centroids[cluster] = weighted_sum / np.linalg.norm(weighted_sum)
    expected = [
        (
            cluster + 1,
            *np.degrees([np.arcsin(z), np.arctan2(y, x)]).tolist(),
            (nearest == cluster).sum(),
            float(power[nearest == cluster].sum()),
        )
        for cluster, (x, y, z) in enumerate(centroids)
    ]
    assert_same_rows(collect_tuples(models.load_centres(spark, data_dir)), expected)


def test_identical_centroids_assign_all_cities_to_first_cluster(spark):
    cities = make_df(
        spark, [(n, "Twin", 0.0, 0.0, 1, 1.0) for n in (1, 2)], schemas.CITIES
    )
    centroids = fit_power_centres(
        make_readings_df(spark, [(0, 1, 2.0), (0, 2, 3.0)]), cities
    )
    assert collect_tuples(centroids) == [(1, 0.0, 0.0, 2, 5.0), (2, 0.0, 0.0, 0, 0.0)]


def test_city_power_model_matches_numpy_least_squares(spark, data_dir):
    city_sizes = collect_sql_tuples(models_sql.CITY_SIZES, data_dir)
    design_matrix = np.array([(1, *row[3:]) for row in city_sizes])
    train_mask = [row[2] for row in city_sizes]
    coefficients = np.linalg.lstsq(
        design_matrix[train_mask], np.log([row[1] for row in city_sizes if row[2]])
    )[0]
    expected = [
        (*row[:3], estimate, None if row[1] is None else row[1] / estimate)
        for row, estimate in zip(
            city_sizes, np.exp(design_matrix @ coefficients).tolist(), strict=True
        )
    ]
    assert_same_rows(collect_tuples(models.city_power_model(spark, data_dir)), expected)


@pytest.mark.parametrize("areas", [[3.0, 5.0], [7.7] * 5, [0.3, 0.6, 0.9, 1.2, 1.5]])
def test_estimate_is_null_for_too_few_cities_or_collinear_features(spark, areas):
    rows = [
        (n, "Town", 0.0, 0.0, 100 * n, area) for n, area in enumerate(areas, start=1)
    ]
    readings = make_readings_df(spark, [(0, row[0], 2.0 ** row[0]) for row in rows])
    estimates = collect_tuples(
        expected_power(readings, make_df(spark, rows, schemas.CITIES))
    )
    assert [row[2:] for row in estimates] == [(True, None, None)] * len(areas)


def test_forecast_output_includes_actual_power(spark, data_dir):
    result = models.city_power_forecast(spark, data_dir)
    assert_matches_sql(result.drop("forecast"), models_sql.LAST_FULL_PERIODS, data_dir)
    assert np.isfinite(collect_tuples(result.select("forecast"))).all()


def test_forecast_beats_naive_baseline_without_data_leakage(spark, sample_dir):
    readings = read_usable_readings(spark, sample_dir)
    rows = collect_tuples(backtest_forecast(readings))
    actual, previous, forecast = np.array([row[2:] for row in rows]).T
    assert np.abs(forecast - actual).mean() < np.abs(previous - actual).mean()

    factor = when(col("ts") >= rows[0][1], 2).otherwise(1)
    doubled_df = backtest_forecast(
        readings.withColumn("power_diff", col("power_diff") * factor)
    )
    assert [row[4] for row in collect_tuples(doubled_df)] == pytest.approx(
        forecast.tolist()
    )


def test_load_shapes_are_assigned_to_nearest_centroid(spark, data_dir):
    entries = collect_sql_tuples(models_sql.LOAD_SHAPES, data_dir)
    shape_by_city = defaultdict(
        lambda: np.zeros(max(feature_index for _, feature_index, _ in entries) + 1)
    )
    for city_id, feature_index, share in entries:
        shape_by_city[city_id][feature_index] = share

    city_ids, _, clusters, actual_distances = map(
        np.array,
        zip(*collect_tuples(models.load_shape_clusters(spark, data_dir)), strict=True),
    )
    assert city_ids.tolist() == list(shape_by_city)
    cluster_ids = range(min(len(shape_by_city), 4))
    assert set(clusters) == set(cluster_ids)
    shapes = np.array(list(shape_by_city.values()))
    centroids = np.array(
        [shapes[clusters == cluster].mean(axis=0) for cluster in cluster_ids]
    )
    distances = ((shapes[:, None] - centroids) ** 2).sum(axis=2)
    assert actual_distances == pytest.approx(
        distances[np.arange(len(shapes)), clusters], abs=1e-12
    )
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.95
    assert actual_distances.sum() <= 1.1 * min(
        compute_kmeans_cost(shapes, len(cluster_ids), seed) for seed in range(100)
    )


def test_clustering_recovers_synthetic_shapes_regardless_of_city_size(spark):
    rng = random.Random(0)
    peak_by_city = {city_id: min(city_id % 20, 3) for city_id in range(100)}
    measurements = [
        (600 * rng.choice([peak, rng.randrange(6)]), city_id, 1.5 ** (city_id % 17))
        for city_id, peak in peak_by_city.items()
        for _ in range(60)
    ]
    below_min_readings = [(0, 500, 1.0)] * 49 + [(0, 500, 0.0), (0, 500, -1.0)]
    rows = collect_tuples(
        cluster_load_shapes(make_readings_df(spark, measurements + below_min_readings))
    )
    peak_cluster_pairs = {
        (peak_by_city[city_id], cluster) for city_id, _, cluster, _ in rows
    }
    assert (
        len(peak_cluster_pairs)
        == len({cluster for _, cluster in peak_cluster_pairs})
        == 4
    )
    assert [row[:2] for row in rows] == [(city_id, 60) for city_id in peak_by_city]


@pytest.mark.parametrize("count", [2, 9])
def test_identical_shapes_leave_no_cluster_empty(spark, count):
    readings = make_readings_df(spark, [(0, city_id, 1.0) for city_id in range(count)])
    rows = collect_tuples(cluster_load_shapes(readings, min_readings=1))
    assert {row[2:] for row in rows} == {
        (cluster, 0.0) for cluster in range(min(count, 4))
    }


def test_flags_injected_faults_but_not_demand_changes(spark):
    rng = random.Random(0)
    faults = {1: "unreadable", 2: "negative", 3: "clock_ahead", 4: "stuck", 5: "silent"}
    surge_city, dip_city, no_data_city = 6, 7, 20
    rows = []
    for city_id, minute in np.ndindex(20, 30):
        in_anomaly_window = 20 <= minute < 26
        fault = faults.get(city_id) if in_anomaly_window else None
        demand = (
            {surge_city: 5, dip_city: 0.3}.get(city_id, 1) if in_anomaly_window else 1
        )
        if fault == "silent" or minute == 10:
            continue
        for _ in range(int(30 * demand)):
            second = 60 * (minute + rng.random())
            power = rng.uniform(1, 100) * demand
            power = {"unreadable": None, "negative": -power, "stuck": 42.0}.get(
                fault, power
            )
            ts = at(second + (90 if fault == "clock_ahead" else -1))
            power = None if rng.random() < 0.01 else power
            rows.append((len(rows), ts, city_id, power, at(second)))
    cities = make_df(
        spark, [(n, "Town", 0.0, 0.0, 1000, 1.0) for n in range(21)], schemas.CITIES
    )

    scores = score_meter_faults(make_df(spark, rows, schemas.METER_READINGS), cities)
    flagged = collect_tuples(
        scores.dropna().select("city_id", "symptom", "minute_start")
    )
    assert {row[:2] for row in flagged} == {*faults.items(), (no_data_city, "silent")}
    assert all(
        at(1200) <= row[2] < at(1560) for row in flagged if row[0] != no_data_city
    )
    gaps = scores.filter("deliveries = 0").select("city_id", "minute_start", "ends_at")
    assert collect_tuples(gaps) == [
        (5, at(1200), at(1560)),
        (no_data_city, at(0), at(1800)),
    ]


def test_fault_classifier_generalizes_to_held_out_cities(spark, sample_dir):
    reports = read_table(spark, sample_dir, "meter_inspections")
    is_held_out = F.hash("city_id") % 3 == 0
    readings = read_table(spark, sample_dir, "audited_readings")
    latest_findings = {
        row[1:3]: row[3] for row in collect_tuples(reports.filter(is_held_out))
    }
    confusion_matrix = Counter(
        (latest_findings[row[:2]] in FAULTS, row[4] > 0.5)
        for row in collect_tuples(
            classify_faults(readings, reports.filter(~is_held_out))
        )
        if latest_findings.get(row[:2])
    )
    assert confusion_matrix[True, True] > 2 * max(
        confusion_matrix[True, False], confusion_matrix[False, True]
    )


@pytest.mark.parametrize(
    ("findings", "expected"), [([None], "normal"), (["drift", "stuck"], "stuck")]
)
def test_fault_classifier_trains_only_on_latest_report_per_minute(
    spark, findings, expected
):
    readings = make_readings_df(
        spark, [(0, 1, None), (1, 1, float("inf")), (2, None, 1.0)]
    )
    reports = [
        (report_id, 1, at(0), finding) for report_id, finding in enumerate(findings)
    ]
    predictions = classify_faults(
        readings, make_df(spark, reports, schemas.METER_INSPECTIONS)
    )
    assert collect_tuples(predictions) == [
        (1, at(0), findings[-1], expected, float(expected in FAULTS))
    ]


def test_fault_scores_are_finite_and_row_count_is_bounded_by_active_minutes(
    spark, data_dir
):
    rows = collect_tuples(models.meter_fault_scores(spark, data_dir))
    active_minutes = sum(row[3] > 0 for row in rows)
    city_count = len({row[0] for row in rows})
    assert len(rows) <= 2 * active_minutes + city_count
    assert all(
        row[0] != next_row[0] or row[2] <= next_row[1]
        for row, next_row in pairwise(rows)
    )
    assert all(0 <= row[5] < np.inf for row in rows)
