"""Cluster cities by the shape of their load curves, independent of total consumption."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_min,
    array_position,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    lit,
    log1p,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from gridtide.functions.clock import period_index
from gridtide.functions.columns import nested_literal, array_argmin
from gridtide.operators.joins import join_lookup
from gridtide.operators.sampling import seeded_uniform
from gridtide.scratch import materialize

_CONVERGENCE_TOLERANCE = 1e-5
_CENTRES_SCHEMA = "array<array<struct<at: array<double>, norm: double>>>"


def cluster_load_shapes(
    readings: DataFrame,
    num_clusters: int = 4,
    period_seconds: int = 600,
    min_readings: int = 50,
    num_starts: int = 32,
) -> DataFrame:
    """Run k-means on the fraction of each city's positive power that falls in each period.

    ``distance`` is the squared distance to the mean shape of the city's cluster. A single k-means
    run often ends in a poor local optimum, so ``num_starts`` runs are trained together, with one
    pass over all cities per iteration. The highest-cost runs are pruned at each iteration, and the
    best continues until convergence. Only the centres are collected to the driver.
    """
    shapes, num_periods = _build_load_shapes(readings, period_seconds, min_readings)
    centres, seed_ids = _init_kmeans_plus_plus(
        shapes, (num_starts, min(num_clusters, shapes.count()), num_periods)
    )
    means, pinned_ids = centres, []
    if centres.size:
        centres, pinned_ids = _fit_best_run(shapes, centres, seed_ids)
        means, _, _ = _run_lloyd_step(shapes, centres, pinned_ids)
    distance = greatest(_squared_distances(means)[col("cluster")], lit(0.0)).alias(
        "distance"
    )
    return _assign_clusters(shapes, centres, pinned_ids).select(
        "city_id", "readings", "cluster", distance
    )


def _fit_best_run(
    shapes: DataFrame, centres: np.ndarray, seed_ids: np.ndarray
) -> tuple[np.ndarray, list[int]]:
    """Return the best run's centres and, if a cluster ended up empty, the seed city ids to pin."""
    pinned_ids, previous_cost = [], np.inf
    while True:
        centres, sizes, costs = _run_lloyd_step(shapes, centres, pinned_ids)
        if len(centres) == 1 and previous_cost - costs[
            0
        ] <= _CONVERGENCE_TOLERANCE * abs(costs[0]):
            if sizes.all():
                return centres, pinned_ids
            pinned_ids = seed_ids[0].tolist()
        best_runs = np.argsort(costs, kind="stable")[: max(2 * len(centres) // 3, 1)]
        centres = centres[best_runs]
        seed_ids = seed_ids[best_runs]
        previous_cost = costs.min()


def _build_load_shapes(
    readings: DataFrame, period_seconds: int, min_readings: int
) -> tuple[DataFrame, int]:
    """Return sparse load shape vectors (at most one entry per period) and the number of periods."""
    period_totals = materialize(
        readings.filter(col("power_diff") > 0)
        .groupBy("city_id", period_index("ts", period_seconds).alias("period"))
        .agg(F.sum("power_diff").alias("power"), count("*").alias("readings"))
    )
    periods = sorted(period_totals.agg(collect_set("period")).first()[0])
    axis_lookup = readings.sparkSession.range(1).select(
        posexplode(nested_literal(periods, "array<bigint>")).alias("axis", "period")
    )
    shares = transform(
        "curve", lambda point: point.withField("share", point["power"] / col("total"))
    )
    shapes = (
        join_lookup(period_totals, axis_lookup, ["period"])
        .groupBy("city_id")
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("power").alias("total"),
            sort_array(collect_list(struct("axis", "power"))).alias("curve"),
        )
        .filter(col("readings") >= min_readings)
        .select("city_id", "readings", shares.alias("shape"))
    )
    return materialize(shapes), len(periods)


def _init_kmeans_plus_plus(
    shapes: DataFrame, dims: tuple[int, int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Sample distinct seed cities for each run with k-means++ (Arthur and Vassilvitskii, 2007).

    Returns their shapes and ids. Each draw takes the city with the smallest exponential random key,
    so its probability is proportional to its squared distance from the nearest existing seed.
    """
    centres = np.zeros(dims)
    seed_ids = np.zeros(dims[:2], np.int64)
    for cluster in range(dims[1]):
        chosen_ids = nested_literal(
            seed_ids[:, :cluster].tolist(), "array<array<bigint>>"
        )[col("start")]
        weight = greatest(
            array_min(_squared_distances(centres[:, :cluster])), lit(1e-12)
        )
        sample_key = (
            -log1p(-seeded_uniform(concat_ws(":", "start", "city_id"), cluster))
            / weight
        )
        new_seeds = (
            _replicate_per_start(shapes, dims[0])
            .filter(~array_contains(chosen_ids, col("city_id")))
            .groupBy("start")
            .agg(F.min(struct(sample_key, "city_id", "shape")))
        )
        for start, (_, city_id, shape) in new_seeds.collect():
            seed_ids[start, cluster] = city_id
            centres[start, cluster, [point.axis for point in shape]] = [
                point.share for point in shape
            ]
    return centres, seed_ids


def _run_lloyd_step(
    shapes: DataFrame, centres: np.ndarray, pinned_ids: list[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run one Lloyd iteration and return each run's means, cluster sizes and cost (inertia)."""
    share = col("share")
    totals = (
        _assign_clusters(shapes, centres, pinned_ids)
        .select("start", "cluster", inline("shape"))
        .groupBy("start", "cluster", "axis")
        .agg(F.sum(share), F.sum(share * share))
    )
    sums = np.zeros(centres.shape)
    sums_of_squares = np.zeros(len(centres))
    for start, cluster, axis, axis_sum, axis_sum_of_squares in totals.collect():
        sums[start, cluster, axis] = axis_sum
        sums_of_squares[start] += axis_sum_of_squares
    # Each city's shares sum to 1, so a cluster's shares sum to its size.
    sizes = sums.sum(axis=2, keepdims=True).round()
    means = np.divide(sums, sizes, centres.copy(), where=sizes > 0)
    return means, sizes, sums_of_squares - (sums * means).sum(axis=(1, 2))


def _assign_clusters(
    shapes: DataFrame, centres: np.ndarray, pinned_ids: list[int]
) -> DataFrame:
    """Assign cities to the nearest centre. Pinned cities keep their cluster so none is empty."""
    pinned_cluster = (
        array_position(nested_literal(pinned_ids, "array<bigint>"), col("city_id")) - 1
    )
    cluster = when(pinned_cluster >= 0, pinned_cluster).otherwise(
        array_argmin(_squared_distances(centres))
    )
    return _replicate_per_start(shapes, len(centres)).withColumn(
        "cluster", cluster.cast("int")
    )


def _replicate_per_start(shapes: DataFrame, num_starts: int) -> DataFrame:
    return shapes.withColumn("start", explode(sequence(lit(0), lit(num_starts - 1))))


def _squared_distances(centres: np.ndarray) -> Column:
    """Return the squared distance from a sparse ``shape`` to each centre of the row's ``start``."""
    centre_structs = [
        [{"at": vec.tolist(), "norm": vec @ vec} for vec in run] for run in centres
    ]

    def squared_distance(centre: Column) -> Column:
        def add_axis_term(acc: Column, point: Column) -> Column:
            return acc + point["share"] * (
                point["share"] - 2 * centre["at"][point["axis"]]
            )

        return aggregate("shape", centre["norm"], add_axis_term)

    return transform(
        nested_literal(centre_structs, _CENTRES_SCHEMA)[col("start")], squared_distance
    )
