"""Cluster cities into regions around consumption centres using weighted spherical k-means."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    greatest,
    inline,
    lit,
    transform,
)

from gridtide.analytics.consumption import city_power
from gridtide.functions.columns import nested_literal, array_argmin
from gridtide.functions.geo import AXES, has_valid_coordinates, unit_vector
from gridtide.scratch import materialize

_CENTRES_SCHEMA = "array<struct<centre: int, lat: double, lon: double, members: bigint, power: double>>"

# Lengths on the unit sphere below this are floating-point noise and are treated as zero.
_EPSILON = 1e-14


def fit_power_centres(
    readings: DataFrame, cities: DataFrame, num_centres: int = 8, iterations: int = 10
) -> DataFrame:
    """Fit power-weighted region centres, initialised at the highest-consumption cities.

    ``members`` and ``power`` are each centre's city count and total power in the last assignment.
    """
    city_vectors = materialize(
        city_power(readings)
        .filter(col("power") > 0)
        .join(cities.filter(has_valid_coordinates()), "city_id")
        .withColumns(unit_vector())
        .select("city_id", "power", *AXES)
    )
    top_cities = (
        city_vectors.orderBy(desc("power"), "city_id").limit(num_centres).select(*AXES)
    )
    centres = np.array(top_cities.collect()).reshape(-1, len(AXES))
    regions = {}
    for _ in range(iterations):
        regions = {
            row.centre: row
            for row in _aggregate_regions(city_vectors, centres).collect()
        }
        for index, region in regions.items():
            norm = np.linalg.norm(region.pull)
            if norm > _EPSILON * region.power:
                centres[index] = np.array(region.pull) / norm

    centre_structs = [
        {
            "centre": index + 1,
            "lat": np.degrees(np.arctan2(z, np.hypot(x, y))),
            "lon": np.degrees(np.arctan2(y, x)),
            "members": regions[index].members if index in regions else 0,
            "power": regions[index].power if index in regions else 0.0,
        }
        for index, (x, y, z) in enumerate(centres)
    ]
    return cities.sparkSession.range(1).select(
        inline(nested_literal(centre_structs, _CENTRES_SCHEMA))
    )


def _aggregate_regions(city_vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    def squared_chord(centre: Column) -> Column:
        offsets = [centre[index] - col(axis) for index, axis in enumerate(AXES)]
        return greatest(sum(offset * offset for offset in offsets), lit(_EPSILON**2))

    distances = transform(
        nested_literal(centres.tolist(), "array<array<double>>"), squared_chord
    )
    return city_vectors.groupBy(array_argmin(distances).alias("centre")).agg(
        count("*").alias("members"),
        F.sum("power").alias("power"),
        array(*(F.sum(col(axis) * col("power")) for axis in AXES)).alias("pull"),
    )
