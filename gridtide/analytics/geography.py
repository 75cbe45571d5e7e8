"""Geospatial power aggregates by grid cell, neighbourhood and cluster of overlapping markers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from gridtide.analytics.consumption import city_power, aggregate_power_by_period
from gridtide.functions.clock import MINUTE
from gridtide.functions.geo import marker_radius, has_valid_coordinates
from gridtide.operators.components import connected_components
from gridtide.operators.joins import join_lookup
from gridtide.operators.ordered import top_per_group
from gridtide.operators.proximity import find_overlapping_circles
from gridtide.scratch import materialize


def build_heatmap_cells(
    readings: DataFrame,
    cities: DataFrame,
    cell_sizes: Sequence[float] = (0.25, 1.0, 4.0),
) -> DataFrame:
    """Aggregate power and active cities per minute and grid cell, for each cell size in degrees."""
    cell_size = col("cell_size")
    return (
        aggregate_power_by_period(readings, MINUTE, "minute_start")
        .join(cities.filter(has_valid_coordinates()), "city_id")
        .withColumn("cell_size", explode(lit([float(size) for size in cell_sizes])))
        .groupBy(
            cell_size,
            floor(col("lat") / cell_size).cast("int").alias("cell_row"),
            floor(col("lon") / cell_size).cast("int").alias("cell_col"),
            "minute_start",
        )
        .agg(count("*").alias("active_cities"), F.sum("power").alias("power"))
    )


def summarize_neighbourhoods(
    readings: DataFrame, cities: DataFrame, distance_m: float = 25_000.0
) -> DataFrame:
    """Summarize the neighbours within ``distance_m`` of each city with valid coordinates.

    Reports their count, total power and top consumer, excluding the city itself.
    """
    sites = materialize(
        cities.filter(has_valid_coordinates())
        .join(city_power(readings), "city_id", "left")
        .select(
            col("city_id").alias("id"),
            "lat",
            "lon",
            coalesce("power", lit(0.0)).alias("power"),
        )
    )
    overlaps = find_overlapping_circles(
        sites.withColumn("radius_m", lit(distance_m / 2))
    )
    site_power = sites.select("id", "power")
    group_stats = materialize(
        _aggregate_groups(overlaps.members.join(site_power, "id"))
    )

    is_own_group = col("holds_self").cast("int")
    top_city, runner_up = (get("strongest", index) for index in (0, 1))
    top_neighbour = when(top_city["id"] != col("id"), top_city).otherwise(runner_up)
    neighbour_stats = (
        join_lookup(overlaps.reaches, group_stats, ["group"])
        .groupBy("id")
        .agg(
            F.sum(col("size") - is_own_group).alias("neighbours"),
            F.sum(col("total") * is_own_group).alias("own_group"),
            F.sum(col("total") * (1 - is_own_group)).alias("other_groups"),
            F.min(top_neighbour)["id"].alias("top_neighbour"),
        )
    )
    return site_power.join(neighbour_stats, "id").select(
        col("id").alias("city_id"),
        "power",
        "neighbours",
        (col("own_group") - col("power") + col("other_groups")).alias(
            "neighbour_power"
        ),
        "top_neighbour",
    )


def cluster_overlapping_markers(snapshot: DataFrame) -> DataFrame:
    """Assign each marker to a cluster, defined as a connected component of overlapping circles."""
    circles = materialize(
        snapshot.filter(
            has_valid_coordinates() & marker_radius("power").isNotNull()
        ).select(
            col("city_id").alias("id"),
            "lat",
            "lon",
            "power",
            marker_radius("power").alias("radius_m"),
        )
    )
    # A marker overlapping a whole group connects its members, so one edge to the leader is enough.
    overlaps = find_overlapping_circles(circles)
    group_leaders = overlaps.reaches.select("group", "leader").distinct()
    group_members = join_lookup(overlaps.members, group_leaders, ["group"], "inner")
    edges = overlaps.reaches.select("id", "leader").union(
        group_members.select("id", "leader")
    )

    labelled = materialize(
        connected_components(circles.select("id", "power"), edges.toDF("a", "b"))
    )
    clusters = labelled.groupBy("component").agg(
        F.min("id").alias("cluster_id"),
        count("*").alias("cluster_size"),
        F.sum("power").alias("cluster_power"),
    )
    return join_lookup(labelled, clusters, ["component"]).select(
        col("id").alias("city_id"), "cluster_id", "cluster_size", "cluster_power"
    )


def _aggregate_groups(members: DataFrame) -> DataFrame:
    """Return each group's size, total power and top two cities by power.

    The runner-up is needed because the top city cannot be its own top neighbour.
    """
    totals = members.groupBy("group").agg(
        count("*").alias("size"), F.sum("power").alias("total")
    )
    sort_key = struct((-col("power")).alias("weakness"), "id")
    top_cities = (
        top_per_group(members, ["group"], [desc("power"), "id"], 2)
        .groupBy("group")
        .agg(sort_array(collect_list(sort_key)).alias("strongest"))
    )
    return totals.join(top_cities, "group")
