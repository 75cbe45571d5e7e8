"""Find overlapping circles on the globe without enumerating all pairs in dense areas.

Circles are indexed in a grid whose cell size matches their radius, and each probes only the
neighbouring cells. In a sparse cell, circles are compared individually. A dense cell is split into
subcells, or *groups*: one bounding-box check resolves all members of a group, and only groups that
straddle the boundary of a circle's overlap range are subdivided further.
"""

import itertools
import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    sequence,
    sqrt,
    when,
)

from gridtide.functions.geo import AXES, EARTH_RADIUS_M, chord_to_angle, unit_vector
from gridtide.operators.joins import join_lookup
from gridtide.scratch import materialize

_DENSE_CELL_THRESHOLD = 128
_COORDINATES = (*AXES, "r")

# A cell of level n is 2**-n Earth radii wide. Searches start at 6 m or more and stop at 6 microns.
_MAX_START_LEVEL = 20
_MAX_LEVEL = 40
_LEVELS_PER_STEP = 2


class CircleOverlaps(NamedTuple):
    """Overlaps between circles and groups of circles.

    Attributes:
        reaches: Rows where circle ``id`` overlaps every member of ``group``. ``leader`` is the
            group's smallest id, and ``holds_self`` indicates whether ``id`` is itself a member.
        members: The ``id`` values in each ``group``.
    """

    reaches: DataFrame
    members: DataFrame


def find_overlapping_circles(
    circles: DataFrame, crowd: int = _DENSE_CELL_THRESHOLD
) -> CircleOverlaps:
    """Find circles that overlap or touch, given unique ``id``, ``lat``, ``lon`` and ``radius_m``.

    A circle is matched exactly once to every overlapping circle that is no larger than itself. It
    may also match larger ones. Cells with more than ``crowd`` circles are subdivided.
    """
    circles = materialize(_project_to_unit_sphere(circles))
    indexed = _place(circles)
    probes = _explode_candidate_cells(circles)
    overlaps, members = [], []
    for depth in itertools.count(1):
        indexed = materialize(_assign_groups(indexed, depth, crowd))
        candidates = materialize(_match_candidate_groups(probes, indexed, depth))
        overlaps.append(
            candidates.filter("settled").select("id", "group", "leader", "holds_self")
        )
        members.append(indexed.select("group", "id"))

        probes = _descend_to_child_cells(candidates.filter(~col("settled")))
        if probes.isEmpty():
            break
        indexed = join_lookup(
            _descend_to_child_cells(indexed),
            probes.select("cell").distinct(),
            ["cell"],
            "inner",
        )
    return CircleOverlaps(
        *(reduce(DataFrame.unionByName, dfs) for dfs in (overlaps, members))
    )


def _project_to_unit_sphere(circles: DataFrame) -> DataFrame:
    # The margin keeps a circle at exactly the maximum distance inside the searched cells.
    search_radius = greatest(col("r") * 2.000001, lit(2.0**-_MAX_START_LEVEL))
    return (
        circles.withColumns(unit_vector())
        .withColumn("r", least(col("radius_m") / EARTH_RADIUS_M, lit(math.pi)))
        .select(
            "id",
            *_COORDINATES,
            search_radius.alias("reach"),
            floor(-log2(search_radius)).alias("level"),
        )
    )


def _cell_key(level: Column, depth: int) -> Column:
    """Return a circle's cell key ``depth`` steps below ``level``, with radius as a fourth axis."""
    scale = F.pow(lit(2.0), level + depth * _LEVELS_PER_STEP)
    indices = (floor(col(name) * scale) for name in _COORDINATES)
    return array(level, lit(depth).cast("long"), *indices)


def _singleton_group_key(level: Column) -> Column:
    """Return the key of the group that contains only this circle."""
    return array(level, "id")


def _place(circles: DataFrame) -> DataFrame:
    """Index each circle at its own grid level and at every coarser level that is searched."""
    levels = circles.agg(collect_set("level")).first()[0]
    return (
        circles.withColumn("grid", explode(lit(levels).cast("array<bigint>")))
        .filter(col("grid") <= col("level"))
        .select("id", *_COORDINATES, _cell_key(col("grid"), 0).alias("cell"))
    )


def _explode_candidate_cells(circles: DataFrame) -> DataFrame:
    scale = F.pow(lit(2.0), "level")
    search_radius = col("reach")
    zero = lit(0).cast("long")
    for axis in AXES:
        bounds = (floor((col(axis) + sign * search_radius) * scale) for sign in (-1, 1))
        circles = circles.withColumn(f"index_{axis}", explode(sequence(*bounds)))
    cell = array("level", zero, *(f"index_{axis}" for axis in AXES), zero)
    return circles.select("id", *_COORDINATES, cell.alias("cell"))


def _assign_groups(indexed: DataFrame, depth: int, crowd: int) -> DataFrame:
    level = col("cell")[0]
    can_subdivide = level + depth * _LEVELS_PER_STEP <= _MAX_LEVEL
    dense_cells = (
        indexed.groupBy("cell").count().filter((col("count") > crowd) & can_subdivide)
    )
    group = when(col("count").isNull(), _singleton_group_key(level)).otherwise(
        _cell_key(level, depth)
    )
    return (
        join_lookup(indexed, dense_cells, ["cell"])
        .withColumn("group", group)
        .drop("count")
    )


def _match_candidate_groups(
    probes: DataFrame, indexed: DataFrame, depth: int
) -> DataFrame:
    """Return the groups each probe may overlap; ``settled`` guarantees it overlaps every member."""
    bounding_boxes = indexed.groupBy("cell", "group").agg(
        F.min("id").alias("leader"),
        *(F.min(name).alias(f"min_{name}") for name in _COORDINATES),
        *(F.max(name).alias(f"max_{name}") for name in _COORDINATES),
    )
    offsets = [(col(f"min_{a}") - col(a), col(a) - col(f"max_{a}")) for a in AXES]
    min_distance = _arc_distance(
        [greatest(below, above, lit(0.0)) for below, above in offsets]
    )
    max_distance = _arc_distance([least(below, above) for below, above in offsets])
    level = col("cell")[0]
    return (
        join_lookup(probes, bounding_boxes, ["cell"], "inner")
        .filter(min_distance <= col("r") + col("max_r"))
        .withColumn("settled", max_distance <= col("r") + col("min_r"))
        .withColumn(
            "holds_self",
            col("group").isin(_singleton_group_key(level), _cell_key(level, depth)),
        )
        .select("id", *_COORDINATES, "group", "leader", "holds_self", "settled")
    )


def _arc_distance(offsets: list[Column]) -> Column:
    return chord_to_angle(sqrt(sum(offset * offset for offset in offsets)))


def _descend_to_child_cells(df: DataFrame) -> DataFrame:
    return df.select("id", *_COORDINATES, col("group").alias("cell"))
