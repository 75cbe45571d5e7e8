"""Spherical Earth geometry and map marker sizing for cities."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, cos, least, lit, radians, sin, sqrt, when

from gridtide.functions.numbers import finite_or_null

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")

# Marker radius in metres per sqrt(kW), so that marker area is proportional to power.
MARKER_SCALE = 1500.0


def has_valid_coordinates() -> Column:
    """Check that ``lat`` and ``lon`` are within their valid ranges."""
    return col("lat").between(-90, 90) & col("lon").between(-180, 180)


def unit_vector() -> dict[str, Column]:
    """Convert ``lat`` and ``lon`` to a 3D unit vector, continuous at the poles and antimeridian."""
    lat, lon = radians("lat"), radians("lon")
    return {"x": cos(lat) * cos(lon), "y": cos(lat) * sin(lon), "z": sin(lat)}


def chord_to_angle(chord: Column) -> Column:
    """Convert the chord length between two unit vectors to a great-circle angle in radians."""
    return 2 * asin(least(chord / 2, lit(1.0)))


def marker_radius(power: Column | str) -> Column:
    """Return the marker radius in metres, or null if ``power`` is null, negative or non-finite."""
    power = finite_or_null(power)
    return when(power >= 0, sqrt(F.abs(power)) * MARKER_SCALE)
