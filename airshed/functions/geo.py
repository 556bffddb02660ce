"""Geospatial expressions using a spherical Earth model.

A *position* is a struct of Earth-centred Cartesian coordinates ``x``, ``y`` and ``z`` in metres.
This representation avoids special cases at the antimeridian and the poles, and allows two points
to be compared without trigonometry.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from airshed.functions.columns import ColumnOrName, to_column

EARTH_RADIUS_M = 6_371_008.8
AXES = ("x", "y", "z")


def is_valid_coordinate(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Return true if latitude and longitude are in range, otherwise false (never null)."""
    return F.coalesce((F.abs(lat) <= 90) & (F.abs(lon) <= 180), F.lit(False))


def is_null_island(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Return true for (0, 0), the placeholder that catalogues use for unknown coordinates."""
    return (to_column(lat) == 0) & (to_column(lon) == 0)


def to_cartesian(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Convert latitude and longitude in degrees to a Cartesian position."""
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    xy_radius = F.cos(lat_rad) * EARTH_RADIUS_M
    return F.struct(
        (xy_radius * F.cos(lon_rad)).alias("x"),
        (xy_radius * F.sin(lon_rad)).alias("y"),
        (F.sin(lat_rad) * EARTH_RADIUS_M).alias("z"),
    )


def _vector_norm(x: Column, y: Column, z: Column) -> Column:
    return F.sqrt(x * x + y * y + z * z)


def chord_distance_m(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the Euclidean distance between two positions in metres."""
    a, b = to_column(a), to_column(b)
    return _vector_norm(*(a[axis] - b[axis] for axis in AXES))


def great_circle_distance_m(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the great-circle distance between two positions in metres."""
    sin_half_angle = chord_distance_m(a, b) / (2 * EARTH_RADIUS_M)
    return F.nanvl(F.asin(sin_half_angle), F.pi() / 2) * (2 * EARTH_RADIUS_M)


def is_within_radius(
    a: ColumnOrName, b: ColumnOrName, radius_m: Column | float
) -> Column:
    """Return true if two positions are at most ``radius_m`` apart.

    The cheaper chord distance is checked first to short-circuit on distant pairs.
    """
    return (chord_distance_m(a, b) <= radius_m) & (
        great_circle_distance_m(a, b) <= radius_m
    )


def min_box_distance_m(
    min_a: Column, max_a: Column, min_b: Column, max_b: Column
) -> Column:
    """Return the minimum Euclidean distance between two boxes, given their min and max corners."""
    return _vector_norm(
        *(
            F.greatest(min_a[axis] - max_b[axis], min_b[axis] - max_a[axis], F.lit(0.0))
            for axis in AXES
        )
    )


def max_lat_delta(radius_m: Column | float) -> Column:
    """Return an upper bound on a circle's latitude offset from its centre, in degrees."""
    return F.degrees(F.lit(radius_m) / EARTH_RADIUS_M) + 1e-9


def max_lon_delta(lat: ColumnOrName, radius_m: Column | float) -> Column:
    """Return a circle's maximum longitude offset in degrees, or 180 if it contains a pole."""
    lat_delta = max_lat_delta(radius_m)
    lon_delta = F.degrees(F.asin(F.sin(F.radians(lat_delta)) / F.cos(F.radians(lat))))
    return F.when(F.abs(lat) + lat_delta < 89.999, lon_delta).otherwise(180.0)
