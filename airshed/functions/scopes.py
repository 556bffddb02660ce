"""Expressions for parsing and applying the user-supplied settings of a monitoring scope."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from airshed.functions.geo import (
    great_circle_distance_m,
    max_lat_delta,
    max_lon_delta,
    is_valid_coordinate,
    to_cartesian,
)

DEFAULT_RADIUS_M = 15_000

_DECIMAL_PATTERN = r"\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)\s*"


def build_numbers_pattern(count: int) -> str:
    """Build a regex that matches exactly ``count`` comma-separated decimal numbers."""
    return "^" + ",".join([_DECIMAL_PATTERN] * count) + "$"


def _parse_numbers(text: Column, *field_names: str) -> Column:
    parts = F.split(text, ",")
    fields = (
        F.get(parts, i).try_cast("double").alias(name)
        for i, name in enumerate(field_names)
    )
    return F.when(
        text.rlike(build_numbers_pattern(len(field_names))), F.struct(*fields)
    )


def parse_bbox(bbox: Column) -> Column:
    """Parse ``minLon,minLat,maxLon,maxLat`` into a bounding box struct, or null if malformed."""
    return _parse_numbers(bbox, "west", "south", "east", "north")


def parse_centre(centre: Column) -> Column:
    """Parse ``lat,lon`` into a struct, or null if malformed. Unlike a bbox, latitude is first."""
    return _parse_numbers(centre, "lat", "lon")


def parse_codes(codes: Column) -> Column:
    """Parse comma-separated codes into an array of distinct, trimmed, lowercase, non-empty codes."""
    trimmed = F.regexp_replace(F.lower(codes), r"^\s+|\s+$", "")
    return F.array_distinct(F.array_remove(F.split(trimmed, r"\s*,\s*"), ""))


def is_in_bbox(bbox: Column) -> Column:
    """Return true if the row's ``lat`` and ``lon`` are within the bounding box (inclusive)."""
    return F.col("lon").between(bbox["west"], bbox["east"]) & F.col("lat").between(
        bbox["south"], bbox["north"]
    )


def is_in_circle(centre: Column, radius_m: Column) -> Column:
    """Return true if the row's ``lat`` and ``lon`` are at most ``radius_m`` from the centre."""
    distance = great_circle_distance_m(
        to_cartesian(), to_cartesian(centre["lat"], centre["lon"])
    )
    return is_valid_coordinate(centre["lat"], centre["lon"]) & (distance <= radius_m)


def circle_to_bbox(centre: Column, radius_m: Column) -> Column:
    """Return the circle's bounding box. Longitudes are not wrapped at the antimeridian."""
    lat_delta = max_lat_delta(radius_m)
    lon_delta = max_lon_delta(centre["lat"], radius_m)
    return F.struct(
        (centre["lon"] - lon_delta).alias("west"),
        (centre["lat"] - lat_delta).alias("south"),
        (centre["lon"] + lon_delta).alias("east"),
        (centre["lat"] + lat_delta).alias("north"),
    )
