"""Select the sensors to poll by area and by the parameters measured at their location.

Parameter codes filter locations. Every sensor at a matching location is polled, regardless of its
own parameter. Unknown codes are ignored, and the filter is disabled if no code is known.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.columns import once, all_not_null
from airshed.functions.geo import is_valid_coordinate
from airshed.functions.scopes import (
    DEFAULT_RADIUS_M,
    circle_to_bbox,
    is_in_bbox,
    is_in_circle,
    build_numbers_pattern,
    parse_bbox,
    parse_centre,
    parse_codes,
)
from airshed.operators.catalog import get_latest_sensors
from airshed.operators.dedup import get_last_per_key
from airshed.operators.joins import join_dimension, sharded_join
from airshed.workspace import materialize

# Level n of the search grid has 4**n cells around the equator; the finest are 600 m wide.
_MAX_GRID_LEVEL = 8


@dataclass(frozen=True)
class Scope:
    """A monitored area.

    ``bbox`` is ``minLon,minLat,maxLon,maxLat`` and overrides ``centre``, which is ``lat,lon``.
    If neither is set, the scope is global. ``codes`` is a comma-separated list of parameter codes.
    """

    centre: str | None = None
    radius_m: float = DEFAULT_RADIUS_M
    bbox: str | None = None
    codes: str | None = None

    def __post_init__(self):
        for text, expected_count in ((self.centre, 2), (self.bbox, 4)):
            if text and not re.match(build_numbers_pattern(expected_count), text):
                raise ValueError(
                    f"{text!r} is not {expected_count} comma-separated decimal numbers"
                )

    @property
    def centre_coordinates(self) -> tuple[float, float] | None:
        """The centre as (lat, lon), if the scope has one."""
        if not self.centre:
            return None
        lat, lon = self.centre.split(",")
        return float(lat), float(lon)

    def covers(self) -> Column:
        """Return a predicate that is true if the row's ``lat`` and ``lon`` are in the area."""
        if self.bbox:
            return is_valid_coordinate() & is_in_bbox(parse_bbox(F.lit(self.bbox)))
        if self.centre:
            return is_valid_coordinate() & is_in_circle(
                parse_centre(F.lit(self.centre)), F.lit(self.radius_m)
            )
        return is_valid_coordinate()


def resolve_codes(catalog: DataFrame, codes: str | None) -> list[int]:
    """Return the ids of the known codes in a comma-separated list, at most one per input code."""
    if not codes:
        return []
    matches = catalog.filter(F.array_contains(parse_codes(F.lit(codes)), F.col("code")))
    return sorted({row.parameter_id for row in matches.take(codes.count(",") + 1)})


def find_locations_in_scope(
    scope: Scope, catalog: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return the locations in the scope's area that measure any of its parameters."""
    locations_in_area = locations.filter(scope.covers())
    ids = resolve_codes(catalog, scope.codes)
    return (
        locations_in_area.filter(F.arrays_overlap("parameter_ids", F.lit(ids)))
        if ids
        else locations_in_area
    )


def find_sensors_in_scope(
    scope: Scope, catalog: DataFrame, locations: DataFrame, sensor_listings: DataFrame
) -> DataFrame:
    """Build the scope's sensor registry, using only the listings for its locations."""
    location_ids = find_locations_in_scope(scope, catalog, locations).select(
        "location_id"
    )
    listings = join_dimension(
        sensor_listings, location_ids, ["location_id"], ["listing_id"], "inner"
    )
    return get_latest_sensors(listings)


def resolve_scope_codes(scopes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per ``scope_id`` and requested ``code``; ``parameter_id`` is null if unknown."""
    requested_codes = scopes.select(
        "scope_id", F.explode(parse_codes(F.col("parameter_codes"))).alias("code")
    )
    resolved = join_dimension(requested_codes, catalog, ["code"], ["scope_id"])
    return resolved.select("scope_id", "code", "parameter_id")


def find_locations_in_scopes(
    scopes: DataFrame, catalog: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return one row per ``scope_id`` and matching ``location_id`` for a table of scopes.

    Areas range from a street to the globe, so the spatial join uses a multi-resolution grid. Each
    scope joins on the few cells it overlaps at the level that fits its size, and is never compared
    with distant locations. A scope with a missing or malformed area matches nothing.
    """
    requested_ids = (
        resolve_scope_codes(scopes, catalog)
        .filter(all_not_null("parameter_id"))
        .groupBy("scope_id")
        .agg(F.collect_set("parameter_id").alias("wanted_ids"))
    )
    area_cells = materialize(
        _explode_grid_cells(
            _parse_scope_areas(scopes).join(requested_ids, "scope_id", "left")
        )
    )
    points = materialize(
        locations.filter(is_valid_coordinate()).select(
            "location_id", "lat", "lon", "parameter_ids"
        )
    )
    point_cells = points.withColumn(
        "level", F.explode(F.sequence(F.lit(0), F.lit(_MAX_GRID_LEVEL)))
    ).withColumns(
        {
            "row": _to_grid_index(F.col("lat")),
            "column": _wrap_grid_index(_to_grid_index(F.col("lon"))),
        }
    )

    is_in_area = F.when(all_not_null("box"), is_in_bbox(F.col("box"))).otherwise(
        is_in_circle(F.col("centre"), F.col("radius_m"))
    )
    matches_parameters = F.col("wanted_ids").isNull() | F.arrays_overlap(
        "parameter_ids", "wanted_ids"
    )
    candidates = sharded_join(area_cells, point_cells, ["level", "row", "column"])
    return candidates.filter(is_in_area & matches_parameters).select(
        "scope_id", "location_id"
    )


def find_sensors_in_scopes(
    scopes: DataFrame,
    catalog: DataFrame,
    locations: DataFrame,
    sensor_listings: DataFrame,
) -> DataFrame:
    """Build each scope's sensor registry as ``scope_id``, ``sensor_id`` and ``location_id``."""
    listings = (
        sensor_listings.filter(all_not_null("sensor_id"))
        .groupBy("location_id", "sensor_id")
        .agg(F.max("listing_id").alias("listing_id"))
    )
    # A location appears at most once per scope, so only the sensor side needs salting.
    scope_locations = find_locations_in_scopes(scopes, catalog, locations)
    scope_listings = sharded_join(
        scope_locations, listings, ["location_id"], probes_per_salt=None
    )
    latest = get_last_per_key(scope_listings, ["scope_id", "sensor_id"], ["listing_id"])
    return latest.select("scope_id", "sensor_id", "location_id")


def _parse_scope_areas(scopes: DataFrame) -> DataFrame:
    """Parse each valid scope into a ``box`` or a ``centre`` and ``radius_m``, plus its ``bounds``."""
    has_box = F.coalesce(F.col("bbox") != "", F.lit(False))
    area = F.struct(
        parse_bbox(F.col("bbox")).alias("box"),
        F.when(~has_box, parse_centre(F.col("centre"))).alias("centre"),
        F.coalesce("radius_m", F.lit(DEFAULT_RADIUS_M)).alias("radius_m"),
    )
    clamped_box = F.struct(
        F.greatest("box.west", F.lit(-180.0)).alias("west"),
        F.greatest("box.south", F.lit(-90.0)).alias("south"),
        F.least("box.east", F.lit(180.0)).alias("east"),
        F.least("box.north", F.lit(90.0)).alias("north"),
    )
    bounds = F.when(all_not_null("box"), clamped_box).when(
        is_valid_coordinate("centre.lat", "centre.lon"),
        circle_to_bbox(F.col("centre"), F.col("radius_m")),
    )
    return (
        scopes.select("scope_id", once(area).alias("area"))
        .select("scope_id", "area.*")
        .withColumn("bounds", once(bounds))
        .filter("bounds.west <= bounds.east AND bounds.south <= bounds.north")
    )


def _explode_grid_cells(areas: DataFrame) -> DataFrame:
    """Explode each area into its cells, at the finest level where it is at most four cells wide."""
    west = F.col("bounds.west")
    east = F.col("bounds.east")
    south = F.greatest("bounds.south", F.lit(-90.0))
    north = F.least("bounds.north", F.lit(90.0))
    extent = F.greatest(east - west, north - south, F.lit(1e-6))
    level = F.least(F.floor(F.log(4.0, 4 * 360 / extent)), F.lit(_MAX_GRID_LEVEL)).cast(
        "int"
    )
    grid_columns = F.transform(
        F.sequence(_to_grid_index(west), _to_grid_index(east)), _wrap_grid_index
    )
    return (
        areas.withColumn("level", level)
        .withColumn(
            "row", F.explode(F.sequence(_to_grid_index(south), _to_grid_index(north)))
        )
        .withColumn("column", F.explode(F.array_distinct(grid_columns)))
        .drop("bounds")
    )


def _to_grid_index(degrees: Column) -> Column:
    return F.floor((degrees + 180) / 360 * F.pow(F.lit(4), "level"))


def _wrap_grid_index(line: Column) -> Column:
    return F.pmod(line, F.pow(F.lit(4), "level").cast("long"))
