"""Parse and deduplicate the API's parameter, location and sensor catalogs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.columns import all_not_null
from airshed.functions.geo import is_valid_coordinate, to_cartesian
from airshed.operators.decoding import page_records
from airshed.operators.dedup import get_last_per_key
from airshed.schemas import API_LOCATION_SCHEMA, API_PARAMETER_SCHEMA, API_SENSOR_SCHEMA

# Listing ids combine the page id and position. The API returns at most 1,000 records per page.
_POSITIONS_PER_PAGE = 1_000_000


def parameter_ids(pages: DataFrame) -> DataFrame:
    """Return the last listed ``parameter_id`` for each lowercased ``code``.

    A missing code falls back to the entry's name. Entries with neither, or with a null or zero id,
    are dropped.
    """
    code = F.lower(F.coalesce(F.nullif(F.col("record.code"), F.lit("")), "record.name"))
    entries = page_records(pages, API_PARAMETER_SCHEMA).select(
        code.alias("code"), F.col("record.id").alias("parameter_id"), "page_no", "pos"
    )
    valid_entries = entries.filter((F.col("code") != "") & (F.col("parameter_id") != 0))
    return get_last_per_key(valid_entries, ["code"], ["page_no", "pos"]).select(
        "code", "parameter_id"
    )


def location_listings(pages: DataFrame) -> DataFrame:
    """Parse location catalog pages into one listing per record.

    If a location has no parameter list, fall back to the parameters of its sensors.
    """
    sensor_parameter_ids = F.array_distinct(
        F.array_compact("record.sensors.parameter.id")
    )
    return page_records(pages, API_LOCATION_SCHEMA).select(
        _build_listing_id(),
        F.col("record.id").alias("location_id"),
        "record.name",
        F.col("record.country.code").alias("country"),
        F.col("record.provider.name").alias("provider"),
        F.col("record.isMonitor").alias("is_monitor"),
        F.col("record.coordinates.latitude").alias("lat"),
        F.col("record.coordinates.longitude").alias("lon"),
        F.coalesce("record.parameterIds", sensor_parameter_ids).alias("parameter_ids"),
    )


def sensor_listings(pages: DataFrame) -> DataFrame:
    """Parse each location's sensor pages into one listing per record."""
    return page_records(pages, API_SENSOR_SCHEMA).select(
        _build_listing_id(),
        "location_id",
        F.col("record.id").alias("sensor_id"),
        "record.name",
    )


def _build_listing_id() -> Column:
    return (F.col("page_id") * _POSITIONS_PER_PAGE + F.col("pos")).alias("listing_id")


def get_latest_locations(listings: DataFrame) -> DataFrame:
    """Return the latest listing for each location, even if an earlier one is more complete."""
    valid_listings = listings.filter(all_not_null("location_id"))
    return get_last_per_key(valid_listings, ["location_id"], ["listing_id"]).drop(
        "listing_id"
    )


def get_geolocated_locations(locations: DataFrame) -> DataFrame:
    """Filter to locations with valid coordinates and add their Cartesian ``position``."""
    return locations.filter(is_valid_coordinate()).withColumn(
        "position", to_cartesian()
    )


def get_latest_sensors(listings: DataFrame) -> DataFrame:
    """Return the sensor registry: the latest ``location_id`` per ``sensor_id``, including id 0."""
    valid_listings = listings.filter(all_not_null("sensor_id"))
    return get_last_per_key(valid_listings, ["sensor_id"], ["listing_id"]).select(
        "sensor_id", "location_id"
    )
