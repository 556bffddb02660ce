"""Coordinate repair, unit standardization and humidity enrichment to make readings comparable."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.columns import once, all_not_null
from airshed.functions.geo import is_valid_coordinate
from airshed.functions.quantities import (
    HUMIDITY,
    PM25,
    to_standard_units,
    is_valid_humidity,
    is_valid_particulate,
    normalize_name,
    normalize_units,
)
from airshed.functions.times import HOUR
from airshed.operators.joins import join_dimension
from airshed.operators.readings import filter_measurements
from airshed.operators.sequences import join_as_of
from airshed.plans.loading import load_locations, load_readings, load_registry
from airshed.plans.settings import SEARCH_CENTRE
from airshed.sources.inputs import read_input


def repair_coordinates(
    archive: DataFrame,
    registry: DataFrame,
    locations: DataFrame,
    default: tuple[float, float],
) -> DataFrame:
    """Resolve each raw event's coordinates and their ``origin``: ``event``, ``catalog`` or ``none``.

    Falls back to the catalog if the event's are missing, out of range or equal to ``default``.
    """
    events = archive.select("reading_id", "sensor_id", "location_id", "coordinates.*")
    has_valid_coords = is_valid_coordinate() & ~(
        (F.col("lat") == default[0]) & (F.col("lon") == default[1])
    )
    sensor_locations = registry.withColumnRenamed("location_id", "listed_at")
    located_events = join_dimension(
        events, sensor_locations, ["sensor_id"], ["reading_id"]
    ).withColumn("location_id", F.coalesce("location_id", "listed_at"))
    stations = locations.filter(is_valid_coordinate()).select(
        "location_id", F.struct("lat", "lon").alias("station")
    )
    enriched_events = join_dimension(
        located_events, stations, ["location_id"], ["reading_id"]
    )

    resolved_coords = F.when(has_valid_coords, F.struct("lat", "lon")).otherwise(
        F.col("station")
    )
    origin = (
        F.when(has_valid_coords, "event")
        .when(all_not_null("station"), "catalog")
        .otherwise("none")
    )
    return enriched_events.select(
        "reading_id",
        "location_id",
        resolved_coords["lat"].alias("lat"),
        resolved_coords["lon"].alias("lon"),
        origin.alias("origin"),
    )


def repair_default_coordinates(
    spark: SparkSession, data_dir: str, default: tuple[float, float] = SEARCH_CENTRE
) -> DataFrame:
    """Replace coordinates that are missing or defaulted to the search centre with the station's."""
    archive = read_input(spark, data_dir, "readings")
    return repair_coordinates(
        archive,
        load_registry(spark, data_dir),
        load_locations(spark, data_dir),
        default,
    )


def standardize_units(readings: DataFrame) -> DataFrame:
    """Filter to valid measurements and add ``quantity``, ``std_value`` and ``std_units``.

    The last two are null where the units are unknown.
    """
    normalized = F.struct(
        normalize_name("parameter_name").alias("name"),
        normalize_units("units").alias("units"),
    )
    converted = to_standard_units(
        F.col("value"), F.col("plain.name"), F.col("plain.units")
    )
    return (
        filter_measurements(readings)
        .withColumn("plain", once(normalized))
        .withColumn("converted", once(converted))
        .select(*readings.columns, F.col("plain.name").alias("quantity"), "converted.*")
    )


def harmonize_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert readings to one unit per quantity, so that all sensors can be compared."""
    return standardize_units(load_readings(spark, data_dir)).select(
        "reading_id", "sensor_id", "event_ts", "quantity", "std_value", "std_units"
    )


def with_humidity(readings: DataFrame, tolerance: timedelta = HOUR) -> DataFrame:
    """As-of join each PM2.5 reading to the latest humidity at its location within ``tolerance``."""
    parameter_id = F.col("parameter_id")
    pm25_and_humidity = readings.filter(
        all_not_null("sensor_id", "location_id") & parameter_id.isin(PM25, HUMIDITY)
    )
    humidity_columns = {"humidity": "value", "humidity_ts": "event_ts"}
    return join_as_of(
        pm25_and_humidity.filter(is_valid_particulate(PM25) | is_valid_humidity()),
        keys=["location_id"],
        time="event_ts",
        is_source=parameter_id == HUMIDITY,
        taken=humidity_columns,
        tolerance=tolerance,
        prefer_lowest="sensor_id",
    ).select(
        "reading_id",
        "sensor_id",
        "location_id",
        "event_ts",
        F.col("value").alias("pm25"),
        *humidity_columns
    )


def pm25_with_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each PM2.5 reading with the most recent humidity at its location."""
    return with_humidity(load_readings(spark, data_dir))
