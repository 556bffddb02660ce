"""Jobs that build the list of sensors to poll from the API's catalogues."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.columns import all_not_null
from airshed.operators.discovery import (
    Scope,
    find_locations_in_scopes,
    resolve_scope_codes,
    find_sensors_in_scope,
    find_sensors_in_scopes,
)
from airshed.operators.joins import join_dimension
from airshed.operators.sequences import with_global_row_number
from airshed.plans.loading import load_locations, load_parameters
from airshed.plans.settings import CITY_SCOPE
from airshed.sources.inputs import read_input
from airshed.sources.tables import Table
from airshed.workspace import make_scratch_path


def parameter_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup from pollutant code to parameter id."""
    return load_parameters(spark, data_dir)


def discover_sensors(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    scope: Scope = CITY_SCOPE,
) -> DataFrame:
    """Find the sensors in one polling scope and save them as the registry in ``work_dir``."""
    work_dir = work_dir or make_scratch_path(spark, "discovery")
    registry = Table(
        spark, f"{work_dir}/registry", "sensor_id BIGINT, location_id BIGINT"
    )
    registry.replace(
        find_sensors_in_scope(
            scope,
            load_parameters(spark, data_dir),
            load_locations(spark, data_dir),
            read_input(spark, data_dir, "sensor_listings"),
        )
    )
    return registry.read()


def scope_parameter_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each scope's pollutant codes, also listing unknown codes that discovery ignores."""
    return resolve_scope_codes(
        read_input(spark, data_dir, "poll_scopes"), load_parameters(spark, data_dir)
    )


def scope_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the locations that match each scope's bounding box or radius and its pollutant codes."""
    return find_locations_in_scopes(
        read_input(spark, data_dir, "poll_scopes"),
        load_parameters(spark, data_dir),
        load_locations(spark, data_dir),
    )


def discover_all_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sensors in all polling scopes at once, applying each scope's own area and codes."""
    return find_sensors_in_scopes(
        read_input(spark, data_dir, "poll_scopes"),
        load_parameters(spark, data_dir),
        load_locations(spark, data_dir),
        read_input(spark, data_dir, "sensor_listings"),
    )


def sensor_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every sensor in the network in polling order, with its location's details."""
    sensors = (
        read_input(spark, data_dir, "sensor_listings")
        .filter(all_not_null("sensor_id"))
        .groupBy("sensor_id")
        .agg(
            F.max_by("location_id", "listing_id").alias("location_id"),
            F.count_distinct("location_id").alias("listed_locations"),
        )
    )
    numbered_sensors = with_global_row_number(sensors, "sensor_id", "poll_order")
    return join_dimension(
        numbered_sensors,
        load_locations(spark, data_dir),
        ["location_id"],
        ["sensor_id"],
    ).select(
        "sensor_id",
        "poll_order",
        "location_id",
        "listed_locations",
        F.col("name").alias("location_name"),
        "country",
        "provider",
        "is_monitor",
        "lat",
        "lon",
    )
