"""Regional PM2.5 analysis: gridded maps and pollution events."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.functions.columns import round_for_comparison, once
from airshed.functions.geo import (
    great_circle_distance_m,
    max_lat_delta,
    max_lon_delta,
    to_cartesian,
)
from airshed.functions.quantities import PM25
from airshed.functions.times import HOUR, get_bucket_start, to_utc_date
from airshed.operators.catalog import get_geolocated_locations
from airshed.operators.components import with_component
from airshed.operators.proximity import build_proximity_graph
from airshed.operators.readings import filter_particle_readings
from airshed.operators.windows import hourly_pm25
from airshed.plans.loading import load_locations, load_readings
from airshed.plans.settings import PM25_LIMIT


def interpolate_daily_grid(
    readings: DataFrame,
    locations: DataFrame,
    points_per_degree: int = 20,
    radius_m: float = 10_000,
    min_distance_m: float = 100,
) -> DataFrame:
    """Interpolate daily station means onto a grid by inverse distance weighting (IDW, power 2).

    Each station is exploded to the grid points within the radius, which avoids building the full
    grid or searching for stations per point. Distances are clamped to at least ``min_distance_m``
    so that a station on a grid point does not get all the weight.
    """
    steps_90_deg = 90 * points_per_degree
    steps_180_deg = 180 * points_per_degree
    grid_lat = F.col("lat") * points_per_degree
    grid_lon = F.col("lon") * points_per_degree
    lat_delta = max_lat_delta(radius_m) * points_per_degree
    lon_delta = max_lon_delta("lat", radius_m) * points_per_degree

    west_index = F.floor(grid_lon - lon_delta)
    row_indices = F.sequence(
        F.greatest(F.floor(grid_lat - lat_delta), F.lit(-steps_90_deg)),
        F.least(F.floor(grid_lat + lat_delta), F.lit(steps_90_deg)),
    )
    column_indices = F.sequence(
        west_index,
        F.least(F.floor(grid_lon + lon_delta), west_index + 2 * steps_180_deg - 1),
    )
    grid_point = to_cartesian(
        F.col("row") / points_per_degree, F.col("column") / points_per_degree
    )
    lon_index = (
        F.pmod(F.col("column") + steps_180_deg, F.lit(2 * steps_180_deg))
        - steps_180_deg
    )
    weight = F.pow(F.greatest("distance", F.lit(min_distance_m)), -2)

    return (
        filter_particle_readings(readings, PM25)
        .groupBy("location_id", to_utc_date("event_ts").alias("day"))
        .agg(F.avg("value").alias("mean"))
        .join(get_geolocated_locations(locations), "location_id")
        .withColumn("row", F.explode(row_indices))
        .withColumn("column", F.explode(column_indices))
        .withColumn("distance", once(great_circle_distance_m("position", grid_point)))
        .filter(F.col("distance") <= radius_m)
        .groupBy(
            "day",
            F.col("row").cast("int").alias("lat_index"),
            lon_index.cast("int").alias("lon_index"),
        )
        .agg(
            F.count("*").alias("locations"),
            (F.sum(weight * F.col("mean")) / F.sum(weight)).alias("pm25"),
        )
    )


def pm25_daily_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily PM2.5 levels from stations onto a regular grid for maps."""
    return interpolate_daily_grid(
        load_readings(spark, data_dir), load_locations(spark, data_dir)
    )


def detect_pollution_events(
    readings: DataFrame,
    locations: DataFrame,
    threshold: float = PM25_LIMIT,
    radius_m: float = 10_000,
) -> DataFrame:
    """Find connected components of (location, hour) cells whose mean exceeds ``threshold``.

    Two cells are adjacent if they are in the same hour and within the radius, or at the same
    location in consecutive hours.
    """
    exceedances = (
        hourly_pm25(readings)
        .filter(round_for_comparison("mean") > threshold)
        .join(
            get_geolocated_locations(locations).select("location_id", "position"),
            "location_id",
        )
    )
    nodes, spatial_edges = build_proximity_graph(exceedances, radius_m, on=["hour"])
    location_window = Window.partitionBy("location_id").orderBy("hour")
    is_consecutive = F.lead("hour").over(location_window) == F.col("hour") + 1
    temporal_edges = nodes.select(
        F.col("node").alias("a"),
        F.when(is_consecutive, F.lead("node").over(location_window)).alias("b"),
    ).dropna()
    return (
        with_component(nodes, spatial_edges.unionByName(temporal_edges))
        .groupBy("component")
        .agg(
            get_bucket_start(F.min("hour"), HOUR).alias("event_start"),
            F.min(F.struct("hour", "location_id"))["location_id"].alias(
                "first_location_id"
            ),
            get_bucket_start(F.max("hour") + 1, HOUR).alias("event_end"),
            F.count("*").alias("cells"),
            F.count_distinct("location_id").alias("locations"),
            F.max("mean").alias("peak_value"),
        )
        .drop("component")
    )


def regional_pollution_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hourly PM2.5 exceedances that are adjacent in space or time into regional events."""
    return detect_pollution_events(
        load_readings(spark, data_dir), load_locations(spark, data_dir)
    )
