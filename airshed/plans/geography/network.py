"""Proximity analysis of the network: nearest monitors, site clustering and hop counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.geo import is_null_island, is_valid_coordinate
from airshed.operators.catalog import get_geolocated_locations
from airshed.operators.joins import join_dimension
from airshed.operators.proximity import hops_from_sources, with_connected_component
from airshed.operators.spatial import find_k_nearest
from airshed.plans.loading import load_locations
from airshed.workspace import materialize


def find_nearest_monitors(
    locations: DataFrame, count: int, radius_m: float = 50_000
) -> DataFrame:
    """Return each low-cost location's ``count`` nearest reference monitors within the radius."""
    points = get_geolocated_locations(locations)
    low_cost = points.filter(~F.col("is_monitor")).select("location_id", "position")
    monitors = points.filter("is_monitor").withColumnRenamed(
        "location_id", "monitor_id"
    )
    return find_k_nearest(
        low_cost, "location_id", monitors, "monitor_id", count, radius_m
    )


def nearest_monitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest reference monitors within 50 km of every low-cost location."""
    return find_nearest_monitors(load_locations(spark, data_dir), count=3)


def cluster_into_sites(locations: DataFrame, radius_m: float = 250) -> DataFrame:
    """Assign each location to a site: a connected component of locations linked within the radius.

    A location with an unknown position forms its own site.
    """
    has_position = is_valid_coordinate() & ~is_null_island()
    is_monitor = F.coalesce("is_monitor", F.lit(False))
    points = get_geolocated_locations(locations.filter(has_position)).select(
        "location_id", "is_monitor", "position"
    )
    site_members = materialize(
        with_connected_component(points, radius_m).drop("position")
    )
    site_stats = site_members.groupBy("component").agg(
        F.min("location_id").alias("site_id"),
        F.count("*").alias("site_size"),
        F.max(is_monitor).alias("has_monitor"),
    )
    unlocated = locations.filter(~has_position).select(
        "location_id",
        F.col("location_id").alias("site_id"),
        F.lit(1).cast("long").alias("site_size"),
        is_monitor.alias("has_monitor"),
    )
    clustered = join_dimension(site_members, site_stats, ["component"], ["location_id"])
    return clustered.select(unlocated.columns).unionByName(unlocated)


def colocated_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group directly or transitively co-located location ids into physical sites."""
    return cluster_into_sites(load_locations(spark, data_dir))


def compute_hops_to_monitors(
    locations: DataFrame, radius_m: float = 3_000
) -> DataFrame:
    """Compute the minimum hop count from a monitor to each location with a known position.

    Each hop spans at most ``radius_m``. ``monitor_id`` is the lowest monitor id at that hop count.
    Both ``hops`` and ``monitor_id`` are null if no monitor is reachable.
    """
    geolocated = get_geolocated_locations(locations).filter(~is_null_island())
    points = materialize(geolocated.select("location_id", "is_monitor", "position"))
    own_monitor_id = F.when(F.col("is_monitor"), F.col("location_id"))
    # Locations at the same position are equivalent for the search, so deduplicate to one monitor
    # and one non-monitor per position.
    nodes = points.groupBy("position", own_monitor_id.isNull()).agg(
        F.min(own_monitor_id).alias("source")
    )
    hop_counts = hops_from_sources(nodes.select("position", "source"), radius_m)
    return join_dimension(
        points, hop_counts.filter("hops > 0"), ["position"], ["location_id"]
    ).select(
        "location_id",
        F.when(F.col("is_monitor"), 0).otherwise(F.col("hops")).alias("hops"),
        F.coalesce(own_monitor_id, "source").alias("monitor_id"),
    )


def calibration_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the calibration hops of up to 3 km from a reference monitor to each location."""
    return compute_hops_to_monitors(load_locations(spark, data_dir))
