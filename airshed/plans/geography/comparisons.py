"""Comparisons of PM2.5 time series between nearby locations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.columns import round_for_comparison, floor_div, all_not_null
from airshed.functions.quantities import PM25
from airshed.functions.times import HOUR, to_bucket_index
from airshed.operators.catalog import get_geolocated_locations
from airshed.operators.joins import join_dimension
from airshed.operators.readings import filter_particle_readings
from airshed.operators.spatial import join_within_radius
from airshed.operators.windows import hourly_pm25
from airshed.plans.geography.network import find_nearest_monitors
from airshed.plans.loading import load_locations, load_readings
from airshed.workspace import materialize, written

_HOURS_PER_WEEK = 168
_FIRST_MONDAY_HOUR = 96

# Comparing weekly arrays costs far more than shuffling them, so skewed cells are salted finely.
_WEEKS_PER_SALT = 32


def _pack_by_week(hourly_means: DataFrame) -> DataFrame:
    """Pack a location's hourly means into one array per ``week``, with nulls for missing hours."""
    hour_offset = F.col("hour") - _FIRST_MONDAY_HOUR
    entry = F.struct(F.pmod(hour_offset, F.lit(_HOURS_PER_WEEK)).alias("at"), "mean")
    all_hours = F.sequence(F.lit(0).cast("long"), F.lit(_HOURS_PER_WEEK - 1))
    # Append the missing hours after the known ones so that arrays_zip pads their means with null.
    missing_hours = F.array_except(all_hours, "known.at")
    padded_entries = F.arrays_zip(
        F.concat("known.at", missing_hours), F.col("known.mean").alias("mean")
    )
    return (
        hourly_means.groupBy(
            "location_id", floor_div(hour_offset, _HOURS_PER_WEEK).alias("week")
        )
        .agg(F.collect_list(entry).alias("known"))
        .select(
            "location_id", "week", F.sort_array(padded_entries)["mean"].alias("means")
        )
    )


def compute_pairwise_agreement(
    readings: DataFrame,
    locations: DataFrame,
    radius_m: float = 5_000,
    min_hours: int = 24,
) -> DataFrame:
    """Compute agreement metrics on hourly means for each pair of locations within the radius.

    Means are shuffled as weekly arrays, so each pair is joined once per week rather than once per
    hour, then exploded and partially aggregated within the same partition. ``correlation`` is null
    if either series is constant.
    """
    hourly_means = hourly_pm25(readings).withColumn(
        "mean", round_for_comparison("mean")
    )
    positions = get_geolocated_locations(locations).select("location_id", "position")
    weekly_arrays = materialize(
        _pack_by_week(hourly_means).join(positions, "location_id")
    )

    a, b = F.col("a"), F.col("b")
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    correlation = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    return (
        join_within_radius(
            weekly_arrays, weekly_arrays, radius_m, ["week"], _WEEKS_PER_SALT
        )
        .filter(F.col("location_id") < F.col("near.location_id"))
        .select("*", F.posexplode("means").alias("at", "a"))
        .withColumn("b", F.get("near.means", F.col("at")))
        .filter(all_not_null("a", "b"))
        .groupBy(
            F.col("location_id").alias("location_a"),
            F.col("near.location_id").alias("location_b"),
        )
        .agg(
            F.min("distance_m").alias("distance_m"),
            F.count("*").alias("shared_hours"),
            F.avg(F.abs(a - b)).alias("mean_abs_difference"),
            F.when(both_vary, correlation).alias("correlation"),
        )
        .filter(F.col("shared_hours") >= min_hours)
    )


def neighbour_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the PM2.5 time series of nearby locations to find those that disagree."""
    return compute_pairwise_agreement(
        load_readings(spark, data_dir), load_locations(spark, data_dir)
    )


def compute_sensor_drift(
    readings: DataFrame, locations: DataFrame, min_hours: int = 48
) -> DataFrame:
    """Fit the daily trend in the ratio of a low-cost sensor's hourly mean to its nearest monitor's.

    Hours in which the monitor reads below 1 are skipped, as their ratio is mostly noise.
    """
    sensor_hourly = materialize(
        filter_particle_readings(readings, PM25)
        .groupBy(
            "sensor_id", "location_id", to_bucket_index("event_ts", HOUR).alias("hour")
        )
        .agg(F.sum("value").alias("total"), F.count("*").alias("readings"))
    )
    monitors = locations.filter("is_monitor").select("location_id")
    monitor_hourly = (
        join_dimension(
            sensor_hourly, monitors, ["location_id"], ["sensor_id", "hour"], "left_semi"
        )
        .groupBy(F.col("location_id").alias("monitor_id"), "hour")
        .agg((F.sum("total") / F.sum("readings")).alias("truth"))
        .filter(round_for_comparison("truth") >= 1)
    )
    monitor_lookup = written(
        find_nearest_monitors(locations, count=1).select("location_id", "monitor_id")
    )
    low_cost_hourly = join_dimension(
        sensor_hourly, monitor_lookup, ["location_id"], ["sensor_id", "hour"], "inner"
    )

    ratio = F.col("total") / F.col("readings") / F.col("truth")
    return (
        join_dimension(
            low_cost_hourly,
            monitor_hourly,
            ["monitor_id", "hour"],
            ["sensor_id"],
            "inner",
        )
        .groupBy("sensor_id", "location_id", "monitor_id")
        .agg(
            F.count("*").alias("hours"),
            F.avg(ratio).alias("mean_ratio"),
            (F.regr_slope(ratio, F.col("hour")) * 24).alias("drift_per_day"),
        )
        .filter(F.col("hours") >= min_hours)
    )


def sensor_drift_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how fast each low-cost sensor drifts away from its nearest reference monitor."""
    return compute_sensor_drift(
        load_readings(spark, data_dir), load_locations(spark, data_dir)
    )
