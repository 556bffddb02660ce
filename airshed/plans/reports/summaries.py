"""Summary tables for analytics and charts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.columns import all_not_null
from airshed.functions.quantities import STANDARD_UNITS
from airshed.functions.times import (
    HOUR,
    floor_timestamp,
    to_utc_date,
    extract_local_date,
)
from airshed.operators.joins import join_dimension
from airshed.operators.quantiles import Quantile, compute_exact_quantiles
from airshed.operators.readings import SERIES_KEY, filter_measurements
from airshed.plans.loading import load_locations, load_readings
from airshed.plans.quality.repairs import standardize_units
from airshed.workspace import materialize


def build_coverage_cube(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute exact reading, sensor and location counts by country, provider and parameter.

    Rolled-up dimensions are null. ``level`` is the grouping ID that distinguishes them from real
    nulls: a bitmask of 4 for country, 2 for provider and 1 for parameter. Readings are
    pre-aggregated per series, so the cube expands one row per series instead of one per reading.
    """
    dimensions = ("country", "provider", "parameter_id")
    series_counts = materialize(
        readings.filter(all_not_null(*SERIES_KEY))
        .groupBy(*SERIES_KEY, "location_id")
        .count()
    )
    location_dim = locations.select("location_id", "country", "provider")
    return (
        join_dimension(series_counts, location_dim, ["location_id"], ["sensor_id"])
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("level"),
            F.sum("count").alias("readings"),
            F.count_distinct("sensor_id").alias("sensors"),
            F.count_distinct("location_id").alias("locations"),
        )
        .select("level", *dimensions, "readings", "sensors", "locations")
    )


def network_coverage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sensors, locations and readings by country, provider and parameter, with subtotals."""
    return build_coverage_cube(
        load_readings(spark, data_dir), load_locations(spark, data_dir)
    )


def summarize_by_local_day(readings: DataFrame) -> DataFrame:
    """Compute the count, min, max, mean and exact median per location, parameter and local date.

    Readings without a parseable local timestamp fall back to their UTC date.
    """
    local_day = F.coalesce(
        extract_local_date("datetime_local"), to_utc_date("event_ts")
    )
    measurements = (
        filter_measurements(readings)
        .filter(all_not_null("location_id"))
        .withColumn("local_day", local_day)
    )
    aggregations = (
        F.count("*").alias("readings"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
    )
    median_bounds = {"below": Quantile(50), "above": Quantile(50, beyond=True)}
    group_keys = ("location_id", "parameter_id", "local_day")
    return (
        compute_exact_quantiles(
            measurements, group_keys, "value", median_bounds, aggregations
        )
        .withColumn("median_value", (F.col("below") + F.col("above")) / 2)
        .drop(*median_bounds)
    )


def local_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each location and pollutant per calendar day in the station's local time."""
    return summarize_by_local_day(load_readings(spark, data_dir))


def downsample_m4(
    readings: DataFrame, bucket_width: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Return the first, last, min and max reading per series and bucket; ties go to the earliest.

    These points preserve the shape of the full series in a line chart (M4; Jugel et al., 2014).
    """
    event_ts = F.col("event_ts")
    value = F.col("value")
    aggregations = {
        "first": F.min(F.struct(event_ts, value)),
        "last": F.max(F.struct(event_ts, value)),
        "min": F.min(F.struct(value, event_ts)),
        "max": F.min(F.struct(-value, event_ts, value)),
    }
    points = F.array(
        *(F.struct(f"{name}.event_ts", f"{name}.value") for name in aggregations)
    )
    return (
        filter_measurements(readings)
        .groupBy(
            *SERIES_KEY, floor_timestamp(event_ts, bucket_width).alias("bucket_start")
        )
        .agg(*(agg_expr.alias(name) for name, agg_expr in aggregations.items()))
        .select("*", F.inline(F.array_distinct(points)))
        .select(
            *SERIES_KEY,
            event_ts,
            "bucket_start",
            value,
            *(
                (event_ts == F.col(f"{name}.event_ts")).alias(f"is_{name}")
                for name in aggregations
            ),
        )
    )


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series to at most four points per six hours for charts, preserving peaks."""
    return downsample_m4(load_readings(spark, data_dir))


def build_hour_matrix(readings: DataFrame) -> DataFrame:
    """Pivot to one row per location and hour, with each quantity's mean in its standard units."""
    quantity = F.col("quantity")
    expected_units = F.coalesce(
        *(F.when(quantity == name, units) for name, units in STANDARD_UNITS.items())
    )
    means = (
        F.avg(F.when(quantity == name, F.col("std_value"))).alias(name)
        for name in STANDARD_UNITS
    )
    return (
        standardize_units(readings)
        .filter(all_not_null("location_id") & (F.col("std_units") == expected_units))
        .groupBy("location_id", floor_timestamp("event_ts", HOUR).alias("hour_start"))
        .agg(*means, F.count("*").alias("readings"))
    )


def location_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide export table: one row per location and hour, one column per quantity."""
    return build_hour_matrix(load_readings(spark, data_dir))
