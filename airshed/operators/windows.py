"""Averages over tumbling event-time windows, for both batch and streaming DataFrames."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.quantities import PM25
from airshed.functions.times import (
    HOUR,
    MINUTE,
    floor_timestamp,
    format_interval,
    add_duration,
    to_bucket_index,
    get_bucket_start,
    format_utc_timestamp,
)
from airshed.operators.readings import filter_particle_readings

# Grouping key for window aggregates. Strings are compared exactly and nulls compare equal.
WINDOW_SERIES_KEY = ("sensor_id", "parameter_name", "units", "location_id")
WINDOW_KEY = (*WINDOW_SERIES_KEY, "window_start_utc", "window_end_utc")

# The watermark column of a stream of readings.
WATERMARK_TS = "watermark_ts"


def compute_window_averages(
    readings: DataFrame, duration: timedelta = MINUTE
) -> DataFrame:
    """Compute the unweighted mean and count per series and half-open window ``[start, end)``.

    Error codes are treated as values, and NaN and infinities propagate to the mean.
    """
    keys = [
        *WINDOW_SERIES_KEY,
        floor_timestamp("event_ts", duration).alias("window_start"),
    ]
    if readings.isStreaming:
        keys.append(F.window(WATERMARK_TS, format_interval(duration)))
    return (
        readings.groupBy(*keys)
        .agg(F.avg("value").alias("avg_value"), F.count("*").alias("count"))
        .select(
            *WINDOW_SERIES_KEY,
            "window_start",
            add_duration("window_start", duration).alias("window_end"),
            "avg_value",
            "count",
        )
    )


def format_window_bounds(windows: DataFrame) -> DataFrame:
    """Format window bounds as UTC strings for publishing."""
    return windows.select(
        *WINDOW_SERIES_KEY,
        format_utc_timestamp("window_start").alias("window_start_utc"),
        format_utc_timestamp("window_end").alias("window_end_utc"),
        "avg_value",
        "count",
    )


def compute_hourly_means(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ``mean`` per key and ``hour``, the UTC hour's bucket index.

    Regardless of input volume, a key has at most 8,784 such rows a year, so window functions
    partitioned by key are safe on the result.
    """
    hour = to_bucket_index("event_ts", HOUR).alias("hour")
    return readings.groupBy(*keys, hour).agg(F.avg("value").alias("mean"))


def hour_start() -> Column:
    """Return the start timestamp of the row's ``hour`` bucket."""
    return get_bucket_start("hour", HOUR).alias("hour_start")


def hourly_pm25(readings: DataFrame) -> DataFrame:
    """Compute the ``mean`` PM2.5 concentration per ``location_id`` and ``hour``."""
    return compute_hourly_means(
        filter_particle_readings(readings, PM25), ["location_id"]
    )
