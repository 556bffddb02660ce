"""Sensor fault detection: flatlines, spikes and outliers relative to a baseline."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.columns import once
from airshed.functions.times import add_duration
from airshed.operators.clipping import CLIP_TOLERANCE, sigma_clip
from airshed.operators.readings import SERIES_KEY, filter_measurements
from airshed.operators.sequences import (
    find_consecutive_runs,
    with_centred_window_values,
)
from airshed.plans.loading import load_readings


def detect_flatlines(
    readings: DataFrame,
    min_readings: int = 6,
    min_duration: timedelta = timedelta(hours=3),
) -> DataFrame:
    """Find runs of identical values that meet both ``min_readings`` and ``min_duration``."""
    meets_min_duration = F.col("last_ts") >= add_duration("first_ts", min_duration)
    return (
        find_consecutive_runs(
            filter_measurements(readings), SERIES_KEY, ["event_ts"], ["value"]
        )
        .filter((F.col("length") >= min_readings) & meets_min_duration)
        .select(
            *SERIES_KEY,
            F.col("first_ts").alias("run_start"),
            F.col("last_ts").alias("run_end"),
            # A run may mix 0.0 and -0.0; adding zero normalizes both to 0.0.
            (F.col("value") + 0.0).alias("value"),
            F.col("length").alias("readings"),
        )
    )


def flatline_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a sensor is stuck on one value."""
    return detect_flatlines(load_readings(spark, data_dir))


def detect_spikes(
    readings: DataFrame, half_window: int = 5, mad_threshold: float = 6.0
) -> DataFrame:
    """Detect spikes with a Hampel filter, using ``half_window`` readings on either side.

    Returns readings more than ``mad_threshold`` median absolute deviations (MAD) from the median
    of their window.
    """
    series = filter_measurements(readings).select(*SERIES_KEY, "event_ts", "value")
    window_values = F.col("surroundings")
    median = F.col("local_median")
    mad = F.col("local_spread")
    deviations = F.array(
        *(F.abs(window_values[i] - median) for i in range(2 * half_window + 1))
    )
    return (
        with_centred_window_values(series, SERIES_KEY, "event_ts", "value", half_window)
        .withColumn("local_median", once(F.sort_array(window_values)[half_window]))
        .withColumn("local_spread", once(F.sort_array(deviations)[half_window]))
        .filter(
            (mad > 0)
            & (F.abs(F.col("value") - median) - mad_threshold * mad > CLIP_TOLERANCE)
        )
        .drop("surroundings")
    )


def spike_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find individual readings that deviate sharply from adjacent readings."""
    return detect_spikes(load_readings(spark, data_dir))


def clipped_baselines(
    spark: SparkSession, data_dir: str, sigmas: float = 3.0
) -> DataFrame:
    """Estimate each series' baseline and spread by sigma clipping until no outliers remain."""
    return sigma_clip(
        filter_measurements(load_readings(spark, data_dir)), SERIES_KEY, sigmas
    )
