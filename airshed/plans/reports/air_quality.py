"""Air-quality metrics: rolling means, exceedance episodes, rankings and bands."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.functions.columns import round_for_comparison, all_not_null
from airshed.functions.times import HOUR, get_bucket_start, to_utc_date
from airshed.operators.readings import filter_measurements
from airshed.operators.windows import hour_start, compute_hourly_means, hourly_pm25
from airshed.plans.loading import load_locations, load_readings
from airshed.plans.settings import MIN_HOURS_PER_DAY, PM25_LIMIT

# Maps each rolling window length in hours to the minimum hours of data it requires.
ROLLING_WINDOW_MIN_HOURS = {8: 6, 24: 18}

# Maps each parameter id to the hourly mean thresholds above which bands 2, 3, 4 and 5 begin.
BAND_LIMITS = {
    1: (12, 35, 55, 150),  # pm25 in µg/m³
    2: (25, 50, 100, 250),  # pm10 in µg/m³
    3: (0.02, 0.05, 0.1, 0.2),  # no2 in ppm
    4: (0.03, 0.05, 0.08, 0.12),  # o3 in ppm
    10: (40, 100, 200, 400),  # no2 in µg/m³
    11: (60, 100, 160, 240),  # o3 in µg/m³
}

_STATION_SERIES_KEY = ("location_id", "parameter_id")


def _compute_station_hourly_means(readings: DataFrame) -> DataFrame:
    return compute_hourly_means(
        filter_measurements(readings).filter(all_not_null("location_id")),
        _STATION_SERIES_KEY,
    )


def compute_rolling_means(
    readings: DataFrame, windows: Mapping[int, int] = ROLLING_WINDOW_MIN_HOURS
) -> DataFrame:
    """Compute time-based rolling averages of the hourly means per location, parameter and hour."""
    series_window = Window.partitionBy(*_STATION_SERIES_KEY).orderBy("hour")
    metrics = []
    for window_hours, min_hours in windows.items():
        rolling_window = series_window.rangeBetween(1 - window_hours, 0)
        hour_count = F.count("*").over(rolling_window)
        metrics.append(hour_count.cast("int").alias(f"hours_{window_hours}"))
        metrics.append(
            F.when(hour_count >= min_hours, F.avg("mean").over(rolling_window)).alias(
                f"mean_{window_hours}h"
            )
        )
    return _compute_station_hourly_means(readings).select(
        *_STATION_SERIES_KEY, hour_start(), F.col("mean").alias("mean_1h"), *metrics
    )


def rolling_hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 8-hour and 24-hour means per location and pollutant."""
    return compute_rolling_means(load_readings(spark, data_dir))


def find_exceedance_episodes(
    readings: DataFrame, limit: float = PM25_LIMIT, min_hours: int = 3
) -> DataFrame:
    """Find each location's runs of consecutive hours with PM2.5 above ``limit``."""
    # Gaps and islands: hour minus row number is constant within a run of consecutive hours.
    run_id = F.col("hour") - F.row_number().over(
        Window.partitionBy("location_id").orderBy("hour")
    )
    return (
        hourly_pm25(readings)
        .filter(round_for_comparison("mean") > limit)
        .withColumn("run", run_id)
        .groupBy("location_id", "run")
        .agg(
            get_bucket_start(F.min("hour"), HOUR).alias("episode_start"),
            get_bucket_start(F.max("hour") + 1, HOUR).alias("episode_end"),
            F.count("*").cast("int").alias("hours"),
            F.max("mean").alias("peak_value"),
            F.avg("mean").alias("mean_value"),
        )
        .filter(F.col("hours") >= min_hours)
        .drop("run")
    )


def exceedance_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the episodes in which a location's PM2.5 exceeded the limit for consecutive hours."""
    return find_exceedance_episodes(load_readings(spark, data_dir))


def rank_most_polluted_locations(
    readings: DataFrame, locations: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` locations per country and day, ranked by mean hourly PM2.5."""
    daily_means = (
        hourly_pm25(readings)
        .groupBy("location_id", to_utc_date(hour_start()).alias("day"))
        .agg(F.avg("mean").alias("daily_mean"), F.count("*").cast("int").alias("hours"))
        .filter(F.col("hours") >= MIN_HOURS_PER_DAY)
    )
    # Spark also applies the rank limit before the shuffle, so even large countries shuffle few rows.
    rank_window = Window.partitionBy("country", "day").orderBy(
        round_for_comparison("daily_mean").desc(), "location_id"
    )
    return (
        daily_means.join(locations.filter(all_not_null("country")), "location_id")
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top_n)
        .select("country", "day", "rank", "location_id", "daily_mean", "hours")
    )


def worst_locations_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten locations with the highest mean PM2.5 per country and day."""
    return rank_most_polluted_locations(
        load_readings(spark, data_dir), load_locations(spark, data_dir)
    )


def assign_air_quality_bands(
    readings: DataFrame, limits: Mapping[int, Sequence[float]] = BAND_LIMITS
) -> DataFrame:
    """Assign each location and hour the highest band of any parameter.

    Ties for the dominant parameter are broken by the lowest parameter id.
    """
    parameter_id = F.col("parameter_id")
    mean = F.col("mean")
    band = F.coalesce(
        *(
            F.when(
                parameter_id == pollutant_id,
                1 + sum((mean > threshold).cast("int") for threshold in thresholds),
            )
            for pollutant_id, thresholds in limits.items()
        )
    )
    dominant_parameter_id = F.min(F.struct(-F.col("band"), parameter_id))[
        "parameter_id"
    ]
    return (
        _compute_station_hourly_means(readings.filter(parameter_id.isin(*limits)))
        .withColumn("mean", round_for_comparison("mean"))
        .withColumn("band", band)
        .groupBy("location_id", hour_start())
        .agg(
            F.max("band").alias("band"),
            dominant_parameter_id.alias("dominant_parameter_id"),
            F.count("*").cast("int").alias("parameters"),
        )
    )


def hourly_air_quality_bands(
    spark: SparkSession,
    data_dir: str,
    limits: Mapping[int, Sequence[float]] = BAND_LIMITS,
) -> DataFrame:
    """Report the air-quality band and dominant pollutant for each location and hour."""
    return assign_air_quality_bands(load_readings(spark, data_dir), limits)
