"""Sensor coverage: metadata history, outages, completeness and gap filling."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.functions.columns import all_not_null
from airshed.functions.quantities import is_valid_measurement
from airshed.functions.times import (
    HOUR,
    seconds_between,
    add_duration,
    to_bucket_index,
    get_bucket_start,
    to_utc_date,
)
from airshed.operators.joins import join_dimension
from airshed.operators.readings import (
    SERIES_KEY,
    filter_measurements,
    filter_valid_readings,
)
from airshed.operators.sequences import (
    find_consecutive_runs,
    with_row_number_and_next_ts,
)
from airshed.operators.windows import compute_hourly_means
from airshed.plans.loading import load_readings, load_registry
from airshed.plans.settings import MIN_HOURS_PER_DAY, REPORT_WEEK_START
from airshed.sources.inputs import read_input
from airshed.workspace import materialize


def build_sensor_versions(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each sensor, with versions numbered from 1.

    A version is a run of consecutive readings with the same location, parameter name and units.
    """
    tracked_columns = ("location_id", "parameter_name", "units")
    complete_readings = readings.filter(all_not_null("sensor_id", *tracked_columns))
    runs = find_consecutive_runs(
        complete_readings, ["sensor_id"], ["event_ts", "reading_id"], tracked_columns
    )
    return with_row_number_and_next_ts(
        runs, ["sensor_id"], ["first_ts", "turn"]
    ).select(
        "sensor_id",
        F.col("number").alias("version"),
        *tracked_columns,
        F.col("first_ts").alias("valid_from"),
        F.col("next_ts").alias("valid_to"),
        F.col("length").alias("readings"),
    )


def sensor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a versioned history of each sensor's location, parameter name and units."""
    return build_sensor_versions(load_readings(spark, data_dir))


def detect_outages(
    readings: DataFrame, gap_threshold: timedelta = timedelta(minutes=90)
) -> DataFrame:
    """Find each sensor's gaps longer than ``gap_threshold`` and flag station-wide outages.

    Such a gap cannot fit inside a time bucket of that length, so only the first and last reading
    of each bucket need sorting. An outage is station-wide if the station has a gap that starts
    with the sensor's and ends no earlier.
    """
    buckets = materialize(
        readings.filter(all_not_null("sensor_id"))
        .groupBy(
            "sensor_id",
            "location_id",
            to_bucket_index("event_ts", gap_threshold).alias("slot"),
        )
        .agg(
            F.min("event_ts").alias("first_ts"),
            F.max(F.struct("event_ts", "reading_id", "location_id")).alias("last"),
        )
    )

    def find_gaps(key: str) -> DataFrame:
        """Find long gaps per key, including the open-ended gap after its last reading."""
        gap_end = F.lead("first_ts").over(Window.partitionBy(key).orderBy("slot"))
        return (
            buckets.filter(all_not_null(key))
            .groupBy(key, "slot")
            .agg(F.min("first_ts").alias("first_ts"), F.max("last").alias("last"))
            .withColumns({"gap_start": F.col("last.event_ts"), "gap_end": gap_end})
            .filter(
                ~all_not_null("gap_end")
                | (F.col("gap_end") > add_duration("gap_start", gap_threshold))
            )
        )

    sensor_gaps = find_gaps("sensor_id").filter(all_not_null("gap_end"))
    sensor_gaps = sensor_gaps.select(
        "sensor_id", "gap_start", "gap_end", "last.location_id"
    )
    station_gaps = find_gaps("location_id").select(
        "location_id", "gap_start", F.struct("gap_end").alias("station")
    )
    station_resumed_earlier = F.coalesce(
        F.col("station.gap_end") < F.col("gap_end"), F.lit(False)
    )
    return join_dimension(
        sensor_gaps, station_gaps, ["location_id", "gap_start"], ["sensor_id"]
    ).select(
        "sensor_id",
        "gap_start",
        "gap_end",
        seconds_between("gap_start", "gap_end").alias("gap_seconds"),
        "location_id",
        F.when(
            all_not_null("location_id"),
            all_not_null("station") & ~station_resumed_earlier,
        ).alias("station_silent"),
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each sensor's outages, distinguishing sensor outages from station-wide ones."""
    return detect_outages(load_readings(spark, data_dir))


def count_covered_hours(
    readings: DataFrame, registry: DataFrame, first_day: date, days: int
) -> DataFrame:
    """Count the hours with a valid measurement per registered sensor and day.

    Hours are aggregated into a bitmask, so the input does not need deduplicating.
    """
    start_date = F.lit(first_day)
    end_date = F.lit(first_day + timedelta(days=days - 1))
    hour_of_day = F.pmod(to_bucket_index("event_ts", HOUR), F.lit(24)).cast("int")
    hour_masks = (
        readings.withColumn("day", to_utc_date("event_ts"))
        .filter(is_valid_measurement() & F.col("day").between(start_date, end_date))
        .groupBy("sensor_id", "day")
        .agg(
            F.bit_or(F.call_function("shiftleft", F.lit(1), hour_of_day)).alias("mask")
        )
    )
    hours_reported = F.coalesce(F.bit_count("mask"), F.lit(0))
    return (
        registry.withColumn("day", F.explode(F.sequence(start_date, end_date)))
        .join(hour_masks, ["sensor_id", "day"], "left")
        .withColumns(
            {
                "hours_reported": hours_reported,
                "complete": hours_reported >= MIN_HOURS_PER_DAY,
            }
        )
        .drop("mask")
    )


def daily_completeness(
    spark: SparkSession,
    data_dir: str,
    first_day: date = REPORT_WEEK_START,
    days: int = 7,
) -> DataFrame:
    """Report how many hours each registered sensor covered per day, including days with no data."""
    valid_readings = filter_valid_readings(read_input(spark, data_dir, "readings"))
    return count_covered_hours(
        valid_readings, load_registry(spark, data_dir), first_day, days
    )


def interpolate_hourly_gaps(readings: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Compute hourly means per series, linearly interpolating short gaps (flagged ``filled``)."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("hour")
    hours_to_next = F.col("distance")
    offset = F.col("step")
    mean = F.col("mean")
    hours_to_fill = F.when(
        hours_to_next <= max_gap_hours + 1, hours_to_next - 1
    ).otherwise(0)
    interpolated = mean + (F.col("next_mean") - mean) * offset / hours_to_next
    return (
        compute_hourly_means(filter_measurements(readings), SERIES_KEY)
        .withColumns(
            {
                "distance": F.lead("hour").over(series_window) - F.col("hour"),
                "next_mean": F.lead("mean").over(series_window),
            }
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), hours_to_fill)))
        .select(
            *SERIES_KEY,
            get_bucket_start(F.col("hour") + offset, HOUR).alias("hour_start"),
            F.when(offset > 0, interpolated).otherwise(mean).alias("value"),
            (offset > 0).alias("filled"),
        )
    )


def fill_hourly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every series to hourly intervals and interpolate gaps of up to six hours."""
    return interpolate_hourly_gaps(load_readings(spark, data_dir))
