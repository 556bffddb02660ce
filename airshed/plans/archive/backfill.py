"""Batch versions of the streaming application, for historical data that a watermark would drop."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.times import MINUTE, floor_timestamp
from airshed.operators.readings import (
    READING_KEY_TIME_FIRST,
    clean_readings,
    filter_valid_readings,
)
from airshed.operators.windows import WINDOW_SERIES_KEY, compute_window_averages
from airshed.plans.loading import load_readings
from airshed.sources.inputs import read_input
from airshed.sources.tables import use_parquet_write_conf
from airshed.workspace import make_scratch_path


def backfill_clean_readings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of clean readings, partitioned by ``event_date``.

    Dynamic partition overwrite replaces only the dates being written. Other jobs read this table
    instead of cleaning the archive if ``spark.airshed.cleanReadings`` points to it.
    """
    path = f"{work_dir or make_scratch_path(spark, 'backfill')}/clean_readings"
    readings = clean_readings(read_input(spark, data_dir, "readings"), by_date=True)
    writer = readings.write.partitionBy("event_date")
    with use_parquet_write_conf(spark):
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            path
        )
    return spark.read.schema(readings.schema).parquet(path).drop("broker_ts")


def backfill_minute_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and count per sensor, pollutant and minute over the whole archive."""
    return compute_window_averages(load_readings(spark, data_dir))


def find_corrected_windows(reading_versions: DataFrame) -> DataFrame:
    """Return the one-minute windows containing a reading whose first and last values differ."""
    attribute_cols = [
        name for name in WINDOW_SERIES_KEY if name not in READING_KEY_TIME_FIRST
    ]
    readings = reading_versions.groupBy(*READING_KEY_TIME_FIRST).agg(
        *(F.min_by(name, "reading_id").alias(name) for name in attribute_cols),
        F.min_by("value", "reading_id").alias("first_value"),
        F.max_by("value", "reading_id").alias("last_value"),
    )
    return (
        readings.groupBy(
            *WINDOW_SERIES_KEY,
            floor_timestamp("event_ts", MINUTE).alias("window_start"),
        )
        .agg(
            F.count("*").alias("count"),
            F.count_if(F.col("first_value") != F.col("last_value")).alias("corrected"),
            F.avg("first_value").alias("first_avg"),
            F.avg("last_value").alias("restated_avg"),
        )
        .filter(F.col("corrected") > 0)
    )


def restate_corrected_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the one-minute averages affected by corrections that deduplication dropped."""
    return find_corrected_windows(
        filter_valid_readings(read_input(spark, data_dir, "readings"))
    )
