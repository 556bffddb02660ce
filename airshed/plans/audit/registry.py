"""Validation of cursors and archived events against the sensor registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.columns import all_not_null
from airshed.functions.times import to_timestamp_literal, add_duration
from airshed.operators.decoding import parse_page_results
from airshed.operators.joins import join_dimension
from airshed.operators.polling import Poll
from airshed.plans.loading import load_cursors, load_registry
from airshed.plans.settings import POLL_CONFIG
from airshed.sources.inputs import read_input


def check_polling_health(
    registry: DataFrame, cursors: DataFrame, pages: DataFrame, poll: Poll
) -> DataFrame:
    """Return cursor status and fetch statistics for each sensor that is registered or has a cursor.

    A cursor older than the lookback is stale. A page without a results array counts as failed.
    """
    fetch_stats = (
        parse_page_results(pages)
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("pages"),
            F.count_if(~all_not_null("results")).alias("failed_pages"),
            F.max(F.when(all_not_null("results"), F.col("fetched_at"))).alias(
                "last_success_at"
            ),
        )
    )
    cursor_ts = F.col("cursor_ts")
    as_of_ts = to_timestamp_literal(poll.as_of)
    status = (
        F.when(~all_not_null("listed"), "unlisted")
        .when(cursor_ts.isNull(), "no_cursor")
        .when(cursor_ts > as_of_ts, "future")
        .when(cursor_ts < add_duration(as_of_ts, -poll.lookback), "stale")
        .otherwise("current")
    )
    return (
        registry.select("sensor_id", F.lit(True).alias("listed"))
        .join(cursors, "sensor_id", "full")
        .join(fetch_stats, "sensor_id", "left")
        .fillna(0, ["pages", "failed_pages"])
        .select(
            "sensor_id", "cursor_ts", status.alias("status"), *fetch_stats.columns[1:]
        )
    )


def cursor_health(
    spark: SparkSession, data_dir: str, poll: Poll = POLL_CONFIG
) -> DataFrame:
    """Report missing, stale, future and orphaned cursors, and failed fetches, per sensor."""
    registry = load_registry(spark, data_dir)
    cursors = load_cursors(spark, data_dir)
    return check_polling_health(
        registry, cursors, read_input(spark, data_dir, "measurement_pages"), poll
    )


def find_registry_mismatches(
    archived_events: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return the (sensor, location) pairs in raw events that do not match the registry."""
    observed_pairs = archived_events.groupBy("sensor_id", "location_id").agg(
        F.count("*").alias("events"),
        F.min("broker_ts").alias("first_seen"),
        F.max("broker_ts").alias("last_seen"),
    )
    registered_pairs = registry.withColumnRenamed("location_id", "registry_location_id")
    mismatch_reason = (
        F.when(~all_not_null("sensor_id"), "no_sensor")
        .when(~all_not_null("registry_location_id"), "unlisted")
        .when(~all_not_null("location_id"), "no_location")
        .when(F.col("location_id") != F.col("registry_location_id"), "other_location")
    )
    return (
        join_dimension(observed_pairs, registered_pairs, ["sensor_id"], ["location_id"])
        .withColumn("problem", mismatch_reason)
        .filter(all_not_null("problem"))
        .select(
            "sensor_id",
            "location_id",
            "problem",
            "registry_location_id",
            *observed_pairs.columns[2:]
        )
    )


def registry_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all archived events for unknown sensors and for missing or mismatched locations."""
    return find_registry_mismatches(
        read_input(spark, data_dir, "readings"), load_registry(spark, data_dir)
    )
