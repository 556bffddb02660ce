"""Delivery audits for the raw topic: message counts, undelivered readings and cursor rewinds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.times import HOUR, floor_timestamp, to_timestamp_literal
from airshed.operators.dedup import get_first_per_key
from airshed.operators.messages import REJECTIONS
from airshed.operators.polling import Poll, page_events
from airshed.operators.readings import READING_KEY, is_valid
from airshed.plans.ingest.cycle import open_cursor_table
from airshed.plans.loading import load_cursors, load_events, load_registry
from airshed.plans.settings import POLL_CONFIG
from airshed.sources.inputs import read_input
from airshed.workspace import make_scratch_path, written


def compute_delivery_funnel(events: DataFrame) -> DataFrame:
    """Count rejected, duplicate and clean parsed messages per arrival hour.

    Grouping sets compute both aggregations in one scan of the topic: message counts per hour, and
    the first arrival hour per reading. Valid messages other than first arrivals are duplicates.
    """
    hour_keys = ("rejection", "hour")
    reading_keys = ("rejection", *READING_KEY)
    grouped_counts = (
        events.withColumn("hour", floor_timestamp("broker_ts", HOUR))
        .groupingSets([hour_keys, reading_keys], *hour_keys, *READING_KEY)
        .agg(
            F.count("*").alias("messages"),
            floor_timestamp(F.min("broker_ts"), HOUR).alias("hour_start"),
        )
    )
    is_hour_group = F.col("hour").isNotNull()
    is_accepted = F.col("rejection").isNull()

    def count_messages(condition: Column) -> Column:
        return F.sum(F.when(is_hour_group & condition, F.col("messages")).otherwise(0))

    clean_count = F.count_if(~is_hour_group & is_accepted)
    return grouped_counts.groupBy("hour_start").agg(
        count_messages(F.lit(True)).alias("received"),
        *(
            count_messages(F.col("rejection") == reason).alias(reason)
            for reason in REJECTIONS
        ),
        (count_messages(is_accepted) - clean_count).alias("repeated"),
        clean_count.alias("clean"),
    )


def message_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly counts of rejected, duplicate and clean raw messages."""
    return compute_delivery_funnel(load_events(spark, data_dir))


def find_undelivered_readings(
    expected_events: DataFrame, received_events: DataFrame
) -> DataFrame:
    """Return the valid readings in ``expected_events`` with no valid match in ``received_events``."""
    # A struct join key is null-safe, and lets both sides reuse their aggregation's partitioning.
    join_key = F.struct(*READING_KEY).alias("identity")
    fetched = expected_events.filter(is_valid()).select(
        join_key, "page_id", "pos", "value"
    )
    delivered = received_events.filter(is_valid()).select(join_key).distinct()
    return (
        get_first_per_key(fetched, ["identity"], ["page_id", "pos"])
        .join(delivered, "identity", "left_anti")
        .select("identity.*", "page_id", "value")
    )


def _lost(spark: SparkSession, data_dir: str, cursors: DataFrame) -> DataFrame:
    polled_sensors = written(load_registry(spark, data_dir).join(cursors, "sensor_id"))
    events = page_events(
        read_input(spark, data_dir, "measurement_pages"), polled_sensors, POLL_CONFIG
    )
    expected_events = events.filter(F.col("event_ts") < F.col("cursor_ts"))
    return find_undelivered_readings(expected_events, load_events(spark, data_dir))


def lost_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find measurements older than their sensor's cursor that have no valid message in the topic."""
    return _lost(spark, data_dir, load_cursors(spark, data_dir))


def rewound(cursors: DataFrame, lost_readings: DataFrame, poll: Poll) -> DataFrame:
    """Rewind each cursor to its sensor's earliest lost reading; ``previous_ts`` is the old value.

    A cursor in the future would skip all new readings, so it is reset to no later than the start
    time used for a sensor that has never been polled.
    """
    loss_stats = lost_readings.groupBy("sensor_id").agg(
        F.count("*").alias("lost_readings"), F.min("event_ts").alias("first_lost_ts")
    )
    cursor_ts = F.col("cursor_ts")
    reset_ts = F.when(
        cursor_ts > to_timestamp_literal(poll.as_of),
        to_timestamp_literal(poll.first_read_from),
    )
    return cursors.join(loss_stats, "sensor_id", "left").select(
        "sensor_id",
        cursor_ts.alias("previous_ts"),
        F.least(cursor_ts, "first_lost_ts", reset_ts).alias("cursor_ts"),
        F.coalesce("lost_readings", F.lit(0)).alias("lost_readings"),
    )


def rewind_cursors(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    poll: Poll = POLL_CONFIG,
) -> DataFrame:
    """Rewind and save the cursors so that the next polling cycle replays the lost readings."""
    cursor_table = open_cursor_table(
        spark, data_dir, work_dir or make_scratch_path(spark, "rewind")
    )
    previous_cursors = cursor_table.read()
    new_cursors = written(
        rewound(previous_cursors, _lost(spark, data_dir, previous_cursors), poll)
    )
    cursor_table.replace(new_cursors)
    return new_cursors
