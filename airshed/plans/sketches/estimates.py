"""Jobs that compute estimates from bounded-size sketches, built per task and then merged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.columns import all_not_null
from airshed.functions.times import HOUR, to_bucket_index, to_utc_date
from airshed.operators.bloom import (
    BLOOM_FILTER_SCHEMA,
    build_bloom_filter,
    with_membership,
)
from airshed.operators.polling import page_events
from airshed.operators.readings import READING_KEY, is_valid, filter_measurements
from airshed.operators.windows import hour_start
from airshed.plans.loading import load_events, load_readings, load_registry
from airshed.plans.settings import POLL_CONFIG
from airshed.sources.inputs import read_input
from airshed.sources.tables import Table
from airshed.workspace import make_scratch_path

QUANTILES = {"p50": 0.5, "p90": 0.9, "p98": 0.98}

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 1_000

# 2**14 registers: 8 KB per sketch and a standard error of 0.8%.
HLL_PRECISION_BITS = 14

HOURLY_SUMMARY_SCHEMA = "hour BIGINT, events BIGINT, sensors BINARY"


def estimate_value_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate quantiles per parameter and UTC day. Rows with a null ``day`` cover all days."""
    estimates = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        filter_measurements(readings)
        .withColumn("day", to_utc_date("event_ts"))
        .groupingSets(
            [("parameter_id", "day"), ("parameter_id",)], "parameter_id", "day"
        )
        .agg(
            F.count("*").alias("readings"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each parameter's median and upper percentiles, per day and overall."""
    return estimate_value_quantiles(load_readings(spark, data_dir))


def build_hourly_summaries(archive: DataFrame) -> DataFrame:
    """Count events and build a HyperLogLog sketch of sensor IDs for each arrival ``hour``."""
    return (
        archive.filter(all_not_null("sensor_id"))
        .groupBy(to_bucket_index("broker_ts", HOUR).alias("hour"))
        .agg(
            F.count("*").alias("events"),
            F.hll_sketch_agg("sensor_id", HLL_PRECISION_BITS).alias("sensors"),
        )
    )


def estimate_active_sensors(summaries: DataFrame) -> DataFrame:
    """Estimate distinct sensors for each hour with events and for its trailing 24-hour window."""
    is_current_hour = F.col("age") == 0
    return (
        summaries.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .withColumn("hour", F.col("hour") + F.col("age"))
        .groupBy(hour_start())
        .agg(
            F.max(F.when(is_current_hour, F.col("events"))).alias("events"),
            F.max(F.when(is_current_hour, F.hll_sketch_estimate("sensors"))).alias(
                "sensors_1h"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sensors")).alias("sensors_24h"),
        )
        .filter(all_not_null("events"))
    )


def approx_active_sensors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate the active sensors per hour and per 24 hours, from stored hourly summaries."""
    work_dir = work_dir or make_scratch_path(spark, "active-sensors")
    summary_table = Table(spark, f"{work_dir}/hourly_sensors", HOURLY_SUMMARY_SCHEMA)
    summary_table.replace(
        build_hourly_summaries(read_input(spark, data_dir, "readings"))
    )
    return estimate_active_sensors(summary_table.read())


def find_heavy_hitter_sensors(archive: DataFrame, share: float = 0.01) -> DataFrame:
    """Find all sensors with at least ``share`` of an arrival day's events, and none with half that.

    A frequent-items sketch with ``n`` counters has an error of at most 3.5 / ``n`` of the events.
    It is sized to keep that within a tenth of ``share``, and the threshold lies between the two bounds.
    """
    max_items_tracked = int(35 / share)
    k = int(2 / share)
    top_k = F.call_function(
        "approx_top_k", F.col("sensor_id"), F.lit(k), F.lit(max_items_tracked)
    )
    return (
        archive.filter(all_not_null("sensor_id"))
        .groupBy(to_utc_date("broker_ts").alias("day"))
        .agg(F.count("*").alias("day_events"), top_k.alias("top"))
        .select(
            "day", F.inline("top").alias("sensor_id", "estimated_events"), "day_events"
        )
        .filter(F.col("estimated_events") >= F.col("day_events") * (0.75 * share))
    )


def approx_chatty_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's heavy-hitter sensors, with memory usage independent of the sensor count."""
    return find_heavy_hitter_sensors(read_input(spark, data_dir, "readings"))


def approx_already_sent(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Check fetched readings against a stored Bloom filter of all valid readings in the raw topic.

    ``maybe_sent`` can have false positives but no false negatives: false means the reading is new.
    """
    bloom_table = Table(
        spark,
        f"{work_dir or make_scratch_path(spark, 'already-sent')}/sent",
        BLOOM_FILTER_SCHEMA,
    )
    bloom_table.replace(
        build_bloom_filter(load_events(spark, data_dir).filter(is_valid()), READING_KEY)
    )

    pages = read_input(spark, data_dir, "measurement_pages")
    events = page_events(pages, load_registry(spark, data_dir), POLL_CONFIG)
    fetched_keys = events.filter(is_valid()).select(*READING_KEY).distinct()
    return with_membership(fetched_keys, READING_KEY, bloom_table.read(), "maybe_sent")
