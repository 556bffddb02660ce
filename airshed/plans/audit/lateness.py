"""Arrival lag statistics and simulation of late data dropped by a watermark."""

from collections.abc import Sequence
from datetime import timedelta
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.columns import all_not_null
from airshed.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    seconds_between,
    add_duration,
    to_bucket_index,
)
from airshed.operators.joins import join_dimension
from airshed.operators.quantiles import Quantile, compute_exact_quantiles
from airshed.operators.readings import (
    ALLOWED_LATENESS,
    READING_KEY,
    filter_valid_readings,
)
from airshed.operators.sequences import compute_preceding_max
from airshed.plans.loading import load_readings
from airshed.sources.inputs import read_input
from airshed.workspace import written

LATENESS_THRESHOLDS_MINUTES = (5, 15, 60, 360, 1440)


def compute_watermark_losses(
    raw_readings: DataFrame,
    thresholds_minutes: Sequence[int] = LATENESS_THRESHOLDS_MINUTES,
    max_clock_skew: timedelta = HOUR,
) -> DataFrame:
    """Count dropped rows and readings per lateness threshold, with and without a clock skew guard.

    Each arrival minute is a micro-batch whose watermark is based on the maximum event time of all
    earlier batches. The guard stops event times more than ``max_clock_skew`` ahead of their arrival
    time from advancing the watermark. A reading is lost if all its copies are late.
    """
    batched_rows = raw_readings.withColumn(
        "batch", to_bucket_index("broker_ts", MINUTE)
    )
    event_ts = F.col("event_ts")
    batch_maxima = batched_rows.groupBy("batch").agg(
        F.max(event_ts).alias("mark"),
        F.max(
            F.when(event_ts <= add_duration("broker_ts", max_clock_skew), event_ts)
        ).alias("guarded_mark"),
    )
    high_watermarks = written(
        compute_preceding_max(
            batch_maxima, "batch", ["mark", "guarded_mark"], DAY // MINUTE
        )
    )

    scenarios = {
        f"late_{i}": scenario
        for i, scenario in enumerate(product(thresholds_minutes, (False, True)))
    }
    late_count_exprs = (
        F.count_if(
            event_ts
            <= add_duration("guarded_mark" if guarded else "mark", -minutes * MINUTE)
        ).alias(col_name)
        for col_name, (minutes, guarded) in scenarios.items()
    )
    counts_per_reading = (
        join_dimension(batched_rows, high_watermarks, ["batch"], ["reading_id"])
        .groupBy(*READING_KEY)
        .agg(F.count("*").alias("copies"), *late_count_exprs)
    )
    outcomes = (
        F.struct(
            F.lit(minutes).alias("lateness_minutes"),
            F.lit(guarded).alias("guarded"),
            F.coalesce(F.sum("copies"), F.lit(0)).alias("valid_rows"),
            F.coalesce(F.sum(col_name), F.lit(0)).alias("late_rows"),
            F.count_if(F.col(col_name) == F.col("copies")).alias("lost_readings"),
        )
        for col_name, (minutes, guarded) in scenarios.items()
    )
    return counts_per_reading.agg(F.array(*outcomes).alias("outcomes")).select(
        F.inline("outcomes")
    )


def lateness_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much data would be dropped at each allowed lateness threshold."""
    return compute_watermark_losses(
        filter_valid_readings(read_input(spark, data_dir, "readings"))
    )


def compute_arrival_lag_stats(
    readings: DataFrame, allowed_lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Compute the exact median, p95 and maximum lag (arrival minus event time) per sensor."""
    lag = F.col("lag")
    lags = readings.filter(all_not_null("sensor_id")).select(
        "sensor_id", seconds_between("event_ts", "broker_ts").alias("lag")
    )
    agg_exprs = (
        F.count("*").alias("readings"),
        F.max(lag).alias("max_lag_s"),
        F.count_if(lag > allowed_lateness.total_seconds()).alias("late"),
        F.count_if(lag < 0).alias("ahead"),
    )
    quantiles = {"median_lag_s": Quantile(50), "p95_lag_s": Quantile(95)}
    return compute_exact_quantiles(
        lags, ["sensor_id"], "lag", quantiles, agg_exprs
    ).select(
        "sensor_id",
        "readings",
        *quantiles,
        "max_lag_s",
        "late",
        "ahead",
        (F.col("median_lag_s") < 0).alias("clock_fast"),
    )


def delivery_lag_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sensor's arrival lag and flag clocks that run ahead."""
    return compute_arrival_lag_stats(load_readings(spark, data_dir))
