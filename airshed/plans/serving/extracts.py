"""Jobs that export, roll up and audit the serving store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.columns import once, all_not_null
from airshed.functions.times import (
    DAY,
    HOUR,
    floor_timestamp,
    parse_iso_timestamp,
    format_utc_timestamp,
)
from airshed.operators.items import build_series_key
from airshed.operators.windows import compute_window_averages
from airshed.plans.loading import load_readings
from airshed.schemas import SERVING_ITEM_SCHEMA
from airshed.sources.inputs import read_input
from airshed.workspace import make_scratch_path

ROLLUP_LEVELS = {"hour": HOUR, "day": DAY}


def export_sparse_items(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the store as JSON Lines with exact decimals and no null fields, then read it back.

    Writes to ``items`` under ``work_dir`` and fails if that path already exists.
    """
    path = f"{work_dir or make_scratch_path(spark, 'export')}/items"
    read_input(spark, data_dir, "serving_items").write.json(path, ignoreNullFields=True)
    items = spark.read.text(path).select(
        once(F.from_json("value", SERVING_ITEM_SCHEMA)).alias("item"),
        F.sort_array(F.json_object_keys("value")).alias("attributes"),
    )
    return items.select("item.*", "attributes")


def roll_up_items(items: DataFrame) -> DataFrame:
    """Aggregate items by hour and day of window start, with a count-weighted mean and the peak."""
    periods = F.array(
        *(
            F.struct(
                F.lit(level).alias("level"),
                floor_timestamp("start", width).alias("period_start"),
            )
            for level, width in ROLLUP_LEVELS.items()
        )
    )
    metric_columns = ("items", "count", "avg_value", "peak_avg", "peak_sk")
    average = F.col("avg_value").cast("double")
    count = F.col("count")
    return (
        items.filter(all_not_null("avg_value") & (count > 0))
        .withColumn("start", once(parse_iso_timestamp("window_start_utc")))
        .filter(all_not_null("start"))
        .select("*", F.inline(periods))
        .groupBy("pk", "units", "period_start", "level")
        .agg(
            F.count("*").alias("items"),
            F.sum(count).alias("count"),
            (F.sum(average * count) / F.sum(count)).alias("avg_value"),
            F.max(average).alias("peak_avg"),
            F.min(F.struct(-F.col("avg_value"), "sk"))["sk"].alias("peak_sk"),
        )
        .select("level", "pk", "units", "period_start", *metric_columns)
    )


def serving_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the store's one-minute items up to hours and days, for longer chart ranges."""
    return roll_up_items(read_input(spark, data_dir, "serving_items"))


def find_key_collisions(readings: DataFrame) -> DataFrame:
    """Find item keys shared by multiple windows and count the readings lost to each collision."""
    return (
        compute_window_averages(readings.filter(all_not_null("sensor_id")))
        .groupBy(build_series_key().alias("pk"), "window_end")
        .agg(
            F.count("*").alias("windows"),
            F.sum("count").alias("readings"),
            (F.sum("count") - F.max("count")).alias("hidden_readings"),
        )
        .filter(F.col("windows") > 1)
        .select(
            "pk",
            format_utc_timestamp("window_end").alias("sk"),
            "windows",
            "readings",
            "hidden_readings",
        )
    )


def serving_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys where windows with different units or locations overwrite each other."""
    return find_key_collisions(load_readings(spark, data_dir))
