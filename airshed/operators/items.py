"""Convert window aggregates to serving items for a key-value store with a hash key and a range key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.columns import all_not_null
from airshed.operators.dedup import get_last_per_key
from airshed.operators.windows import format_window_bounds

ITEM_KEY = ("pk", "sk")

# Key format: the placeholder for a null parameter name, and the separator after the sensor id.
MISSING_NAME = "None"
KEY_SEPARATOR = "#"


def _parameter_name_or_default() -> Column:
    return F.coalesce("parameter_name", F.lit(MISSING_NAME))


def build_series_key() -> Column:
    """Build the hash key of a row's series, such as ``7#pm25``."""
    return F.concat(
        F.col("sensor_id").cast("string"),
        F.lit(KEY_SEPARATOR),
        _parameter_name_or_default(),
    )


def build_serving_items(windows: DataFrame) -> DataFrame:
    """Build one item per ``(pk, sk)`` from window aggregates. ``sk`` is the window end.

    The key omits units and location, so windows can collide; the one that sorts last by count,
    units, location and name is kept. Windows without a sensor have no key and are dropped. An
    average that does not fit DECIMAL(38,18), such as NaN, becomes null.

    Window bounds may be timestamps or strings. Timestamps are cheaper: the strings account for
    most of an item's size, and are then formatted only after the deduplication shuffle.
    """
    has_string_bounds = "window_end_utc" in windows.columns
    dedup_keys = [
        "sensor_id",
        "window_end_utc" if has_string_bounds else "window_end",
        "_name",
    ]
    keyed_windows = windows.filter(all_not_null("sensor_id")).withColumn(
        "_name", _parameter_name_or_default()
    )
    deduplicated = get_last_per_key(
        keyed_windows, dedup_keys, ["count", "units", "location_id", "parameter_name"]
    )
    return (
        deduplicated if has_string_bounds else format_window_bounds(deduplicated)
    ).select(
        build_series_key().alias("pk"),
        F.col("window_end_utc").alias("sk"),
        "sensor_id",
        "parameter_name",
        F.coalesce("units", F.lit("")).alias("units"),
        "location_id",
        "window_start_utc",
        "window_end_utc",
        F.col("avg_value").try_cast("decimal(38,18)").alias("avg_value"),
        "count",
    )


def filter_items_to_upsert(items: DataFrame, stored_items: DataFrame) -> DataFrame:
    """Return the items that are new or have a higher reading count than the stored version."""
    stored_counts = stored_items.select(*ITEM_KEY, F.col("count").alias("stored_count"))
    needs_upsert = F.col("stored_count").isNull() | (
        F.col("count") > F.col("stored_count")
    )
    return (
        items.join(stored_counts, list(ITEM_KEY), "left")
        .filter(needs_upsert)
        .drop("stored_count")
    )


def with_double_average(items: DataFrame) -> DataFrame:
    """Cast the decimal average of stored items to double for analytics."""
    return items.withColumn("avg_value", F.col("avg_value").cast("double"))
