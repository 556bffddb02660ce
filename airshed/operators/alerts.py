"""Threshold alerts with hysteresis: raised at one level and cleared only below a lower one.

The unit of work is a *segment*: consecutive readings from one sensor, of which only the last may be
low enough to clear an alert. A single reading and an open alert are both segments, and adjacent
segments can be merged. This allows a sensor's history to be pre-aggregated per time bucket, and a
stream to resume from stored alert state.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.columns import all_not_null
from airshed.functions.times import to_bucket_index
from airshed.operators.sequences import (
    TIME_BUCKET_SIZE,
    get_preceding_frame,
    get_boundary_partition_key,
)

ALERT_SCHEMA = """
    sensor_id BIGINT, raised_at TIMESTAMP, cleared_at TIMESTAMP, readings BIGINT,
    peak_value DOUBLE, last_ts TIMESTAMP
"""


def detect_threshold_alerts(
    readings: DataFrame,
    raise_threshold: float,
    clear_threshold: float,
    open_alerts: DataFrame | None = None,
) -> DataFrame:
    """Return one row per alert, processing each sensor's readings in event-time order.

    The ``readings`` and ``peak_value`` columns cover the triggering reading through ``last_ts``,
    the last one before the alert clears. ``open_alerts`` holds alerts open before this input began.
    """
    if clear_threshold > raise_threshold:
        raise ValueError("An alert must clear at or below the level that raises it.")
    event_ts = F.col("event_ts")
    value = F.col("value")
    sustains_alert = value >= clear_threshold
    raises_alert = value >= raise_threshold
    # A segment contributes `all_readings` if an alert is already open, and `readings` otherwise.
    # The peak needs no such distinction: readings outside an alert are below the triggering one.
    segments = readings.select(
        "sensor_id",
        event_ts.alias("start"),
        F.when(raises_alert, event_ts).alias("raised_at"),
        F.when(~sustains_alert, event_ts).alias("cleared_at"),
        F.when(sustains_alert, event_ts).alias("last_ts"),
        raises_alert.cast("long").alias("readings"),
        sustains_alert.cast("long").alias("all_readings"),
        value.alias("peak_value"),
    )
    if open_alerts is not None:
        open_segments = open_alerts.drop("cleared_at").withColumns(
            {"start": F.col("raised_at"), "all_readings": F.col("readings")}
        )
        segments = segments.unionByName(open_segments, allowMissingColumns=True)

    bucket_segments = _joined(
        segments.withColumn("_slice", to_bucket_index("start", TIME_BUCKET_SIZE)),
        ["sensor_id", "_slice"],
    )
    is_boundary = (F.col("_clears") == 0) | F.col("cleared_at").isNull()
    candidates = bucket_segments.filter(
        is_boundary | all_not_null("raised_at")
    ).withColumn("_lane", get_boundary_partition_key(is_boundary))
    return (
        _joined(candidates, ["sensor_id", "_lane"])
        .filter(all_not_null("raised_at"))
        .select(
            "sensor_id", "raised_at", "cleared_at", "readings", "peak_value", "last_ts"
        )
    )


def _joined(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge consecutive segments per key, up to and including the next clearing segment."""
    preceding = get_preceding_frame(Window.partitionBy(*keys).orderBy("start"))
    last_raised = F.max("raised_at").over(preceding)
    last_cleared = F.max("cleared_at").over(preceding)
    is_open = last_raised.isNotNull() & (
        last_cleared.isNull() | (last_raised > last_cleared)
    )
    reading_count = F.when(is_open, F.col("all_readings")).otherwise(F.col("readings"))
    return (
        segments.withColumns(
            {
                "_clears": F.count("cleared_at").over(preceding),
                "readings": reading_count,
            }
        )
        .groupBy(*keys, "_clears")
        .agg(
            *(F.min(name).alias(name) for name in ("start", "raised_at")),
            *(
                F.max(name).alias(name)
                for name in ("cleared_at", "last_ts", "peak_value")
            ),
            *(F.sum(name).alias(name) for name in ("readings", "all_readings")),
        )
    )
