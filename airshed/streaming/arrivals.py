"""Streaming deduplication that keeps the first arrival of each reading."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.columns import ColumnOrName
from airshed.functions.times import format_interval
from airshed.operators.messages import ARRIVAL_ORDER, parse_events
from airshed.operators.readings import READING_KEY, READING_KEY_TIME_FIRST, is_valid
from airshed.operators.windows import WATERMARK_TS


def get_watermark_time(timestamp: ColumnOrName = "event_ts") -> Column:
    """Return the timestamp used for watermark comparisons, clamped to just after the Unix epoch.

    The watermark starts at the epoch, so readings from sensors with reset clocks would otherwise
    be dropped immediately.
    """
    return F.greatest(timestamp, F.timestamp_millis(F.lit(1)))


def first_arrivals(
    events: DataFrame,
    columns: Sequence[str],
    order: Sequence[str],
    lateness: timedelta | None,
) -> DataFrame:
    """Emit each valid reading's key and ``columns`` once, in the batch where it first arrives.

    ``dropDuplicates`` would keep an arbitrary row within a batch and shuffle all duplicates to one
    task. An aggregation keeps the first row by ``order`` and combines duplicates map-side. It
    re-emits a reading whenever a duplicate arrives, so the output is filtered to keys seen in only
    one batch. The batch timestamp is checkpointed, so replays are deterministic.

    If ``lateness`` is set, readings that far behind the latest valid one are dropped and evicted
    from state. Otherwise, no reading is dropped as late and state grows without bound.
    """
    readings = events.filter(is_valid()).withColumn("_batch_ts", F.current_timestamp())
    if lateness is None:
        readings = readings.withColumn(WATERMARK_TS, F.col("event_ts"))
    else:
        readings = readings.withColumn(
            WATERMARK_TS, get_watermark_time()
        ).withWatermark(WATERMARK_TS, format_interval(lateness))
    return (
        readings.groupBy(*READING_KEY_TIME_FIRST, WATERMARK_TS)
        .agg(
            F.min_by(F.struct(*columns), F.struct(*order)).alias("first"),
            (F.min("_batch_ts") == F.max("_batch_ts")).alias("is_new"),
        )
        .filter("is_new")
        .select(*READING_KEY, WATERMARK_TS, "first.*")
    )


def parse_reading_stream(
    messages: DataFrame, lateness: timedelta | None = None
) -> DataFrame:
    """Parse raw messages into deduplicated readings.

    The output includes the reading key, ``location_id``, ``value`` and ``broker_ts``.
    """
    events = parse_events(messages, ["location_id"])
    return first_arrivals(
        events, ["location_id", "value", "broker_ts"], ARRIVAL_ORDER, lateness
    )
