"""The streaming application: from the raw topic to clean records, revisions and serving items.

A single query feeds all sinks. They share its micro-batches, watermark and checkpoint, so late
readings are handled consistently, and a failure in any sink stops the whole query.

Readings are deduplicated once. Spark would duplicate that state for every downstream branch, so
when the clean sink is enabled, each batch aggregates its readings into a table of open windows
instead. A separate stateless branch produces the dead letters and the late-row count.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.columns import all_not_null
from airshed.functions.times import MINUTE, floor_timestamp, add_duration
from airshed.operators.items import build_serving_items
from airshed.operators.messages import (
    ARRIVAL_ORDER,
    serialize_clean_records,
    dead_letters,
    parse_events,
    serialize_revisions,
    reject_future_events,
)
from airshed.operators.readings import ALLOWED_LATENESS, READING_KEY
from airshed.operators.windows import (
    WINDOW_SERIES_KEY,
    compute_window_averages,
    format_window_bounds,
)
from airshed.schemas import RAW_EVENT_TYPES
from airshed.sources.serving import ItemStore
from airshed.sources.tables import Batch, Table
from airshed.sources.topics import Topic
from airshed.streaming.arrivals import first_arrivals, get_watermark_time
from airshed.streaming.runner import StreamJob, get_late_event_watermark
from airshed.workspace import cached

_OPEN_WINDOW_SCHEMA = """
    sensor_id BIGINT, parameter_name STRING, units STRING, location_id BIGINT,
    window_start TIMESTAMP, total DOUBLE, count BIGINT, changed BOOLEAN
"""


@dataclass(frozen=True)
class Outputs:
    """The application's sinks. Processing is skipped for any sink that is not set.

    The checkpointed state depends on the enabled sinks, so adding one may require a new checkpoint.
    """

    clean: Topic | None = None
    revisions: Topic | None = None
    serving: ItemStore | None = None
    dead_letters: Topic | None = None


def build_application(
    messages: DataFrame,
    sinks: Outputs,
    lateness: timedelta = ALLOWED_LATENESS,
    window: timedelta = MINUTE,
    clock_lead: timedelta | None = None,
    count_repeats: bool = True,
) -> StreamJob:
    """Build a job that parses, validates, deduplicates and averages a stream of raw messages.

    Each reading is written to ``clean`` once. Each window updated by a batch, open or not, is
    published to ``revisions`` and upserted into ``serving``. Messages that fail validation are
    routed to ``dead_letters`` and never advance the watermark.

    All sensors share the watermark, so one clock that runs years ahead makes every other reading
    late. Set ``clock_lead`` to reject readings whose event time is more than that far ahead of
    their arrival time.

    If ``count_repeats`` is false, duplicates of a late reading within a batch count as one late
    row. This avoids a second pass over the messages, unless the dead-letter sink needs it anyway.
    """
    needs_averages = sinks.revisions or sinks.serving
    fields = [
        *(RAW_EVENT_TYPES if sinks.clean else ()),
        *(WINDOW_SERIES_KEY if needs_averages else ()),
    ]
    events = parse_events(messages, fields)
    if clock_lead is not None:
        events = reject_future_events(events, clock_lead)
    required_cols = dict.fromkeys(
        [*fields, "value", *(ARRIVAL_ORDER if sinks.clean else ())]
    )
    value_cols = [name for name in required_cols if name not in READING_KEY]
    readings = first_arrivals(
        events.filter(~all_not_null("rejection")), value_cols, ARRIVAL_ORDER, lateness
    )

    branches = []
    if sinks.clean:
        branches.append(
            readings.select(F.struct(*READING_KEY, *value_cols).alias("reading"))
        )
    elif needs_averages:
        branches.append(
            compute_window_averages(readings, window).select(
                F.struct("*").alias("window")
            )
        )
    stateless_cols = {}
    if branches and count_repeats:
        stateless_cols["arrival"] = F.when(
            ~all_not_null("rejection"), get_watermark_time()
        )
    if sinks.dead_letters:
        dead_letter = F.struct(*ARRIVAL_ORDER, "key", "payload", "rejection")
        stateless_cols["letter"] = F.when(all_not_null("rejection"), dead_letter)
    if stateless_cols:
        branch_events = (
            events
            if "arrival" in stateless_cols
            else events.filter(all_not_null("rejection"))
        )
        branches.append(
            branch_events.withColumns(stateless_cols).select(*stateless_cols)
        )
    if not branches:
        raise ValueError("The application needs at least one output.")

    def write_batch(changes: DataFrame, batch: Batch) -> None:
        def select_branch(name: str) -> DataFrame:
            return changes.filter(all_not_null(name)).select(f"{name}.*")

        def write_windows(updated_windows: DataFrame) -> None:
            if sinks.revisions:
                sinks.revisions.append(
                    serialize_revisions(format_window_bounds(updated_windows)), batch
                )
            if sinks.serving:
                sinks.serving.upsert(build_serving_items(updated_windows), batch)

        if sinks.clean:
            sinks.clean.append(serialize_clean_records(select_branch("reading")), batch)
            if needs_averages:
                with _update_open_windows(
                    select_branch("reading"), window, batch
                ) as updated_windows:
                    write_windows(updated_windows)
        elif needs_averages:
            write_windows(select_branch("window"))
        if sinks.dead_letters:
            sinks.dead_letters.append(dead_letters(select_branch("letter")), batch)

    # Union the branches into one stream with a column per record type; each row populates one.
    changes = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), branches)
    return StreamJob(
        changes, write_batch, "arrival" if "arrival" in stateless_cols else None
    )


@contextmanager
def _update_open_windows(
    readings: DataFrame, length: timedelta, batch: Batch
) -> Iterator[DataFrame]:
    """Merge a batch's new readings into the open windows and yield the windows that changed.

    The state table is stored in the checkpoint directory and evicts windows that the watermark has
    passed. The aggregation is cached so that the table and the sinks share one computation. Only a
    replayed batch reads its changes back from the table, leaving it unmodified.
    """
    table = Table(
        readings.sparkSession, f"{batch.checkpoint}/windows", _OPEN_WINDOW_SCHEMA
    )
    window_end = add_duration("window_start", length)
    open_windows = table.read().filter(
        get_watermark_time(window_end) > get_late_event_watermark(table.spark, batch)
    )
    increments = readings.select(
        *WINDOW_SERIES_KEY,
        floor_timestamp("event_ts", length),
        "value",
        F.lit(1),
        F.lit(True),
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("total", "count"))
    combined = open_windows.withColumn("changed", F.lit(False)).union(increments)
    grouped = combined.groupBy(*WINDOW_SERIES_KEY, "window_start")
    aggregated = grouped.agg(*sum_exprs, F.max("changed").alias("changed"))
    with cached(table.read() if table.holds(batch) else aggregated) as windows:
        table.replace(windows, batch)
        mean = F.col("total") / F.col("count")
        yield windows.filter("changed").withColumns(
            {"window_end": window_end, "avg_value": mean}
        )
