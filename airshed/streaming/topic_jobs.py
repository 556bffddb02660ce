"""Jobs that run the streaming application on the raw topic and return its output.

Each job stores its outputs and checkpoint in ``work_dir``. Reusing the directory resumes from the
checkpoint and publishes only new data. Without one, the job starts in a new shared scratch path.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.times import (
    HOUR,
    MINUTE,
    floor_timestamp,
    to_timestamp_literal,
    parse_iso_timestamp,
    format_utc_timestamp,
)
from airshed.operators.discovery import Scope
from airshed.operators.items import ITEM_KEY, build_series_key, with_double_average
from airshed.operators.messages import (
    FUTURE_TIME,
    get_latest_revisions,
    parse_clean_records,
    parse_events,
)
from airshed.operators.polling import Poll
from airshed.operators.windows import WINDOW_SERIES_KEY
from airshed.plans.ingest.cycle import poll_once
from airshed.plans.settings import CYCLE_SCOPE, POLL_CONFIG
from airshed.schemas import DEAD_LETTER_SCHEMA
from airshed.sources.inputs import read_input, stream_input
from airshed.sources.serving import open_seeded_serving_table, open_serving_table
from airshed.sources.topics import FolderTopic
from airshed.streaming.application import Outputs, build_application
from airshed.streaming.replay import replay
from airshed.workspace import make_scratch_path

RESTART_AT = datetime(2025, 3, 10, 12, 2, tzinfo=UTC)


def _run_catch_up(
    spark: SparkSession, data_dir: str, work_dir: str, sinks: Outputs
) -> None:
    messages = stream_input(spark, data_dir, "raw_messages")
    build_application(messages, sinks, count_repeats=False).catch_up(
        f"{work_dir}/checkpoint"
    )


def stream_clean_records(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write valid, deduplicated readings from the raw topic to the clean topic."""
    work_dir = work_dir or make_scratch_path(spark, "clean-records")
    clean_topic = FolderTopic(spark, f"{work_dir}/clean")
    _run_catch_up(spark, data_dir, work_dir, Outputs(clean=clean_topic))
    return parse_clean_records(clean_topic.read())


def stream_minute_revisions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish every revision of the one-minute averages and return the latest for each window."""
    work_dir = work_dir or make_scratch_path(spark, "minute-revisions")
    revisions_topic = FolderTopic(spark, f"{work_dir}/revisions")
    _run_catch_up(spark, data_dir, work_dir, Outputs(revisions=revisions_topic))
    return get_latest_revisions(revisions_topic.read()).drop("revisions")


def stream_serving_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the stream's one-minute averages into a copy of the serving store."""
    work_dir = work_dir or make_scratch_path(spark, "serving-upsert")
    store = open_seeded_serving_table(spark, data_dir, f"{work_dir}/serving")
    _run_catch_up(spark, data_dir, work_dir, Outputs(serving=store))
    return with_double_average(store.read())


def stream_dead_letters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write invalid messages to the dead-letter topic with their payload and rejection reason."""
    work_dir = work_dir or make_scratch_path(spark, "dead-letters")
    dead_letter_topic = FolderTopic(
        spark, f"{work_dir}/dead_letters", DEAD_LETTER_SCHEMA
    )
    _run_catch_up(spark, data_dir, work_dir, Outputs(dead_letters=dead_letter_topic))
    return dead_letter_topic.read().select(
        "msg_id",
        "broker_ts",
        "reason",
        F.octet_length("payload").alias("payload_bytes"),
    )


def stream_late_data(
    spark: SparkSession, data_dir: str, batch_every: timedelta = timedelta(hours=3)
) -> DataFrame:
    """Replay the raw topic in micro-batches so that late readings update windows or are dropped.

    Spark filters late rows using the watermark at the start of the previous batch, so the cutoff
    for batch N is based on the maximum event time through batch N-2. The number of dropped rows
    is logged.
    """
    revisions_topic = FolderTopic(spark, make_scratch_path(spark, "late-data"))
    replay(
        read_input(spark, data_dir, "raw_messages"),
        batch_every,
        lambda messages: build_application(
            messages, Outputs(revisions=revisions_topic)
        ),
    )
    return _read_final_windows(revisions_topic)


def stream_clock_guard(
    spark: SparkSession,
    data_dir: str,
    clock_lead: timedelta = HOUR,
    batch_every: timedelta = timedelta(hours=3),
) -> DataFrame:
    """Replay the raw topic with clock-skewed messages added, dead-lettering future-dated readings.

    Each window reports its accepted readings and, in ``diverted``, the number of its messages with
    an event time more than ``clock_lead`` ahead of arrival. The number of late rows is logged.
    """
    work_dir = make_scratch_path(spark, "clock-guard")
    revisions_topic = FolderTopic(spark, f"{work_dir}/revisions")
    dead_letter_topic = FolderTopic(
        spark, f"{work_dir}/dead_letters", DEAD_LETTER_SCHEMA
    )
    sinks = Outputs(revisions=revisions_topic, dead_letters=dead_letter_topic)
    fast_clock_messages = read_input(spark, data_dir, "fast_clock_messages")
    replay(
        read_input(spark, data_dir, "raw_messages").unionByName(fast_clock_messages),
        batch_every,
        lambda messages: build_application(messages, sinks, clock_lead=clock_lead),
    )
    future_events = parse_events(
        dead_letter_topic.read().filter(F.col("reason") == FUTURE_TIME),
        WINDOW_SERIES_KEY,
    )
    window_start = floor_timestamp("event_ts", MINUTE).alias("window_start")
    return (
        _read_final_windows(revisions_topic)
        .unionByName(
            future_events.select(*WINDOW_SERIES_KEY, window_start, "reason"),
            allowMissingColumns=True,
        )
        .groupBy(*WINDOW_SERIES_KEY, "window_start")
        .agg(
            F.max("avg_value").alias("avg_value"),
            F.coalesce(F.max("count"), F.lit(0)).alias("count"),
            F.count("reason").alias("diverted"),
        )
    )


def _read_final_windows(revisions_topic: FolderTopic) -> DataFrame:
    return get_latest_revisions(revisions_topic.read()).select(
        *WINDOW_SERIES_KEY,
        parse_iso_timestamp("window_start_utc").alias("window_start"),
        "avg_value",
        "count",
    )


def stream_three_sinks_restart(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_AT
) -> DataFrame:
    """Simulate an application restart, then reconcile the three sinks.

    The application processes the messages that arrived before ``restart_at``, stops, and resumes
    from its checkpoint to process the rest.
    """
    work_dir = make_scratch_path(spark, "restart")
    raw_topic = FolderTopic(spark, f"{work_dir}/raw")
    clean_topic = FolderTopic(spark, f"{work_dir}/clean")
    revisions_topic = FolderTopic(spark, f"{work_dir}/revisions")
    store = open_serving_table(spark, f"{work_dir}/serving")

    messages = read_input(spark, data_dir, "raw_messages")
    is_before_restart = F.col("broker_ts") < to_timestamp_literal(restart_at)
    for arrival_filter in (is_before_restart, ~is_before_restart):
        raw_topic.append(messages.filter(arrival_filter))
        job = build_application(
            raw_topic.read_stream(),
            Outputs(clean_topic, revisions_topic, store),
            count_repeats=False,
        )
        job.catch_up(f"{work_dir}/checkpoint")
    return reconcile_outputs(clean_topic.read(), revisions_topic.read(), store.read())


def reconcile_outputs(
    clean_messages: DataFrame, revisions: DataFrame, items: DataFrame
) -> DataFrame:
    """Join each one-minute window's clean record count, latest revision and serving item count."""
    window_key = F.struct(*WINDOW_SERIES_KEY, "window_start_utc").alias("window")
    clean_counts = (
        parse_clean_records(clean_messages)
        .withColumn(
            "window_start_utc",
            format_utc_timestamp(
                floor_timestamp(parse_iso_timestamp("event_ts"), MINUTE)
            ),
        )
        .groupBy(window_key)
        .agg(F.count("*").alias("clean_count"))
    )
    latest_revisions = get_latest_revisions(revisions).select(
        window_key,
        build_series_key().alias("pk"),
        F.col("window_end_utc").alias("sk"),
        "count",
        "avg_value",
    )
    item_counts = items.select(*ITEM_KEY, F.col("count").alias("item_count"))
    return (
        clean_counts.join(latest_revisions, "window", "full")
        .join(item_counts, list(ITEM_KEY), "left")
        .select("window.*", "clean_count", "count", "avg_value", "item_count")
    )


def pages_to_serving(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    scope: Scope = CYCLE_SCOPE,
    poll: Poll = POLL_CONFIG,
) -> DataFrame:
    """Run a polling cycle and stream its output into a copy of the serving store."""
    work_dir = work_dir or make_scratch_path(spark, "pages-to-serving")
    raw_topic = FolderTopic(spark, f"{work_dir}/raw")
    poll_once(spark, data_dir, work_dir, raw_topic, scope, poll)
    store = open_seeded_serving_table(spark, data_dir, f"{work_dir}/serving")
    sinks = Outputs(clean=FolderTopic(spark, f"{work_dir}/clean"), serving=store)
    build_application(raw_topic.read_stream(), sinks, count_repeats=False).catch_up(
        f"{work_dir}/checkpoint"
    )
    return with_double_average(store.read())
