"""Serialize and parse the JSON messages of the raw, clean and revision topics."""

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.columns import all_not_null
from airshed.functions.json_text import unquote_nan
from airshed.functions.times import add_duration, format_utc_timestamp
from airshed.operators.decoding import decode_payloads
from airshed.operators.readings import EVENT_FIELDS, flatten_event, with_event_time
from airshed.operators.windows import WINDOW_KEY
from airshed.schemas import CLEAN_RECORD_SCHEMA, RAW_EVENT_TYPES, WINDOW_RECORD_SCHEMA

ARRIVAL_ORDER = ("broker_ts", "msg_id", "msg_part")

# Rejection reasons, in the order that validation checks them.
MALFORMED, BAD_TIME, NO_VALUE = REJECTIONS = ("malformed", "bad_time", "no_value")

# Rejection reason added by the optional clock skew check.
FUTURE_TIME = "future_time"

# Raw event fields that may contain an unquoted NaN or infinity.
EVENT_NUMERIC_FIELDS = ("value", "coordinates.lat", "coordinates.lon")

_KEEP_NULLS = {"ignoreNullFields": "false"}
_OMIT_NULLS = {"ignoreNullFields": "true"}
_ALWAYS_DECODED_FIELDS = ("sensor_id", "parameter_id", "value", "datetime_utc")


def _build_partition_key(timestamp: Column) -> Column:
    """Build a key that keeps related messages ordered but spreads a hot sensor across partitions."""
    return F.concat_ws("@", "sensor_id", timestamp).alias("key")


def raw_messages(events: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Serialize events from API pages as raw messages, identified by page and position.

    All nine fields are written, including nulls, and NaN and infinities are unquoted.
    ``passthrough_columns`` are retained alongside each message.
    """
    parameter = F.struct(
        F.col("parameter_id").alias("id"),
        F.col("parameter_name").alias("name"),
        "units",
        "display_name",
    )
    nested = events.withColumns(
        {"parameter": parameter, "coordinates": F.struct("lat", "lon")}
    )
    numeric_fields = [path.rpartition(".")[2] for path in EVENT_NUMERIC_FIELDS]
    payload = unquote_nan(
        F.to_json(F.struct(*RAW_EVENT_TYPES), _KEEP_NULLS), numeric_fields
    )
    return nested.select(
        F.col("page_id").alias("msg_id"),
        F.col("pos").alias("msg_part"),
        F.current_timestamp().alias("broker_ts"),
        _build_partition_key(F.unix_micros("event_ts")),
        payload.cast("binary").alias("payload"),
        *passthrough_columns,
    )


def parse_events(
    messages: DataFrame, fields: Collection[str] = EVENT_FIELDS
) -> DataFrame:
    """Add the event's ``fields``, ``event_ts`` and ``rejection`` to every raw message.

    Each field is a flat column or the whole ``parameter`` or ``coordinates`` struct. Only these
    and the fields needed to identify and validate a reading are decoded. A corrupt payload yields
    nulls. ``rejection`` is null for a valid event and otherwise the first of ``malformed``,
    ``bad_time`` and ``no_value`` that applies.
    """
    paths = {
        name: EVENT_FIELDS.get(name, name)
        for name in (*fields, *_ALWAYS_DECODED_FIELDS)
    }
    top_level_fields = dict.fromkeys(path.partition(".")[0] for path in paths.values())
    schema = ", ".join(f"{name} {RAW_EVENT_TYPES[name]}" for name in top_level_fields)
    numeric_fields = [
        path
        for path in EVENT_NUMERIC_FIELDS
        if path.partition(".")[0] in top_level_fields
    ]
    events = decode_payloads(messages, schema, numeric_fields).withColumns(
        {name: F.col(f"record.{path}") for name, path in paths.items()}
    )
    rejection = (
        F.when(F.col("record").isNull(), MALFORMED)
        .when(F.col("event_ts").isNull(), BAD_TIME)
        .when(F.col("value").isNull(), NO_VALUE)
    )
    return with_event_time(events).withColumn("rejection", rejection).drop("record")


def reject_future_events(events: DataFrame, max_clock_skew: timedelta) -> DataFrame:
    """Mark parsed events as rejected if event time is over ``max_clock_skew`` after arrival time."""
    future_rejection = F.when(
        F.col("event_ts") > add_duration("broker_ts", max_clock_skew), FUTURE_TIME
    )
    return events.withColumn("rejection", F.coalesce("rejection", future_rejection))


def dead_letters(events: DataFrame) -> DataFrame:
    """Return messages rejected by :func:`parse_events`, with their original bytes and ``reason``."""
    rejected = events.filter(all_not_null("rejection"))
    return rejected.select(
        *ARRIVAL_ORDER, "key", "payload", F.col("rejection").alias("reason")
    )


def serialize_clean_records(readings: DataFrame) -> DataFrame:
    """Serialize readings as clean records, omitting null fields and keeping the raw message ids."""
    record = F.struct(
        "source",
        "sensor_id",
        "location_id",
        "parameter",
        "parameter_id",
        "value",
        "datetime_utc",
        "datetime_local",
        "coordinates",
        "ingested_at_utc",
        format_utc_timestamp("event_ts").alias("event_ts"),
    )
    return readings.select(
        *ARRIVAL_ORDER,
        _build_partition_key(F.unix_micros("event_ts")),
        F.to_json(record, _OMIT_NULLS).cast("binary").alias("payload"),
    )


def parse_clean_records(messages: DataFrame) -> DataFrame:
    """Parse the clean topic into flat event columns and ``event_ts``, which remains a UTC string."""
    return decode_payloads(messages, CLEAN_RECORD_SCHEMA).select(
        *flatten_event("record."), "record.event_ts"
    )


def serialize_revisions(windows: DataFrame) -> DataFrame:
    """Serialize windows as revisions, omitting null fields and using the count as the message id."""
    record = F.struct(*WINDOW_KEY, "avg_value", "count")
    return windows.select(
        F.col("count").alias("msg_id"),
        F.lit(0).alias("msg_part"),
        F.current_timestamp().alias("broker_ts"),
        _build_partition_key(F.col("window_start_utc")),
        F.to_json(record, _OMIT_NULLS).cast("binary").alias("payload"),
    )


def parse_revisions(messages: DataFrame) -> DataFrame:
    """Parse the revision topic, dropping payloads with missing window bounds or count."""
    revisions = decode_payloads(messages, WINDOW_RECORD_SCHEMA).select(
        *ARRIVAL_ORDER, "record.*"
    )
    return revisions.filter(all_not_null("window_start_utc", "window_end_utc", "count"))


def get_latest_revisions(messages: DataFrame) -> DataFrame:
    """Return each window's latest state and number of ``revisions`` from the revision topic.

    Revisions may be duplicated or arrive out of order. A window's count only increases, so the
    highest count identifies the latest revision; ties are broken by latest arrival.
    """
    return (
        parse_revisions(messages)
        .groupBy(*WINDOW_KEY)
        .agg(
            F.max_by("avg_value", F.struct("count", *ARRIVAL_ORDER)).alias("avg_value"),
            F.max("count").alias("count"),
            F.count_distinct("count").alias("revisions"),
        )
    )
