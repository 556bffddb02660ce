"""Recover readings from dead letters that can be repaired using their own payload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.columns import all_not_null
from airshed.functions.json_text import is_string_variant, untyped_field
from airshed.functions.times import parse_iso_timestamp
from airshed.operators.dedup import get_first_per_key
from airshed.operators.joins import join_dimension
from airshed.operators.messages import (
    ARRIVAL_ORDER,
    MALFORMED,
    serialize_clean_records,
    parse_clean_records,
    parse_events,
)
from airshed.operators.readings import READING_KEY, is_valid
from airshed.schemas import DEAD_LETTER_SCHEMA, RAW_EVENT_TYPES
from airshed.sources.inputs import stream_input
from airshed.sources.topics import FolderTopic, Topic
from airshed.streaming.application import Outputs, build_application
from airshed.workspace import make_scratch_path, written

_JSON_NUMBER_PATTERN = r"\A-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?\z"
_TIMEZONE_SUFFIX_PATTERN = r":\d\d(?:[.,]\d+)?(?:Z|[+-][\d:]+)\z"


def repair_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Parse dead letters and repair their timestamps and values where possible.

    An invalid timestamp falls back to ``datetime_local`` if that has a UTC offset. A quoted
    numeric value is cast to double if it is finite.
    """
    fallback_ts = F.when(
        F.col("datetime_local").rlike(_TIMEZONE_SUFFIX_PATTERN),
        parse_iso_timestamp("datetime_local"),
    )
    payload = F.when(
        ~F.col("rejection").eqNullSafe(MALFORMED), F.col("payload").cast("string")
    )
    raw_value = untyped_field(payload, "value")
    string_value = F.when(is_string_variant(raw_value), raw_value.try_cast("string"))
    numeric_value = F.when(
        string_value.rlike(_JSON_NUMBER_PATTERN), string_value.try_cast("double")
    )
    return parse_events(dead_letters, RAW_EVENT_TYPES).withColumns(
        {
            "event_ts": F.coalesce("event_ts", fallback_ts),
            "value": F.coalesce(
                "value", F.when(F.abs(numeric_value) < float("inf"), numeric_value)
            ),
        }
    )


def redrive(dead_letters: DataFrame, clean_topic: Topic) -> DataFrame:
    """Append the first repaired record of each reading that is missing from ``clean_topic``.

    Returns each dead letter's ``outcome``: ``unrepairable``, ``duplicate`` or ``recovered``. The
    append is idempotent. Valid messages diverted by the clock guard are skipped.
    """
    reading_key = F.struct(*READING_KEY).alias("reading")
    arrival_order = F.struct(*ARRIVAL_ORDER)
    rejected = repair_dead_letters(dead_letters).filter(all_not_null("rejection"))
    events = written(rejected.drop("payload").select("*", reading_key))
    existing = parse_clean_records(clean_topic.read()).withColumn(
        "event_ts", parse_iso_timestamp("event_ts")
    )
    deduplicated = get_first_per_key(
        events.filter(is_valid()), ["reading"], ARRIVAL_ORDER
    )
    recovered = written(
        deduplicated.join(existing.select(reading_key), "reading", "left_anti")
    )
    clean_topic.append(serialize_clean_records(recovered))

    recovered_keys = recovered.select("reading", arrival_order.alias("winner"))
    outcome = F.when(~is_valid(), "unrepairable").when(
        F.col("winner") == arrival_order, "recovered"
    )
    return join_dimension(events, recovered_keys, ["reading"], ["msg_id"]).select(
        "msg_id",
        F.col("rejection").alias("reason"),
        outcome.otherwise("duplicate").alias("outcome"),
        *("sensor_id", "location_id", "parameter_id", "event_ts", "value"),
    )


def redrive_dead_letters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Repair dead letters where possible and append them to the clean topic without duplicates."""
    work_dir = work_dir or make_scratch_path(spark, "redrive")
    clean_topic = FolderTopic(spark, f"{work_dir}/clean")
    dead_letter_topic = FolderTopic(
        spark, f"{work_dir}/dead_letters", DEAD_LETTER_SCHEMA
    )
    messages = stream_input(spark, data_dir, "raw_messages")
    job = build_application(
        messages, Outputs(clean=clean_topic, dead_letters=dead_letter_topic)
    )
    job.catch_up(f"{work_dir}/checkpoint")
    return redrive(dead_letter_topic.read(), clean_topic)
