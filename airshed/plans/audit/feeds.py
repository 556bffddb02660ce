"""Data quality checks on API and poller output: duplicate fetches and schema drift."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.columns import once, all_not_null
from airshed.functions.times import HOUR, floor_timestamp
from airshed.operators.decoding import decode_payloads
from airshed.operators.messages import EVENT_NUMERIC_FIELDS
from airshed.operators.polling import page_events
from airshed.operators.readings import READING_KEY, is_valid
from airshed.plans.loading import load_registry
from airshed.plans.settings import POLL_CONFIG
from airshed.schemas import RAW_EVENT_SCHEMA, RAW_EVENT_TYPES
from airshed.sources.inputs import read_input


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Count raw events that deviate from the schema, per arrival hour and top-level field.

    The fixed schema silently ignores an ``unknown`` field, and reads an ``absent`` or ``mistyped``
    one as null. ``first_msg_id`` identifies an example message. Payloads that are not JSON objects
    have no fields and are excluded.
    """
    expected_fields = F.lit(list(RAW_EVENT_TYPES))
    raw_fields = F.col("written")
    mistyped_fields = (
        F.when(F.col("record")[name].isNull() & raw_fields[name].isNotNull(), name)
        for name in RAW_EVENT_TYPES
    )

    def build_violation(problem: str, fields: Column) -> Column:
        return F.struct(F.lit(problem).alias("problem"), fields.alias("fields"))

    violations = F.array(
        build_violation(
            "unknown", F.array_except(F.map_keys(raw_fields), expected_fields)
        ),
        build_violation(
            "absent", F.array_except(expected_fields, F.map_keys(raw_fields))
        ),
        build_violation("mistyped", F.array_compact(F.array(*mistyped_fields))),
    )
    payload_map = F.from_json(F.col("payload").cast("string"), "MAP<STRING, STRING>")
    return (
        decode_payloads(messages, RAW_EVENT_SCHEMA, EVENT_NUMERIC_FIELDS)
        .filter(all_not_null("record"))
        .withColumn("written", once(payload_map))
        .select("msg_id", "broker_ts", F.inline(violations))
        .withColumn("field", F.explode("fields"))
        .groupBy(
            floor_timestamp("broker_ts", HOUR).alias("hour_start"), "field", "problem"
        )
        .agg(F.count("*").alias("messages"), F.min("msg_id").alias("first_msg_id"))
    )


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown, absent and mistyped raw event fields per hour."""
    return detect_schema_drift(read_input(spark, data_dir, "raw_messages"))


def count_duplicate_fetches(events: DataFrame) -> DataFrame:
    """Count valid page ``records``, distinct ``readings`` and duplicates per sensor.

    ``corrected`` counts the readings whose duplicates differ in value. Only those are worth
    refetching, and deduplication would drop the correction.
    """
    value = F.col("value")
    return (
        events.filter(is_valid())
        .groupBy(*READING_KEY)
        .agg(
            F.count("*").alias("copies"),
            (F.min(value) != F.max(value)).alias("differs"),
        )
        .groupBy("sensor_id")
        .agg(
            F.sum("copies").alias("records"),
            F.count("*").alias("readings"),
            (F.sum("copies") - F.count("*")).alias("refetched"),
            F.count_if("differs").alias("corrected"),
        )
    )


def refetched_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each sensor's records are refetched from the API."""
    pages = read_input(spark, data_dir, "measurement_pages")
    return count_duplicate_fetches(
        page_events(pages, load_registry(spark, data_dir), POLL_CONFIG)
    )
