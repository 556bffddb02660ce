"""Loaders for the prepared inputs that most jobs share."""

from pyspark.sql import DataFrame, SparkSession

from airshed.operators.catalog import (
    get_latest_locations,
    get_latest_sensors,
    parameter_ids,
)
from airshed.operators.messages import parse_events
from airshed.operators.readings import clean_readings
from airshed.schemas import CURSOR_SCHEMA, PAGE_SPAN_SCHEMA
from airshed.sources.inputs import has_input, read_input

# Spark config key for the path of a table written by ``backfill_clean_readings``.
CLEAN_READINGS_CONF_KEY = "spark.airshed.cleanReadings"


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load validated, deduplicated readings.

    Reads the table at ``CLEAN_READINGS_CONF_KEY`` if configured; otherwise cleans the archive.
    """
    if table_path := spark.conf.get(CLEAN_READINGS_CONF_KEY, None):
        return spark.read.parquet(table_path).drop("event_date")
    return clean_readings(read_input(spark, data_dir, "readings"))


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw topic messages, parsing only the fields that identify and validate a reading."""
    return parse_events(read_input(spark, data_dir, "raw_messages"), fields=())


def load_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lookup table from parameter code to parameter id."""
    return parameter_ids(read_input(spark, data_dir, "parameter_pages"))


def load_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest record for each location."""
    return get_latest_locations(read_input(spark, data_dir, "location_listings"))


def load_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sensor registry: one row per sensor in the network, with its location."""
    return get_latest_sensors(read_input(spark, data_dir, "sensor_listings"))


def load_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved cursors. A missing table is treated as empty; an unreadable one is an error."""
    if has_input(spark, data_dir, "sensor_cursors"):
        return read_input(spark, data_dir, "sensor_cursors")
    return spark.createDataFrame([], CURSOR_SCHEMA).limit(0)


def load_page_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the measurement page spans recorded by ingestion; empty if it has never run."""
    if has_input(spark, data_dir, "page_spans"):
        return spark.read.schema(PAGE_SPAN_SCHEMA).parquet(
            f"{data_dir}/page_spans.parquet"
        )
    return spark.createDataFrame([], PAGE_SPAN_SCHEMA).limit(0)
