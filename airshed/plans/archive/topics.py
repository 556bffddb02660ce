"""Jobs that read an archived topic as a table."""

from pyspark.sql import DataFrame, SparkSession

from airshed.operators.messages import get_latest_revisions, parse_events
from airshed.operators.readings import EVENT_FIELDS
from airshed.sources.inputs import read_input


def parse_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every raw message into typed columns, keeping malformed ones as rows of nulls."""
    events = parse_events(read_input(spark, data_dir, "raw_messages"))
    return events.select("msg_id", "broker_ts", *EVENT_FIELDS, "event_ts")


def fold_window_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revision of each window from the unordered topic of window revisions."""
    return get_latest_revisions(read_input(spark, data_dir, "agg_messages"))
