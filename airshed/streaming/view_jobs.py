"""Jobs that incrementally refresh a materialized view and return its contents.

Each job stores its tables and checkpoint in ``work_dir``. Reusing the directory resumes from the
checkpoint. Without one, the job starts in a new shared scratch path. Late data is never dropped.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airshed.operators.polling import Poll, page_events
from airshed.plans.loading import load_locations, load_registry
from airshed.plans.settings import POLL_CONFIG
from airshed.sources.inputs import stream_input
from airshed.sources.tables import Table
from airshed.streaming import views
from airshed.streaming.arrivals import first_arrivals, parse_reading_stream
from airshed.streaming.runner import StreamJob
from airshed.workspace import make_scratch_path

PAGE_READING_SCHEMA = """
    sensor_id BIGINT, event_ts TIMESTAMP, parameter_id INT, page_id BIGINT, location_id BIGINT,
    value DOUBLE, lat DOUBLE, lon DOUBLE
"""


def _refresh_and_read_view(
    build_view: Callable[[DataFrame, str], views.MaterializedView],
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None,
) -> DataFrame:
    work_dir = work_dir or make_scratch_path(spark, "view")
    view = build_view(
        parse_reading_stream(stream_input(spark, data_dir, "raw_messages")), work_dir
    )
    view.job.catch_up(f"{work_dir}/checkpoint")
    return view.table.read()


def stream_latest_readings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain the latest and previous value of each series for a live dashboard."""
    return _refresh_and_read_view(views.latest_readings, spark, data_dir, work_dir)


def stream_sliding_averages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain 15-minute averages, sliding every five minutes, per location and parameter."""
    return _refresh_and_read_view(views.sliding_averages, spark, data_dir, work_dir)


def stream_reporting_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sessionize each sensor's readings with a maximum gap of 90 minutes."""
    return _refresh_and_read_view(views.reporting_sessions, spark, data_dir, work_dir)


def stream_threshold_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Raise an alert when a sensor's PM2.5 reaches 35 µg/m³, and clear it below 25."""
    return _refresh_and_read_view(views.pm25_alerts, spark, data_dir, work_dir).drop(
        "last_ts"
    )


def stream_fine_coarse_pairs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Join each location's fine and coarse particle readings taken at most 30 seconds apart."""
    return _refresh_and_read_view(views.fine_coarse_pairs, spark, data_dir, work_dir)


def stream_country_hourly(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain hourly aggregates per country and parameter, weighting all sensors equally."""
    build_view = partial(
        views.country_hourly, locations=load_locations(spark, data_dir)
    )
    return _refresh_and_read_view(build_view, spark, data_dir, work_dir)


def stream_page_ingest(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    poll: Poll = POLL_CONFIG,
) -> DataFrame:
    """Append readings from incoming API pages to a table, keeping the first of any duplicates."""
    work_dir = work_dir or make_scratch_path(spark, "page-ingest")
    table = Table(spark, f"{work_dir}/readings", PAGE_READING_SCHEMA)
    pages = stream_input(spark, data_dir, "measurement_pages")
    readings = first_arrivals(
        page_events(pages, load_registry(spark, data_dir), poll),
        columns=("page_id", "location_id", "value", "lat", "lon"),
        order=("fetched_at", "page_id", "pos"),
        lateness=None,
    )
    StreamJob(readings.select(table.columns), table.append).catch_up(
        f"{work_dir}/checkpoint"
    )
    return table.read()
