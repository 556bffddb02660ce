"""Tests for invariants that must hold across results for any input."""

from pyspark.sql import functions as F

from airshed.operators.messages import parse_events
from airshed.operators.readings import clean_readings
from airshed.operators.windows import compute_window_averages, format_window_bounds
from airshed.plans.audit.delivery import message_funnel
from airshed.plans.audit.lateness import lateness_what_if
from airshed.plans.ingest.cycle import advance_cursors
from airshed.schemas import RAW_EVENT_TYPES
from airshed.sources.inputs import read_input
from airshed.streaming.topic_jobs import stream_minute_revisions
from tests.comparing import assert_rows_equal, rows


def test_duplicate_readings_are_counted_once(spark, awkward):
    archive_df = read_input(spark, awkward, "readings")
    valid_df = archive_df.filter("value IS NOT NULL")
    duplicates_df = valid_df.withColumns(
        {"reading_id": F.col("reading_id") + 2**60, "value": F.lit(1.0)}
    )
    windows_df = compute_window_averages(
        clean_readings(duplicates_df.unionByName(archive_df))
    )
    assert_rows_equal(
        windows_df, rows(compute_window_averages(clean_readings(archive_df)))
    )
    assert rows(windows_df.agg(F.sum("count"))) == [
        (clean_readings(archive_df).count(),)
    ]


def test_stream_matches_backfill_without_late_data(spark, awkward):
    archive_df = parse_events(
        read_input(spark, awkward, "raw_messages"), RAW_EVENT_TYPES
    ).select(
        F.struct("broker_ts", "msg_id").alias("reading_id"),
        *RAW_EVENT_TYPES,
        "broker_ts"
    )
    backfill_df = format_window_bounds(
        compute_window_averages(clean_readings(archive_df))
    )
    assert_rows_equal(stream_minute_revisions(spark, awkward), rows(backfill_df))


def test_funnel_accounts_for_every_message(spark, awkward):
    hourly_counts = rows(message_funnel(spark, awkward))
    assert all(received == sum(outcomes) for _, received, *outcomes in hourly_counts)
    assert (
        sum(row[1] for row in hourly_counts)
        == read_input(spark, awkward, "raw_messages").count()
    )


def test_cursors_are_preserved_and_monotonic(spark, awkward):
    updated_cursors = dict(
        rows(advance_cursors(spark, awkward), "sensor_id", "cursor_ts")
    )
    initial_cursors = rows(read_input(spark, awkward, "sensor_cursors"))
    assert all(
        updated_cursors[sensor_id] >= cursor_ts
        for sensor_id, cursor_ts in initial_cursors
    )


def test_data_loss_does_not_increase_with_allowed_lateness_or_guard(spark, awkward):
    scenarios = rows(
        lateness_what_if(spark, awkward), "lateness_minutes", "guarded", "lost_readings"
    )
    for minutes, guarded, lost_count in scenarios:
        assert lost_count == max(
            row[2] for row in scenarios if row[0] >= minutes and row[1] >= guarded
        )
