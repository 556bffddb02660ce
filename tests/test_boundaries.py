"""Boundary tests for each job's thresholds, with hand-calculated expected results."""

from datetime import timedelta
from decimal import Decimal

import pytest

from airshed.jobs import JOBS
from tests.comparing import rows
from tests.made_up import (
    make_archive_rows,
    parse_ts,
    make_event,
    write_input_tables,
    messages,
)

HOUR = timedelta(hours=1)


@pytest.fixture
def run(spark, tmp_path):
    def run_archive_job(job_name: str, events, *columns: str) -> list[tuple]:
        return rows(
            JOBS[job_name](
                spark, write_input_tables(tmp_path, readings=make_archive_rows(events))
            ),
            *columns
        )

    return run_archive_job


def make_series(values, sensor_id=7, start="22:00", every=HOUR) -> list[dict]:
    """Build evenly spaced events, where a value of None represents a missing reading."""
    times = (str(parse_ts(start) + i * every) for i in range(len(values)))
    return [make_event(time, value, sensor_id) for time, value in zip(times, values)]


def test_flatline_requires_six_readings_and_three_hours(run):
    events = [
        *make_series([1.0, *[5.0] * 6, 2.0], 1, every=timedelta(minutes=36)),
        *make_series([5.0] * 6, 2, every=timedelta(minutes=35)),
        *make_series([5.0] * 5, 3),
        *make_series([5.0, 5.0, 5.0, -999.0, 5.0, 5.0, 5.0], 4),
    ]
    result = run("flatline_runs", events, "sensor_id", "run_start", "readings")
    assert result == [(1, parse_ts("22:36"), 6), (4, parse_ts("22:00"), 6)]


def test_flatline_normalizes_negative_zero(run):
    result = run(
        "flatline_runs",
        make_series([-0.0, 0.0, 0.0, -0.0, 0.0, -0.0]),
        "value",
        "readings",
    )
    assert [(str(value), readings) for value, readings in result] == [("0.0", 6)]


def test_spike_must_exceed_six_mads_with_five_readings_on_each_side(run):
    # Around any high value, the median is 10 and the median absolute deviation (MAD) is 1.
    baseline = [9.0, 11.0, 10.0, 9.0, 11.0]
    events = [
        *make_series([*baseline, 16.5, *baseline], 1),
        *make_series([*baseline, 16.0, *baseline], 2),
        *make_series([*baseline, 99.0, *baseline[1:]], 3),
        *make_series([*[10.0] * 5, 99.0, *[10.0] * 5], 4),
    ]
    result = run(
        "spike_readings", events, "sensor_id", "value", "local_median", "local_spread"
    )
    assert result == [(1, 16.5, 10, 1)]


def test_returning_to_previous_location_creates_new_version(run):
    location_by_time = {
        "08:00": 70,
        "09:30": 70,
        "10:00": 71,
        "10:30": None,
        "12:00": 70,
    }
    events = [
        make_event(time, 1.0, location_id=location_id)
        for time, location_id in location_by_time.items()
    ]
    assert run(
        "sensor_history", events, "version", "location_id", "valid_to", "readings"
    ) == [
        (1, 70, parse_ts("10:00"), 2),
        (2, 71, parse_ts("12:00"), 1),
        (3, 70, None, 1),
    ]


def test_interpolates_gaps_of_at_most_six_hours(run):
    events = make_series([0.0, *[None] * 6, 14.0, *[None] * 7, 50.0])
    result = [
        row[1:]
        for row in run("fill_hourly_gaps", events, "hour_start", "value", "filled")
    ]
    interpolated = [(pytest.approx(2 * hour), True) for hour in range(1, 7)]
    assert result == [(0, False), *interpolated, (14, False), (50, False)]


def test_humidity_as_of_join_looks_back_at_most_one_hour(run):
    humidity_events = [
        make_event("10:00", value, sensor, parameter_id=8)
        for sensor, value in ((9, 80), (8, 60))
    ]
    pm25_events = [
        make_event(time, 5.0)
        for time in ("09:59:59", "10:00", "11:00", "11:00:00.000001")
    ]
    result = run(
        "pm25_with_humidity", humidity_events + pm25_events, "event_ts", "humidity"
    )
    assert [humidity for _, humidity in result] == [None, 60, 60, None]


def test_eight_hour_rolling_mean_requires_six_hours_of_data(run):
    events = make_series([1.0, 2.0, 3.0, 4.0, 5.0, None, None, 9.0, None, 20.0])
    result = [
        row[1:]
        for row in run(
            "rolling_hourly_means", events, "hour_start", "hours_8", "mean_8h"
        )
    ]
    assert result == [*((hours, None) for hours in range(1, 6)), (6, 4), (5, None)]


def test_downsample_keeps_endpoints_and_earliest_extremes_per_six_hour_bucket(run):
    events = make_series([3.0, 9.0, 1.0, 9.0, 1.0, 4.0, 7.0], start="00:00")
    result = run(
        "chart_downsample",
        events,
        "event_ts",
        "is_first",
        "is_last",
        "is_min",
        "is_max",
    )
    assert result == [
        (parse_ts("00:00"), True, False, False, False),
        (parse_ts("01:00"), False, False, False, True),
        (parse_ts("02:00"), False, False, True, False),
        (parse_ts("05:00"), False, True, False, False),
        (parse_ts("06:00"), True, True, True, True),
    ]


def test_rollup_weights_by_count_and_buckets_by_window_start(spark, tmp_path):
    def make_item(start: str, end: str, mean: int, count: int) -> dict:
        window = {"window_start_utc": str(parse_ts(start)), "sk": str(parse_ts(end))}
        return {
            "pk": "7#pm25",
            "units": "",
            "avg_value": Decimal(mean),
            "count": count,
            **window,
        }

    items = [
        make_item("22:59", "23:00", 8, 4),
        make_item("23:00", "23:01", 4, 3),
        make_item("23:01", "23:02", 99, 0),
        make_item("23:59", "2025-03-11 00:00", 8, 1),
    ]
    result = JOBS["serving_rollups"](
        spark, write_input_tables(tmp_path, serving_items=items)
    )
    assert rows(result, "level", "period_start", "count", "avg_value", "peak_sk") == [
        ("day", parse_ts("00:00"), 8, 6.5, "2025-03-10 23:00:00"),
        ("hour", parse_ts("22:00"), 4, 8, "2025-03-10 23:00:00"),
        ("hour", parse_ts("23:00"), 4, 5, "2025-03-11 00:00:00"),
    ]


def test_schema_drift_reports_unknown_absent_and_mistyped_fields_but_not_nulls(
    spark, tmp_path
):
    renamed_event = {
        name.replace("source", "feed"): value
        for name, value in make_event("10:00", 1).items()
    }
    payloads = [
        make_event("10:00", None),
        make_event("10:00", "2.5"),
        make_event("10:00", "NaN"),
        renamed_event,
        b"[]",
    ]
    result = JOBS["payload_field_drift"](
        spark, write_input_tables(tmp_path, raw_messages=messages(payloads))
    )
    assert rows(result, "field", "problem", "messages", "first_msg_id") == [
        ("feed", "unknown", 1, 3),
        ("source", "absent", 1, 3),
        ("value", "mistyped", 2, 1),
    ]
