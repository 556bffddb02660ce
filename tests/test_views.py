"""Live views give the same result however the feed is cut into batches."""

import random
import re
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from airshed.sources.inputs import stream_input
from airshed.sources.tables import Table
from airshed.streaming import view_jobs, views
from airshed.streaming.arrivals import parse_reading_stream
from tests.comparing import assert_matches_reference, rows
from tests.made_up import parse_ts, make_event, write_input_tables, messages

# The tables that feed the views, each with its order of arrival.
MESSAGES_SOURCE = ("raw_messages", "broker_ts", "msg_id")
PAGES_SOURCE = ("measurement_pages", "fetched_at", "page_id")


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (view_jobs.stream_latest_readings, MESSAGES_SOURCE),
        (view_jobs.stream_sliding_averages, MESSAGES_SOURCE),
        (view_jobs.stream_reporting_sessions, MESSAGES_SOURCE),
        (view_jobs.stream_threshold_alerts, MESSAGES_SOURCE),
        (view_jobs.stream_fine_coarse_pairs, MESSAGES_SOURCE),
        (view_jobs.stream_country_hourly, MESSAGES_SOURCE),
        (view_jobs.stream_page_ingest, PAGES_SOURCE),
    ],
)
def test_three_runs_over_thirds_of_the_feed_equal_one(
    spark, awkward, tmp_path, job, feed
):
    def stored(table: str) -> list[dict]:
        return pq.read_table(f"{awkward}/{table}.parquet").to_pylist()

    table, *order = feed
    arrivals = sorted(stored(table), key=lambda row: [row[name] for name in order])
    fixed = {name: stored(name) for name in ("location_listings", "sensor_listings")}
    data_dir = write_input_tables(tmp_path / "data", **fixed)
    third = len(arrivals) // 3 + 1
    for start in range(0, len(arrivals), third):
        write_input_tables(data_dir, **{table: arrivals[start : start + third]})
        result = job(spark, data_dir, f"{tmp_path}/work")
    assert_matches_reference(result, job.__name__, awkward)


@pytest.fixture
def after(spark, tmp_path):
    """A view's table after one more batch of events."""

    def send_and_read(make_view, events, lateness=None):
        data_dir = write_input_tables(tmp_path / "data", raw_messages=messages(events))
        readings = parse_reading_stream(
            stream_input(spark, data_dir, "raw_messages"), lateness
        )
        view = make_view(readings, f"{tmp_path}/view")
        view.job.catch_up(f"{tmp_path}/checkpoint")
        return view.table.read()

    return send_and_read


def test_a_late_reading_never_displaces_a_newer_one(after):
    after(views.latest_readings, [make_event("09:00", 1), make_event("11:00", 3)])
    found = after(
        views.latest_readings,
        [make_event("10:00", 2), make_event("2035-01-01 00:00", 9)],
    )
    assert rows(found, "value", "previous_value") == [(3, 2)]


def test_a_late_reading_can_merge_two_sessions(after):
    assert (
        after(
            views.reporting_sessions, [make_event("09:00", 1), make_event("12:00", 1)]
        ).count()
        == 2
    )
    merged = after(views.reporting_sessions, [make_event("10:30", 1)])
    assert rows(merged) == [(7, parse_ts("09:00"), parse_ts("12:00"), 3)]


def test_an_alert_is_carried_on_and_split_by_a_late_reading(after):
    def alerts(*readings):
        found = after(views.pm25_alerts, [make_event(*reading) for reading in readings])
        return rows(found, "raised_at", "cleared_at", "readings", "peak_value")

    assert alerts(("08:00", 30), ("09:00", 35), ("10:00", 25)) == [
        (parse_ts("09:00"), None, 2, 35)
    ]
    assert alerts(("11:00", 50), ("12:00", 24)) == [
        (parse_ts("09:00"), parse_ts("12:00"), 3, 50)
    ]
    assert alerts(("09:30", 0)) == [
        (parse_ts("09:00"), parse_ts("09:30"), 1, 35),
        (parse_ts("11:00"), parse_ts("12:00"), 1, 50),
    ]


def test_a_pair_is_added_when_its_second_reading_arrives(after):
    assert after(views.fine_coarse_pairs, [make_event("10:00:00", 8)]).isEmpty()
    coarse = [
        make_event(time, 4, 8, parameter_id=2) for time in ("09:59:30", "10:00:30.001")
    ]
    found = after(views.fine_coarse_pairs, coarse)
    assert rows(found, "coarse_ts", "ratio", "inconsistent") == [
        (parse_ts("09:59:30"), 2.0, True)
    ]


@pytest.fixture
def days_read(monkeypatch) -> set[int]:
    """The days whose stored folders get scanned, counted from 10 March."""
    days, scan = set(), Table._scan

    def watched(table, folders):
        today = (parse_ts("00:00") - parse_ts("1970-01-01 00:00")).days
        days.update(
            int(day) - today for day in re.findall(r"_day=(\d+)", " ".join(folders))
        )
        return scan(table, folders)

    monkeypatch.setattr(Table, "_scan", watched)
    return days


def timestamp_after_hours(hours: int) -> str:
    return str(parse_ts("00:30") + timedelta(hours=hours))


def test_a_batch_of_over_a_hundred_hours_reads_only_its_own_days(after, days_read):
    after(
        views.fine_coarse_pairs,
        [make_event(timestamp_after_hours(hour), 8) for hour in range(-120, 240)],
    )
    coarse = [
        make_event(timestamp_after_hours(hour), 9, 8, parameter_id=2)
        for hour in range(101)
    ]
    assert after(views.fine_coarse_pairs, coarse).count() == 101
    assert days_read == {0, 1, 2, 3, 4}


def test_a_reading_of_1970_is_followed_only_until_its_alert_must_have_cleared(
    after, days_read
):
    after(
        views.pm25_alerts,
        [
            make_event(timestamp_after_hours(24 * day), 5, n)
            for day in range(9)
            for n in (7, 8)
        ],
    )
    found = after(
        views.pm25_alerts,
        [
            make_event("1970-01-01 00:00", 50),
            make_event(timestamp_after_hours(193), 40),
        ],
    )
    assert rows(found, "cleared_at", "peak_value") == [
        (None, 40),
        (parse_ts("00:30"), 50),
    ]
    assert days_read == {0, 8}


def test_alerts_over_many_days_do_not_depend_on_the_order_of_arrival(spark, tmp_path):
    draw = random.Random(1)
    levels = [5, 30, 30, 30, 40, 50]
    feed = [
        make_event(timestamp_after_hours(5 * n), draw.choice(levels), n % 3)
        for n in draw.sample(range(240), 240)
    ]
    for start, end in ((0, 150), (150, 156), (156, 240)):
        data_dir = write_input_tables(
            tmp_path / "data", raw_messages=messages(feed[start:end], start)
        )
        alerts = view_jobs.stream_threshold_alerts(spark, data_dir, f"{tmp_path}/work")
    assert_matches_reference(alerts, "stream_threshold_alerts", data_dir)


def test_a_view_with_a_lateness_drops_what_is_behind_it(after):
    lateness = timedelta(minutes=15)
    after(views.sliding_averages, [make_event("10:00", 1)], lateness)
    found = after(
        views.sliding_averages,
        [make_event("09:00", 5), make_event("10:01", 3)],
        lateness,
    )
    expected = [(parse_ts(start), 2.0) for start in ("09:50", "09:55", "10:00")]
    assert rows(found, "window_start", "avg_value") == expected
