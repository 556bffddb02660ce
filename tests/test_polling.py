"""Tests for ingesting landed pages into the raw topic. Corrupt pages and files are synthetic."""

import json
from dataclasses import replace
from datetime import UTC, timedelta
from unittest.mock import patch

import pytest

from airshed.operators import joins
from airshed.operators.discovery import Scope
from airshed.operators.polling import Poll, extract_new_events, page_events
from airshed.plans.audit.delivery import rewind_cursors
from airshed.plans.ingest import cycle
from airshed.plans.ingest.cycle import (
    CycleReport,
    Poller,
    advance_cursors,
    open_cursor_table,
    ingest_cycle,
    ingest_stats,
    normalize_measurements,
    poll_once,
)
from airshed.plans.loading import load_registry
from airshed.session import using_settings
from airshed.sources.inputs import read_input
from airshed.sources.topics import FolderTopic
from tests.comparing import get_query_plan, rows
from tests.made_up import (
    INFINITY,
    parse_ts,
    make_event,
    write_input_tables,
    make_location,
    messages,
    make_page,
    make_record,
    sensors,
)

NOON_POLL = Poll(
    parse_ts("12:00").replace(tzinfo=UTC),
    lookback=timedelta(hours=2),
    default_coordinates=(40, -74),
)

PAGES_TABLE = "measurement_pages"
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


class FailingTopic:
    def append(self, df, batch=None):
        raise ConnectionError("the broker is down")


def write_network_inputs(tmp_path, pages, **tables) -> str:
    return write_input_tables(
        tmp_path / "data",
        parameter_pages=[],
        location_listings=[make_location(70, 1.0, 2.0)],
        sensor_listings=sensors((7, 70), (8, 70), (9, 70)),
        measurement_pages=pages,
        **tables,
    )


def normalize_records(spark, tmp_path, records, *columns):
    events_df = normalize_measurements(
        spark, write_network_inputs(tmp_path, [make_page(1, 7, records)]), NOON_POLL
    )
    return [row[1:] for row in rows(events_df, "pos", *columns)]


def test_falls_back_to_period_start_only_when_end_is_missing_or_empty(spark, tmp_path):
    start = {"datetimeFrom": {"utc": "start"}}
    ends = [{"utc": "end"}, None, "", {}, {"utc": None}, "late"]
    periods = [*({**start, "datetimeTo": end} for end in ends), start, None]
    actual = normalize_records(
        spark, tmp_path, [{"period": period} for period in periods], "datetime_utc"
    )
    assert [time for (time,) in actual] == [
        "end",
        *["start"] * 3,
        None,
        None,
        "start",
        None,
    ]


def test_default_applies_only_to_missing_coordinates(spark, tmp_path):
    coordinates = [None, {}, {"latitude": None}, {"latitude": 1, "longitude": 2.5}]
    records = [{}, *({"coordinates": coords} for coords in coordinates)]
    actual = normalize_records(spark, tmp_path, records, "lat", "lon")
    assert actual == [(40, -74), (40, -74), (40, -74), (None, -74), (1, 2.5)]


def test_invalid_page_or_record_does_not_affect_others(spark, tmp_path):
    pages = [
        make_page(1, 7, "<html>"),
        make_page(2, 7, [5, make_record("10:00", "high"), make_record("10:01", 3.0)]),
        make_page(3, 404, [make_record("10:00", 1.0)]),
    ]
    events_df = normalize_measurements(spark, write_network_inputs(tmp_path, pages))
    assert rows(events_df, "page_id", "pos", "value") == [
        (2, 0, None),
        (2, 1, None),
        (2, 2, 3.0),
    ]


def test_page_must_be_single_json_object_and_quoted_record_yields_nulls(
    spark, tmp_path
):
    valid_record = make_record("10:00", 1.0)
    pages = [
        make_page(1, 7, json.dumps({"results": [valid_record]}) + "]} <html>"),
        make_page(2, 7, [json.dumps(valid_record), valid_record]),
        make_page(3, 7, [make_record("10:00", "NaN"), make_record("10:00", INFINITY)]),
    ]
    actual = rows(
        normalize_measurements(spark, write_network_inputs(tmp_path, pages)),
        "page_id",
        "pos",
        "value",
    )
    assert actual == [(2, 0, None), (2, 1, 1.0), (3, 0, None), (3, 1, INFINITY)]


def test_cycle_parses_pages_incrementally_and_matches_full_scan(
    spark, tmp_path, monkeypatch
):
    def add_page(
        page_id: int, sensor_id: int, time: str, fetched_at: str = "12:00"
    ) -> None:
        write_input_tables(
            data_dir,
            measurement_pages=[
                make_page(page_id, sensor_id, [make_record(time, 1.0)], fetched_at)
            ],
        )

    def poll_and_get_parsed_page_ids() -> list[int]:
        raw_topic = FolderTopic(spark, f"{tmp_path}/raw-{len(captured_dfs)}")
        pages_df = read_input(spark, data_dir, "measurement_pages")
        registry_df = load_registry(spark, data_dir)
        full_scan_df = extract_new_events(
            pages_df, registry_df, cursor_table.read(), NOON_POLL
        )
        Poller.resumed(registry_df, data_dir, work_dir, raw_topic, NOON_POLL).run_cycle(
            pages_df
        )
        assert rows(raw_topic.read(), "msg_id", "msg_part") == rows(
            full_scan_df, "page_id", "pos"
        )
        return [page_id for (page_id,) in rows(captured_dfs[-1], "page_id")]

    def page_events_spy(pages_df, registry_df, poll_config):
        captured_dfs.append(pages_df.join(registry_df, "sensor_id", "left_semi"))
        return page_events(pages_df, registry_df, poll_config)

    monkeypatch.setattr(cycle, "page_events", page_events_spy)
    captured_dfs, work_dir = [], str(tmp_path)
    data_dir = write_network_inputs(tmp_path, [make_page(0, 7, "<html>")])
    cursor_table = open_cursor_table(spark, data_dir, work_dir)
    add_page(2, 7, "10:10")
    add_page(3, 7, "10:20")
    add_page(4, 8, "2035-01-01 00:00", fetched_at="2020-01-01 00:00")
    add_page(5, 10, "10:30")
    assert poll_and_get_parsed_page_ids() == [0, 2, 3, 4]

    add_page(1, 7, "10:40", fetched_at="2020-01-01 00:00")
    write_input_tables(
        data_dir,
        sensor_listings=[{"listing_id": 9, "sensor_id": 10, "location_id": 70}],
    )
    assert poll_and_get_parsed_page_ids() == [1, 3, 4, 5]
    assert "GreaterThanOrEqual(page_id,3)" in get_query_plan(captured_dfs[-1])

    cursor_table.replace(cursor_table.read().filter("sensor_id != 7"))
    assert poll_and_get_parsed_page_ids() == [1, 2, 3, 4, 5]


@pytest.fixture
def polled(spark, tmp_path) -> str:
    """Write inputs where sensor 7 has a cursor, 8 has none, 9 has no pages and 404 is unlisted."""
    records = [make_record(time, 1.0) for time in ("09:59", "10:00", "10:30")] + [
        make_record("11:00", None)
    ]
    return write_network_inputs(
        tmp_path,
        [make_page(1, 7, records), make_page(2, 8, records)],
        sensor_cursors=[
            {"sensor_id": sensor_id, "cursor_ts": parse_ts("10:30")}
            for sensor_id in (7, 404)
        ],
    )


def test_cycle_resumes_from_cursors_and_rerun_resends_only_latest_readings(
    spark, polled, tmp_path
):
    work_dir = str(tmp_path)
    raw_topic = FolderTopic(spark, f"{tmp_path}/raw")
    for expected_count in (5, 2):
        assert poll_once(
            spark, polled, work_dir, raw_topic, Scope(), NOON_POLL
        ) == CycleReport(expected_count, 2, 3)
        saved_cursors = rows(open_cursor_table(spark, polled, work_dir).read())
        assert saved_cursors == [
            (7, parse_ts("11:00")),
            (8, parse_ts("11:00")),
            (404, parse_ts("10:30")),
        ]
    assert raw_topic.read().count() == 7


def test_subsequent_cycle_detects_skewed_sensors_without_rescanning_pages(
    spark, tmp_path
):
    skewed_pages = [
        make_page(page_id, 7, [make_record("10:30", 1.0)]) for page_id in range(25)
    ]
    data_dir = write_network_inputs(
        tmp_path, [*skewed_pages, make_page(25, 7, [make_record("10:00", 1.0)])]
    )
    raw_topic = FolderTopic(spark, f"{tmp_path}/raw")
    pages_df = read_input(spark, data_dir, PAGES_TABLE)
    poller = Poller.resumed(
        load_registry(spark, data_dir), data_dir, str(tmp_path), raw_topic, NOON_POLL
    )
    poller.run_cycle(pages_df)
    with (
        using_settings(spark, NO_BROADCAST_CONF),
        patch.object(joins, "_salts_needed", wraps=joins._salts_needed) as salts_spy,
    ):
        assert poller.run_cycle(pages_df) == CycleReport(25, 1, 3)
    assert PAGES_TABLE not in get_query_plan(salts_spy.call_args.args[0])
    assert rows(joins._salts_needed(*salts_spy.call_args.args), "_key.*", "_salts") == [
        (7, 3)
    ]


def test_cycle_without_broadcast_handles_duplicate_ids_empty_pages_and_no_new_events(
    spark, tmp_path
):
    duplicate_pages = [make_page(1, 7, [make_record("10:30", 1.0)])] * 2
    pages_with_nulls = [
        make_page(1, 8, [make_record("10:10", None)]),
        make_page(2, None, [make_record("10:30", 1.0)]),
    ]
    data_dir = write_network_inputs(
        tmp_path,
        [
            *duplicate_pages,
            *pages_with_nulls,
            make_page(3, 9, None),
            make_page(4, 9, []),
        ],
        sensor_cursors=[{"sensor_id": 7, "cursor_ts": parse_ts("10:00")}] * 2,
    )
    raw_topic = FolderTopic(spark, f"{tmp_path}/raw")
    pages_df = read_input(spark, data_dir, PAGES_TABLE)
    poller = Poller.resumed(
        load_registry(spark, data_dir), data_dir, str(tmp_path), raw_topic, NOON_POLL
    )
    with using_settings(spark, NO_BROADCAST_CONF):
        reports = [
            poller.run_cycle(df)
            for df in (pages_df, pages_df, pages_df.filter("page_id > 1"))
        ]
    assert reports == [CycleReport(5, 2, 3), CycleReport(5, 2, 3), CycleReport(0, 0, 3)]
    assert rows(poller.cursors.read()) == [
        (7, parse_ts("10:30")),
        (7, parse_ts("10:30")),
        (8, parse_ts("10:10")),
    ]


def test_cursors_do_not_advance_when_publish_fails(spark, polled, tmp_path):
    with pytest.raises(ConnectionError):
        poll_once(spark, polled, str(tmp_path), FailingTopic(), Scope(), NOON_POLL)
    saved_cursors = rows(open_cursor_table(spark, polled, str(tmp_path)).read())
    assert saved_cursors == [(7, parse_ts("10:30")), (404, parse_ts("10:30"))]


def test_cursors_start_empty_and_are_compared_as_timestamps(spark, tmp_path):
    times = ["2025-03-10T16:00:00+05:30", "2025-03-10T11:00:00Z"]
    records = [{"period": {"datetimeTo": {"utc": time}}} for time in times]
    data_dir = write_network_inputs(tmp_path, [make_page(1, 7, records)])
    assert rows(advance_cursors(spark, data_dir, str(tmp_path), NOON_POLL)) == [
        (7, None, parse_ts("11:00"))
    ]
    rerun_df = advance_cursors(spark, data_dir, str(tmp_path), NOON_POLL)
    assert rows(rerun_df) == [(7, parse_ts("11:00"), parse_ts("11:00"))]


def test_corrupt_cursor_table_raises(spark, tmp_path):
    data_dir = write_network_inputs(tmp_path, [])
    (tmp_path / "data/sensor_cursors.parquet").write_text("this is no Parquet file")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        ingest_stats(spark, data_dir).collect()


def test_poll_config_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        replace(NOON_POLL, as_of=parse_ts("12:00"))


def test_cycle_after_rewind_publishes_missing_reading(spark, polled, tmp_path):
    write_input_tables(polled, raw_messages=messages([make_event("09:59", 1.0)]))
    poller_args = load_registry(spark, polled), polled, str(tmp_path)
    pages_df = read_input(spark, polled, "measurement_pages")
    Poller.resumed(
        *poller_args, FolderTopic(spark, f"{tmp_path}/earlier"), NOON_POLL
    ).publish(pages_df)
    rewound_df = rewind_cursors(spark, polled, str(tmp_path), NOON_POLL)
    assert rows(rewound_df) == [
        (7, parse_ts("10:30"), parse_ts("10:00"), 1),
        (404, parse_ts("10:30"), parse_ts("10:30"), 0),
    ]
    published_df = ingest_cycle(spark, polled, str(tmp_path), Scope(), NOON_POLL)
    assert (7, "2025-03-10T10:00:00Z") in rows(
        published_df, "sensor_id", "datetime_utc"
    )
