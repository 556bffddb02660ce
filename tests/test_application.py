"""Tests for the streaming application across micro-batches, restarts and failures."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from airshed.plans.archive.redrive import redrive_dead_letters
from airshed.schemas import DEAD_LETTER_SCHEMA
from airshed.session import using_settings
from airshed.sources.inputs import stream_input
from airshed.sources.serving import open_serving_table
from airshed.sources.topics import FolderTopic
from airshed.streaming import topic_jobs
from airshed.streaming.application import Outputs, build_application
from airshed.streaming.runner import RunReport
from tests.comparing import (
    assert_matches_reference,
    parse_payloads,
    get_query_plan,
    rows,
)
from tests.made_up import (
    parse_ts,
    make_event,
    make_input_df,
    write_input_tables,
    messages,
)


class RecordingTopic:
    """Fake topic that records each batch's revisions as (minute, average, count)."""

    def __init__(self):
        self.batches = []

    def append(self, df, batch=None):
        revisions = parse_payloads(df)
        self.batches.append(
            sorted(
                (r["window_start_utc"][11:16], r["avg_value"], r["count"])
                for r in revisions
            )
        )


class PlanRecordingSink:
    """Fake topic and store that records each DataFrame and its query plan at write time."""

    def __init__(self):
        self.handed = []

    def append(self, df, batch=None):
        self.handed.append((df, get_query_plan(df)))

    upsert = append


class FailingStore:
    def upsert(self, df, batch=None):
        raise ConnectionError("the store is down")


@pytest.fixture
def outputs(spark, tmp_path) -> Outputs:
    return Outputs(
        clean=FolderTopic(spark, f"{tmp_path}/clean"),
        revisions=FolderTopic(spark, f"{tmp_path}/revisions"),
        serving=open_serving_table(spark, f"{tmp_path}/serving"),
        dead_letters=FolderTopic(spark, f"{tmp_path}/dead_letters", DEAD_LETTER_SCHEMA),
    )


@pytest.fixture
def run(spark, tmp_path):
    """Write the given input batches, then start or resume the application."""

    def write_and_run(outputs: Outputs, *batches, **settings) -> RunReport:
        for batch in batches:
            write_input_tables(tmp_path, raw_messages=messages(batch))
        stream = stream_input(spark, str(tmp_path), "raw_messages", files_per_batch=1)
        return build_application(stream, outputs, **settings).catch_up(
            f"{tmp_path}/checkpoint"
        )

    return write_and_run


def test_late_readings_update_window_until_watermark_passes(run):
    revisions = RecordingTopic()
    report = run(
        Outputs(revisions=revisions),
        [
            make_event("10:00:10", 10),
            make_event("10:00:10", 77),
            make_event("10:00:50", 20),
            make_event("10:01", 5),
        ],
        [
            make_event("10:00:10", 99),
            make_event("10:00:30", 30),
            make_event("10:30", 1),
        ],
        [make_event("10:00:40", 40)],
        [
            make_event("10:00:45", 50),
            make_event("10:15:00", 7),
            make_event("10:15:01", 8),
        ],
    )
    assert revisions.batches == [
        [("10:00", 15, 2), ("10:01", 5, 1)],
        [("10:00", 20, 3), ("10:30", 1, 1)],
        [("10:00", 25, 4)],
        [("10:15", 8, 1)],
    ]
    # Only the two readings ahead of the watermark and their two windows remain in state.
    assert report == RunReport(batches=4, late_rows=2, state_rows=4)


def test_late_row_count_includes_duplicates_regardless_of_progress_retention(
    spark, run, caplog
):
    late_events = [make_event("10:00", 1)] * 3 + [make_event("10:00", None)]
    outputs = Outputs(revisions=RecordingTopic())
    run(outputs, [make_event("12:00", 1)])
    with using_settings(spark, {"spark.sql.streaming.numRecentProgressUpdates": "2"}):
        with caplog.at_level("INFO", "airshed"):
            report = run(outputs, *[late_events] * 4)
    assert (report.batches, report.late_rows) == (4, 12)
    assert sum(line.endswith(", 3 late rows") for line in caplog.messages) == 4


def test_sinks_share_deduplication_state_and_closed_windows_are_evicted(
    spark, run, outputs, tmp_path
):
    first_batch = [
        make_event("10:00:10", 1),
        make_event("10:00:10", 1),
        make_event("10:00:20", 2),
        b"ping",
    ]
    assert run(outputs, first_batch).state_rows == 2
    run(outputs, [make_event("12:00", 1)])
    assert run(
        outputs, [make_event("12:01", 1), make_event("10:00:30", 9)]
    ) == RunReport(1, 1, 2)
    open_windows = spark.read.parquet(str(max(tmp_path.glob("checkpoint/windows/*/*"))))
    assert rows(open_windows, "window_start") == [
        (parse_ts("12:00"),),
        (parse_ts("12:01"),),
    ]


def test_sinks_share_cached_window_aggregates_until_batch_ends(run, outputs):
    recorder = PlanRecordingSink()
    run(
        Outputs(outputs.clean, recorder, recorder),
        [make_event("10:00:10", 1), make_event("10:00:20", 2)],
    )
    assert len(recorder.handed) == 2
    for df, plan in recorder.handed:
        assert "checkpoint/windows" not in plan
        assert plan.index("InMemoryRelation") < plan.index("HashAggregate")
        assert "InMemoryRelation" not in get_query_plan(df.select("*"))


def test_replay_does_not_double_count_open_windows_with_null_keys(run, outputs):
    def make_readings(time: str, value: float) -> list[dict]:
        null_key_event = make_event(time, value, parameter_id=None, location_id=None)
        return [make_event(time, value, sensor_id=None), null_key_event, null_key_event]

    run(outputs, make_readings("10:00:10", 10))
    with pytest.raises(StreamingQueryException, match="the store is down"):
        run(replace(outputs, serving=FailingStore()), make_readings("10:00:20", 20))
    run(outputs, [])
    result = topic_jobs.reconcile_outputs(
        outputs.clean.read(), outputs.revisions.read(), outputs.serving.read()
    )
    assert rows(
        result, "sensor_id", "clean_count", "count", "avg_value", "item_count"
    ) == [
        (None, 2, 2, 15, None),
        (7, 2, 2, 15, 2),
    ]


def test_clock_guard_diverts_only_future_dated_events_on_replay(spark, tmp_path):
    on_time_messages = [
        messages([make_event(time, 2)], n, time)[0]
        for n, time in enumerate(["01:00", "04:00", "07:00"])
    ]
    future_events = [
        make_event("07:00", 9),
        make_event("07:00", 9),
        make_event("2035-01-01 00:00", 9),
        make_event("02:00", 4),
    ]
    data_dir = write_input_tables(
        tmp_path,
        raw_messages=on_time_messages,
        fast_clock_messages=messages(future_events, 9, "01:00"),
    )
    result = topic_jobs.stream_clock_guard(spark, data_dir)
    assert rows(result, "window_start", "avg_value", "count", "diverted") == [
        (parse_ts("01:00"), 2, 1, 0),
        (parse_ts("02:00"), 4, 1, 0),
        (parse_ts("04:00"), 2, 1, 0),
        (parse_ts("07:00"), 2, 1, 2),
        (parse_ts("2035-01-01 00:00"), None, 0, 1),
    ]


def test_redrive_writes_repairable_dead_letters_to_clean_topic_once(spark, tmp_path):
    # The corruption in these payloads is synthetic.
    payloads = [
        make_event("10:00", "2.5"),
        make_event("10:00", "3.5"),
        make_event("10:01", "1"),
        make_event("10:01", 7.0),
        make_event(
            "10:00",
            4.0,
            datetime_utc="soon",
            datetime_local="2025-03-10T12:02:00+02:00",
        ),
        make_event(
            "10:00", 4.0, datetime_utc="soon", datetime_local="2025-03-10T12:03:00"
        ),
        *(make_event("10:04", text) for text in (" 1", "1e999", "NaN", "01")),
        b'{"value": "1"',
    ]
    data_dir = write_input_tables(tmp_path / "data", raw_messages=messages(payloads))
    report = rows(
        redrive_dead_letters(spark, data_dir, str(tmp_path)),
        "msg_id",
        "outcome",
        "value",
    )
    assert [row[1:] for row in report] == [
        *(("recovered", 2.5), ("duplicate", 3.5), ("duplicate", 1), ("recovered", 4)),
        ("unrepairable", 4),
        *[("unrepairable", None)] * 5,
    ]
    redrive_dead_letters(spark, data_dir, str(tmp_path))
    clean_records = parse_payloads(FolderTopic(spark, f"{tmp_path}/clean").read())
    result = [(record["event_ts"][11:16], record["value"]) for record in clean_records]
    assert result == [("10:00", 2.5), ("10:01", 7), ("10:02", 4)]


def test_each_sink_receives_expected_record_format(run, outputs):
    run(
        outputs,
        [make_event("10:00:10.250", 2.5, location_id=None, coordinates=None), b"ping"],
    )

    (clean_record,) = parse_payloads(outputs.clean.read())
    assert list(clean_record.items()) == [
        ("source", "air_api"),
        ("sensor_id", 7),
        ("parameter", {"id": 1, "name": "pm25", "units": "µg/m³"}),
        ("parameter_id", 1),
        ("value", 2.5),
        ("datetime_utc", "2025-03-10T10:00:10.250000Z"),
        ("ingested_at_utc", "2025-03-10T23:00:00Z"),
        ("event_ts", "2025-03-10 10:00:10.25"),
    ]
    (revision,) = parse_payloads(outputs.revisions.read())
    assert list(revision.items()) == [
        ("sensor_id", 7),
        ("parameter_name", "pm25"),
        ("units", "µg/m³"),
        ("window_start_utc", "2025-03-10 10:00:00"),
        ("window_end_utc", "2025-03-10 10:01:00"),
        ("avg_value", 2.5),
        ("count", 1),
    ]
    serving_rows = rows(outputs.serving.read(), "pk", "sk", "avg_value")
    assert serving_rows == [("7#pm25", "2025-03-10 10:01:00", 2.5)]
    assert rows(outputs.dead_letters.read(), "payload", "reason") == [
        (b"ping", "malformed")
    ]


def test_sink_failure_stops_query_and_restart_writes_no_duplicates(run, outputs):
    with pytest.raises(StreamingQueryException, match="the store is down"):
        run(
            replace(outputs, serving=FailingStore()),
            [make_event("10:00:10", 10), make_event("10:10", 1)],
        )
    assert outputs.clean.read().count() == 2

    run(outputs, [make_event("10:00:10", 99), make_event("10:00:20", 20)])
    assert sorted(
        record["value"] for record in parse_payloads(outputs.clean.read())
    ) == [1, 10, 20]
    assert outputs.revisions.read().count() == 3
    assert rows(outputs.serving.read(), "count", "avg_value") == [(1, 1), (2, 15)]


@pytest.mark.parametrize(
    ("future_value", "clock_lead", "kept", "reasons"),
    [
        pytest.param(1.0, None, [1.0], [], id="a fast clock makes the others late"),
        pytest.param(
            1.0, timedelta(hours=1), [2.0], [("future_time",)], id="unless guarded"
        ),
        pytest.param(None, None, [2.0], [("no_value",)], id="or invalid"),
    ],
)
def test_future_event_advances_watermark_unless_rejected(
    run, outputs, future_value, clock_lead, kept, reasons
):
    outputs = Outputs(clean=outputs.clean, dead_letters=outputs.dead_letters)
    run(outputs, [make_event("2035-01-01 00:00", future_value)], clock_lead=clock_lead)
    run(outputs, [make_event("10:00", 2.0, sensor_id=8)], clock_lead=clock_lead)
    assert [record["value"] for record in parse_payloads(outputs.clean.read())] == kept
    assert rows(outputs.dead_letters.read(), "reason") == reasons


def test_running_application_consumes_initially_empty_topic(spark, outputs, tmp_path):
    raw_topic = FolderTopic(spark, f"{tmp_path}/raw")
    job = build_application(raw_topic.read_stream(), Outputs(serving=outputs.serving))
    query = job.start(f"{tmp_path}/checkpoint")
    try:
        for time, value in (("10:00:10", 10), ("10:00:20", 20)):
            raw_topic.append(
                make_input_df(
                    spark, "raw_messages", messages([make_event(time, value)])
                )
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert rows(outputs.serving.read(), "avg_value", "count") == [(15, 2)]


def test_application_requires_at_least_one_sink(run):
    with pytest.raises(ValueError, match="at least one output"):
        run(Outputs(), [])


def test_run_restores_session_config_and_stops_queries(spark, run):
    original_conf = spark.conf.getAll
    run(Outputs(revisions=RecordingTopic()), [make_event("10:00", 1)])
    assert spark.conf.getAll == original_conf and spark.streams.active == []


@pytest.mark.parametrize(
    "job",
    [
        topic_jobs.stream_clean_records,
        topic_jobs.stream_dead_letters,
        topic_jobs.pages_to_serving,
    ],
)
def test_restart_is_idempotent(spark, awkward, tmp_path, job):
    job(spark, awkward, str(tmp_path))
    assert_matches_reference(job(spark, awkward, str(tmp_path)), job.__name__, awkward)
