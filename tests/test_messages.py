"""Tests for message serialization and parsing. The malformed payloads are synthetic."""

import json
import math
from unittest.mock import MagicMock

from airshed.operators.messages import get_latest_revisions, parse_events, raw_messages
from airshed.operators.polling import page_events
from airshed.plans.settings import POLL_CONFIG
from airshed.schemas import DEAD_LETTER_SCHEMA, RAW_EVENT_TYPES
from airshed.sources import topics
from airshed.sources.topics import KafkaTopic, from_kafka_rows, to_kafka_rows
from tests.comparing import assert_rows_equal, parse_payloads, rows
from tests.made_up import (
    INFINITY,
    NAN,
    parse_ts,
    make_event,
    make_input_df,
    messages,
    make_page,
    make_record,
)


def parsed(spark, payloads):
    return parse_events(make_input_df(spark, "raw_messages", messages(payloads)))


def test_payload_that_is_not_a_single_json_object_is_malformed(spark):
    valid = json.dumps(make_event("10:00", 1.0)).encode()
    malformed = [
        None,
        b"",
        b"ping",
        b"\xff",
        b"null",
        valid[:-1],
        valid + b"}",
        b"[" + valid + b"]",
    ]
    suffixes = (
        b"]}",
        b"]} junk",
        b'],"x":[1',
        b",{}",
        b",{}]}",
        b'],"values":[{},' + valid,
    )
    malformed += [valid + suffix for suffix in suffixes]
    actual = rows(
        parsed(spark, malformed), "rejection", "sensor_id", "value", "event_ts"
    )
    assert actual == [("malformed", None, None, None)] * len(malformed)


def test_type_mismatch_does_not_affect_other_fields(spark):
    events = [
        make_event("10:00", "2.5"),
        make_event("10:00", "NaN"),
        make_event("10:00", 1.0, sensor_id="a"),
        make_event("10:00", 1.0, parameter=[1]),
        make_event("10:00", 1.0, source={"feed": 5}, unknown="ignored"),
        make_event("10:00", 1.0, source={"value": "NaN"}),
        make_event("10:00", None, datetime_utc="soon"),
    ]
    parsed_df = parsed(spark, events).select(
        "rejection", "sensor_id", "parameter_id", "value", "source"
    )
    assert_rows_equal(
        parsed_df,
        [
            ("no_value", 7, 1, None, "air_api"),
            ("no_value", 7, 1, None, "air_api"),
            (None, None, 1, 1.0, "air_api"),
            (None, 7, None, 1.0, "air_api"),
            (None, 7, 1, 1.0, '{"feed":5}'),
            (None, 7, 1, 1.0, '{"value":"NaN"}'),
            ("bad_time", 7, 1, None, "air_api"),
        ],
    )


def test_accepts_any_numeric_value(spark):
    values = [0.0, -999.0, NAN, INFINITY, -INFINITY]
    parsed_df = parsed(spark, [make_event("10:00", value) for value in values])
    assert_rows_equal(
        parsed_df.select("rejection", "value"), [(None, value) for value in values]
    )


def test_raw_event_serializes_all_fields_and_round_trips(spark):
    pages = [
        make_page(
            1,
            7,
            [make_record("10:00", NAN), make_record("10:01", None, parameter=None)],
        )
    ]
    registry_df = spark.createDataFrame(
        [(7, 70)], "sensor_id BIGINT, location_id BIGINT"
    )
    events_df = page_events(
        make_input_df(spark, "measurement_pages", pages), registry_df, POLL_CONFIG
    )
    messages_df = raw_messages(events_df)

    first, second = parse_payloads(messages_df)
    assert list(first) == list(second) == list(RAW_EVENT_TYPES)
    assert math.isnan(first["value"]) and first["parameter"]["units"] == "µg/m³"
    assert second["value"] is None
    assert second["parameter"] == dict.fromkeys(["id", "name", "units", "display_name"])
    columns = ("event_ts", "value", "units", "lat", "ingested_at_utc")
    assert_rows_equal(
        parse_events(messages_df).select(*columns), rows(events_df, *columns)
    )


def test_latest_revision_is_selected_by_highest_count(spark):
    window = {"sensor_id": 7, "window_start_utc": "a", "window_end_utc": "b"}
    payloads = [
        {**window, "count": 3, "avg_value": 1.0},
        {**window, "count": 3, "avg_value": "NaN"},
        {**window, "count": 1, "avg_value": 9.0},
        {**window, "avg_value": 5.0},
        b"ping",
    ]
    latest_df = get_latest_revisions(
        make_input_df(spark, "agg_messages", messages(payloads))
    )
    assert_rows_equal(latest_df, [(7, None, None, None, "a", "b", NAN, 3, 2)])


def test_converts_kafka_records_to_messages(spark):
    kafka_df = spark.createDataFrame(
        [(b"7@1", b"{}", 2, 41, parse_ts("10:00"))],
        "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP",
    )
    messages_df = from_kafka_rows(kafka_df)
    assert messages_df.dtypes == make_input_df(spark, "raw_messages", []).dtypes
    assert rows(messages_df, "msg_id", "msg_part", "key", "payload") == [
        (41, 2, "7@1", b"{}")
    ]


def test_kafka_records_are_ordered_per_key_and_include_reason_header(spark):
    dead_letters = [
        (n, 0, parse_ts("10:00"), "7@1", bytes([n]), "malformed")
        for n in reversed(range(20))
    ]
    records = to_kafka_rows(
        spark.createDataFrame(dead_letters, DEAD_LETTER_SCHEMA)
    ).collect()
    assert [record.value[0] for record in records] == list(range(20))
    assert records[0].headers == [("reason", b"malformed")]


def test_kafka_topic_reads_from_earliest_offset():
    session = MagicMock()
    topic = KafkaTopic(session, "broker:9092", "raw", {"maxOffsetsPerTrigger": "5"})
    topic.read()
    topic.read_stream()
    for reader in (session.read, session.readStream):
        reader.format.assert_called_once_with("kafka")
        assert reader.format().options.call_args.kwargs == {
            "kafka.bootstrap.servers": "broker:9092",
            "subscribe": "raw",
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": "5",
        }


def test_kafka_write_uses_acks_all(monkeypatch):
    kafka_df = MagicMock()
    monkeypatch.setattr(topics, "to_kafka_rows", lambda df: kafka_df)
    KafkaTopic(MagicMock(), "broker:9092", "clean").append(MagicMock())
    kafka_df.write.format.assert_called_once_with("kafka")
    assert kafka_df.write.format().options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker:9092",
        "topic": "clean",
        "kafka.acks": "all",
        "kafka.linger.ms": "50",
    }
    kafka_df.write.format().options().save.assert_called_once_with()
