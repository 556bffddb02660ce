"""Tests for serving items, serving stores and the batch jobs that populate them."""

import pickle
import sys
import uuid
from contextlib import contextmanager
from datetime import UTC, date
from decimal import Decimal
from unittest.mock import MagicMock

import pytest

from airshed.functions.times import MINUTE
from airshed.operators.items import build_serving_items
from airshed.operators.windows import format_window_bounds
from airshed.plans.archive.backfill import (
    backfill_clean_readings,
    backfill_minute_averages,
)
from airshed.plans.serving.merges import (
    backfill_serving_merge,
    replay_revisions_into_serving,
)
from airshed.schemas import WINDOW_RECORD_SCHEMA
from airshed.sources.serving import KeyValueStore, create_dynamodb_store
from tests.comparing import assert_rows_equal, rows
from tests.made_up import (
    INFINITY,
    NAN,
    make_archive_rows,
    parse_ts,
    make_event,
    write_input_tables,
)

START = "2025-03-10 10:00:00"
END = "2025-03-10 10:01:00"


def items(spark, *windows):
    """Build serving items from (sensor, name, units, location, average, count) window tuples."""
    records = [(*window[:4], START, END, *window[4:]) for window in windows]
    return build_serving_items(spark.createDataFrame(records, WINDOW_RECORD_SCHEMA))


def test_item_is_keyed_by_series_and_window_end(spark):
    items_df = items(
        spark, (7, "pm25", "ppm", 70, 1.0, 1), (0, None, None, None, 1.0, 1)
    )
    assert rows(items_df, "pk", "sk", "units") == [
        ("0#None", END, ""),
        ("7#pm25", END, "ppm"),
    ]


def test_drops_windows_with_null_sensor_id(spark):
    assert items(spark, (None, "pm25", "ppm", 70, 1.0, 1)).isEmpty()


def test_key_collision_keeps_highest_ranked_window(spark):
    items_df = items(
        spark,
        *((1, "pm25", units, 70, 1.0, count) for units, count in [("a", 2), ("b", 1)]),
        *(
            (2, "pm25", units, location_id, 1.0, 1)
            for units, location_id in [(None, 9), ("", 1), ("", None)]
        ),
        *((3, name, "a", 70, 1.0, 1) for name in (None, "None")),
    )
    actual = rows(items_df, "sensor_id", "parameter_name", "units", "location_id")
    assert actual == [(1, "pm25", "a", 70), (2, "pm25", "", 1), (3, "None", "a", 70)]


def test_timestamp_and_string_window_bounds_produce_same_items(spark):
    series_keys = [
        *[(1, "pm25", "a", 70)] * 2,
        *((2, name, None, None) for name in (None, "None", "")),
        *(
            (3, "pm25", units, location_id)
            for units, location_id in [(None, 9), ("", 1), ("", None)]
        ),
        (None, "pm25", "a", 70),
    ]
    window_starts = [
        parse_ts(time).replace(tzinfo=UTC) for time in ("1969-12-31 23:59", "10:00")
    ]
    windows_df = spark.createDataFrame(
        [
            (*series_key, start, start + MINUTE, 0.5, 1)
            for series_key in series_keys
            for start in window_starts
        ],
        WINDOW_RECORD_SCHEMA.replace("_utc STRING", " TIMESTAMP"),
    )
    items_df = build_serving_items(windows_df)
    partition_keys, sort_keys = ("1#pm25", "2#", "2#None", "3#pm25"), (
        "1970-01-01 00:00:00",
        END,
    )
    assert rows(items_df, "pk", "sk") == [
        (pk, sk) for pk in partition_keys for sk in sort_keys
    ]
    assert rows(items_df) == rows(build_serving_items(format_window_bounds(windows_df)))
    assert build_serving_items(windows_df.limit(0)).isEmpty()


def test_average_is_stored_as_decimal_or_null_if_unrepresentable(spark):
    averages = [0.3, NAN, -INFINITY, 1e20, 9.9e19]
    items_df = items(
        spark, *((n, "pm25", "a", 70, mean, 1) for n, mean in enumerate(averages))
    )
    stored_averages = [mean for _, mean in rows(items_df, "sensor_id", "avg_value")]
    assert stored_averages == [Decimal("0.3"), None, None, None, Decimal("9.9e19")]


def test_key_value_store_upsert_omits_null_attributes(spark, tmp_path):
    @contextmanager
    def connect():
        received = []
        yield received.append
        (tmp_path / uuid.uuid4().hex).write_bytes(pickle.dumps(received))

    KeyValueStore(connect).upsert(items(spark, (7, None, None, None, 0.1, 2)))
    assert [
        item for file in tmp_path.iterdir() for item in pickle.loads(file.read_bytes())
    ] == [
        {
            "pk": "7#None",
            "sk": END,
            "sensor_id": 7,
            "units": "",
            "window_start_utc": START,
            "window_end_utc": END,
            "avg_value": Decimal("0.1"),
            "count": 2,
        }
    ]


def test_dynamodb_connection_batches_and_flushes_writes(monkeypatch):
    boto3 = MagicMock()
    monkeypatch.setitem(sys.modules, "boto3", boto3)
    with create_dynamodb_store("series", region_name="somewhere").connect() as put:
        put({"pk": "7#pm25"})

    boto3.resource.assert_called_once_with("dynamodb", region_name="somewhere")
    boto3.resource().Table.assert_called_once_with("series")
    batch_writer = boto3.resource().Table().batch_writer()
    batch_writer.__enter__().put_item.assert_called_once_with(Item={"pk": "7#pm25"})
    batch_writer.__exit__.assert_called_once()


@pytest.mark.parametrize(
    ("merge", "actions"),
    [
        (backfill_serving_merge, {"kept", "replaced"}),
        (replay_revisions_into_serving, {"kept"}),
    ],
)
def test_merge_is_idempotent(spark, awkward, tmp_path, merge, actions):
    first_df, second_df = (merge(spark, awkward, str(tmp_path)) for _ in range(2))
    assert_rows_equal(second_df.drop("action"), rows(first_df.drop("action")))
    assert {action for (action,) in rows(second_df, "action")} == actions


def test_backfill_overwrites_only_affected_date_partitions(spark, tmp_path):
    initial_rows = make_archive_rows(
        [make_event("2025-03-09 23:59", 1.0), make_event("00:00", 2.0)]
    )
    backfill_clean_readings(
        spark,
        write_input_tables(tmp_path / "old", readings=initial_rows),
        str(tmp_path),
    )
    new_data_dir = write_input_tables(
        tmp_path / "new", readings=make_archive_rows([make_event("05:00", 3.0)])
    )
    result_df = backfill_clean_readings(spark, new_data_dir, str(tmp_path))
    assert rows(result_df, "event_date", "value") == [
        (date(2025, 3, 9), 1.0),
        (date(2025, 3, 10), 3.0),
    ]


def test_minute_averages_keep_first_valid_duplicate_and_exclude_window_end(
    spark, tmp_path
):
    events = [
        make_event("10:00:10", None),
        make_event("10:00:10", 10.0),
        make_event("10:00:10", 99.0, datetime_utc="2025-03-10T15:30:10+05:30"),
        make_event("10:00:59.999999", 20.0),
        make_event("10:01:00", 5.0),
    ]
    windows_df = backfill_minute_averages(
        spark, write_input_tables(tmp_path, readings=make_archive_rows(events))
    )
    actual = rows(windows_df, "window_start", "avg_value", "count")
    assert actual == [(parse_ts("10:00"), 15.0, 2), (parse_ts("10:01"), 5.0, 1)]
