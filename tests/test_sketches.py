"""Tests that sketch estimates match exact results within each job's error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from airshed.operators.bloom import build_bloom_filter, with_membership
from airshed.plans.sketches import estimates
from tests.comparing import connect_duckdb, query_reference_result, rows
from tests.made_up import parse_ts, make_event, write_input_tables


@pytest.fixture(scope="module")
def crowd(spark, tmp_path_factory) -> str:
    """Write a dataset whose sensor and value cardinality is too high for any sketch to be exact."""
    rng = random.Random(3)
    sensor_ids = (
        [1] * 20_000 + [2] * 700 + [3] * 250 + [None] * 900 + list(range(100, 38_250))
    )
    rng.shuffle(sensor_ids)
    readings = (
        {
            **make_event(
                str(parse_ts("00:00") + timedelta(seconds=i)),
                rng.expovariate(0.1),
                sensor_id,
            ),
            "reading_id": i,
            "broker_ts": parse_ts("00:00") + timedelta(seconds=2.5 * i),
        }
        for i, sensor_id in enumerate(sensor_ids)
    )
    return write_input_tables(tmp_path_factory.mktemp("crowd"), readings=readings)


@pytest.fixture(params=["awkward", "crowd"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def arrivals(data_dir: str) -> list[tuple]:
    query = """
        SELECT date_trunc('hour', broker_ts AT TIME ZONE 'UTC'), sensor_id
        FROM readings WHERE sensor_id IS NOT NULL
    """
    return connect_duckdb(data_dir).execute(query).fetchall()


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    values_by_group = defaultdict(list)
    sorted_values_query = (
        "SELECT parameter_id, event_ts::DATE, value FROM result ORDER BY value"
    )
    for parameter_id, day, value in query_reference_result(
        data_dir, "measurements", sorted_values_query
    ):
        values_by_group[parameter_id, day].append(value)
        values_by_group[parameter_id, None].append(value)

    actual = rows(estimates.approx_value_quantiles(spark, data_dir))
    assert Counter(row[:2] for row in actual) == Counter(values_by_group.keys())
    for parameter_id, day, count, *quantiles in actual:
        values = values_by_group[parameter_id, day]
        assert count == len(values)
        assert sorted([values[0], *quantiles, values[-1]]) == [
            values[0],
            *quantiles,
            values[-1],
        ]
        for probability, estimate in zip(estimates.QUANTILES.values(), quantiles):
            assert bisect_left(values, estimate) <= (probability + 0.01) * count + 1
            assert bisect_right(values, estimate) >= (probability - 0.01) * count - 1


def test_active_sensor_counts_are_within_five_percent(spark, data_dir):
    sensors_by_hour = defaultdict(list)
    for hour, sensor_id in arrivals(data_dir):
        sensors_by_hour[hour].append(sensor_id)

    actual = rows(estimates.approx_active_sensors(spark, data_dir))
    assert [row[0] for row in actual] == sorted(sensors_by_hour)
    for hour, event_count, estimate_1h, estimate_24h in actual:
        sensors_24h = {
            sensor_id
            for lag in range(24)
            for sensor_id in sensors_by_hour[hour - timedelta(hours=lag)]
        }
        assert event_count == len(sensors_by_hour[hour])
        assert estimate_1h == pytest.approx(
            len(set(sensors_by_hour[hour])), rel=0.05, abs=2
        )
        assert estimate_24h == pytest.approx(len(sensors_24h), rel=0.05, abs=2)


def test_finds_all_heavy_hitters_and_no_low_volume_sensors(spark, data_dir):
    exact_counts = Counter(
        (hour.date(), sensor_id) for hour, sensor_id in arrivals(data_dir)
    )
    daily_totals = Counter(day for day, _ in exact_counts.elements())

    actual = rows(estimates.approx_chatty_sensors(spark, data_dir))
    assert {
        key for key in exact_counts if exact_counts[key] >= 0.01 * daily_totals[key[0]]
    } <= {row[:2] for row in actual}
    for day, sensor_id, estimate, total in actual:
        assert (
            total == daily_totals[day] and exact_counts[day, sensor_id] >= 0.005 * total
        )
        assert estimate == pytest.approx(
            exact_counts[day, sensor_id], abs=0.005 * total
        )


def test_already_sent_check_has_no_false_negatives(spark, samples, awkward):
    keys_query = "SELECT DISTINCT sensor_id, event_ts, parameter_id FROM result"
    valid_filter = """
        WHERE value IS NOT NULL AND event_ts IS NOT NULL
            AND sensor_id IN (SELECT sensor_id FROM sensor_listings)
    """
    for data_dir in (f"{samples}/sf0.01", awkward):
        sent_keys = set(query_reference_result(data_dir, "first_arrivals", keys_query))
        fetched_keys = set(
            query_reference_result(data_dir, "page_records", keys_query + valid_filter)
        )
        actual = rows(estimates.approx_already_sent(spark, data_dir))
        flagged_keys = {row[:3] for row in actual if row[3]}
        assert Counter(row[:3] for row in actual) == Counter(fetched_keys)
        assert fetched_keys & sent_keys <= flagged_keys
        assert len(flagged_keys - sent_keys) <= 0.02 * len(fetched_keys - sent_keys) + 5


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark):
    bloom_df = build_bloom_filter(spark.range(50_000), ["id"])
    assert bloom_df.count() * 64 < 2 * 50_000
    matched_df = with_membership(
        spark.range(100_000), ["id"], bloom_df, "known"
    ).filter("known")
    assert matched_df.filter("id < 50000").count() == 50_000
    assert matched_df.filter("id >= 50000").count() < 500
