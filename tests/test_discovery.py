"""Tests for discovering which sensors to poll."""

import json

import pytest

from airshed.operators.discovery import Scope
from airshed.plans.ingest.catalog import (
    discover_sensors,
    parameter_catalog,
    sensor_registry,
)
from tests.comparing import rows
from tests.made_up import write_input_tables, make_location, sensors


@pytest.fixture(scope="module")
def network(spark, tmp_path_factory) -> str:
    catalog_pages = [
        [
            {"id": 9, "code": "pm25"},
            {"id": 2, "code": "", "name": "PM10"},
            {"code": "co"},
        ],
        [{"id": 1, "code": "PM25"}, {"id": 0, "code": "pm25"}],
    ]
    return write_input_tables(
        tmp_path_factory.mktemp("network"),
        parameter_pages=[
            {"page_no": page_no, "body": json.dumps({"results": results})}
            for page_no, results in enumerate(catalog_pages)
        ],
        location_listings=[
            make_location(1, 40.0, -74.0, parameter_ids=[1]),
            make_location(2, 40.1, -74.0, parameter_ids=[2]),
            make_location(3, 40.2, -74.0, parameter_ids=[1, 2]),
            make_location(4, None, -74.0, parameter_ids=[1]),
        ],
        sensor_listings=sensors(
            (0, 1), (None, 1), (5, 1), (20, 2), (30, 3), (5, 3), (40, 4)
        ),
    )


def test_catalog_maps_each_code_to_last_valid_id(spark, network):
    assert rows(parameter_catalog(spark, network)) == [("pm10", 2), ("pm25", 1)]


@pytest.mark.parametrize(
    ("scope", "expected"),
    [
        pytest.param(Scope("40,-74"), [(0, 1), (5, 1), (20, 2)], id="radius"),
        pytest.param(Scope("40,-74", codes=" PM25,x"), [(0, 1), (5, 1)], id="codes"),
        pytest.param(
            Scope("40,-74", codes="x"), [(0, 1), (5, 1), (20, 2)], id="no known code"
        ),
        pytest.param(
            Scope("40,-74", bbox="-74,40.2,-73,41"), [(5, 3), (30, 3)], id="box wins"
        ),
        pytest.param(Scope(codes="pm10"), [(5, 3), (20, 2), (30, 3)], id="whole Earth"),
    ],
)
def test_discovers_all_sensors_at_locations_in_scope(spark, network, scope, expected):
    assert rows(discover_sensors(spark, network, scope=scope)) == expected


def test_scope_rejects_malformed_bbox():
    with pytest.raises(ValueError, match="4 comma-separated"):
        Scope(bbox="1,2,3")


def test_registry_assigns_poll_order_by_sensor_id(spark, network):
    result = rows(
        sensor_registry(spark, network), "poll_order", "sensor_id", "listed_locations"
    )
    assert result == [(1, 0, 1), (2, 5, 2), (3, 20, 1), (4, 30, 1), (5, 40, 1)]
