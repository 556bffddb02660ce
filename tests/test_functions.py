"""Tests for column expressions, evaluated on literal inputs."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from airshed.functions.geo import (
    EARTH_RADIUS_M,
    great_circle_distance_m,
    is_valid_coordinate,
    to_cartesian,
)
from airshed.functions.quantities import (
    to_standard_units,
    normalize_name,
    normalize_units,
)
from airshed.functions.scopes import parse_bbox, parse_codes
from airshed.functions.times import (
    HOUR,
    floor_timestamp,
    to_timestamp_literal,
    parse_iso_timestamp,
    format_utc_timestamp,
    extract_local_date,
)
from tests.made_up import NAN

METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)


def evaluate_expression(spark, expression, schema: str, inputs) -> list:
    input_rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        row[0]
        for row in spark.createDataFrame(input_rows, schema)
        .select(expression)
        .collect()
    ]


def test_iso_timestamp_formats_normalize_to_utc(spark):
    cases = {
        "2025-03-09T05:30:10Z": "2025-03-09 05:30:10",
        "2025-03-09T11:00:10+05:30": "2025-03-09 05:30:10",
        "2025-03-09T00:30:10-0500": "2025-03-09 05:30:10",
        "2025-03-09 02:30:10": "2025-03-09 02:30:10",
        "2025-03-09T05:30:10.250000Z": "2025-03-09 05:30:10.25",
        "1969-12-31T23:59:59.999999Z": "1969-12-31 23:59:59.999999",
    }
    assert evaluate_expression(
        spark, format_utc_timestamp(parse_iso_timestamp("t")), "t STRING", cases
    ) == [*cases.values()]


def test_invalid_timestamps_parse_to_null(spark):
    inputs = [
        None,
        "",
        "now",
        "2024",
        "12:30:00",
        "2025-02-30T10:00:00Z",
        "07/03/2025 14:00",
    ]
    assert set(
        evaluate_expression(spark, parse_iso_timestamp("t"), "t STRING", inputs)
    ) == {None}


def test_floors_to_utc_hour_including_before_epoch(spark):
    hour = format_utc_timestamp(floor_timestamp(parse_iso_timestamp("t"), HOUR))
    result = evaluate_expression(
        spark, hour, "t STRING", ["2025-03-09T05:59:59Z", "1969-12-31T23:59:30Z"]
    )
    assert result == ["2025-03-09 05:00:00", "1969-12-31 23:00:00"]


def test_local_date_is_not_converted_to_utc(spark):
    inputs = ["2025-03-09T23:30:00-05:00", "2025-03-09 is all we know"]
    assert evaluate_expression(spark, extract_local_date("t"), "t STRING", inputs) == [
        date(2025, 3, 9),
        None,
    ]


def test_timestamp_literal_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        to_timestamp_literal(datetime(2025, 3, 10))


def test_distance_across_antimeridian_and_poles(spark):
    cases = {
        (0.0, 179.5, 0.0, -179.5): METRES_PER_DEGREE,
        (89.5, 0.0, 89.5, 180.0): METRES_PER_DEGREE,
        (40.0, -74.0, 40.0, -74.0): 0,
        (40.0, -74.0, -40.0, 106.0): 180 * METRES_PER_DEGREE,
    }
    distance = great_circle_distance_m(to_cartesian("a", "b"), to_cartesian("c", "d"))
    result = evaluate_expression(
        spark, distance, "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE", cases
    )
    assert result == pytest.approx([*cases.values()])


def test_only_in_range_coordinates_are_valid(spark):
    cases = {
        (90.0, -180.0): True,
        (90.1, 0.0): False,
        (NAN, 0.0): False,
        (0.0, None): False,
    }
    assert evaluate_expression(
        spark, is_valid_coordinate(), "lat DOUBLE, lon DOUBLE", cases
    ) == [*cases.values()]


def test_unit_conversion_handles_spelling_variants(spark):
    cases = {
        (5.0, "pm25", " µG/M³ "): (5.0, "ug/m3"),
        (212.0, "temperature", "F"): (100.0, "c"),
        (40.0, None, "percent"): (40.0, "%"),
        (24.45, "O3 ", "ppb"): (pytest.approx(48.0), "ug/m3"),
        (24.45, "co", "ppm"): (pytest.approx(28_010), "ug/m3"),
        (1.0, "pm25", "ppm"): None,
        (1.0, "o3", None): None,
    }
    converted = to_standard_units(F.col("v"), normalize_name("n"), normalize_units("u"))
    assert evaluate_expression(
        spark, converted, "v DOUBLE, n STRING, u STRING", cases
    ) == [*cases.values()]


def test_codes_are_trimmed_lowercased_and_deduplicated(spark):
    cases = {" PM25 ,no2,, pm25": ["pm25", "no2"], " , ": [], None: None}
    assert evaluate_expression(spark, parse_codes(F.col("t")), "t STRING", cases) == [
        *cases.values()
    ]


def test_bbox_requires_exactly_four_decimal_numbers(spark):
    cases = {
        " -1, 2.5 ,+3,.5": (-1, 2.5, 3, 0.5),
        "1,2,3": None,
        "1,2,3,NaN": None,
        "": None,
    }
    assert evaluate_expression(spark, parse_bbox(F.col("t")), "t STRING", cases) == [
        *cases.values()
    ]
