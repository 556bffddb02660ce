"""Tests for incremental loads from the landing zone, using synthetic API responses."""

import json

import pytest

from airshed.plans.ingest.landing import load_landed_pages, refresh_registry
from airshed.plans.loading import load_page_spans
from airshed.sources.files import Folder
from airshed.sources.inputs import read_input
from airshed.sources.tables import Batch, append_files
from tests.comparing import rows
from tests.made_up import (
    parse_ts,
    write_input_tables,
    make_location,
    make_page,
    make_record,
    sensors,
)


@pytest.fixture
def load(spark, tmp_path):
    """Write the named files to the landing directory, then load everything in it."""

    def write_and_load(files: dict[str, dict]) -> None:
        for name, content in files.items():
            (tmp_path / "landing" / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "landing" / name).write_text(json.dumps(content))
        load_landed_pages(
            spark, *(f"{tmp_path}/{name}" for name in ("landing", "data", "work"))
        )

    return write_and_load


def test_new_listings_are_appended_once_and_ordered_after_existing(
    spark, load, tmp_path
):
    existing_listings = [
        {**row, "listing_id": 10**12 + row["listing_id"]}
        for row in sensors((7, 70), (8, 70))
    ]
    locations = [make_location(71, 1.0, 2.0, name="Harbour")]
    data_dir = write_input_tables(
        tmp_path / "data",
        sensor_listings=existing_listings,
        location_listings=locations,
    )
    previous_df = read_input(spark, data_dir, "sensor_listings")
    load({"sensors/location_id=71/1.json": {"results": [{"id": 8}, {"id": 9}]}})
    load({})
    listings = rows(
        read_input(spark, data_dir, "sensor_listings"), "listing_id", "sensor_id"
    )
    assert [sensor_id for _, sensor_id in listings] == [7, 8, 8, 9]
    changes = refresh_registry(previous_df, data_dir, f"{tmp_path}/work")
    assert [row[:7] for row in rows(changes)] == [
        (7, 70, 70, "same", 1, 0, None),
        (8, 71, 70, "moved", 2, 1, "Harbour"),
        (9, 71, None, "new", 1, 1, "Harbour"),
    ]


def test_existing_and_new_pages_each_have_one_time_span(spark, load, tmp_path):
    records = [make_record("2035-01-01 00:00", None), make_record("10:00", 1.0), {}]
    data_dir = write_input_tables(
        tmp_path / "data", measurement_pages=[make_page(1, 7, records)]
    )
    load({"measurements/sensor_id=7/2.json": {"results": []}})
    load(
        {
            "measurements-bundles/a.json": {
                "page_id": 3,
                "sensor_id": 8,
                "body": "<html>",
            }
        }
    )
    pages = read_input(spark, data_dir, "measurement_pages")
    assert rows(pages, "page_id", "sensor_id") == [(1, 7), (2, 7), (3, 8)]
    assert rows(load_page_spans(spark, data_dir)) == [
        (1, 3, parse_ts("10:00"), parse_ts("2035-01-01 00:00")),
        (2, 0, None, None),
        (3, None, None, None),
    ]


def test_retry_completes_partially_written_batch(spark, tmp_path, monkeypatch):
    original_rename = Folder.rename

    def rename_then_fail(*args) -> None:
        original_rename(*args)
        raise ConnectionError("the store is down")

    df = spark.range(0, 6, 1, 3)
    batch = Batch("query", 0)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "rename", rename_then_fail)
        append_files(df, str(tmp_path), batch)
    for _ in range(2):
        append_files(df, str(tmp_path), batch)
        assert rows(spark.read.parquet(str(tmp_path))) == rows(df)


def test_append_rejects_single_file_table(spark, tmp_path):
    (tmp_path / "table.parquet").touch()
    with pytest.raises(ValueError, match="must be a folder"):
        append_files(spark.range(1), f"{tmp_path}/table.parquet", Batch("query", 0))
