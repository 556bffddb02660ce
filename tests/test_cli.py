"""CLI tests from the landing zone to the serving store, using synthetic API responses."""

import json

import pytest

from airshed import cli
from airshed.jobs import JOBS
from airshed.sources.inputs import read_input
from airshed.sources.pages import read_pages
from airshed.sources.serving import open_serving_table
from tests.comparing import rows
from tests.made_up import make_record

STATION = {
    "id": 70,
    "name": "Harbour",
    "country": {"code": "XA"},
    "provider": {"name": "City"},
    "isMonitor": True,
    "coordinates": {"latitude": 40.01, "longitude": -74},
    "sensors": [{"parameter": {"id": 1}}, {"parameter": {"id": 1}}, {}],
}


@pytest.fixture
def airshed(spark, monkeypatch, capsys):
    """Run a CLI command on the test Spark session and return its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run(command: str) -> str:
        cli.main(command.split())
        return capsys.readouterr().out

    return run


@pytest.fixture
def respond(tmp_path):
    def write_response(name: str, *results) -> None:
        file = tmp_path / "landing" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(json.dumps({"results": results}, indent=2))

    return write_response


def test_jobs_command_lists_names_and_descriptions(airshed):
    lines = [line.split(maxsplit=1) for line in airshed("jobs").splitlines()]
    assert [name for name, _ in lines] == list(JOBS)
    assert all(description.endswith(".") for _, description in lines)


def test_run_command_writes_job_output(spark, airshed, awkward, tmp_path):
    airshed(f"run parameter_catalog --data {awkward} --output {tmp_path}/codes")
    assert ("pm25", 1) in rows(spark.read.parquet(f"{tmp_path}/codes"))


def test_only_jobs_that_persist_tables_accept_work_dir(airshed, awkward, tmp_path):
    assert "sensor_id" in airshed(
        f"run discover_sensors --data {awkward} --work {tmp_path}"
    )
    assert (tmp_path / "registry").is_dir()
    with pytest.raises(SystemExit, match="leave out --work"):
        airshed(f"run parameter_catalog --data {awkward} --work {tmp_path}")


def test_read_pages_extracts_ids_from_file_path(spark, respond, tmp_path):
    respond("measurements/sensor_id=8589934592/12.json")
    respond("measurements/sensor_id=0/13.json")
    respond("measurements/sensor_id=0/14.json.partial")
    pages = read_pages(spark, f"{tmp_path}/landing", "measurements")
    assert rows(pages, "page_id", "sensor_id") == [(12, 2**33), (13, 0)]


def test_end_to_end_from_landing_to_serving_store(spark, airshed, respond, tmp_path):
    data_dir = f"{tmp_path}/data"
    work_option = f"--work {tmp_path}/work"
    store = open_serving_table(spark, f"{tmp_path}/work/serving")

    def load_poll_and_stream() -> str:
        airshed(f"load --landing {tmp_path}/landing --data {data_dir} {work_option}")
        scope_options = "--centre=40,-74 --codes PM25 --as-of 2025-03-10T12:00:00Z"
        report = airshed(f"poll --data {data_dir} {work_option} {scope_options}")
        airshed(f"stream {work_option} --once")
        return report

    respond("parameters/1.json", {"id": 1, "name": "pm25"})
    respond("locations/2.json", STATION, {"id": 71})
    respond("sensors/location_id=70/3.json", {"id": 7}, {"name": "no id"})
    respond(
        "measurements/sensor_id=7/4.json",
        make_record("10:00:10", 10),
        make_record("10:00:20", 20),
    )
    assert (
        "events_sent=2, sensors_with_data=1, sensors_read=1" in load_poll_and_stream()
    )
    assert rows(store.read(), "pk", "avg_value", "count") == [("7#pm25", 15, 2)]

    respond("measurements/sensor_id=7/5.json", make_record("10:00:30", 60))
    load_poll_and_stream()
    airshed(f"compact {work_option}")
    assert rows(store.read(), "pk", "avg_value", "count") == [("7#pm25", 30, 3)]
    assert rows(read_input(spark, data_dir, "location_listings")) == [
        (2_000_000, 70, "Harbour", "XA", "City", True, 40.01, -74, [1]),
        (2_000_001, 71, *[None] * 7),
    ]
