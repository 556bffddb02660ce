"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from unittest.mock import patch

from pyspark.sql import DataFrameWriter

from airshed.jobs import JOBS
from airshed.plans.loading import CLEAN_READINGS_CONF_KEY
from airshed.session import using_settings
from airshed.sources.tables import KeyedTable
from tests.comparing import assert_matches_reference, get_query_plan
from tests.made_up import make_archive_rows, make_event, write_input_tables


def get_job_plan(spark, data_dir: str, job_name: str) -> str:
    return get_query_plan(JOBS[job_name](spark, data_dir))


def test_partial_deduplication_runs_before_shuffle(spark, awkward):
    plan = get_job_plan(spark, awkward, "backfill_minute_averages")
    assert "row_number(), 1, Partial" in plan and "partial_avg" in plan
    assert plan.count("hashpartitioning") == 2


def test_flatline_detection_uses_sorted_rows_without_aggregation(spark, awkward):
    plan = get_job_plan(spark, awkward, "flatline_runs")
    assert "Aggregate" not in plan
    assert plan.count("hashpartitioning") == 3
    assert len(re.findall(r"\(\d+\) Sort\b", plan)) == 4


def test_scan_prunes_columns_and_pushes_down_parameter_filter(spark, awkward):
    plan = get_job_plan(spark, awkward, "exceedance_episodes")
    assert "EqualTo(parameter.id,1)" in plan
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "reading_id:bigint,sensor_id:bigint,location_id:bigint,parameter:struct<id:int>,"
        "value:double,datetime_utc:string"
    ]


def test_payload_is_parsed_in_single_plan_node(spark, awkward):
    plan = get_job_plan(spark, awkward, "message_funnel")
    assert sum("from_json" in line for line in plan.splitlines()) == 1


def test_coordinate_repair_scans_archive_once(spark, awkward):
    plan = get_job_plan(spark, awkward, "repair_default_coordinates")
    assert plan.count("ReadSchema: struct<reading_id") == 1


def test_backfill_shuffles_and_sorts_once_and_writes_few_files(spark, tmp_path):
    days = [f"2025-03-{day:02} 10:00" for day in range(1, 21)]
    events = [
        make_event(day, 1.0, sensor_id) for sensor_id in range(100) for day in days
    ]
    data_dir = write_input_tables(
        tmp_path / "tables", readings=make_archive_rows(events * 2)
    )
    original_parquet = DataFrameWriter.parquet
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=original_parquet
    ) as parquet_spy:
        result_df = JOBS["backfill_clean_readings"](spark, data_dir, str(tmp_path))
    write_plan = get_query_plan(parquet_spy.call_args.args[0]._df)
    assert re.findall(r"\(\d+\) (Exchange|Sort)\b", write_plan) == ["Exchange", "Sort"]
    assert (
        len(result_df.inputFiles()) < len(days) + spark.sparkContext.defaultParallelism
    )
    assert_matches_reference(result_df, "backfill_clean_readings", data_dir)


def test_merge_formats_keys_and_window_bounds_after_shuffles(spark, awkward):
    with patch.object(KeyedTable, "upsert") as mock_upsert:
        JOBS["backfill_serving_merge"](spark, awkward)
    plan = get_query_plan(mock_upsert.call_args.args[0])
    exchange_inputs = re.findall(r"\(\d+\) Exchange\nInput.*", plan)
    assert exchange_inputs and not re.search(
        r"\b(pk|sk|window_\w+_utc)#", "".join(exchange_inputs)
    )
    assert plan.count("row_number(), 1, Partial") == 2 and "partial_avg" in plan


def test_jobs_can_read_materialized_clean_table_instead_of_archive(
    spark, awkward, tmp_path
):
    JOBS["backfill_clean_readings"](spark, awkward, str(tmp_path))
    with using_settings(spark, {CLEAN_READINGS_CONF_KEY: f"{tmp_path}/clean_readings"}):
        assert "WindowGroupLimit" not in get_job_plan(
            spark, awkward, "backfill_minute_averages"
        )
        for job_name in ("backfill_minute_averages", "delivery_lag_by_sensor"):
            assert_matches_reference(JOBS[job_name](spark, awkward), job_name, awkward)
