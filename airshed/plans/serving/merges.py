"""Batch jobs that upsert items into the serving store.

The store is located in ``work_dir`` and seeded from ``serving_items``. Each job returns the full
store, with an ``action`` column recording what happened to each item.
"""

from pyspark.sql import DataFrame, SparkSession

from airshed.operators.items import (
    filter_items_to_upsert,
    build_serving_items,
    with_double_average,
)
from airshed.operators.messages import get_latest_revisions
from airshed.operators.windows import compute_window_averages
from airshed.plans.loading import load_readings
from airshed.sources.inputs import read_input
from airshed.sources.serving import open_seeded_serving_table
from airshed.workspace import make_scratch_path, written


def backfill_serving_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill the store with the archive's one-minute averages, overwriting provisional items."""
    work_dir = work_dir or make_scratch_path(spark, "serving-backfill")
    store = open_seeded_serving_table(spark, data_dir, f"{work_dir}/serving")
    store.upsert(
        build_serving_items(compute_window_averages(load_readings(spark, data_dir)))
    )
    return with_double_average(store.read_with_actions())


def replay_revisions_into_serving(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the revision topic into the store. Stale revisions never overwrite an item."""
    work_dir = work_dir or make_scratch_path(spark, "serving-replay")
    store = open_seeded_serving_table(spark, data_dir, f"{work_dir}/serving")
    items = written(
        build_serving_items(
            get_latest_revisions(read_input(spark, data_dir, "agg_messages"))
        )
    )
    store.upsert(filter_items_to_upsert(items, store.read(store.days_of(items))))
    return with_double_average(store.read_with_actions())
