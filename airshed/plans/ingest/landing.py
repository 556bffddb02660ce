"""Jobs that load landed API responses into the input tables read by downstream jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.columns import all_not_null
from airshed.operators.catalog import (
    get_latest_locations,
    get_latest_sensors,
    location_listings,
    sensor_listings,
)
from airshed.operators.joins import join_dimension
from airshed.operators.polling import compute_page_spans
from airshed.sources.inputs import has_input, read_input, stream_input
from airshed.sources.pages import iter_landing_streams
from airshed.sources.tables import Batch, Table, append_files
from airshed.streaming.runner import StreamJob
from airshed.workspace import written

_LISTING_TABLES = {
    "locations": ("location_listings", location_listings),
    "sensors": ("sensor_listings", sensor_listings),
}


def load_landed_pages(
    spark: SparkSession, landing_dir: str, data_dir: str, work_dir: str
) -> None:
    """Append each landed response to its table exactly once; reruns are idempotent.

    Existing rows are preserved, and new listings are ordered after them. Each stored measurement
    page gets a row in ``page_spans``, which polling uses to skip fully processed pages.
    """
    for folder, kind, pages in iter_landing_streams(spark, landing_dir):
        job = StreamJob(pages, partial(_append_pages, kind=kind, data_dir=data_dir))
        job.catch_up(f"{work_dir}/loaded/{folder}")
    if has_input(spark, data_dir, "measurement_pages"):
        spans_path = f"{data_dir}/page_spans.parquet"
        page_stream = stream_input(spark, data_dir, "measurement_pages")
        job = StreamJob(
            page_stream,
            lambda pages, batch: append_files(
                compute_page_spans(pages), spans_path, batch
            ),
        )
        job.catch_up(f"{work_dir}/loaded/page_spans")


def refresh_registry(
    previous_listings: DataFrame, data_dir: str, work_dir: str
) -> DataFrame:
    """Overwrite the network-wide registry after a load, and report what has changed.

    Returns each sensor with its location's details, the sensor and location listing counts, and its
    ``change`` relative to ``previous_listings``: ``new``, ``moved`` or ``same``.
    """
    spark = previous_listings.sparkSession
    previous_sensors = get_latest_sensors(previous_listings)
    sensors = read_input(spark, data_dir, "sensor_listings")
    locations = read_input(spark, data_dir, "location_listings")
    registry = Table(
        spark, f"{work_dir}/network", "sensor_id BIGINT, location_id BIGINT"
    )
    registry.replace(get_latest_sensors(sensors))

    def count_listings(listings: DataFrame, entity: str) -> DataFrame:
        return listings.groupBy(f"{entity}_id").agg(
            F.count("*").alias(f"{entity}_rows")
        )

    previous_locations = previous_sensors.select(
        "sensor_id", F.struct("location_id").alias("previous")
    )
    sensors_with_previous = registry.read().join(
        previous_locations, "sensor_id", "left"
    )
    sensors_with_counts = sensors_with_previous.join(
        count_listings(sensors, "sensor"), "sensor_id"
    )
    location_details = get_latest_locations(locations).join(
        count_listings(locations, "location"), "location_id"
    )
    is_same_location = F.col("location_id").eqNullSafe(F.col("previous.location_id"))
    change_type = (
        F.when(~all_not_null("previous"), "new")
        .when(is_same_location, "same")
        .otherwise("moved")
    )
    return join_dimension(
        sensors_with_counts, written(location_details), ["location_id"], ["sensor_id"]
    ).select(
        "sensor_id",
        "location_id",
        F.col("previous.location_id").alias("previous_location_id"),
        change_type.alias("change"),
        "sensor_rows",
        F.coalesce("location_rows", F.lit(0)).alias("location_rows"),
        F.col("name").alias("location_name"),
        *("country", "provider", "is_monitor", "lat", "lon", "parameter_ids"),
    )


def _append_pages(pages: DataFrame, batch: Batch, kind: str, data_dir: str) -> None:
    if kind == "parameters":
        table_name = "parameter_pages"
        rows = pages.select(F.col("page_id").alias("page_no"), "body")
    elif kind == "measurements":
        table_name = "measurement_pages"
        rows = pages.select("page_id", "sensor_id", "page_no", "fetched_at", "body")
    else:
        table_name, decode = _LISTING_TABLES[kind]
        rows = _offset_listing_numbers(decode(pages), data_dir, table_name)
    append_files(rows, f"{data_dir}/{table_name}.parquet", batch)


def _offset_listing_numbers(
    listings: DataFrame, data_dir: str, table_name: str
) -> DataFrame:
    """Offset new listing ids so that they exceed all stored ids, preserving their order."""
    spark = listings.sparkSession
    if not has_input(spark, data_dir, table_name):
        return listings
    max_stored_id = (
        read_input(spark, data_dir, table_name).agg(F.max("listing_id")).first()[0]
    )
    min_new_id = listings.agg(F.min("listing_id")).first()[0]
    if max_stored_id is None or min_new_id is None or max_stored_id < min_new_id:
        return listings
    return listings.withColumn(
        "listing_id", F.col("listing_id") + (max_stored_id + 1 - min_new_id)
    )
