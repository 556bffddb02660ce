"""Readers for landed API responses: one JSON file each, named by a monotonically increasing ID.

::

    parameters/1.json
    locations/2.json
    sensors/location_id=701/3.json
    measurements/sensor_id=7001/4.json

A response does not include the requested ID, so it is encoded in the partition directory.

High-volume fetchers write JSON Lines bundles instead, such as ``sensors-bundles/any-name.json``.
Each line has ``page_id``, ``page_no``, ``fetched_at``, the requested ID, and ``body`` as a string.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.sources.files import Folder

BUNDLE_DIR_SUFFIX = "-bundles"

# The schema for each kind of response: its body and its partition column, if any.
PAGE_KINDS = {
    "parameters": "body STRING",
    "locations": "body STRING",
    "sensors": "body STRING, location_id BIGINT",
    "measurements": "body STRING, sensor_id BIGINT",
}


def read_pages(spark: SparkSession, landing_dir: str, kind: str) -> DataFrame:
    """Read all responses of one kind, each with its ``page_id``, ``fetched_at`` and ``body``."""
    return _load_page_files(spark.read, landing_dir, kind)


def stream_pages(spark: SparkSession, landing_dir: str, kind: str) -> DataFrame:
    """Stream responses of one kind as they land. Files must be moved into place atomically."""
    return _load_page_files(spark.readStream, landing_dir, kind)


def iter_landing_streams(
    spark: SparkSession, landing_dir: str
) -> Iterator[tuple[str, str, DataFrame]]:
    """Yield the directory name, kind and page stream for each response or bundle directory."""
    for dir_name in Folder(spark, landing_dir).names("*"):
        kind = dir_name.removesuffix(BUNDLE_DIR_SUFFIX)
        if dir_name in PAGE_KINDS:
            yield dir_name, kind, stream_pages(spark, landing_dir, kind)
        elif kind in PAGE_KINDS:
            schema = (
                f"page_id BIGINT, page_no INT, fetched_at TIMESTAMP, {PAGE_KINDS[kind]}"
            )
            yield dir_name, kind, spark.readStream.schema(schema).json(
                f"{landing_dir}/{dir_name}"
            )


def _load_page_files(reader, landing_dir: str, kind: str) -> DataFrame:
    raw_pages = reader.schema(PAGE_KINDS[kind]).text(
        f"{landing_dir}/{kind}", wholetext=True, pathGlobFilter="[0-9]*.json"
    )
    page_no = F.coalesce(
        F.get_json_object("body", "$.meta.page").try_cast("int"), F.lit(1)
    )
    return raw_pages.select(
        F.regexp_extract("_metadata.file_name", r"^\d+", 0)
        .cast("long")
        .alias("page_id"),
        page_no.alias("page_no"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        "*",
    )
