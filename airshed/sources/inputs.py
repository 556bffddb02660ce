"""Readers for the input tables, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from airshed.schemas import INPUT_TABLE_SCHEMAS
from airshed.sources.files import Folder

# Unique repartition keys for tables with JSON payloads, where parsing costs far more than a shuffle.
_JSON_TABLES = {
    "raw_messages": "msg_id",
    "agg_messages": "msg_id",
    "measurement_pages": "page_id",
}

# The typical size of a Parquet row group, the smallest unit that a scan can assign to a task.
_ROW_GROUP_BYTES = 128 << 20


def has_input(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether an input table exists."""
    return bool(Folder(spark, data_dir).names(f"{table}.parquet"))


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema, skipping schema inference."""
    df = spark.read.schema(INPUT_TABLE_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )
    return _repartition_for_parsing(df, data_dir, table)


def stream_input(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table. A micro-batch reads all pending files unless ``files_per_batch`` is set."""
    reader = spark.readStream.schema(INPUT_TABLE_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    name = f"{table}.parquet"
    # The file stream source rejects a single-file path, but accepts a glob that matches one file.
    pattern = f"{{{name}}}" if Folder(spark, data_dir).is_file(name) else name
    return _repartition_for_parsing(
        reader.parquet(f"{data_dir}/{pattern}"), data_dir, table
    )


def repartition_small_input(
    df: DataFrame, data_dir: str, table: str, key: str
) -> DataFrame:
    """Repartition by ``key`` if the table's files are too few and too small to use all cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    file_count, size_bytes = Folder(df.sparkSession, data_dir).usage(f"{table}.parquet")
    too_few_tasks = max(file_count, size_bytes / _ROW_GROUP_BYTES) < parallelism / 2
    return df.repartition(parallelism, key) if too_few_tasks else df


def _repartition_for_parsing(df: DataFrame, data_dir: str, table: str) -> DataFrame:
    key = _JSON_TABLES.get(table)
    return repartition_small_input(df, data_dir, table, key) if key else df
