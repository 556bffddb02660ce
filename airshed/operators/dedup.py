"""Deduplicate rows by key.

Spark applies a row-number limit both before and after the shuffle. Each task therefore
deduplicates locally first and shuffles one row per key, regardless of the number of duplicates.
On rows with string columns this is nearly twice as fast as ``min_by``.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# At a few hundred bytes each, this many rows sort without spilling and produce a well-sized file.
ROWS_PER_TASK = 1_000_000

# Keys are counted by hash bucket, so the collected counts stay small at any key cardinality.
_NUM_BUCKETS = 1 << 14


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key by ``order_by``, which must not tie. Null keys compare equal."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_turn", row_number).filter(F.col("_turn") == 1).drop("_turn")


def get_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``, treating nulls as the lowest values."""
    return get_first_per_key(df, keys, [F.desc(name) for name in order_by])


def get_sorted_first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return the result of ``get_first_per_key``, range-partitioned and sorted by key.

    A single shuffle co-locates duplicates and builds the ranges, but Spark does no map-side
    deduplication before it. Keys are therefore counted first, and skewed keys that would overload
    a task are deduplicated separately.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_NUM_BUCKETS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    total_rows = sum(bucket_sizes.values())
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(num_cores, math.ceil(total_rows / rows_per_task))
    if skewed_buckets := [
        idx
        for idx, size in bucket_sizes.items()
        if size > math.ceil(total_rows / num_partitions)
    ]:
        is_skewed = bucket.isin(skewed_buckets)
        df = df.filter(~is_skewed).unionByName(
            get_first_per_key(df.filter(is_skewed), keys, order_by)
        )
    return get_first_per_key(
        df.repartitionByRange(num_partitions, *keys), keys, order_by
    )
