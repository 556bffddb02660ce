"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Only caches live on an executor, and Spark rebuilds those, so losing one never loses a result.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from airshed.session import is_local, using_settings

# Let AQE coalesce cached plans, which otherwise keep every shuffle partition and write many small files.
_CACHE_COALESCING_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="airshed-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. An already cached DataFrame stays cached.

    Data that does not fit in executor memory spills to disk.
    """
    if rows.is_cached:
        yield rows
        return
    with using_settings(rows.sparkSession, _CACHE_COALESCING_CONF):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` so that downstream steps can reuse the result."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` by writing them to Parquet and reading them back.

    Unlike a checkpoint, the result has accurate size statistics for join planning and supports
    column pruning. Iterative algorithms use it because size estimates compound with each iteration.
    """
    spark = rows.sparkSession
    path = make_scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
