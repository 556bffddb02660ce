"""Replay an archived topic in micro-batches that simulate a processing-time trigger."""

from collections import deque
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame

from airshed.functions.times import to_bucket_index
from airshed.schemas import MESSAGE_SCHEMA
from airshed.session import using_settings
from airshed.sources.files import Folder
from airshed.streaming.runner import RunReport, StreamJob
from airshed.workspace import make_scratch_path


def replay(
    messages: DataFrame,
    trigger_interval: timedelta,
    build_job: Callable[[DataFrame], StreamJob],
) -> RunReport:
    """Run a job without restarts, with one micro-batch per non-empty ``broker_ts`` bucket.

    Buckets are written in parallel as partitions, each with as many files as it needs. A partition
    becomes visible to the stream only after the previous batch completes.
    """
    spark = messages.sparkSession
    work_dir = make_scratch_path(spark, "replay")
    staging_dir = Folder(spark, f"{work_dir}/slots")
    bucketed = messages.withColumn(
        "waiting", to_bucket_index("broker_ts", trigger_interval)
    )
    bucketed.write.partitionBy("waiting").parquet(staging_dir.path)
    pending_buckets = deque(
        sorted(int(name.partition("=")[2]) for name in staging_dir.names("waiting=*"))
    )

    def release_next_bucket() -> None:
        if pending_buckets:
            bucket_index = pending_buckets.popleft()
            staging_dir.rename(f"waiting={bucket_index}", f"released_{bucket_index}")

    job = build_job(
        spark.readStream.schema(MESSAGE_SCHEMA).parquet(
            f"{staging_dir.path}/released_*"
        )
    )
    release_next_bucket()
    # A no-data micro-batch would make the watermark take effect one bucket early.
    with using_settings(
        spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    ):
        return job.catch_up(f"{work_dir}/checkpoint", after_batch=release_next_bucket)
