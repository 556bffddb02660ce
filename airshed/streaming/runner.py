"""Run a streaming query, either indefinitely or until all available input is processed."""

import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airshed.functions.times import format_interval
from airshed.session import is_local, using_settings
from airshed.sources.files import Folder
from airshed.sources.tables import Batch

log = logging.getLogger(__name__)

# Defaults that the session can override. RocksDB keeps state on disk, and changelog checkpointing
# uploads only the changes on each commit.
_DEFAULT_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On local disk, Hadoop already writes checksums, and Spark's default checkpoint file manager
# spawns subprocesses to rename files.
_LOCAL_DISK_CONF = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}

# Spark rejects a stateful operator after an aggregation in update mode, because the aggregation
# may re-emit a key or emit rows behind the watermark. `first_arrivals` is such an aggregation
# but does neither.
_REQUIRED_CONF = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}

# By default Spark retains only the last 100 progress updates. A bounded run's report needs all.
_FULL_PROGRESS_HISTORY_CONF = {
    "spark.sql.streaming.numRecentProgressUpdates": str(2**31 - 1)
}


@dataclass(frozen=True)
class RunReport:
    """Metrics for a run. ``state_rows`` is the number of rows left in Spark's state stores."""

    batches: int
    late_rows: int
    state_rows: int


@dataclass(frozen=True)
class StreamJob:
    """A change stream and the handler to call for each non-empty micro-batch.

    After a failure, ``on_batch`` is called again with the same rows and the same ``Batch``.

    Spark counts late rows only after aggregating duplicates within a batch. For an exact count,
    include an extra row per input row and set ``arrivals`` to the column with its watermark time.
    """

    changes: DataFrame
    on_batch: Callable[[DataFrame, Batch], None]
    arrivals: str | None = None

    def start(
        self, checkpoint: str, trigger_interval: timedelta = timedelta(0)
    ) -> StreamingQuery:
        """Start or resume the query and leave it running. Each batch is logged."""
        return self._start(
            checkpoint,
            {"processingTime": format_interval(trigger_interval)},
            lambda late_count: None,
        )

    def catch_up(
        self, checkpoint: str, after_batch: Callable[[], None] | None = None
    ) -> RunReport:
        """Start or resume the query, process all available input, and stop.

        Any data that ``after_batch`` adds to the source is also processed.
        """
        late_counts = []

        def on_batch_complete(late_count: int) -> None:
            late_counts.append(late_count)
            if after_batch:
                after_batch()

        trigger = (
            {"processingTime": "0 seconds"} if after_batch else {"availableNow": True}
        )
        with using_settings(self.changes.sparkSession, _FULL_PROGRESS_HISTORY_CONF):
            query = self._start(checkpoint, trigger, on_batch_complete)
            await_completion = (
                query.processAllAvailable if after_batch else query.awaitTermination
            )
            try:
                await_completion()
            finally:
                query.stop()

        batch_count = dropped_by_watermark = state_rows = 0
        for progress in query.recentProgress:
            batch_count += progress.numInputRows > 0
            dropped_by_watermark += sum(
                op.numRowsDroppedByWatermark for op in progress.stateOperators
            )
            state_rows = sum(op.numRowsTotal for op in progress.stateOperators)
        late_count = sum(late_counts) if self.arrivals else dropped_by_watermark
        if late_count:
            log.warning("Dropped %d late rows in %d batches", late_count, batch_count)
        return RunReport(batch_count, late_count, state_rows)

    def _start(
        self,
        checkpoint: str,
        trigger: Mapping[str, Any],
        on_batch_complete: Callable[[int], None],
    ) -> StreamingQuery:
        spark = self.changes.sparkSession
        # Pack each row into a single struct. Otherwise the batch reports its stateful operators'
        # output ordering on columns that it no longer has, and Spark fails to persist it.
        packed = self.changes.select(F.struct("*").alias("row"))
        with using_settings(spark, _build_stream_conf(spark, checkpoint)):
            return (
                packed.writeStream.outputMode("update")
                .foreachBatch(
                    lambda batch_df, batch_id: on_batch_complete(
                        self._handle(batch_df, batch_id, checkpoint)
                    )
                )
                .option("checkpointLocation", checkpoint)
                .trigger(**trigger)
                .start()
            )

    def _handle(self, packed: DataFrame, batch_id: int, checkpoint: str) -> int:
        """Call ``on_batch`` if the micro-batch has changes, and return its late-row count."""
        spark = packed.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch = Batch(query_id, batch_id, checkpoint)
        batch_df = packed.persist().select("row.*")
        try:
            # Counting fully evaluates the stateful operators once, whatever the sinks read.
            if self.arrivals:
                event_time = F.col(self.arrivals)
                count_exprs = F.count_if(event_time.isNull()), F.count_if(
                    event_time <= get_late_event_watermark(spark, batch)
                )
                change_count, late_count = batch_df.agg(*count_exprs).first()
                log.info(
                    "Batch %d: %d changes, %d late rows",
                    batch_id,
                    change_count,
                    late_count,
                )
            else:
                change_count, late_count = batch_df.count(), 0
                log.info("Batch %d: %d changes", batch_id, change_count)
            if change_count:
                with using_settings(spark, {"spark.sql.adaptive.enabled": "true"}):
                    self.on_batch(batch_df, batch)
            return late_count
        finally:
            packed.unpersist()


def get_late_event_watermark(spark: SparkSession, batch: Batch) -> Column:
    """Return the timestamp at or before which a batch drops rows as late.

    This is the watermark at the start of the previous batch. It is read from the offset log, which
    survives a restart, unlike the query's progress history.
    """
    watermark_ms = 0
    if batch.number:
        offset_entry = Folder(spark, batch.checkpoint).text(
            f"offsets/{batch.number - 1}"
        )
        watermark_ms = json.loads(offset_entry.splitlines()[1])["batchWatermarkMs"]
    return F.timestamp_millis(F.lit(watermark_ms))


def _build_stream_conf(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    on_local_disk = Folder(spark, checkpoint).is_on_local_disk()
    defaults = _DEFAULT_CONF | (_LOCAL_DISK_CONF if on_local_disk else {})
    conf = {key: defaults[key] for key in defaults if spark.conf.get(key, None) is None}
    if is_local(spark):
        # Each partition has its own state store, so more partitions than cores only add overhead.
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_cores = spark.sparkContext.defaultParallelism
        conf["spark.sql.shuffle.partitions"] = str(min(num_partitions, num_cores))
    return conf | _REQUIRED_CONF
