"""Parquet tables with atomic, replay-safe writes.

Each write goes to its own versioned directory and is committed only once Spark writes the
``_SUCCESS`` marker there, so a job that fails midway leaves the table unchanged. Files are never
overwritten or deleted, so a previously read DataFrame stays valid while the table changes.
Concurrent writers are not supported.

A directory's name records which earlier commits it supersedes. Active commits are found by
following those names back from the latest, so superseded directories are never listed or read again.
"""

import math
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airshed.functions.columns import all_of
from airshed.operators.dedup import get_last_per_key
from airshed.session import using_settings
from airshed.sources.files import Folder

# Commit types: newly added rows, or a merged result that supersedes earlier commits.
ADDED, MERGED = "added", "merged"

# Compacting this many commits of the same tier at once keeps write amplification logarithmic.
COMPACTION_INTERVAL = 8

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_DAY, _REMOVED = "_day", "_removed"


def use_parquet_write_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Write ``TIMESTAMP_MICROS``, since Spark's default lacks statistics for predicate pushdown."""
    return using_settings(
        spark, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
    )


class Batch(NamedTuple):
    """A micro-batch's streaming query ID, batch number and checkpoint directory."""

    query_id: str
    number: int
    checkpoint: str | None = None


def append_files(df: DataFrame, path: str, batch: Batch) -> None:
    """Append a batch exactly once to a plain Parquet directory that others may read and write.

    The batch is staged in a hidden subdirectory, and its files are then moved into ``path``. A
    replay moves only the files that are still staged.
    """
    spark = df.sparkSession
    staging_dir = f"_batches/{batch.query_id}.{batch.number}"
    table_folder = Folder(spark, path)
    staging_folder = Folder(spark, f"{path}/{staging_dir}")
    if table_folder.is_file(".") or table_folder.names("_spark_metadata"):
        raise ValueError(
            f"{path} must be a folder, and have no _spark_metadata that hides files."
        )
    if not staging_folder.completed_writes():
        with use_parquet_write_conf(spark):
            df.write.options(**_SUCCESS_MARKER_OPTIONS).parquet(
                f"{staging_folder.path}/{uuid.uuid4().hex}"
            )
    attempt_dir = f"{staging_dir}/{staging_folder.completed_writes()[0]}"
    for name in table_folder.names(f"{attempt_dir}/part-*"):
        table_folder.rename(f"{attempt_dir}/{name}", name)


class _Commit(NamedTuple):
    """A committed directory that covers versions ``first`` through ``number``, inclusive."""

    folder: str
    first: int
    number: int
    batch: Batch | None


class Table:
    """A table that supports appends and full overwrites. It reads as empty until first written.

    ``day`` is an optional integer expression to partition writes by, which lets reads prune
    partitions. If the table is read after every write, set ``merge_every`` to the number of
    commits to compact at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_every: int | None = None,
        day: Column | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.columns = StructType.fromDDL(schema).names
        self._file_schema = schema
        self._folder = Folder(spark, path)
        self._merge_every = merge_every
        self._partitions = {} if day is None else {_DAY: F.coalesce(day, F.lit(0))}
        self._known_writes = 0

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._count_writes() > 0

    def read(self, days: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given day partitions."""
        return self._rows(self._folders_by_day(self._current_writes(), days))

    def days_of(self, df: DataFrame) -> set[int]:
        """Return the day partitions that the rows of ``df`` belong to."""
        return {
            day for (day,) in df.select(self._partitions[_DAY]).distinct().collect()
        }

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append ``df``, unless ``batch`` is already committed."""
        self._add(df.select(self.columns), batch)

    def replace(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite the table, once per batch. ``df`` may be derived from the table itself."""
        if not self.holds(batch):
            self._write(df.select(self.columns), batch, first=0)

    def start_from(self, df: DataFrame) -> None:
        """Seed the table with ``df`` if it does not exist yet."""
        if not self.exists():
            self.replace(df)

    def _rows(self, paths_by_day: dict[int, list[str]]) -> DataFrame:
        return self._merged(paths_by_day)

    def _merged(self, paths_by_day: dict[int, list[str]]) -> DataFrame:
        return self._scan([path for paths in paths_by_day.values() for path in paths])

    def _order(self) -> list[str]:
        return self.columns

    def _add(self, df: DataFrame, batch: Batch | None) -> None:
        if self.holds(batch):
            return
        while commits_to_compact := self._writes_to_merge():
            compacted = self._merged(self._folders_by_day(commits_to_compact))
            self._write(
                compacted, first=commits_to_compact[0].first, order=self._order()
            )
        self._write(df, batch)

    def _writes_to_merge(self) -> list[_Commit]:
        """Return the latest commits if enough share a compaction tier, excluding the base commit."""
        if not self._merge_every:
            return []
        candidates = [
            commit
            for commit in islice(self._backwards(), self._merge_every)
            if commit.first
        ]
        tiers = {
            int(math.log(commit.number - commit.first + 1, self._merge_every))
            for commit in candidates
        }
        return (
            candidates[::-1]
            if len(candidates) == self._merge_every and len(tiers) == 1
            else []
        )

    def _write(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        first: int | None = None,
        order: Sequence[str] = (),
    ) -> None:
        version = self._count_writes()
        commit_prefix = f"{ADDED}.{version}" if first is None else f"{MERGED}.{first}"
        batch_tag = f"{batch.query_id}.{batch.number}" if batch else "."
        df = df.withColumns(self._partitions)
        if order:
            df = df.orderBy(*self._partitions, *order)
        with use_parquet_write_conf(df.sparkSession):
            df.write.options(**_SUCCESS_MARKER_OPTIONS).partitionBy(
                *self._partitions
            ).parquet(
                f"{self.path}/{version:010}/{commit_prefix}.{batch_tag}.{uuid.uuid4().hex}"
            )

    def holds(self, batch: Batch | None) -> bool:
        """Return whether ``batch`` is already committed, in which case replaying it is a no-op."""
        if batch is None:
            return False
        batches = (
            self._find(version).batch
            for version in reversed(range(self._count_writes()))
        )
        latest_batch = next(
            (b for b in batches if b and b.query_id == batch.query_id), None
        )
        return latest_batch is not None and latest_batch.number >= batch.number

    def _find(self, version: int) -> _Commit | None:
        for name in self._folder.completed_writes(f"{version:010}"):
            _, first_version, query_id, batch_number, _ = name.split(".")
            batch = Batch(query_id, int(batch_number)) if query_id else None
            return _Commit(f"{version:010}/{name}", int(first_version), version, batch)
        return None

    def _count_writes(self) -> int:
        """Count commits by exponential search, which relies on versions being contiguous."""
        step = 1
        while step:
            if self._find(self._known_writes + step - 1):
                self._known_writes, step = self._known_writes + step, 2 * step
            else:
                step //= 2
        return self._known_writes

    def _backwards(self) -> Iterator[_Commit]:
        end = self._count_writes()
        while end:
            yield (commit := self._find(end - 1))
            end = commit.first

    def _current_writes(self) -> list[_Commit]:
        return list(self._backwards())[::-1]

    def _folders_by_day(
        self, commits: Sequence[_Commit], days: Collection[int] | None = None
    ) -> dict[int, list[str]]:
        """Group data paths by day partition, oldest first. Unpartitioned tables use day 0."""
        paths_by_day = defaultdict(list)
        for commit in commits:
            partition_dirs = (
                self._folder.names(f"{commit.folder}/{_DAY}=*")
                if self._partitions
                else [""]
            )
            for partition_dir in partition_dirs:
                day = int(partition_dir.partition("=")[2] or 0)
                if days is None or day in days:
                    paths_by_day[day].append(
                        f"{self.path}/{commit.folder}/{partition_dir}"
                    )
        return dict(paths_by_day)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        df = self.spark.read.schema(self._file_schema).parquet(*paths)
        # An explicit limit(0) lets the optimizer prune joins and unions with an empty relation.
        return df if paths else df.limit(0)


class KeyedTable(Table):
    """A merge-on-read table with one row per null-safe key. ``day`` must be derived from the keys.

    An upsert writes only the changed rows, so its cost is independent of the table size. Reads
    apply each partition's changes to its base files; partitions without changes are simply scanned.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge_every: int | None = COMPACTION_INTERVAL,
        day: Column | None = None,
    ):
        super().__init__(spark, path, schema, merge_every, day)
        self.keys = list(keys)
        self._file_schema = f"{schema}, {_REMOVED} BOOLEAN"

    def upsert(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        instead_of: DataFrame | None = None,
    ) -> None:
        """Insert or replace whole rows. Keys must be unique within ``df``.

        Keys in ``instead_of`` are deleted in the same commit, unless they also appear in ``df``.
        """
        changes = df.select(self.columns)
        if instead_of is not None:
            deleted_keys = self._without(instead_of.select(self.keys), changes)
            changes = changes.unionByName(
                deleted_keys.withColumn(_REMOVED, F.lit(True)), allowMissingColumns=True
            )
        self._add(changes, batch)

    def compact(self) -> None:
        """Rewrite the table as one commit, sorted by key so that key filters can skip files."""
        self._write(self.read(), first=0, order=self.keys)

    def read_with_actions(self) -> DataFrame:
        """Read the current snapshot with the last upsert's ``action``: inserted, replaced or kept.

        Only partitions that have both existing rows and changes are joined.
        """
        commits = self._current_writes()
        previous_paths = self._folders_by_day(commits[:-1])
        latest_paths = self._folders_by_day(commits[-1:])
        affected_paths = {
            day: previous_paths.pop(day)
            for day in latest_paths
            if day in previous_paths
        }
        change_paths = {day: latest_paths.pop(day) for day in affected_paths}
        row_struct = F.struct(*self.columns)
        existing = self._rows(affected_paths).select(row_struct.alias("old"))
        changes = self._merged(change_paths).select(row_struct.alias("new"), _REMOVED)
        join_condition = all_of(
            F.col("old")[key].eqNullSafe(F.col("new")[key]) for key in self.keys
        )
        action = (
            F.when(F.col("new").isNull(), "kept")
            .when(F.col("old").isNull(), "inserted")
            .otherwise("replaced")
        )
        return (
            existing.join(changes, join_condition, "full")
            .filter(F.col(_REMOVED).isNull())
            .select(F.coalesce("new", "old").alias("row"), action.alias("action"))
            .select("row.*", "action")
            .unionByName(self._rows(previous_paths).withColumn("action", F.lit("kept")))
            .unionByName(
                self._rows(latest_paths).withColumn("action", F.lit("inserted"))
            )
        )

    def _rows(self, paths_by_day: dict[int, list[str]]) -> DataFrame:
        return (
            self._merged(paths_by_day)
            .filter(F.col(_REMOVED).isNull())
            .select(self.columns)
        )

    def _merged(self, paths_by_day: dict[int, list[str]]) -> DataFrame:
        """Return the latest row for each key, including tombstones."""
        base_only = self._scan(
            [paths[0] for paths in paths_by_day.values() if len(paths) == 1]
        )
        changed_partitions = [
            paths for paths in paths_by_day.values() if len(paths) > 1
        ]
        if not changed_partitions:
            return base_only
        changes = self._scan(
            [path for paths in changed_partitions for path in paths[1:]]
        )
        if any(len(paths) > 2 for paths in changed_partitions):
            version = F.regexp_extract(
                "_metadata.file_path", rf"/(\d+)/(?:{ADDED}|{MERGED})\.", 1
            )
            versioned_changes = changes.withColumn("_write", version)
            changes = get_last_per_key(versioned_changes, self.keys, ["_write"]).drop(
                "_write"
            )
        unchanged = self._without(
            self._scan([paths[0] for paths in changed_partitions]), changes
        )
        return base_only.unionByName(unchanged).unionByName(changes)

    def _order(self) -> list[str]:
        return self.keys

    def _without(self, df: DataFrame, excluded_df: DataFrame) -> DataFrame:
        excluded_keys = excluded_df.select(F.struct(*self.keys).alias("_key"))
        return df.join(
            excluded_keys, F.struct(*self.keys) == F.col("_key"), "left_anti"
        )
