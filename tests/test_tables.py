"""Tests for table storage and the shared directory for intermediate results."""

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from airshed import workspace
from airshed.session import using_settings
from airshed.sources.files import Folder
from airshed.sources.tables import Batch, KeyedTable, Table
from tests.comparing import rows

SCHEMA = "name STRING, number INT"


@pytest.fixture
def given(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA).coalesce(1)


def test_unwritten_table_is_empty(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/new", SCHEMA, ["name"])
    assert not table.exists()
    assert table.read().columns == ["name", "number"] and table.read().isEmpty()


def test_failed_write_leaves_table_unchanged(spark, tmp_path, given):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.replace(given(("a", 1)))
    with pytest.raises(Exception, match="halfway"):
        table.replace(
            given(("b", 2)).withColumn("number", F.raise_error("halfway").cast("int"))
        )
    assert rows(table.read()) == [("a", 1)]
    table.append(given(("c", 3)))
    assert rows(table.read()) == [("a", 1), ("c", 3)]


def test_files_without_success_marker_are_ignored(spark, tmp_path, given):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.append(given(("a", 1)), Batch("query", 0))
    next(tmp_path.glob("*/*/_SUCCESS")).unlink()
    assert table.read().isEmpty()
    table.append(given(("a", 1)), Batch("query", 0))
    assert rows(table.read()) == [("a", 1)]


def test_earlier_snapshot_is_readable_after_replace(spark, tmp_path, given):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.start_from(given(("a", 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("number", F.col("number") + 1))
    table.start_from(given(("ignored", 0)))
    assert (rows(snapshot_df), rows(table.read())) == ([("a", 1)], [("a", 2)])


def test_batch_replay_is_idempotent_after_compaction(spark, tmp_path, given):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"])
    table.upsert(given(("a", 1)), Batch("query", 1))
    table.upsert(given(("a", 2)), Batch("query", 10))
    table.compact()
    table.upsert(given(("a", 1)), Batch("query", 1))
    table.upsert(given(("b", 3)), Batch("another", 1))
    assert rows(table.read()) == [("a", 2), ("b", 3)]


@pytest.mark.parametrize("merge_every", [None, 2])
def test_upsert_keeps_latest_row_per_key(spark, tmp_path, given, merge_every):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"], merge_every)
    table.start_from(given(("a", 0), ("b", 0), ("c", 0), (None, 0)))
    table.upsert(
        given((None, 1), ("d", 1)), instead_of=given(("b", 0), ("c", 0), (None, 0))
    )
    table.upsert(given(("d", 2), ("b", 2)))
    table.upsert(given(("d", None), ("e", 3)))
    assert rows(table.read()) == [(None, 1), ("a", 0), ("b", 2), ("d", None), ("e", 3)]
    actions = dict(rows(table.read_with_actions(), "name", "action"))
    assert actions == {
        None: "kept",
        "a": "kept",
        "b": "kept",
        "d": "replaced",
        "e": "inserted",
    }


def test_directory_listings_and_scans_stay_bounded_after_many_upserts(
    spark, tmp_path, monkeypatch
):
    def open_table() -> KeyedTable:
        return KeyedTable(spark, str(tmp_path), SCHEMA, ["name"], merge_every=4)

    def make_row_df(number: int):
        return spark.sql(f"SELECT '{number % 7}' AS name, {number} AS number")

    for number in range(40):
        open_table().upsert(make_row_df(number), Batch("query", number))
    open_table().upsert(make_row_df(-1), Batch("query", 39))

    patterns, real_matches = set(), Folder._matches
    monkeypatch.setattr(
        Folder,
        "_matches",
        lambda self, glob: patterns.add(glob) or real_matches(self, glob),
    )
    stored_df = open_table().read()
    assert rows(stored_df, "number") == [(number,) for number in range(33, 40)]
    assert len({Path(file).parent for file in stored_df.inputFiles()}) <= 8
    assert len(patterns) <= 20 and not any(
        pattern.startswith("*") for pattern in patterns
    )


def test_single_day_upsert_joins_and_reads_only_its_partition(
    spark, tmp_path, given, monkeypatch
):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["number"], day=F.floor(F.col("number") / 10)
    )
    table.start_from(given(("old", 1), ("old", 11), ("old", 12), ("old", None)))
    changes_df = given(("new", 11), ("new", 13))
    table.upsert(changes_df)
    assert rows(table.read(table.days_of(changes_df)), "number") == [
        (11,),
        (12,),
        (13,),
    ]

    joined_files = []
    real_join = type(changes_df).join

    def join_spy(left, right, *args):
        joined_files.extend(left.inputFiles() + right.inputFiles())
        return real_join(left, right, *args)

    monkeypatch.setattr(type(changes_df), "join", join_spy)
    actions = dict(rows(table.read_with_actions(), "number", "action"))
    assert actions == {
        None: "kept",
        1: "kept",
        11: "replaced",
        12: "kept",
        13: "inserted",
    }
    assert table.read().count() == 5 and {
        Path(file).parent.name for file in joined_files
    } == {"_day=1"}


def test_changes_are_joined_only_in_partitions_with_existing_rows(
    spark, tmp_path, given
):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["number"], day=F.floor(F.col("number") / 10)
    )
    table.start_from(given(("old", 1), ("old", 11)))
    changes_df = given(("new", 11), ("new", 21))
    table.upsert(changes_df, instead_of=given(("never stored", 22)))

    df_class = type(changes_df)
    with patch.object(
        df_class, "join", autospec=True, side_effect=df_class.join
    ) as join_spy:
        result_df = table.read_with_actions()
    assert rows(result_df, "number", "action") == [
        (1, "kept"),
        (11, "replaced"),
        (21, "inserted"),
    ]
    join_inputs = (df for call in join_spy.call_args_list for df in call.args[:2])
    assert {
        Path(file).parent.name for df in join_inputs for file in df.inputFiles()
    } == {"_day=1"}


def test_actions_distinguish_null_from_empty_keys_and_preserve_duplicates(
    spark, tmp_path, given
):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["name", "number"], day=F.col("number")
    )
    assert table.read_with_actions().isEmpty()
    table.start_from(
        given((None, None), ("", 0), ("a", 1), ("a", 1), ("b", 1), ("b", 1))
    )
    table.upsert(given((None, None), (None, 0), ("a", 1), (None, 2)))
    assert rows(table.read_with_actions()) == [
        (None, None, "replaced"),
        (None, 0, "inserted"),
        (None, 2, "inserted"),
        ("", 0, "kept"),
        *[("a", 1, "replaced")] * 2,
        *[("b", 1, "kept")] * 2,
    ]
    table.upsert(given())
    assert set(rows(table.read_with_actions(), "action")) == {("kept",)}


def test_intermediate_results_use_configured_checkpoint_dir(spark, tmp_path, given):
    with using_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with using_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            files = workspace.written(given(("a", 1))).inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(workspace, "is_local", lambda spark: False)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.make_scratch_path(spark, "rows")
