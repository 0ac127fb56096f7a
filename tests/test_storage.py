"""Test that table replacement is crash-safe and scratch directories use shared storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from giftledger.sources import files, scratch, tables
from tests.support import to_multiset, list_data_files, frame


class SimulatedCrash(Exception):
    pass


def fail_on_nth_rename(monkeypatch, n):
    """Make the ``n``-th subsequent rename fail, simulating a job killed at that point."""
    original_move, calls = files.move, []

    def failing_move(*args):
        calls.append(args)
        if len(calls) == n:
            raise SimulatedCrash
        original_move(*args)

    monkeypatch.setattr(files, "move", failing_move)


def test_replace_table_overwrites_its_source_with_new_schema(spark, folder):
    stored_df = tables.replace_table(spark.range(3), f"{folder}/t")
    tables.replace_table(stored_df.selectExpr("string(id * 2) AS text"), f"{folder}/t")
    assert to_multiset(spark.read.parquet(f"{folder}/t")) == {
        ("0",): 1,
        ("2",): 1,
        ("4",): 1,
    }
    assert len(list(Path(folder).glob("_versions/t/*/old"))) == 1


def test_failed_write_or_validation_preserves_existing_table(spark, folder):
    path = f"{folder}/t"
    tables.replace_table(spark.range(3), path)
    with pytest.raises(Exception, match="broken on purpose"):
        tables.replace_table(
            spark.range(5).filter("raise_error('broken on purpose') IS NULL"), path
        )
    with pytest.raises(SimulatedCrash), tables.staged_table(spark.range(5), path):
        raise SimulatedCrash
    assert spark.read.parquet(path).count() == 3


@pytest.mark.parametrize("move", [1, 2])
def test_crash_during_swap_preserves_existing_table(spark, folder, monkeypatch, move):
    path = f"{folder}/t"

    def increment_ids():
        tables.replace_table(
            tables.read_table(spark, path).selectExpr("id + 1 AS id"), path
        )

    tables.replace_table(spark.range(1), path)
    fail_on_nth_rename(monkeypatch, move)
    with pytest.raises(SimulatedCrash):
        increment_ids()
    assert tables.read_table(spark, path).collect() == [(0,)]
    increment_ids()
    assert spark.read.parquet(path).collect() == [(1,)]


def test_moved_table_is_not_restored_from_previous_version(spark, folder):
    for _ in range(2):
        tables.replace_table(spark.range(1), f"{folder}/t")
    files.move(spark, f"{folder}/t", f"{folder}/archived")
    assert tables.resolve_table_path(spark, f"{folder}/t") is None
    assert tables.read_or_empty(spark, f"{folder}/t", "id bigint").isEmpty()


@pytest.mark.parametrize(
    "move, expected", [(1, "old"), (2, "new"), (3, "new"), (5, "new")]
)
def test_partition_overwrite_is_atomic_after_crash_recovery(
    spark, folder, monkeypatch, move, expected
):
    path = f"{folder}/t"
    schema = "year int, value string"
    original_df = frame(spark, schema, [(year, "old") for year in (1, 2, None)])
    tables.replace_table(original_df, path, ["year"])
    unaffected_files = list_data_files(f"{path}/year=1")
    fail_on_nth_rename(monkeypatch, move)
    with pytest.raises(SimulatedCrash):
        tables.overwrite_partitions(
            frame(spark, schema, [(2, "new"), (None, "new")]), path, "year"
        )
    tables.commit_pending_partitions(spark, path)
    value_by_year = dict(tables.read_table(spark, path, schema).collect())
    assert value_by_year == {1: "old", 2: expected, None: expected}
    assert list_data_files(f"{path}/year=1") == unaffected_files


def test_temporary_folder_uses_shared_dir_and_is_removed_on_exit(spark):
    with scratch.temporary_folder(spark, "test") as temp_dir:
        assert temp_dir.startswith(scratch.get_shared_dir(spark))
        assert scratch.materialize(spark.range(2), "t", temp_dir).count() == 2
    assert not files.exists(spark, temp_dir)
    assert files.exists(spark, scratch.get_shared_dir(spark))


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch.get_shared_dir(configured_spark) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
