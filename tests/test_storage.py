"""Tests for working directories, checkpoints and persisted tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from riskloom.sources import folders
from riskloom.sources.datasets import KeyedTable, overwrite_partitions, read_or_build
from riskloom.sources.tables import create_local_df
from tests.support import get_file_mtimes, collect_rows


def make_key_value_df(spark, **values):
    return create_local_df(spark, values.items(), "key STRING, value INT")


def test_work_folder_is_created_under_configured_root(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(folders.CHECKPOINT_SETTING, str(tmp_path))
    work_dir = Path(urlparse(folders.create_work_folder(session, "test")).path)
    assert work_dir.is_dir() and work_dir.is_relative_to(tmp_path)


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=folders.CHECKPOINT_SETTING):
        folders.get_shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_rolling_checkpoint_retains_only_latest_state(spark):
    unrelated_df = folders.materialize(spark.range(3))
    root = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    initial_paths = set(root.iterdir())
    checkpoint = folders.RollingCheckpoint()
    checkpoint.advance(spark.sparkContext.range(3))
    for _ in range(3):
        checkpoint.advance(checkpoint.rdd.map(lambda x: x + 1))
    assert len(set(root.iterdir()) - initial_paths) == 1
    checkpoint.rdd.unpersist(blocking=True)
    assert checkpoint.rdd.collect() == [3, 4, 5]
    checkpoint.close()
    assert set(root.iterdir()) <= initial_paths and unrelated_df.count() == 3


def test_read_json_returns_none_for_truncated_or_missing_file(spark, tmp_path):
    folders.write_file(spark, str(tmp_path / "cut.json"), b'{"a": [1,')
    assert folders.read_json(spark, str(tmp_path / "cut.json")) is None
    assert folders.read_json(spark, str(tmp_path / "absent.json")) is None


def test_dataset_is_rebuilt_only_if_incomplete(spark, tmp_path):
    path = str(tmp_path / "step")
    read_or_build(spark, path, lambda: make_key_value_df(spark, a=1))
    assert collect_rows(
        read_or_build(spark, path, lambda: make_key_value_df(spark, a=2))
    ) == [("a", 1)]
    Path(path, "_SUCCESS").unlink()
    assert collect_rows(
        read_or_build(spark, path, lambda: make_key_value_df(spark, a=3))
    ) == [("a", 3)]


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    overwrite_partitions(make_key_value_df(spark, a=1, b=2), str(tmp_path), "key")
    result_df = overwrite_partitions(
        make_key_value_df(spark, b=3), str(tmp_path), "key"
    )
    assert sorted(collect_rows(result_df)) == [("a", 1), ("b", 3)]


def test_keyed_table_handles_retries_incomplete_writes_and_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_parts=2)
    assert not table.exists()
    table.upsert(
        create_local_df(spark, [("a", 1), (None, 1)], "key STRING, value INT"), 0
    )
    table.upsert(make_key_value_df(spark, a=None, b=2), 1)
    for _ in range(2):
        table.upsert(make_key_value_df(spark, b=3, c=3), 2)
    table.upsert(make_key_value_df(spark, c=4), 3)
    (max(tmp_path.iterdir()) / "_SUCCESS").unlink()

    stored_df = table.read()
    assert sorted(collect_rows(stored_df), key=str) == [
        ("a", None),
        ("b", 3),
        ("c", 3),
        (None, 1),
    ]
    assert all("whole" in path for path in stored_df.inputFiles())
    assert any("0-changes" in path for path in get_file_mtimes(tmp_path))
