"""File system utilities and checkpoint management for the cluster's shared storage."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def join(folder: str, *parts: str) -> str:
    """Join path parts; works for URIs as well as plain paths."""
    return "/".join([str(folder).rstrip("/"), *parts])


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def is_write_complete(spark: SparkSession, dataset_path: str) -> bool:
    """Return whether ``dataset_path`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, join(dataset_path, "_SUCCESS"))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, or an empty list if the folder does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    write_file(spark, path, json.dumps(document).encode())


def read_json(spark: SparkSession, path: str) -> Any | None:
    """Read a small JSON file. Return ``None`` if it is missing or invalid, e.g. partially written."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def record_or_verify_settings(
    spark: SparkSession, path: str, settings: dict[str, Any]
) -> None:
    """Save ``settings`` to ``path`` on first use; raise if they differ on a later call."""
    recorded = read_json(spark, path)
    if recorded is None:
        write_json(spark, path, settings)
    elif changed := [
        key for key in recorded | settings if recorded.get(key) != settings.get(key)
    ]:
        raise ValueError(f"{path} records other settings for {', '.join(changed)}")


def get_shared_root(spark: SparkSession) -> str:
    """Return the folder shared by all cluster nodes, from ``spark.checkpoint.dir``.

    The setting is optional only for local sessions, which fall back to a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="riskloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def create_work_folder(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named folder under the shared root and return its qualified path."""
    path = join(get_shared_root(spark), "riskloom", f"{prefix}-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def materialize(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once into a reliable checkpoint, so all readers see the same rows."""
    get_shared_root(frame.sparkSession)
    return frame.checkpoint()


def materialize_with_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``frame``, collecting its row count (``rows``) and ``aggregates`` in the same pass."""
    observation = Observation()
    metrics = [column.alias(name) for name, column in aggregates.items()]
    return (
        materialize(frame.observe(observation, F.count("*").alias("rows"), *metrics)),
        observation.get,
    )


class RollingCheckpoint:
    """The state of an iterative job, checkpointed to survive executor loss and cached for speed.

    Only the latest state is retained. Only checkpoints created by this instance are deleted.
    """

    def __init__(self) -> None:
        self.rdd: RDD | None = None

    def advance(self, rdd: RDD) -> None:
        """Checkpoint ``rdd`` as the new state. It may be derived from the current state."""
        with self.advancing(rdd):
            rdd.count()

    @contextmanager
    def advancing(self, rdd: RDD) -> Iterator[None]:
        """Like ``advance``, but the block's first action on the new state triggers the checkpoint.

        The previous state stays readable until the block exits, and is restored on error.
        """
        get_shared_root(SparkSession.active())
        rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER).checkpoint()
        stale_rdd, self.rdd = self.rdd, rdd
        try:
            yield
            if not rdd.isCheckpointed():
                rdd.count()
        except BaseException:
            stale_rdd, self.rdd = rdd, stale_rdd
            raise
        finally:
            self._release(stale_rdd)

    def close(self) -> None:
        self._release(self.rdd)
        self.rdd = None

    @staticmethod
    def _release(rdd: RDD | None) -> None:
        if rdd is None:
            return
        rdd.unpersist()
        if checkpoint_path := rdd.getCheckpointFile():
            fs, hadoop_path = _resolve_hadoop_path(
                SparkSession.active(), checkpoint_path
            )
            fs.delete(hadoop_path, True)
