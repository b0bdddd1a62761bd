"""SparkSession setup and session-level helpers."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Lock
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from riskloom.sources import folders

Result = TypeVar("Result")

# Recommended for any deployment. These settings do not affect job results.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_shipped_app_ids: set[str] = set()
_ship_lock = Lock()


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings; ``settings`` override them."""
    builder = SparkSession.builder.appName("riskloom").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count to use for compute-bound stages.

    Adaptive query execution coalesces partitions by size, leaving such stages with too few tasks.
    """
    return int(spark.conf.get(_PARTITIONS_SETTING))


def create_stream_session(
    spark: SparkSession, state_partitions: int = 0, min_partitions: int = 1
) -> SparkSession:
    """Clone the session for one streaming query, isolating its configuration from other jobs.

    :param state_partitions: number of state store partitions. Spark commits each one in every
        micro-batch, and the count is fixed for the lifetime of a checkpoint. If 0, defaults to the
        shuffle partition count when explicitly set, and otherwise to the number of task slots.
    :param min_partitions: lower bound on the default used when ``state_partitions`` is 0
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    default_partitions = int(
        spark.conf.get(_PARTITIONS_SETTING, None) or task_slots(spark)
    )
    session.conf.set(
        _PARTITIONS_SETTING, state_partitions or max(min_partitions, default_partitions)
    )
    return session


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, even if it is not installed on executors."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = Path(__file__).parent
        # A package imported from an archive has already been distributed via --py-files.
        if package_dir.is_dir():
            zip_buffer = io.BytesIO()
            with zipfile.ZipFile(zip_buffer, "w") as archive:
                for module_path in package_dir.rglob("*.py"):
                    archive.writestr(
                        str(module_path.relative_to(package_dir.parent)),
                        module_path.read_bytes(),
                    )
            zip_path = folders.join(
                folders.create_work_folder(spark, "package"), f"{uuid4().hex}.zip"
            )
            folders.write_file(spark, zip_path, zip_buffer.getvalue())
            sc.addPyFile(zip_path)
        _shipped_app_ids.add(sc.applicationId)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], max_workers: int = 8
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
