from __future__ import annotations

from collections.abc import Iterator
from threading import Event, Thread

import pytest
from pyspark.sql import SparkSession

from riskloom.operators import joins
from riskloom.session import get_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import data_dir

SHUFFLE_LOSSES = 25


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.stage.maxConsecutiveAttempts": "30",
        "spark.driver.memory": "6g",
        # The tests run many short queries, which the JVM's optimising JIT compiler only slows down.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def supplied() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force the large-table code paths: many partitions, no broadcast joins, salted hot keys."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "PROBE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "ROWS_PER_SHARE", 20)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by repeatedly dropping shuffle output."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = Event()

    def drop_shuffle_output() -> None:
        for _ in range(SHUFFLE_LOSSES):
            if stop_event.wait(0.5):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    fault_injector = Thread(target=drop_shuffle_output)
    fault_injector.start()
    yield
    stop_event.set()
    fault_injector.join()


@pytest.fixture(params=["supplied", "awkward"])
def tables(request: pytest.FixtureRequest) -> str:
    """Parametrize over the supplied tables and the edge-case tables with large-table code paths."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)
