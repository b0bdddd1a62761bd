"""Helpers shared by the tests."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Mapping
from functools import partial
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskloom.session import run_concurrently


def data_dir(scale: str) -> str:
    """The folder of the supplied tables at one scale, such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_sql(sql: str, folder: str | None = None, **frames: pa.Table) -> pa.Table:
    """Run DuckDB SQL over the tables in ``folder`` and over the given Arrow tables."""
    with duckdb.connect() as database:
        for path in Path(folder).glob("*.parquet") if folder else ():
            files = path / "*.parquet" if path.is_dir() else path
            database.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        for name, frame in frames.items():
            database.register(name, frame)
        return pa.table(database.sql(sql))


def collect_rows(table: pa.Table | DataFrame) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _kind(data_type: pa.DataType) -> str:
    return (
        "decimal"
        if pa.types.is_decimal(data_type)
        else str(data_type).removeprefix("large_")
    )


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by the exact columns first, so that rounding noise cannot reorder the rows."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by(
        [(f.name, "ascending") for f in fields if not pa.types.is_nested(f.type)]
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected


def assert_same_table(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """The same columns, types and rows, in any row order; doubles may differ by rounding."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert list(map(_kind, actual.schema.types)) == list(
        map(_kind, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for found, wanted in zip(
        collect_rows(_sort_table(actual)), collect_rows(_sort_table(expected))
    ):
        if found != wanted:
            cells = zip(actual.column_names, found, wanted)
            differences = {
                name: (a, b) for name, a, b in cells if not _values_match(a, b)
            }
            assert not differences, f"row {found[:4]} differs: {differences}"


def assert_matches_sql(actual: DataFrame, sql: str, folder: str) -> None:
    assert_same_table(actual, run_sql(sql, folder))


def assert_all_match_sql(
    spark: SparkSession, jobs: Mapping[Callable, str], folder: str
) -> None:
    """Run the jobs side by side in one session, and compare each with its SQL."""

    def check(job: Callable) -> None:
        try:
            assert_matches_sql(job(spark, folder), jobs[job], folder)
        except Exception as error:
            error.add_note(f"in {job.__name__}")
            raise

    run_concurrently(spark, [partial(check, job) for job in jobs])


def get_file_mtimes(folder: str | Path) -> dict[str, int]:
    """Every file below a folder, with the time it was last written."""
    return {
        str(p): p.stat().st_mtime_ns for p in Path(folder).rglob("*") if p.is_file()
    }


def brute_force_auc(scores, labels) -> float:
    """The AUC by looking at every (positive, negative) pair; other labels are ignored."""
    scores = np.asarray(scores, float)
    labels = np.asarray(labels, float)
    usable = np.isfinite(scores)
    gaps = scores[usable & (labels == 1), None] - scores[usable & (labels == 0)]
    return float((np.sign(gaps).mean() + 1) / 2)


def get_physical_plan(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(frame: DataFrame, field: str) -> int:
    """How many rows that hold ``field``, at any depth, were shuffled to collect ``frame``."""

    def rows(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return rows(node.plan())
        below = sum(
            rows(node.children().apply(n)) for n in range(node.children().size())
        )
        if node.nodeName() == "Exchange" and f'"{field}"' in node.schema().json():
            return below + node.metrics().apply("shuffleRecordsWritten").value()
        return below

    return rows(frame._jdf.queryExecution().executedPlan())
