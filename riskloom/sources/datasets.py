"""Parquet outputs: full overwrites, partition overwrites and upserts by key."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.sql import quoted
from riskloom.sources import folders

MAX_PARTS = 16


def overwrite_writer(frame: DataFrame) -> DataFrameWriter:
    """Return an overwrite-mode writer with Parquet dictionary encoding disabled.

    Outputs are mostly numeric measures, for which dictionary encoding only adds overhead.
    """
    return frame.write.mode("overwrite").option("parquet.enable.dictionary", "false")


def store(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite the dataset at ``path`` and read it back."""
    overwrite_writer(frame).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def read_or_build(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Return the dataset at ``path``, building it first unless an earlier run completed it."""
    if folders.is_write_complete(spark, path):
        return spark.read.parquet(path)
    return store(build(), path)


def overwrite_partitions(frame: DataFrame, path: str, partition_by: str) -> DataFrame:
    """Overwrite only the partitions present in ``frame`` and return the full table."""
    writer = overwrite_writer(frame).option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_by).parquet(path)
    return (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(path)
        .to(frame.schema.toNullable())
    )


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, as ordered by ``order_by``.

    Uses an aggregate so that partial aggregation reduces the data before the shuffle.
    """
    value_cols_sql = ", ".join(quoted(name) for name in df.columns if name not in keys)
    latest_record = F.max_by(F.expr(f"struct({value_cols_sql})"), F.struct(*order_by))
    select_exprs = (
        quoted(name) if name in keys else f"_row.{quoted(name)}" for name in df.columns
    )
    return df.groupBy(*keys).agg(latest_record.alias("_row")).selectExpr(*select_exprs)


class MultipartTable:
    """A Parquet table stored as numbered parts, so that appends do not rewrite existing data.

    A part is visible only once fully written, and reusing a part number overwrites that part, so
    retries are idempotent. After ``max_parts`` parts, the next one is a compacted snapshot of the
    whole table, which keeps reads fast. Older parts are then no longer read and can be cleaned up
    by a retention policy.
    """

    _NAME = re.compile(r"(\d+)-(changes|whole)")

    def __init__(
        self, spark: SparkSession, path: str, max_parts: int = MAX_PARTS
    ) -> None:
        self.spark = spark
        self.path = path
        self.max_parts = max_parts

    def add(
        self, df: DataFrame, part_number: int, compact: Callable[[DataFrame], DataFrame]
    ) -> None:
        previous_parts = self.live(through=part_number - 1)
        part_type = "changes"
        if len(previous_parts) >= self.max_parts:
            df = compact(
                self.spark.read.parquet(*previous_parts.values()).unionByName(df)
            )
            part_type = "whole"
        overwrite_writer(df).parquet(
            folders.join(self.path, f"{part_number:019d}-{part_type}")
        )

    def live(self, through: float = math.inf) -> dict[int, str]:
        """Return the paths of the active parts as of part ``through``, keyed by part number."""
        paths = {}
        for name in reversed(folders.list_folder(self.spark, self.path)):
            match = self._NAME.fullmatch(name)
            path = folders.join(self.path, name)
            if (
                match
                and int(match[1]) <= through
                and folders.is_write_complete(self.spark, path)
            ):
                paths[int(match[1])] = path
                if match[2] == "whole":
                    break
        return paths


class KeyedTable:
    """A merge-on-read table with one row per key.

    An upsert writes only the incoming rows, and reads deduplicate to the latest row per key.

    :param newest: ordering columns that determine the latest row for a key; by default, the most
        recently upserted row is kept
    """

    _VERSION = "_version"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        newest: Sequence[str] = (),
        max_parts: int = MAX_PARTS,
    ) -> None:
        self.keys = list(keys)
        self.newest = list(newest)
        self._parts = MultipartTable(spark, path, max_parts)

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert ``df``, which must have unique keys. Versions must be non-decreasing."""
        versioned_df = df.withColumn(self._VERSION, F.lit(version).cast("bigint"))
        self._parts.add(versioned_df, version, self._newest_rows)

    def exists(self) -> bool:
        return bool(self._parts.live())

    def read(self) -> DataFrame:
        """Read the table as of its last completed upsert."""
        paths = self._parts.live().values()
        if not paths:
            raise FileNotFoundError(f"nothing has been stored in {self._parts.path}")
        df = self._parts.spark.read.parquet(*paths)
        return (df if len(paths) == 1 else self._newest_rows(df)).drop(self._VERSION)

    def _newest_rows(self, df: DataFrame) -> DataFrame:
        return get_latest_records(df, self.keys, [*self.newest, self._VERSION])
