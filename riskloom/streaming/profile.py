"""Streaming histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from riskloom.functions.numeric import is_finite
from riskloom.sources.datasets import KeyedTable
from riskloom.sources.folders import join, create_work_folder
from riskloom.sources.replay import Replay


def binned_means(
    rows: DataFrame, x: str, y: str, width: float, by: Sequence[str]
) -> DataFrame:
    """Compute ``n_rows``, plus ``n_values`` and ``mean`` of finite ``y``, per group and ``x`` bin.

    Bins have a fixed width because a stream's range is not known in advance. ``bin_lo`` is each
    bin's lower bound.
    """
    # ``floor`` would return a BIGINT, which cannot hold the largest doubles.
    scaled_x = F.col(x) / width
    bin_index = F.rint(scaled_x) - (F.rint(scaled_x) > scaled_x).cast("int")
    finite_y = F.when(is_finite(y), F.col(y))
    return (
        rows.filter(is_finite(x))
        .groupBy(*by, (bin_index * width).alias("bin_lo"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count(finite_y).alias("n_values"),
            F.avg(finite_y).alias("mean"),
        )
    )


def stream_bill_profile(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    width: float = 5.0,
    state_partitions: int = 0,
) -> DataFrame:
    """Maintain a histogram of bill totals, with the mean tip per bin, for each smoker category."""
    workdir = workdir or create_work_folder(spark, "stream-bills")
    table = KeyedTable(spark, join(workdir, "bill_profile"), ["smoker", "bin_lo"])

    def build_writer(bills_df: DataFrame) -> DataStreamWriter:
        profile_df = binned_means(bills_df, "total_bill", "tip", width, ["smoker"])
        renamed_df = profile_df.withColumnsRenamed(
            {"n_values": "n_tips", "mean": "mean_tip"}
        )
        return renamed_df.writeStream.outputMode("update").foreachBatch(table.upsert)

    Replay(spark, data_dir, "bills", workdir, state_partitions).run(build_writer)
    return table.read()
