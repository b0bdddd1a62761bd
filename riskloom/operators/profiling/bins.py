"""Univariate, per-category, 2-D and pairwise histograms."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from riskloom.functions.numeric import bin_edge, bin_index, is_finite
from riskloom.operators.profiling.columns import (
    column_pairs,
    name_pairs,
    pair_statistics,
)
from riskloom.operators.profiling.quantiles import quantiles
from riskloom.sources.tables import create_local_df

MAX_BINS = 50


class BinAxis:
    """Equal-width bins over a known range of one column."""

    def __init__(
        self, column: str, lo: float | None, hi: float | None, bins: int
    ) -> None:
        self.lo, self.hi = (F.lit(bound).cast("double") for bound in (lo, hi))
        self.bins = bins
        self.number = bin_index(F.col(column).cast("double"), self.lo, self.hi, bins)

    def edge(self, index: Column) -> Column:
        return bin_edge(index, self.lo, self.hi, self.bins)


def _compute_bin_axes(
    df: DataFrame, columns: Sequence[str], bins: int
) -> list[BinAxis]:
    """Build a ``BinAxis`` over the finite values of each column in a single scan."""
    finite_values = [
        F.when(is_finite(column), F.col(column).cast("double")) for column in columns
    ]
    ranges = df.agg(
        *[F.array(F.min(value), F.max(value)) for value in finite_values]
    ).first()
    return [BinAxis(column, lo, hi, bins) for column, (lo, hi) in zip(columns, ranges)]


def _freedman_diaconis_bins(stats: Row) -> int:
    """Return the capped bin count for width ``2 * IQR / n^(1/3)``; use ``sqrt(n)`` if IQR is 0."""
    width = 2 * (stats.q3 - stats.q1) / stats.n_rows ** (1 / 3)
    bin_count = (stats.hi - stats.lo) / width if width else math.isqrt(stats.n_rows)
    return math.ceil(min(bin_count, MAX_BINS))


def histogram(df: DataFrame, value_col: str, bins: int | None = None) -> DataFrame:
    """Return the edges, ``n_rows`` and ``density`` of every bin, including empty bins.

    If ``bins`` is omitted, it is estimated from the data. A constant column yields a single bin
    with null density.
    """
    spark = df.sparkSession
    finite_df = df.filter(is_finite(value_col))
    if bins is None:
        stats = quantiles(
            finite_df, value_col, {"lo": 0, "q1": 0.25, "q3": 0.75, "hi": 1}
        ).first()
    else:
        range_aggs = F.min(value_col).alias("lo"), F.max(value_col).alias("hi")
        stats = (
            finite_df.agg(F.count("*").alias("n_rows"), *range_aggs)
            .filter("n_rows > 0")
            .first()
        )
    if stats is None:
        stats, bins = Row(n_rows=0, lo=None, hi=None), 0
    elif stats.lo == stats.hi:
        bins = 1
    elif bins is None:
        bins = _freedman_diaconis_bins(stats)

    axis = BinAxis(value_col, stats.lo, stats.hi, max(bins, 1))
    index = F.col("bin_no")
    all_bins_df = create_local_df(
        spark, [(bin_no, 0) for bin_no in range(bins)], "bin_no INT, n INT"
    )
    area = stats.n_rows * ((axis.hi - axis.lo) / axis.bins)
    return (
        finite_df.select(axis.number.alias("bin_no"), F.lit(1).alias("n"))
        .union(all_bins_df)
        .groupBy(index)
        .agg(
            axis.edge(index).alias("bin_lo"),
            axis.edge(index + 1).alias("bin_hi"),
            F.sum("n").alias("n_rows"),
            F.try_divide(F.sum("n"), area).alias("density"),
        )
    )


def category_bins(
    df: DataFrame, value_col: str, by: Sequence[str], bins: int = MAX_BINS
) -> DataFrame:
    """Return swarm plot data: each category's count and share per non-empty bin on shared edges."""
    (axis,), index = _compute_bin_axes(df, [value_col], bins), F.col("bin_no")
    return (
        df.filter(is_finite(value_col))
        .withColumn("bin_no", axis.number)
        .groupBy(*by, index)
        .agg(
            axis.edge(index).alias("bin_lo"),
            axis.edge(index + 1).alias("bin_hi"),
            F.count("*").alias("n_rows"),
        )
        .withColumn(
            "share", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy(*by))
        )
    )


def joint_bins(
    df: DataFrame, x_col: str, y_col: str, bins: int = MAX_BINS
) -> DataFrame:
    """Return the non-empty cells of a 2-D histogram, with marginal counts and the correlation."""
    points_df = df.filter(is_finite(x_col, y_col)).select(
        F.col(x_col).alias("x"), F.col(y_col).alias("y")
    )
    stats = pair_statistics(points_df.groupBy()).first()
    x_axis = BinAxis("x", stats.x_min, stats.x_max, bins)
    y_axis = BinAxis("y", stats.y_min, stats.y_max, bins)
    return (
        points_df.groupBy(x_axis.number.alias("x_bin"), y_axis.number.alias("y_bin"))
        .agg(F.count("*").alias("n_rows"))
        .select(
            "x_bin",
            "y_bin",
            x_axis.edge(F.col("x_bin")).alias("x_lo"),
            y_axis.edge(F.col("y_bin")).alias("y_lo"),
            "n_rows",
            F.sum("n_rows").over(Window.partitionBy("x_bin")).alias("x_total"),
            F.sum("n_rows").over(Window.partitionBy("y_bin")).alias("y_total"),
            F.lit(stats.correlation).cast("double").alias("correlation"),
        )
    )


def pair_bins(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Return pair plot data: non-empty cells per column pair, with histograms on the diagonal."""
    columns = sorted(columns)
    axes = _compute_bin_axes(df, columns, bins)
    bin_indices = F.array(
        *[F.when(is_finite(name), axis.number) for name, axis in zip(columns, axes)]
    )
    cells_df = (
        column_pairs(df, bin_indices, diagonal=True)
        .dropna()
        .groupBy("x_no", "y_no", F.col("x").alias("x_bin"), F.col("y").alias("y_bin"))
        .agg(F.count("*").alias("n_rows"))
    )
    return name_pairs(cells_df, columns)
