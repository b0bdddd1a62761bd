"""Ranking, running totals and top-k operators that avoid skew on large groups.

A window partitioned by a group key sorts each group in a single task. These operators instead
range-partition the table into slices of roughly equal size, compute within each slice, and
combine the results using small per-slice aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.joins import join_null_safe, join_lookup
from riskloom.session import get_shuffle_partitions
from riskloom.sources.folders import materialize

SLICE_COL = "_slice"
# Number of salt values each group is spread over in the first stage of top-k.
TOP_K_FAN_IN = 256

SortOrder = Sequence[Column | str]


def add_range_slices(df: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition by ``order`` and add the partition ID, non-decreasing, as ``SLICE_COL``.

    Range boundaries are resampled on every action, so ``materialize`` the result before reusing it.
    """
    return df.repartitionByRange(*order).withColumn(SLICE_COL, F.spark_partition_id())


def add_row_numbers(
    df: DataFrame,
    order: SortOrder,
    by: Sequence[str] = (),
    *,
    name: str = "rank_no",
    total: str | None = None,
) -> DataFrame:
    """Add 1-based row numbers within each group, sorted by ``order``, using a single shuffle.

    :param total: optional name of an additional column holding the group's row count
    """
    sorted_df = materialize(
        df.repartitionByRange(*by, *order)
        .sortWithinPartitions(*by, *order)
        .withColumns(
            {
                SLICE_COL: F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    group_window = Window.partitionBy(*by)
    rows_before = F.sum("_rows").over(group_window.orderBy(SLICE_COL)) - F.col("_rows")
    offsets_df = (
        sorted_df.groupBy(SLICE_COL, *by)
        .agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
        .select(
            SLICE_COL,
            *by,
            (rows_before - F.col("_first") + 1).alias("_shift"),
            *([F.sum("_rows").over(group_window).alias(total)] if total else []),
        )
    )
    max_lookup_rows = None if by else get_shuffle_partitions(df.sparkSession)
    return (
        join_lookup(
            sorted_df, offsets_df, [SLICE_COL, *by], lookup_rows=max_lookup_rows
        )
        .withColumn(name, F.expr("_place + _shift"))
        .drop(SLICE_COL, "_place", "_shift")
    )


def add_running_totals(
    sliced_df: DataFrame,
    order: SortOrder,
    weight_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add cumulative sums of the weight columns by ``order``, which must be unique within a group.

    For a weight column ``w``, ``w_through`` is the cumulative sum including the current row, and
    ``w_total`` is the group total.

    :param sliced_df: materialized output of ``add_range_slices`` over ``by`` and then ``order``
    """
    group_window = Window.partitionBy(*by)
    slice_window = Window.partitionBy(SLICE_COL, *by)
    running_window = slice_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offset_exprs, total_exprs = {}, {}
    for weight_col in weight_cols:
        slice_total = F.col(weight_col)
        weight_sum = F.sum(weight_col)
        preceding_col = f"_{weight_col}_before"
        other_slices_col = f"_{weight_col}_elsewhere"
        offset_exprs[preceding_col] = (
            weight_sum.over(group_window.orderBy(SLICE_COL)) - slice_total
        )
        offset_exprs[other_slices_col] = weight_sum.over(group_window) - slice_total
        total_exprs[f"{weight_col}_through"] = weight_sum.over(
            running_window
        ) + F.zeroifnull(preceding_col)
        total_exprs[f"{weight_col}_total"] = weight_sum.over(
            slice_window
        ) + F.zeroifnull(other_slices_col)
    # Only a slice's first and last groups can span slices, so this has at most two rows per slice.
    offsets_df = (
        sliced_df.groupBy(SLICE_COL, *by)
        .agg(*[F.sum(weight_col).alias(weight_col) for weight_col in weight_cols])
        .withColumns(offset_exprs | {"_slices": F.count("*").over(group_window)})
        .filter("_slices > 1")
        .select(SLICE_COL, *by, *offset_exprs)
    )
    joined_df = join_null_safe(
        sliced_df, F.broadcast(offsets_df), [SLICE_COL, *by], "left"
    )
    return joined_df.withColumns(total_exprs).drop(SLICE_COL, *offset_exprs)


def top_k(
    df: DataFrame,
    order: SortOrder,
    k: int,
    by: Sequence[str] = (),
    *,
    name: str = "rank_no",
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order``, with a 1-based rank.

    Intended for small ``k``. For ``k`` up to 1,000, or any ``k`` without grouping, each task keeps
    only its local top ``k`` before the shuffle.
    """
    if by:
        salted_window = Window.partitionBy(*by, "_share").orderBy(*order)
        candidates_df = (
            df.withColumn("_share", F.spark_partition_id() % TOP_K_FAN_IN)
            .withColumn(name, F.row_number().over(salted_window))
            .filter(F.col(name) <= k)
            .drop("_share")
        )
    else:
        candidates_df = df.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return candidates_df.withColumn(name, rank).filter(F.col(name) <= k)


def score_desc_order(score_col: str, id_col: str) -> list[Column]:
    """Return a sort order of descending score, nulls last, with ties broken by ascending ID."""
    return [F.desc_nulls_last(score_col), F.asc(id_col)]


def rank_by_score(
    df: DataFrame, score_col: str = "pred", id_col: str = "id"
) -> DataFrame:
    """Add ``rank_no``, the global rank by descending score."""
    return add_row_numbers(df, score_desc_order(score_col, id_col))


def preview(df: DataFrame, order: SortOrder, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows by ``order``, with ``row_no`` as the first column."""
    return top_k(df, order, n, name="row_no").select("row_no", *df.columns)
