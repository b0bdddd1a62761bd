"""Exact quantiles and box plot statistics.

Spark's built-in ``percentile`` collects all of a group's distinct values in one task. This module
instead counts the values, range-partitions them and computes cumulative counts in parallel.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import is_finite
from riskloom.operators.joins import join_lookup
from riskloom.operators.metrics import SKETCH_ACCURACY
from riskloom.operators.ordering import add_range_slices, add_running_totals
from riskloom.sources.folders import materialize

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
# Whiskers extend at most this many IQRs beyond the quartiles (Tukey, 1977).
WHISKER_IQR_FACTOR = 1.5
# Prevents rounding error from flagging a value exactly on the fence as an outlier.
FENCE_TOLERANCE = 1e-9


def _count_values_by_slice(
    df: DataFrame, value_col: str, by: Sequence[str]
) -> DataFrame:
    grouped = df.filter(is_finite(value_col)).groupBy(
        *by, F.col(value_col).cast("double").alias("value")
    )
    return materialize(
        add_range_slices(grouped.agg(F.count("*").alias("n")), [*by, "value"])
    )


def _interpolate_quantiles(
    counts_df: DataFrame, probabilities: Mapping[str, float], by: Sequence[str]
) -> DataFrame:
    quantile_aggs = []
    for name, probability in probabilities.items():
        position = f"((n_total - 1) * {float(probability)}D)"
        lower = f"min(value) FILTER (WHERE n_through > floor{position})"
        upper = f"min(value) FILTER (WHERE n_through > ceil{position})"
        quantile_sql = (
            f"{lower} + max({position} - floor{position}) * ({upper} - {lower})"
        )
        quantile_aggs.append(F.expr(quantile_sql).alias(name))
    cumulative_df = add_running_totals(counts_df, ["value"], ["n"], by)
    summary_df = cumulative_df.groupBy(*by).agg(
        F.max("n_total").alias("n_rows"), *quantile_aggs
    )
    return summary_df.filter("n_rows > 0")


def quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each group's ``n_rows`` and named quantiles, interpolated at rank ``(n - 1) * p``."""
    return _interpolate_quantiles(
        _count_values_by_slice(df, value_col, by), probabilities, by
    )


def _outlier_side(value_col: str) -> Column:
    """Return ``low`` or ``high`` outside the Tukey fences of ``q1`` and ``q3``, otherwise null."""
    fence_offset = WHISKER_IQR_FACTOR * F.expr("q3 - q1") + FENCE_TOLERANCE
    is_low = F.col(value_col) < F.col("q1") - fence_offset
    is_high = F.col(value_col) > F.col("q3") + fence_offset
    return F.when(is_low, "low").when(is_high, "high")


def _add_whiskers(
    counts_df: DataFrame, quartiles_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add whiskers and outlier counts to ``quartiles_df`` from rows of ``value`` and count ``n``."""
    return (
        join_lookup(counts_df, quartiles_df, by)
        .withColumn("inside", _outlier_side("value").isNull())
        .groupBy(*quartiles_df.columns)
        .agg(
            F.expr("min(value) FILTER (WHERE inside) AS whisker_low"),
            F.expr("max(value) FILTER (WHERE inside) AS whisker_high"),
            F.expr("sum(IF(inside, 0, n)) AS n_outliers"),
        )
    )


def box_stats(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute each group's row count, exact quartiles, whiskers and outlier count in one scan."""
    counts_df = _count_values_by_slice(df, value_col, by)
    return _add_whiskers(
        counts_df, _interpolate_quantiles(counts_df, QUARTILES, by), by
    )


def approximate_box_stats(
    df: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute box plot statistics from approximate quartiles in two scans, shuffling no raw values.

    Row counts, min and max are exact; whiskers and outliers are exact given the returned quartiles.
    """
    values_df = df.select(
        *by, F.col(value_col).cast("double").alias("value"), F.lit(1).alias("n")
    )
    values_df = values_df.filter(is_finite("value"))
    approx_quartiles = F.percentile_approx(
        "value", list(QUARTILES.values()), SKETCH_ACCURACY
    )
    quartiles_df = values_df.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        *[approx_quartiles[i].alias(name) for i, name in enumerate(QUARTILES)],
    )
    return _add_whiskers(values_df, quartiles_df, by)


def box_outliers(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the rows outside the box plot whiskers, labelled with their ``side``."""
    quartiles_df = quantiles(df, value_col, QUARTILES, by).select(*by, "q1", "q3")
    joined_df = join_lookup(df.filter(is_finite(value_col)), quartiles_df, by)
    return joined_df.select(*df.columns, _outlier_side(value_col).alias("side")).filter(
        "side IS NOT NULL"
    )
