"""Gaussian kernel density estimates on a grid, with Scott's bandwidth (Scott, 1992).

To avoid a cross join between rows and grid points, values are pre-aggregated into counts, and each
count contributes only to grid points within the kernel radius. Bandwidths shrink as the row count
grows, so larger tables touch fewer grid points per value.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import is_finite
from riskloom.operators.joins import join_null_safe, join_lookup
from riskloom.sources.folders import materialize, materialize_with_metrics

GRID_POINTS = 100
# The grid extends this many bandwidths beyond the data.
GRID_PADDING_BANDWIDTHS = 3
# Radii in bandwidths. Beyond 39 the kernel underflows to 0; beyond 9 it is under 1e-17 of its peak.
EXACT_KERNEL_RADIUS = 39
APPROX_KERNEL_RADIUS = 9
# Binning replaces a value with its bin mean, moving it by less than 1/64 of a bandwidth. At grid
# points within 3 bandwidths of a bin, this changes the density by about 0.1%.
BINS_PER_BANDWIDTH = 64


def _grid_parameter_aggs(axis: str, dimensions: int, num_points: int) -> list[Column]:
    """Return aggregates for an axis: bandwidth ``_h``, origin ``_start`` and spacing ``_step``."""
    has_variance = f"min({axis}) < max({axis})"
    h = f"IF({has_variance}, stddev_samp({axis}) * pow(count(*), -1D / {dimensions + 4}), NULL)"
    start = f"(min({axis}) - {GRID_PADDING_BANDWIDTHS} * {h})"
    end = f"(max({axis}) + {GRID_PADDING_BANDWIDTHS} * {h})"
    return [
        F.expr(f"{h} AS {axis}_h"),
        F.expr(f"{start} AS {axis}_start"),
        F.expr(f"({end} - {start}) / {num_points - 1} AS {axis}_step"),
    ]


def _grid_coordinate_sql(axis: str) -> str:
    return f"({axis}_start + {axis}_no * {axis}_step)"


def _bin_index(axis: str) -> Column:
    scaled_offset = f"({axis} - {axis}_start) / {axis}_h"
    return F.expr(f"floor({scaled_offset} * {BINS_PER_BANDWIDTH}) AS {axis}_pool")


def _apply_kernel(
    mass_df: DataFrame, axis: str, num_points: int, radius: int
) -> DataFrame:
    """Distribute each row's ``mass`` to grid points ``<axis>_no`` within ``radius`` bandwidths."""
    first, last = (
        f"({axis} - {axis}_start {sign} {radius} * {axis}_h) / {axis}_step"
        for sign in "-+"
    )
    grid_indices = f"sequence(int(greatest(floor({first}), 0)), int(least(ceil({last}), {num_points - 1})))"
    z = f"(({_grid_coordinate_sql(axis)} - {axis}) / {axis}_h)"
    kernel = f"exp(-{z} * {z} / 2) / ({axis}_h * {math.sqrt(2 * math.pi)}D)"
    exploded_df = mass_df.withColumn(f"{axis}_no", F.expr(f"explode({grid_indices})"))
    return exploded_df.withColumn("mass", F.expr(f"mass * {kernel}"))


def _fill_density_grid(
    grid_params_df: DataFrame,
    mass_df: DataFrame,
    axes: str,
    num_points: int,
    by: Sequence[str],
) -> DataFrame:
    """Return every grid point's coordinates and ``density``, which is 0 outside all kernels."""
    grid_df = grid_params_df
    index_cols = [f"{axis}_no" for axis in axes]
    for axis, index_col in zip(axes, index_cols):
        grid_df = grid_df.withColumn(
            index_col, F.expr(f"explode(sequence(0, {num_points - 1}))")
        )
        grid_df = grid_df.withColumn(axis, F.expr(_grid_coordinate_sql(axis)))
    totals_df = mass_df.groupBy(*by, *index_cols).agg(F.sum("mass").alias("mass"))
    joined_df = join_null_safe(grid_df, totals_df, [*by, *index_cols], "left")
    return joined_df.withColumn("density", F.expr("coalesce(mass, 0) / n_rows"))


def density_curves(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    num_points: int = GRID_POINTS,
    *,
    exact: bool = True,
) -> DataFrame:
    """Estimate each group's density at ``num_points`` grid points, omitting constant groups.

    :param exact: if false, nearby values are binned so that shuffle size does not grow with the
        number of distinct values
    """
    values_df = df.filter(is_finite(value_col)).select(
        *by, F.col(value_col).cast("double").alias("x")
    )
    grid_params_df = values_df.groupBy(*by).agg(
        F.count("*").alias("n_rows"), *_grid_parameter_aggs("x", 1, num_points)
    )
    grid_params_df, metrics = materialize_with_metrics(grid_params_df.filter("x_h > 0"))
    mass_df = (
        join_lookup(values_df, grid_params_df, by, lookup_rows=metrics["rows"])
        .groupBy(
            *grid_params_df.columns,
            F.col("x").alias("x_pool") if exact else _bin_index("x"),
        )
        .agg(
            (F.min("x") if exact else F.avg("x")).alias("x"), F.count("*").alias("mass")
        )
    )
    smoothed_df = _apply_kernel(
        mass_df, "x", num_points, EXACT_KERNEL_RADIUS if exact else APPROX_KERNEL_RADIUS
    )
    return _fill_density_grid(grid_params_df, smoothed_df, "x", num_points, by).select(
        *by,
        F.expr("x_no AS point_no"),
        "n_rows",
        F.expr("x_h AS bandwidth"),
        "x",
        "density",
    )


def joint_density(
    df: DataFrame, x_col: str, y_col: str, num_points: int = GRID_POINTS
) -> DataFrame:
    """Estimate the joint density of two columns on a square grid; empty unless both vary.

    The kernel is separable, so binned points are smoothed along one axis at a time.
    """
    values_df = df.filter(is_finite(x_col, y_col)).select(
        F.col(x_col).cast("double").alias("x"), F.col(y_col).cast("double").alias("y")
    )
    grid_aggs = [
        *_grid_parameter_aggs("x", 2, num_points),
        *_grid_parameter_aggs("y", 2, num_points),
    ]
    grid_params_df = materialize(
        values_df.agg(F.count("*").alias("n_rows"), *grid_aggs).filter(
            "x_h > 0 AND y_h > 0"
        )
    )
    binned_df = (
        join_lookup(values_df, grid_params_df, keys=[])
        .groupBy(*grid_params_df.columns, _bin_index("x"), _bin_index("y"))
        .agg(F.avg("x").alias("x"), F.avg("y").alias("y"), F.count("*").alias("mass"))
    )
    x_smoothed_df = (
        _apply_kernel(binned_df, "x", num_points, APPROX_KERNEL_RADIUS)
        .filter("mass > 0")
        .groupBy(*grid_params_df.columns, "x_no", "y_pool")
        .agg(F.expr("sum(mass * y) / sum(mass) AS y"), F.sum("mass").alias("mass"))
    )
    density_df = _fill_density_grid(
        grid_params_df,
        _apply_kernel(x_smoothed_df, "y", num_points, APPROX_KERNEL_RADIUS),
        "xy",
        num_points,
        by=[],
    )
    return density_df.select("x_no", "y_no", "x", "y", "density")
