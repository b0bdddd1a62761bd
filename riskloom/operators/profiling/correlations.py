"""Pairwise covariance and correlation, computed with map-side matrix products.

Rows are never exploded into pairs. Each task emits one partial aggregate per pair, and all sums are
mean-centered (Chan, Golub and LeVeque, 1979) to stay numerically stable with large offsets.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import quoted
from riskloom.operators.profiling.columns import name_pairs, with_correlation
from riskloom.session import ship_package
from riskloom.sources.tables import create_local_df

_PER_AXIS_STATS = "mean", "squares", "low", "high"
_MOMENTS_SCHEMA = "x_no INT, y_no INT, n BIGINT, products DOUBLE, " + ", ".join(
    f"{axis}_{name} DOUBLE" for axis, name in product("xy", _PER_AXIS_STATS)
)


class _PairwiseMoments(NamedTuple):
    """Square matrices whose cell (i, j) summarises column i over rows where i and j are finite."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def empty(cls, columns: int) -> _PairwiseMoments:
        return cls(
            *(
                np.full((columns, columns), v, float)
                for v in (0, 0, 0, 0, np.inf, -np.inf)
            )
        )

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> _PairwiseMoments:
        """Compute a batch's moments, grouping columns with the same missing-value mask."""
        values = np.stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        finite = np.isfinite(values)
        columns_by_mask = defaultdict(list)
        moments = cls.empty(len(values))
        for column, mask in enumerate(finite):
            columns_by_mask[mask.tobytes()].append(column)
        for x_indices, y_indices in product(columns_by_mask.values(), repeat=2):
            if not (row_mask := finite[x_indices[0]] & finite[y_indices[0]]).any():
                continue
            x, y = (
                values[columns].compress(row_mask, axis=1)
                for columns in (x_indices, y_indices)
            )
            cells = np.ix_(x_indices, y_indices)
            mean = x.mean(axis=1, keepdims=True)
            moments.n[cells], moments.mean[cells] = x.shape[1], mean
            moments.squares[cells] = np.square(x - mean).sum(axis=1, keepdims=True)
            moments.products[cells] = (x - mean) @ (y - y.mean(axis=1, keepdims=True)).T
            moments.low[cells] = x.min(axis=1, keepdims=True)
            moments.high[cells] = x.max(axis=1, keepdims=True)
        return moments

    def merged(self, other: _PairwiseMoments) -> _PairwiseMoments:
        n = self.n + other.n
        delta = other.mean - self.mean
        mean_shift = delta * (other.n / np.maximum(n, 1))
        return _PairwiseMoments(
            n,
            self.mean + mean_shift,
            self.squares + other.squares + self.n * mean_shift * delta,
            self.products + other.products + self.n * mean_shift * delta.T,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )


def _compute_partition_moments(
    columns: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    moments = reduce(
        _PairwiseMoments.merged,
        map(_PairwiseMoments.of, batches),
        _PairwiseMoments.empty(columns),
    )
    x, y = np.array(np.triu_indices(columns, 1), np.int32)
    summary = {"x_no": x, "y_no": y, "n": moments.n[x, y].astype(np.int64)}
    summary["products"] = moments.products[x, y]
    for (axis, cells), name in product(
        {"x": (x, y), "y": (y, x)}.items(), _PER_AXIS_STATS
    ):
        summary[f"{axis}_{name}"] = getattr(moments, name)[cells]
    yield pa.record_batch(summary)


def pair_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute covariance and Pearson correlation per column pair, over pairwise-complete rows.

    Null, NaN and infinite values count as missing. Both results are null unless both columns vary.
    """
    columns = sorted(columns)
    ship_package(df.sparkSession)
    values_df = df.selectExpr(
        *(f"double({quoted(c)}) AS c{i}" for i, c in enumerate(columns))
    )
    # An all-null row affects no statistics, but ensures every pair is emitted even for empty input.
    schema = ", ".join(f"{name} DOUBLE" for name in values_df.columns)
    null_row_df = create_local_df(df.sparkSession, [(None,) * len(columns)], schema)
    moments_df = values_df.union(null_row_df).mapInArrow(
        partial(_compute_partition_moments, len(columns)), _MOMENTS_SCHEMA
    )

    def mean_delta_sql(axis: str) -> str:
        over_pair = "OVER (PARTITION BY x_no, y_no)"
        mean = f"try_divide(sum(n * {axis}_mean) {over_pair}, sum(n) {over_pair})"
        return f"{axis}_mean - {mean} AS {axis}_gap"

    def combined_moment_sql(within: str, between: str) -> str:
        return f"try_divide(sum({within} + n * {between}), sum(n) - 1)"

    stddevs = (
        f"sqrt({combined_moment_sql(f'{axis}_squares', f'{axis}_gap * {axis}_gap')})"
        for axis in "xy"
    )
    agg_exprs = [
        "sum(n) AS n_rows",
        *(f"min({axis}_low) AS {axis}_min" for axis in "xy"),
        *(f"max({axis}_high) AS {axis}_max" for axis in "xy"),
        f"{combined_moment_sql('products', 'x_gap * y_gap')} AS covariance",
        f"{' * '.join(stddevs)} AS scale",
    ]
    by_pair = moments_df.selectExpr("*", *map(mean_delta_sql, "xy")).groupBy(
        "x_no", "y_no"
    )
    named_df = name_pairs(
        with_correlation(by_pair.agg(*map(F.expr, agg_exprs))), columns
    )
    return named_df.select(
        "feature_x", "feature_y", "n_rows", "covariance", "correlation"
    )
