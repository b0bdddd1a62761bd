"""Helpers for unpivoting columns to long format so they can be processed uniformly."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import double_array, name_at, quoted
from riskloom.sources.tables import create_local_df

COLUMN_NO = "column_no"


def get_feature_columns(df: DataFrame, exclude: Iterable[str]) -> list[str]:
    """Return the column names not in ``exclude``, in schema order."""
    excluded = set(exclude)
    return [name for name in df.columns if name not in excluded]


def melt(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` into rows of the ``keep`` columns, ``column_no`` and a double ``value``.

    Columns are identified by index, which is cheaper to hash, sort and shuffle than a name.
    """
    explode_sql = f"posexplode({double_array(columns)}) AS ({COLUMN_NO}, value)"
    return df.selectExpr(*map(quoted, keep), explode_sql)


def restore_column_names(
    df: DataFrame, columns: Sequence[str], name_col: str
) -> DataFrame:
    """Replace ``column_no`` with a leading ``name_col`` holding the original column names."""
    return df.selectExpr(
        f"{name_at(columns, COLUMN_NO)} AS {quoted(name_col)}", "*"
    ).drop(COLUMN_NO)


def complete_column_summary(
    summary_df: DataFrame,
    columns: Sequence[str],
    name_col: str,
    count_cols: Sequence[str] = (),
) -> DataFrame:
    """Add rows for melted columns missing from a summary, and restore the column names.

    ``summary_df`` must have at most one row per melted column. A column with no valid values gets 0
    for ``count_cols`` and null for all other metrics.
    """
    indices_df = create_local_df(
        summary_df.sparkSession, zip(range(len(columns))), f"{COLUMN_NO} INT"
    )
    metric_cols = [
        metric_col for metric_col in summary_df.columns if metric_col != COLUMN_NO
    ]
    complete_df = (
        summary_df.unionByName(indices_df, allowMissingColumns=True)
        .groupBy(COLUMN_NO)
        .agg(*[F.max(metric_col).alias(metric_col) for metric_col in metric_cols])
        .withColumns({count_col: F.zeroifnull(count_col) for count_col in count_cols})
    )
    return restore_column_names(complete_df, columns, name_col)
