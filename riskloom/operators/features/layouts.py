"""Unpivot and mask wide feature tables. None of these transformations triggers a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import quoted, text
from riskloom.operators.features.spec import WINDOW_COL, FeatureSpec, period_name
from riskloom.operators.reshape import get_feature_columns


def _stack_sql(rows: Sequence[Sequence[str]], col_names: Sequence[str]) -> str:
    """Build a SQL generator expression that emits one row per sequence of expressions."""
    structs = (
        "struct("
        + ", ".join(f"{expr} AS {quoted(name)}" for expr, name in zip(row, col_names))
        + ")"
        for row in rows
    )
    return f"inline(array({', '.join(structs)}))"


def unpivot_by_window(wide_df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Unpivot to one row per input row and window, repeating the all-history features on each.

    If the spec has no windows, return one row per input row with only the all-history features.
    """
    id_cols = get_feature_columns(wide_df, exclude=spec.feature_names)
    statistics = spec.window_statistics
    rows = [
        [str(w), *(quoted(spec.feature_name(s, w)) for s in statistics)]
        for w in spec.windows
    ]
    history_exprs = [
        f"{quoted(spec.feature_name(s, None))} AS {quoted(f'{s}_{period_name(None)}')}"
        for s in spec.history_statistics
    ]
    window_exprs = [_stack_sql(rows, [WINDOW_COL, *statistics])] if rows else []
    return wide_df.selectExpr(*map(quoted, id_cols), *window_exprs, *history_exprs)


def unpivot_by_statistic(wide_df: DataFrame, specs: Sequence[FeatureSpec]) -> DataFrame:
    """Unpivot to one row per input row and statistic, with a ``value_*`` column per period.

    The value is null where a statistic is not computed for that period.
    """
    feature_cols = {name for spec in specs for name in spec.feature_names}
    periods = [*sorted({window for spec in specs for window in spec.windows}), None]
    rows = []
    for spec in specs:
        for statistic in spec.window_statistics + spec.history_statistics:
            names = (spec.feature_name(statistic, period) for period in periods)
            values = (
                f"double({quoted(name) if name in feature_cols else 'NULL'})"
                for name in names
            )
            rows.append([text(f"{spec.prefix}_{statistic}"), *values])
    columns = ["statistic", *(f"value_{period_name(period)}" for period in periods)]
    return wide_df.selectExpr(
        *map(quoted, get_feature_columns(wide_df, feature_cols)),
        _stack_sql(rows, columns),
    )


def mask_windows_beyond_limit(
    wide_df: DataFrame, spec: FeatureSpec, limit_col: str
) -> DataFrame:
    """Null out features whose window is longer than the row's ``limit_col`` value."""
    masked_cols = {
        name: F.expr(f"IF({quoted(limit_col)} >= {window}, {quoted(name)}, NULL)")
        for window in spec.windows
        for name in (spec.feature_name(s, window) for s in spec.window_statistics)
    }
    return wide_df.withColumns(masked_cols)
