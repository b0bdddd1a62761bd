"""Numeric column expressions: finiteness checks, label validation and equal-width binning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.sql import quoted


def is_finite(*columns: str) -> Column:
    """Return true where no column is null, NaN or infinite; otherwise false or null.

    Spark orders NaN above infinity, so two comparisons suffice, and both are pushed down to the
    Parquet scan.
    """
    predicates = (
        f"{name} > double('-Infinity') AND {name} < double('Infinity')"
        for name in map(quoted, columns)
    )
    return F.expr(" AND ".join(predicates))


def is_finite_vector(column: str, size: int) -> Column:
    """Return true where an array has exactly ``size`` elements, none null, NaN or infinite."""
    name = quoted(column)
    # Unlike ``forall``, these support codegen. The last predicate is null if any element is null.
    return F.expr(
        f"""
        size({name}) = {size} AND array_min({name}) > double('-Infinity')
        AND array_max({name}) < double('Infinity') AND NOT array_contains({name}, double('NaN'))"""
    )


def has_valid_label(label_col: str = "label") -> Column:
    """Return true where the label is 0 or 1."""
    return F.col(label_col).isin(0, 1)


def bin_index(value: Column, lo: Column, hi: Column, num_bins: int) -> Column:
    """Return the zero-based index of ``value`` among equal-width bins from ``lo`` to ``hi``.

    ``hi`` falls in the last bin. If the range is empty, all values fall in bin 0.
    """
    raw_index = F.floor(num_bins * (value - lo) / (hi - lo))
    return (
        F.when(hi > lo, F.least(raw_index, F.lit(num_bins - 1)))
        .otherwise(0)
        .cast("int")
    )


def bin_edge(index: Column, lo: Column, hi: Column, num_bins: int) -> Column:
    """Return the lower edge of bin ``index``; pass ``index + 1`` for its upper edge."""
    return lo + index * (hi - lo) / num_bins
