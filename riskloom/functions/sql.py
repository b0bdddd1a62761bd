"""Helpers for building SQL expression strings.

Projections with hundreds of columns are built as SQL strings: each takes a single call to Spark,
whereas every ``Column`` API operator is a separate round trip to the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Return ``value`` as an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_array(columns: Iterable[str]) -> str:
    """Return SQL that combines the given columns into one ``ARRAY<DOUBLE>``."""
    return (
        "array("
        + ", ".join(f"CAST({quoted(name)} AS DOUBLE)" for name in columns)
        + ")"
    )


def name_at(names: Iterable[str], index_expr: str) -> str:
    """Return SQL that maps a zero-based column index back to its name."""
    return f"array({', '.join(map(text, names))})[{index_expr}]"
