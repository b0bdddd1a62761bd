"""Helpers for observation dates and date string parsing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(day: date | str) -> date:
    """Convert a ``yyyy-MM-dd`` string to a date; return a date unchanged."""
    return date.fromisoformat(day) if isinstance(day, str) else day


def date_literal(day: date) -> Column:
    """Return a DATE literal that is independent of the machine's time zone."""
    return F.expr(f"DATE '{day.isoformat()}'")


def parse_iso_date(column: str) -> Column:
    """Parse a ``yyyy-MM-dd`` column, ignoring surrounding spaces; invalid values become null."""
    trimmed = F.trim(column)
    return F.when(trimmed.rlike(r"\A\d{4}-\d{2}-\d{2}\z"), trimmed.try_cast("date"))
