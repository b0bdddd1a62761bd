"""Build a wide feature table from events.

Events are aggregated in long format, one row per entity and window, and pivoted last. This keeps
the aggregation narrow enough for whole-stage code generation and lets each task partially aggregate
a hot key's events before the shuffle. The window statistics, distinct counts and latest event each
scan only the columns and dates they need. If a task would read too many events to aggregate with
limited memory, the events are first repartitioned by entity and time.
"""

from __future__ import annotations

import math
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType

from riskloom.functions.dates import as_date, date_literal, parse_iso_date
from riskloom.functions.sql import double_array, quoted
from riskloom.operators.features.population import ObservationDates, Population
from riskloom.operators.features.spec import (
    AS_OF_COL,
    RATIO_EPSILON,
    RECENCY_FEATURE,
    RECENCY_SCALE,
    WINDOW_COL,
    FeatureSpec,
)
from riskloom.operators.joins import join_null_safe

# Target events per task, limited because each can create a wide aggregation buffer per window.
EVENTS_PER_TASK = 150_000

_AGGREGATES = {
    "min": "min({units}){to_amount}",
    "max": "max({units}){to_amount}",
    "sum": "sum({units}){to_amount}",
    "avg": "try_divide(double(sum({units})), count({units})){to_amount}",
    "stddev": "stddev_samp({units}){to_amount}",
    "count": "count({units})",
}


def build_features(
    events: DataFrame, population: Population, spec: FeatureSpec
) -> DataFrame:
    """Compute features for each population row as of its own ``prt_dt``."""
    spec = spec.resolve(events.columns)
    observed = observe(events, population, spec)
    window_stats_df = window_statistics(observed, spec, population.dates)
    return assemble_features(
        population,
        window_stats_df,
        history_statistics(observed, spec, population.dates),
        spec,
    )


def build_active_features(
    events: DataFrame, as_of: date | str, spec: FeatureSpec
) -> DataFrame:
    """Compute features for every entity and segment with an event visible as of ``as_of``."""
    spec = spec.resolve(events.columns)
    dates = ObservationDates.only(as_date(as_of))
    observed = observe_all_entities(events, dates.last, spec)
    history_df = history_statistics(observed, spec, dates)
    joined_df = _join_window_statistics(
        history_df, window_statistics(observed, spec, dates), spec, dates
    )
    return expand_feature_columns(joined_df, [*spec.keys, AS_OF_COL], spec)


def prepare(events: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Add the spec's difference columns and parse the time column if it is a string."""
    derived_cols = {
        d.name: F.expr(f"{quoted(d.due)} - {quoted(d.paid)}") for d in spec.differences
    }
    if isinstance(events.schema[spec.time].dataType, StringType):
        derived_cols[spec.time] = parse_iso_date(spec.time)
    return events.withColumns(derived_cols)


def is_visible_as_of(spec: FeatureSpec, as_of: Column) -> Column:
    """Return the point-in-time predicate for events available on the observation date."""
    event_time = F.col(spec.time)
    has_occurred = (
        event_time < F.date_add(as_of, 1) if spec.whole_day else event_time <= as_of
    )
    return (
        has_occurred & (F.col(spec.date_partition) <= as_of)
        if spec.date_partition
        else has_occurred
    )


def is_on_or_after(spec: FeatureSpec, start_date: date) -> Column:
    """Return a predicate for events on or after ``start_date`` that can be pushed down to the scan."""
    time_filter = F.col(spec.time) >= date_literal(start_date)
    if spec.date_partition:
        return time_filter & (F.col(spec.date_partition) >= date_literal(start_date))
    return time_filter


def observe(events: DataFrame, population: Population, spec: FeatureSpec) -> DataFrame:
    """Pair each event with every ``prt_dt`` on which it is visible. See ``Population.narrow``."""
    visible_df = prepare(events, spec).filter(
        is_visible_as_of(spec, date_literal(population.dates.last))
    )
    dated_df = population.with_dates(
        visible_df.select(*map(quoted, spec.input_columns))
    )
    return dated_df.filter(is_visible_as_of(spec, F.col(AS_OF_COL)))


def observe_all_entities(
    events: DataFrame, as_of: date, spec: FeatureSpec
) -> DataFrame:
    """Like ``observe``, but for all entities on a single observation date."""
    as_of_lit = date_literal(as_of)
    is_visible = is_visible_as_of(spec, as_of_lit) & F.col(spec.entity).isNotNull()
    return prepare(events, spec).filter(is_visible).withColumn(AS_OF_COL, as_of_lit)


def in_each_window(observed: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Explode each row into one row per window that contains it, identified by ``window_days``.

    Windows are nested, so a row's age selects one of a few constant arrays.
    """
    age_sql = f"datediff({AS_OF_COL}, {quoted(spec.time)})"
    windows_sql = "CAST(array() AS ARRAY<INT>)"
    for index, window in reversed(list(enumerate(spec.windows))):
        enclosing_windows = ", ".join(map(str, spec.windows[index:]))
        windows_sql = (
            f"IF({age_sql} <= {window}, array({enclosing_windows}), {windows_sql})"
        )
    return observed.withColumn(WINDOW_COL, F.expr(f"explode({windows_sql})"))


class FixedPointUnits:
    """Represent decimal amounts as integer-valued doubles, scaled to their smallest unit.

    Doubles sum integers exactly, in any order, up to 2^53, which is 900 billion at four decimal
    places. Beyond that, sums have ordinary double precision. Spark aggregates doubles about four
    times as fast as high-precision decimals.

    ``sql`` maps each amount to its ``units`` column and the ``to_amount`` SQL suffix that converts
    units back to the original scale.
    """

    def __init__(self, events: DataFrame, spec: FeatureSpec) -> None:
        self._columns, self.sql = [], {}
        for amount in spec.amounts:
            data_type = events.schema[amount].dataType
            units_col = quoted(f"_{amount}_units")
            value_sql = f"double({quoted(amount)})"
            to_amount = ""
            if isinstance(data_type, DecimalType) and spec.keep_decimals:
                value_sql = quoted(amount)
            elif isinstance(data_type, DecimalType):
                value_sql = f"rint({value_sql} * 1e{data_type.scale}D)"
                to_amount = f" / 1e{data_type.scale}D"
            self._columns.append(f"{value_sql} AS {units_col}")
            self.sql[amount] = {"units": units_col, "to_amount": to_amount}

    def add_to(self, events: DataFrame) -> DataFrame:
        return events.selectExpr("*", *self._columns)


def window_aggregates(spec: FeatureSpec, units: FixedPointUnits) -> list[Column]:
    """Build a window's amount aggregates and its distinct counts over ``unique_*`` marker rows."""
    amount_aggs = [
        f"{_AGGREGATES[statistic].format(**units.sql[amount])} AS {quoted(name)}"
        for name, (statistic, amount) in spec.amount_statistics.items()
    ]
    distinct_count_aggs = [
        f"count({name}) AS {name}" for name in map(quoted, spec.distinct_counts)
    ]
    return [F.expr(aggregate) for aggregate in amount_aggs + distinct_count_aggs]


def safe_divide_sql(numerator: str, denominator: str) -> str:
    """Return SQL for a division that adds an epsilon to the denominator to guard against zero."""
    return f"try_divide(double({numerator}), double({denominator}) + {RATIO_EPSILON}D)"


def with_ratios(statistics: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Add the spec's ratios to aggregated window statistics."""
    ratio_exprs = (
        f"{safe_divide_sql(quoted(a), quoted(b))} AS {quoted(name)}"
        for name, a, b in spec.ratios
    )
    return statistics.selectExpr("*", *ratio_exprs)


class ActivityStats(NamedTuple):
    """The number of ``events`` in the longest window, and the ``heavy`` (skewed) entities to salt."""

    events: int
    heavy: list


def _estimate_task_count(
    events: DataFrame, activity: ActivityStats | None
) -> int | None:
    """Return the task count to repartition to, or ``None`` if no partition is too large."""
    if activity:
        # Partition sizes are unknown, so assume that a single task could read every event.
        max_partition_rows = total_rows = activity.events
    else:
        partition_sizes_df = events.groupBy(F.spark_partition_id()).count()
        max_partition_rows, total_rows = partition_sizes_df.agg(
            F.max("count"), F.sum("count")
        ).first()
    return (
        math.ceil(total_rows / EVENTS_PER_TASK)
        if max_partition_rows and max_partition_rows > EVENTS_PER_TASK
        else None
    )


def window_statistics(
    observed: DataFrame,
    spec: FeatureSpec,
    dates: ObservationDates,
    activity: ActivityStats | None = None,
) -> DataFrame:
    """Aggregate events to one row per key and non-empty window, leaving nulls unfilled.

    Without ``activity``, the events are counted eagerly to choose the number of tasks, and sampled
    later by range partitioning to balance those tasks.
    """
    keys = dates.keys(spec)
    units = FixedPointUnits(observed, spec)
    recent_df = observed.filter(
        is_on_or_after(spec, dates.first - timedelta(spec.longest_window))
    )
    n_tasks = _estimate_task_count(recent_df, activity)

    def repartition_by_key(rows: DataFrame, secondary_key: str) -> DataFrame:
        """Repartition by key if needed, splitting keys too large for one task on ``secondary_key``."""
        if n_tasks and activity:
            salt = F.when(F.col(spec.entity).isin(activity.heavy), F.col(secondary_key))
            return rows.repartition(n_tasks, *keys, salt)
        return (
            rows.repartitionByRange(n_tasks, *keys, secondary_key) if n_tasks else rows
        )

    windowed_df = in_each_window(
        repartition_by_key(units.add_to(recent_df), spec.time), spec
    )
    for column, marker_col in zip(spec.distinct, spec.distinct_counts):
        # A value is in a window if its latest occurrence is, so one row per value covers all windows.
        last_seen_df = (
            recent_df.filter(F.col(column).isNotNull())
            .groupBy(*keys, column)
            .agg(F.max(spec.time).alias(spec.time), F.lit(True).alias(marker_col))
        )
        markers_df = in_each_window(
            dates.stamp(repartition_by_key(last_seen_df, column)), spec
        )
        windowed_df = windowed_df.unionByName(
            markers_df.select(*keys, WINDOW_COL, marker_col), allowMissingColumns=True
        )
    if not spec.window_statistics:
        return windowed_df.select(*keys, WINDOW_COL).distinct()
    return with_ratios(
        windowed_df.groupBy(*keys, WINDOW_COL).agg(*window_aggregates(spec, units)),
        spec,
    )


def latest_event_agg(spec: FeatureSpec) -> Column:
    """Aggregate the latest event's time, tiebreaker and values into a struct named ``latest``."""
    fields = dict.fromkeys(
        name for name in (spec.time, spec.tiebreak, *spec.latest) if name
    )
    return F.max(F.struct(*fields)).alias("latest")


def unpack_latest_event(
    latest: DataFrame, spec: FeatureSpec, dates: ObservationDates
) -> DataFrame:
    """Unpack ``latest`` into ``last_time``, ``last_interval`` and the full-history statistics."""
    time_sql = f"latest.{quoted(spec.time)}"
    interval_sql = f"datediff({time_sql}, {AS_OF_COL})"
    sign = "-" if spec.recency == "elapsed" else "+"
    return dates.stamp(latest).selectExpr(
        "* EXCEPT (latest)",
        f"{time_sql} AS last_time",
        f"{interval_sql} AS last_interval",
        *(f"latest.{quoted(name)} AS {quoted('last_' + name)}" for name in spec.latest),
        f"try_divide({RECENCY_SCALE}D, 1 {sign} {interval_sql}) AS {RECENCY_FEATURE}",
    )


def history_statistics(
    observed: DataFrame, spec: FeatureSpec, dates: ObservationDates, *extra_aggs: Column
) -> DataFrame:
    """Return latest-event statistics and any ``extra_aggs`` for each key that has events."""
    latest_df = observed.groupBy(*dates.keys(spec)).agg(
        latest_event_agg(spec), *extra_aggs
    )
    return unpack_latest_event(latest_df, spec, dates)


def assemble_features(
    population: Population,
    windows: DataFrame | None,
    history_df: DataFrame,
    spec: FeatureSpec,
) -> DataFrame:
    """Join window and history statistics to the spine and expand them into feature columns."""
    spine, dates = population.spine, population.dates
    joined_df = join_statistics(
        spine,
        history_df.select(*dates.keys(spec), *spec.history_statistics),
        spec,
        dates,
    )
    return expand_feature_columns(
        _join_window_statistics(joined_df, windows, spec, dates), spine.columns, spec
    )


def join_statistics(
    rows: DataFrame, statistics: DataFrame, spec: FeatureSpec, dates: ObservationDates
) -> DataFrame:
    """Left-join statistics. They are already partitioned and sorted, so a sort-merge join is cheap."""
    if spec.segments:
        return join_null_safe(rows, statistics.hint("merge"), dates.keys(spec), "left")
    return rows.join(statistics.hint("merge"), dates.keys(spec), "left")


def window_block_column(window: int) -> str:
    """Return the name of the array column that holds one window's statistics in spec order."""
    return f"_block_{window}"


def _join_window_statistics(
    rows: DataFrame,
    windows: DataFrame | None,
    spec: FeatureSpec,
    dates: ObservationDates,
) -> DataFrame:
    if not (spec.windows and spec.window_statistics):
        return rows
    keys = dates.keys(spec)
    pivot_exprs = [
        f"first(b) FILTER (WHERE {WINDOW_COL} = {w}) AS {window_block_column(w)}"
        for w in spec.windows
    ]
    # Repartition first: a key's few rows are in different partitions, so a map-side combine won't help.
    pivoted_df = (
        windows.select(
            *keys, WINDOW_COL, F.expr(f"{double_array(spec.window_statistics)} AS b")
        )
        .repartition(*keys)
        .groupBy(*keys)
        .agg(*map(F.expr, pivot_exprs))
    )
    return join_statistics(rows, pivoted_df, spec, dates)


def expand_feature_columns(
    rows: DataFrame, leading_cols: list[str], spec: FeatureSpec
) -> DataFrame:
    """Expand window arrays and history statistics into named feature columns, filling missing values."""
    count_stats = set(spec.count_statistics)
    fill_sql = "NULL" if spec.fill is None else f"{float(spec.fill)}D"

    def build_feature_sql(value_sql: str, statistic: str, window: int | None) -> str:
        name = quoted(spec.feature_name(statistic, window))
        if statistic in count_stats:
            return f"coalesce(CAST({value_sql} AS BIGINT), 0L) AS {name}"
        return f"coalesce(nanvl({value_sql}, {fill_sql}), {fill_sql}) AS {name}"

    feature_exprs = [
        build_feature_sql(
            f"get({window_block_column(window)}, {index})", statistic, window
        )
        for window in spec.windows
        for index, statistic in enumerate(spec.window_statistics)
    ]
    feature_exprs += [
        build_feature_sql(f"double({quoted(s)})", s, None)
        for s in spec.history_statistics
    ]
    return rows.selectExpr(*map(quoted, leading_cols), *feature_exprs)
