"""Data quality checks on the inputs of a feature build.

Events are aggregated per entity before they are joined to the cohort, so entities with many events
do not skew the join.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.dates import date_literal
from riskloom.functions.sql import quoted
from riskloom.operators.features import builder
from riskloom.operators.features.population import CUSTOMERS_PER_PARTITION
from riskloom.operators.features.spec import (
    AS_OF_COL,
    WINDOW_COL,
    FeatureSpec,
    period_name,
)
from riskloom.operators.joins import join_lookup
from riskloom.sources.tables import create_local_df

# Possible statuses of an event row, in order of precedence.
EVENT_STATUSES = (
    "no_customer",
    "no_time",
    "outside_cohort",
    "future",
    "history_only",
    "in_window",
)
# 2^14 registers give a HyperLogLog sketch a standard error of 0.8%.
SKETCH_BITS = 14
# Lengths in days of the aligned spans that sketches are rolled up to. A window needs about a dozen.
SPAN_DAYS = (64, 16, 4, 1)


def validate_samples(runs_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Validate each requested run's sample, adding ``n_rows``, ``n_dates`` and ``verdict``.

    The verdict is ``ok`` if every row's date equals the run's ``watch_time`` as ``yyyy-MM-dd``.
    Otherwise it is ``empty``, ``several_dates`` (null counts as a date) or ``wrong_date``.
    """
    date_stats_df = (
        members_df.groupBy("run_id", F.col(AS_OF_COL).cast("string").alias("day"))
        .count()
        .groupBy("run_id")
        .agg(
            F.expr("sum(count) n_rows"),
            F.expr("count(*) n_dates"),
            F.expr("min(day) day"),
        )
    )
    verdict = F.expr("""
        CASE WHEN n_rows = 0 THEN 'empty'
             WHEN n_dates > 1 THEN 'several_dates'
             WHEN day = string(watch_time) THEN 'ok'
             ELSE 'wrong_date' END""")
    joined_df = runs_df.join(date_stats_df, "run_id", "left").fillna(
        0, ["n_rows", "n_dates"]
    )
    return joined_df.withColumn("verdict", verdict).drop("day")


def add_sample_sizes(
    runs_df: DataFrame, members_df: DataFrame, entity_col: str = "cust_id"
) -> DataFrame:
    """Add ``n_customers`` and the output partition count ``n_partitions`` to each requested run."""
    sizes_df = members_df.groupBy("run_id").agg(
        F.count_distinct(entity_col).alias("n_customers")
    )
    n_partitions = F.expr(
        f"int(greatest(1, n_customers DIV {CUSTOMERS_PER_PARTITION}))"
    )
    joined_df = runs_df.join(sizes_df, "run_id", "left").fillna(0, ["n_customers"])
    return joined_df.withColumn("n_partitions", n_partitions)


def coverage(
    events: DataFrame, cohort: DataFrame, as_of: date, spec: FeatureSpec
) -> DataFrame:
    """Count the cohort's events and active members per window and over the full history."""
    spec = spec.resolve(events.columns)
    age_sql = f"datediff({AS_OF_COL}, {quoted(spec.time)})"
    period_conditions = {
        period_name(window): f"{age_sql} <= {window}" for window in spec.windows
    }
    period_conditions[period_name(None)] = "true"
    entity_counts_df = (
        builder.observe_all_entities(events, as_of, spec)
        .groupBy(spec.entity)
        .agg(
            *[
                F.expr(f"count_if({condition}) AS `{period}`")
                for period, condition in period_conditions.items()
            ]
        )
    )
    periods_sql = ", ".join(
        f"""struct('{period}' AS look_back, coalesce(sum(`{period}`), 0) AS n_events,
                   count_if(`{period}` > 0) AS n_active, count(*) AS n_cohort)"""
        for period in period_conditions
    )
    return (
        cohort.select(spec.entity)
        .distinct()
        .join(entity_counts_df, spec.entity, "left")
        .agg(F.expr(f"array({periods_sql}) AS periods"))
        .selectExpr("inline(periods)")
        .withColumn("is_empty", F.expr("n_events = 0"))
    )


def event_fates(
    events: DataFrame, cohort: DataFrame, as_of: date, spec: FeatureSpec
) -> DataFrame:
    """Count rows, distinct rows and entities for each status (``fate``) in ``EVENT_STATUSES``.

    Rows with the same ``tiebreak`` value are duplicates, so that column is shuffled in place of the
    full row. If the spec has no ``tiebreak``, rows are deduplicated on all columns.
    """
    spec = spec.resolve(events.columns)
    entity = F.col(spec.entity)
    event_status = (
        F.when(entity.isNull(), "no_customer")
        .when(F.col(spec.time).isNull(), "no_time")
        .when(~builder.is_visible_as_of(spec, date_literal(as_of)), "future")
        .when(
            builder.is_on_or_after(spec, as_of - timedelta(spec.longest_window)),
            "in_window",
        )
        .otherwise("history_only")
    )
    dedup_key = F.col(spec.tiebreak) if spec.tiebreak else F.struct("*")
    entity_counts_df = (
        builder.prepare(events.withColumn("_identity", dedup_key), spec)
        .groupBy("_identity", entity, event_status.alias("fate"))
        .count()
        .groupBy(entity, "fate")
        .agg(F.expr("sum(count) n_rows"), F.expr("count(*) n_distinct_rows"))
    )
    members_df = cohort.select(entity).distinct().withColumn("is_member", F.lit(True))
    final_status = F.expr(
        "IF(is_member OR fate IN ('no_customer', 'no_time'), fate, 'outside_cohort')"
    )
    all_statuses_df = create_local_df(
        events.sparkSession, zip(EVENT_STATUSES), "fate STRING"
    )
    return (
        entity_counts_df.join(members_df, spec.entity, "left")
        .withColumn("fate", final_status)
        .unionByName(all_statuses_df, allowMissingColumns=True)
        .groupBy("fate")
        .agg(
            F.expr("coalesce(sum(n_rows), 0) n_rows"),
            F.expr("coalesce(sum(n_distinct_rows), 0) n_distinct_rows"),
            F.count_distinct(entity).alias("n_customers"),
        )
    )


def daily_coverage(
    events: DataFrame,
    start_date: date,
    end_date: date,
    distinct_cols: Mapping[str, str],
    windows: Sequence[int],
    time_col: str = "event_tm",
) -> DataFrame:
    """Compute exact ``n_events`` and approximate distinct counts per observation date and window.

    A single scan aggregates the events into daily HyperLogLog sketches. All later work scales with
    the length of the date range, not with the number of events.

    :param distinct_cols: maps each output column to the input column whose distinct values it counts
    """
    origin = start_date - timedelta(max(windows))
    merge_aggs = [F.sum("n_events").alias("n_events")]
    merge_aggs += [F.hll_union_agg(name).alias(name) for name in distinct_cols]
    span_sketches_df = (
        events.filter(F.col(time_col) >= date_literal(origin))
        .filter(F.col(time_col) < date_literal(end_date + timedelta(1)))
        .groupBy(F.datediff(time_col, date_literal(origin)).alias("day"))
        .agg(
            F.count("*").alias("n_events"),
            *[
                F.hll_sketch_agg(column, SKETCH_BITS).alias(name)
                for name, column in distinct_cols.items()
            ],
        )
        .withColumn("length", F.explode(F.lit(list(SPAN_DAYS))))
        .groupBy(F.expr("day - day % length AS start"), "length")
        .agg(*merge_aggs)
    )
    window_spans = [
        (origin + timedelta(end), window, start, length)
        for end in range((start_date - origin).days, (end_date - origin).days + 1)
        for window in windows
        for start, length in _aligned_spans(end - window, end)
    ]
    schema = f"{AS_OF_COL} DATE, {WINDOW_COL} INT, start INT, length INT"
    calendar_df = create_local_df(events.sparkSession, window_spans, schema)
    return (
        join_lookup(
            span_sketches_df,
            calendar_df,
            ["start", "length"],
            lookup_rows=len(window_spans),
        )
        .unionByName(calendar_df, allowMissingColumns=True)
        .groupBy(AS_OF_COL, WINDOW_COL)
        .agg(*merge_aggs)
        .withColumns({name: F.hll_sketch_estimate(name) for name in distinct_cols})
        .fillna(0)
    )


def _aligned_spans(start: int, end: int) -> Iterator[tuple[int, int]]:
    """Yield the fewest aligned (start, length) spans covering days ``start`` to ``end`` inclusive."""
    while start <= end:
        length = next(n for n in SPAN_DAYS if start % n == 0 and start + n - 1 <= end)
        yield start, length
        start += length
