"""Feature tables and lookback statistics, updated incrementally from an event stream.

Spark keeps the running aggregates in its state store and emits only the updated ones, so the cost
of a micro-batch depends on its own size rather than on the size of the history.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from riskloom.functions.sql import quoted
from riskloom.operators.features import builder
from riskloom.operators.features.population import Population
from riskloom.operators.features.spec import (
    AS_OF_COL,
    LOAN_SPEC,
    TRANSACTION_SPEC,
    WINDOW_COL,
    FeatureSpec,
)
from riskloom.plans.features import write_and_unpivot_features
from riskloom.plans.inputs import read_members
from riskloom.plans.settings import OBSERVATION_DATE
from riskloom.sources.datasets import KeyedTable
from riskloom.sources.folders import join, create_work_folder
from riskloom.sources.replay import Replay
from riskloom.streaming.deduplicate import deduplicate_stream

# Sentinel ``window_days`` value for the all-history window.
ALL_HISTORY = -1


def feature_store(spark: SparkSession, path: str, spec: FeatureSpec) -> KeyedTable:
    """Return the table that ``maintain_features`` updates, with one row per entity and window."""
    return KeyedTable(spark, path, [*spec.keys, WINDOW_COL])


def maintain_features(
    events: DataFrame, population: Population, spec: FeatureSpec, table: KeyedTable
) -> DataStreamWriter:
    """Return a writer that upserts features for the entities and windows each micro-batch updates."""
    if not population.dates.is_single:
        raise ValueError("a feature stream is for a single observation date")
    spec = spec.resolve(events.columns)
    observed_df = builder.observe(events, population, spec)
    group_cols = table.keys
    units = builder.FixedPointUnits(observed_df, spec)
    observed_df = units.add_to(observed_df)
    windowed_df = builder.in_each_window(observed_df, spec)
    agg_input_df = windowed_df.unionByName(
        observed_df.withColumn(WINDOW_COL, F.lit(ALL_HISTORY))
    )
    for column, marker_col in zip(spec.distinct, spec.distinct_counts):
        values_df = windowed_df.select(*group_cols, column).dropna(subset=column)
        distinct_df = deduplicate_stream(values_df, values_df.columns)
        markers_df = distinct_df.select(*group_cols, F.lit(True).alias(marker_col))
        agg_input_df = agg_input_df.unionByName(markers_df, allowMissingColumns=True)
    aggregates = [
        *builder.window_aggregates(spec, units),
        builder.latest_event_agg(spec),
    ]
    aggregated_df = agg_input_df.groupBy(*group_cols).agg(*aggregates)
    writer = builder.with_ratios(aggregated_df, spec).writeStream
    return writer.outputMode("update").foreachBatch(table.upsert)


def current_features(
    table: KeyedTable, population: Population, spec: FeatureSpec
) -> DataFrame:
    """Return the wide feature table as of the last stored micro-batch."""
    stored_df = table.read()
    is_history = F.col(WINDOW_COL) == ALL_HISTORY
    history_df = builder.unpack_latest_event(
        stored_df.filter(is_history), spec, population.dates
    )
    return builder.assemble_features(
        population, stored_df.filter(~is_history), history_df, spec
    )


def maintain_weekly_lookback(
    events: DataFrame, spec: FeatureSpec, days: int, table: KeyedTable
) -> DataStreamWriter:
    """Return a writer that upserts each entity's statistics over the ``days`` before each Sunday.

    Windows with no events produce no row.
    """
    spec = spec.resolve(events.columns)
    event_date = f"date({quoted(spec.time)})"
    week_offsets = ", ".join(map(str, range(days // 7 + 1)))
    events = builder.prepare(events, spec)
    units = builder.FixedPointUnits(events, spec)
    # Each event explodes into several groups, so first spread the batch over the state partitions.
    aggregated_df = (
        units.add_to(events)
        .repartition(*spec.keys, F.expr(f"trunc({event_date}, 'month')"))
        .withColumn("_week", F.expr(f"explode(array({week_offsets}))"))
        .withColumn(
            AS_OF_COL, F.expr(f"{event_date} + (6 - weekday({event_date}) + 7 * _week)")
        )
        .filter(
            builder.is_visible_as_of(spec, F.col(AS_OF_COL))
            & F.expr(f"{event_date} >= {AS_OF_COL} - {days}")
        )
        .groupBy(*spec.keys, AS_OF_COL)
        .agg(*builder.window_aggregates(spec, units))
    )
    return aggregated_df.writeStream.outputMode("update").foreachBatch(table.upsert)


def _run_feature_stream(
    source: Replay, cohort: Population, spec: FeatureSpec
) -> DataFrame:
    path = join(source.workdir, "running_features")
    table = feature_store(cohort.spine.sparkSession, path, spec)
    source.run(partial(maintain_features, population=cohort, spec=spec, table=table))
    return current_features(table, cohort, spec)


def stream_txn_features(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    as_of: date = OBSERVATION_DATE,
    state_partitions: int = 0,
) -> DataFrame:
    """Incrementally update the cohort's 38 transaction features as transactions arrive."""
    workdir = workdir or create_work_folder(spark, "stream-txn-features")
    source = Replay(spark, data_dir, "txn_events", workdir, state_partitions)
    return _run_feature_stream(
        source, read_members(spark, data_dir, as_of), TRANSACTION_SPEC
    )


def stream_loan_features(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    as_of: date = OBSERVATION_DATE,
    state_partitions: int = 0,
) -> DataFrame:
    """Incrementally update the cohort's 218 repayment features, including distinct loan counts.

    Writes the final wide table and returns one row per customer and window.
    """
    workdir = workdir or create_work_folder(spark, "stream-loan-features")
    source = Replay(spark, data_dir, "loan_events", workdir, state_partitions)
    wide_df = _run_feature_stream(
        source, read_members(spark, data_dir, as_of), LOAN_SPEC
    )
    return write_and_unpivot_features(wide_df, LOAN_SPEC, workdir, as_of)


def stream_txn_weekly_lookback(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    days: int = 30,
    state_partitions: int = 0,
) -> DataFrame:
    """Incrementally update each cohort customer's 30-day transaction statistics as of each Sunday."""
    workdir = workdir or create_work_folder(spark, "stream-weekly")
    cohort = read_members(spark, data_dir)
    table = KeyedTable(spark, join(workdir, "weekly_lookback"), ["cust_id", AS_OF_COL])

    def build_writer(events: DataFrame) -> DataStreamWriter:
        txns_df = cohort.narrow(events.filter("txt_amt IS NOT NULL"))
        return maintain_weekly_lookback(txns_df, TRANSACTION_SPEC, days, table)

    Replay(spark, data_dir, "txn_events", workdir, state_partitions).run(build_writer)
    double_cols = set(TRANSACTION_SPEC.window_statistics) - set(
        TRANSACTION_SPEC.count_statistics
    )
    stored_df = cohort.trim(table.read())
    return stored_df.withColumns(
        {name: F.expr(f"nvl(double({name}), 0)") for name in double_cols}
    )
