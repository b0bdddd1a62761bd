"""Incremental updates to stored feature tables, avoiding a full rebuild."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.dates import date_literal
from riskloom.functions.sql import quoted
from riskloom.operators.features import builder
from riskloom.operators.features.population import Population
from riskloom.operators.features.spec import AS_OF_COL, FeatureSpec
from riskloom.sources import folders
from riskloom.sources.datasets import (
    MAX_PARTS,
    KeyedTable,
    MultipartTable,
    overwrite_writer,
)

# Daily partial aggregates per amount; ``spread`` is the sum of squared deviations from the mean.
_DAILY_AGGREGATES = {
    "min": "min({units})",
    "max": "max({units})",
    "sum": "sum({units})",
    "count": "count({units})",
    "spread": "var_pop({units}) * count({units})",
}
# SQL templates that merge daily aggregates over a window. ``shift`` is a day's mean minus the mean
# of the entity's latest day, which is in every non-empty window. Centering this way avoids the
# catastrophic cancellation that raw sums of squares would suffer for large amounts.
_WINDOW_AGGREGATES = {
    "min": "min({min}) {held} {to_amount}",
    "max": "max({max}) {held} {to_amount}",
    "sum": "sum({sum}) {held} {to_amount}",
    "count": "sum({count}) {held}",
    "avg": "try_divide(sum({sum}) {held}, sum({count}) {held}) {to_amount}",
    "stddev": """
        sqrt(try_divide(
            abs(sum({spread} + {count} * {shift} * {shift}) {held}
                - try_divide(pow(sum({count} * {shift}) {held}, 2), sum({count}) {held})),
            sum({count}) {held} - 1)) {to_amount}""",
}


def merge_late_events(
    table: KeyedTable,
    version: int,
    events: DataFrame,
    late_events: DataFrame,
    population: Population,
    spec: FeatureSpec,
) -> None:
    """Recompute and upsert features for entities with late events, flagging them ``refreshed``.

    :param events: all events, including the late ones. Features are recomputed from these rather
        than adjusted in place, so the merge is idempotent.
    """
    spec = spec.resolve(events.columns)
    late_ids = (
        builder.observe(late_events, population, spec).select(spec.entity).distinct()
    )
    affected = Population.of_members(
        population.trim(late_ids), population.dates.last, spec.entity
    )
    features_df = builder.build_features(events, affected, spec)
    table.upsert(features_df.withColumn("refreshed", F.lit(True)), version)


class RollingFeatures:
    """Incremental daily feature snapshots that process each event only once.

    The state holds partial aggregates per entity and calendar day. Each advance appends the
    aggregates of new events and merges the stored days into windows, so minima and maxima also
    stay correct when a day drops out of a window.
    """

    def __init__(
        self,
        population: Population,
        spec: FeatureSpec,
        folder: str,
        max_parts: int = MAX_PARTS,
    ) -> None:
        if spec.distinct:
            raise ValueError("distinct counts cannot be combined from daily summaries")
        self.spark = population.spine.sparkSession
        self.population = population
        self.spec = replace(spec, keep_decimals=False)
        self.snapshot_folder = folders.join(folder, "snapshots")
        # Each advance appends one part, numbered by its date ordinal.
        self._state = MultipartTable(
            self.spark, folders.join(folder, "daily_summaries"), max_parts
        )

    def advance(self, events: DataFrame, day: date) -> None:
        """Write the snapshot for ``day``, unless it has already been written."""
        snapshot_path = folders.join(self.snapshot_folder, f"{AS_OF_COL}={day}")
        if folders.is_write_complete(self.spark, snapshot_path):
            return
        watermark = max(map(date.fromordinal, self._state.live()), default=None)
        if watermark and watermark > day:
            raise ValueError(
                f"cannot go back to {day}: the state has reached {watermark}"
            )

        spec = self.spec.resolve(events.columns)
        population = self.population.on(day)
        observed_df = builder.observe(events, population, spec)
        if watermark:
            is_new = ~builder.is_visible_as_of(spec, date_literal(watermark))
            observed_df = observed_df.filter(
                builder.is_on_or_after(spec, watermark) & is_new
            )
        units = builder.FixedPointUnits(observed_df, spec)
        expired = date_literal(day - timedelta(spec.longest_window + 1))
        daily_df = _aggregate_daily(observed_df, expired, spec, units)
        if watermark != day:
            self._state.add(
                daily_df,
                day.toordinal(),
                partial(_compact_state, expired=expired, spec=spec),
            )

        state = self.spark.read.schema(daily_df.schema).parquet(
            *self._state.live().values()
        )
        overwrite_writer(
            _build_snapshot(state, population, spec, units).drop(AS_OF_COL)
        ).parquet(snapshot_path)

    def snapshots(self) -> DataFrame:
        """Read all stored snapshots."""
        df = self.spark.read.parquet(self.snapshot_folder)
        spine_cols = self.population.spine.columns
        return df.select(
            *spine_cols, *(name for name in df.columns if name not in spine_cols)
        )


def _compact_state(state: DataFrame, expired: Column, spec: FeatureSpec) -> DataFrame:
    """Collapse days on or before ``expired`` to one row per key, keeping only the latest event."""
    is_expired = F.col("day") <= expired
    latest_aggs = F.max("day").alias("day"), F.max("latest").alias("latest")
    compacted_df = state.filter(is_expired).groupBy(*spec.keys).agg(*latest_aggs)
    return state.filter(~is_expired).unionByName(compacted_df, allowMissingColumns=True)


def _aggregate_daily(
    observed_df: DataFrame,
    expired: Column,
    spec: FeatureSpec,
    units: builder.FixedPointUnits,
) -> DataFrame:
    """Aggregate events per key and calendar day, grouping all days up to ``expired`` together."""
    calendar_day = F.greatest(F.col(spec.time).cast("date"), expired).alias("day")
    agg_exprs = [
        F.expr(
            f"{template.format(**units.sql[amount])} AS {quoted(f'{agg_name}_{amount}')}"
        )
        for amount in spec.amounts
        for agg_name, template in _DAILY_AGGREGATES.items()
    ]
    grouped = units.add_to(observed_df).groupBy(*spec.keys, calendar_day)
    return grouped.agg(builder.latest_event_agg(spec), *agg_exprs)


def _build_snapshot(
    state: DataFrame,
    population: Population,
    spec: FeatureSpec,
    units: builder.FixedPointUnits,
) -> DataFrame:
    """Build the feature table from daily aggregates, which have at most two rows per key and day."""
    dates = population.dates
    key_window = Window.partitionBy(*spec.keys)
    agg_cols, shift_cols = {}, {}
    for amount in spec.amounts:
        agg_cols[amount] = {
            agg: quoted(f"{agg}_{amount}") for agg in [*_DAILY_AGGREGATES, "shift"]
        }
        mean = F.expr("try_divide({sum}, {count})".format(**agg_cols[amount]))
        latest_mean = F.max_by(mean, F.when(mean.isNotNull(), F.col("day"))).over(
            key_window
        )
        shift_cols[f"shift_{amount}"] = mean - latest_mean

    def build_window_agg(window: int) -> Column:
        exprs = {
            name: _WINDOW_AGGREGATES[statistic].format(
                held=f"FILTER (WHERE age <= {window})",
                **agg_cols[amount],
                **units.sql[amount],
            )
            for name, (statistic, amount) in spec.amount_statistics.items()
        }
        ratios = [
            builder.safe_divide_sql(exprs[num], exprs[denom])
            for _, num, denom in spec.ratios
        ]
        statistics_sql = ", ".join(
            f"double({expr})" for expr in [*exprs.values(), *ratios]
        )
        return F.expr(
            f"array({statistics_sql}) AS {builder.window_block_column(window)}"
        )

    aggregated_df = (
        state.withColumn("age", F.datediff(date_literal(dates.last), "day"))
        .withColumns(shift_cols)
        .groupBy(*spec.keys)
        .agg(F.max("latest").alias("latest"), *map(build_window_agg, spec.windows))
    )
    statistics_df = builder.unpack_latest_event(aggregated_df, spec, dates).drop(
        AS_OF_COL
    )
    joined_df = builder.join_statistics(population.spine, statistics_df, spec, dates)
    return builder.expand_feature_columns(joined_df, population.spine.columns, spec)
