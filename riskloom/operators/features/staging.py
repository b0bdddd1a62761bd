"""Resumable feature builds that stage intermediate results as reusable Parquet blocks."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from riskloom.functions.dates import as_date
from riskloom.operators.features import builder
from riskloom.operators.features.population import Population
from riskloom.operators.features.spec import (
    AS_OF_COL,
    LOAN_SPEC,
    MAX_WINDOW,
    TRANSACTION_SPEC,
    WINDOW_COL,
    FeatureSpec,
)
from riskloom.operators.reshape import COLUMN_NO, melt, complete_column_summary
from riskloom.session import run_concurrently
from riskloom.sources import folders
from riskloom.sources.datasets import overwrite_writer, overwrite_partitions

log = logging.getLogger(__name__)

# Written last to mark a block as complete; identifies the build that produced it.
MANIFEST_FILE = "_block.json"
# An entity with more than this fraction of a task's events is a hot key, spread across all tasks.
HOT_KEY_FRACTION = 0.1


class EmptyWindowError(ValueError):
    """Raised when a lookback window has no cohort events, which suggests a gap in the feed."""


def get_staging_path(staging: str, prefix: str, as_of: date | str) -> str:
    """Return a build's staging directory, which is unique per prefix and observation date."""
    return folders.join(staging, f"{prefix}_{as_date(as_of)}")


class StagedBuild:
    """A build staged as one Parquet dataset ("block") per window, plus one for all history."""

    def __init__(
        self, events: DataFrame, population: Population, spec: FeatureSpec, staging: str
    ) -> None:
        self.spark = events.sparkSession
        if not folders.is_folder(self.spark, staging):
            raise FileNotFoundError(f"the staging folder {staging} does not exist")
        if not population.dates.is_single:
            raise ValueError("a staged build is for a single observation date")
        self.spec = spec.resolve(events.columns)
        self.events = events
        self.population = population
        self.dates = population.dates
        self.folder = get_staging_path(staging, spec.prefix, self.dates.last)
        self._windows_path = folders.join(self.folder, "windows")

    @property
    def periods(self) -> list[int | None]:
        """The window lengths, followed by ``None`` for all history."""
        return [*self.spec.windows, None]

    def block_path(self, period: int | None) -> str:
        if period is None:
            return folders.join(self.folder, "history")
        return folders.join(self._windows_path, f"{WINDOW_COL}={period}")

    def unfinished(self) -> list[int | None]:
        """Return the periods whose block is missing, partially written or from another build."""
        return [period for period in self.periods if not self._is_finished(period)]

    def stage(
        self, periods: Sequence[int | None], *, require_events: bool = False
    ) -> None:
        """Overwrite the blocks for ``periods``, computing all windows in a single aggregation.

        The full-history scan runs first. It also collects the metrics used to check for empty
        windows and to size the window aggregation's tasks.

        :param require_events: fail before writing anything if a window has no events
        """
        observed_df = builder.observe(self.events, self.population, self.spec)
        spec = replace(
            self.spec, windows=tuple(w for w in self.spec.windows if w in periods)
        )
        if spec.windows and (None in periods or require_events):
            history_df, activity = self._measure_history(
                observed_df, spec, require_events
            )
        else:
            history_df = builder.history_statistics(observed_df, spec, self.dates)
            activity = None
        write_jobs = (
            [partial(self._write_windows, observed_df, spec, activity)]
            if spec.windows
            else []
        )
        write_jobs += (
            [partial(self._write_history, history_df)] if None in periods else []
        )
        run_concurrently(self.spark, write_jobs)

    def resume(self) -> None:
        """Stage only the blocks that a previous run did not complete."""
        self.stage(self.unfinished())

    def window_blocks(self) -> DataFrame:
        """Read all window blocks as one long-format table, inferring the schema from the files."""
        reader = self.spark.read.option("basePath", self._windows_path)
        blocks_df = reader.parquet(*map(self.block_path, self.spec.windows))
        return blocks_df.select(
            *self.spec.keys, WINDOW_COL, *self.spec.window_statistics
        )

    def wide_table(self) -> DataFrame:
        """Assemble the wide feature table from the staged blocks."""
        feature_names = self.spec.feature_names
        log.info("%d features: %s", len(feature_names), ", ".join(feature_names))
        windows_df = self.window_blocks() if self.spec.windows else None
        history_df = self.spark.read.parquet(self.block_path(None))
        return builder.assemble_features(
            self.population, windows_df, history_df, self.spec
        )

    def defined_counts(self) -> DataFrame:
        """Count each ``feature``'s non-null, non-NaN values before filling, as ``n_defined``."""
        spec = self.spec
        stats_per_window = len(self.spec.window_statistics)
        long_df = melt(
            self.spark.read.parquet(self.block_path(None)), spec.history_statistics
        )
        long_df = long_df.withColumn(
            COLUMN_NO, F.col(COLUMN_NO) + len(spec.windows) * stats_per_window
        )
        if spec.windows and stats_per_window:
            window_idx = (
                F.array_position(F.lit(list(spec.windows)), F.col(WINDOW_COL)).cast(
                    "int"
                )
                - 1
            )
            windows_df = melt(
                self.window_blocks(), spec.window_statistics, [WINDOW_COL]
            )
            long_df = long_df.union(
                windows_df.select(
                    F.col(COLUMN_NO) + window_idx * stats_per_window, "value"
                )
            )
        defined_count = F.expr("count(nanvl(value, NULL)) AS n_defined")
        counts_df = long_df.groupBy(COLUMN_NO).agg(defined_count)
        return complete_column_summary(
            counts_df, spec.feature_names, "feature", ["n_defined"]
        )

    def _manifest(self, path: str) -> dict:
        """Return the expected manifest for a block: the build parameters and its file listing."""
        return {
            "as_of": str(self.dates.last),
            "members": self.population.fingerprint,
            "spec": repr(replace(self.spec, windows=())),
            "files": [
                name
                for name in folders.list_folder(self.spark, path)
                if name != MANIFEST_FILE
            ],
        }

    def _is_finished(self, period: int | None) -> bool:
        path = self.block_path(period)
        return folders.read_json(
            self.spark, folders.join(path, MANIFEST_FILE)
        ) == self._manifest(path)

    def _sized(self, statistics_df: DataFrame) -> DataFrame:
        filtered_df = self.population.trim(statistics_df.drop(AS_OF_COL))
        return filtered_df.repartition(self.population.partitions, *self.spec.keys)

    def _measure_history(
        self, observed_df: DataFrame, spec: FeatureSpec, require_events: bool
    ) -> tuple[DataFrame, builder.ActivityStats]:
        """Materialize the history statistics and collect window activity in the same scan."""
        shortest_window = spec.windows[0]
        in_shortest, in_longest = (
            builder.is_on_or_after(spec, self.dates.last - timedelta(days))
            for days in (shortest_window, spec.longest_window)
        )
        activity_aggs = [F.count_if(in_longest).alias("_events")]
        activity_aggs += (
            [F.bool_or(in_shortest).alias("_active")] if require_events else []
        )
        is_hot_key = F.col("_events") > HOT_KEY_FRACTION * builder.EVENTS_PER_TASK
        history_df, metrics = folders.materialize_with_metrics(
            builder.history_statistics(observed_df, spec, self.dates, *activity_aggs),
            events=F.sum("_events"),
            heavy=F.collect_set(F.when(is_hot_key, F.col(spec.entity))),
        )
        # Windows are nested, so if the shortest contains an event, they all do.
        if (
            require_events
            and self.population.trim(history_df.filter("_active")).isEmpty()
        ):
            raise EmptyWindowError(
                f"no cohort event in the last {shortest_window} days"
            )
        activity = builder.ActivityStats(metrics["events"] or 0, metrics["heavy"])
        return history_df.drop("_events", "_active"), activity

    def _write_history(self, history_df: DataFrame) -> None:
        overwrite_writer(self._sized(history_df)).parquet(self.block_path(None))
        self._mark_finished(None)

    def _write_windows(
        self,
        observed_df: DataFrame,
        spec: FeatureSpec,
        activity: builder.ActivityStats | None,
    ) -> None:
        blocks_df = self._sized(
            builder.window_statistics(observed_df, spec, self.dates, activity)
        )
        observation = Observation()
        instrumented_df = blocks_df.observe(
            observation, F.collect_set(WINDOW_COL).alias("windows")
        )
        overwrite_partitions(instrumented_df, self._windows_path, WINDOW_COL)
        for window in spec.windows:
            if window not in observation.get["windows"]:
                overwrite_writer(blocks_df.drop(WINDOW_COL).limit(0)).parquet(
                    self.block_path(window)
                )
            self._mark_finished(window)

    def _mark_finished(self, period: int | None) -> None:
        path = self.block_path(period)
        folders.write_json(
            self.spark, folders.join(path, MANIFEST_FILE), self._manifest(path)
        )


def build_loan_features(
    events: DataFrame,
    cohort: DataFrame,
    as_of: date | str,
    max_window: int = MAX_WINDOW,
    prefix: str = LOAN_SPEC.prefix,
    *,
    staging: str,
) -> DataFrame:
    """Build repayment features for each cohort customer (218 if all ledger columns are present).

    Repayments fall due every day, so an empty window raises ``EmptyWindowError``.
    """
    spec = replace(LOAN_SPEC, prefix=prefix).resolve(events.columns, max_window)
    build = StagedBuild(events, Population.of_cohort(cohort, as_of), spec, staging)
    build.stage(build.periods, require_events=True)
    return build.wide_table()


def build_transaction_features(
    events: DataFrame,
    cohort: DataFrame,
    as_of: date | str,
    max_window: int = MAX_WINDOW,
    prefix: str = TRANSACTION_SPEC.prefix,
    *,
    staging: str,
) -> DataFrame:
    """Build the 38 transaction features for each cohort customer, zero-filling empty windows."""
    spec = replace(TRANSACTION_SPEC, prefix=prefix).resolve(events.columns, max_window)
    build = StagedBuild(events, Population.of_cohort(cohort, as_of), spec, staging)
    build.stage(build.periods)
    return build.wide_table()
