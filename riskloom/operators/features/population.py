"""The entities and observation dates that features are built for."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.dates import as_date, date_literal
from riskloom.functions.numeric import has_valid_label
from riskloom.operators import joins
from riskloom.operators.features.spec import AS_OF_COL, FeatureSpec
from riskloom.sources.folders import materialize, materialize_with_metrics

CUSTOMERS_PER_PARTITION = 100_000
# Up to this many observation dates, exploding events by date is cheaper than a shuffle join.
MAX_INLINE_DATES = 32


class CohortError(ValueError):
    """Raised when the cohort is empty or is not a single snapshot on the observation date."""


class ObservationDates(NamedTuple):
    """The observation dates of a feature build, in ascending order."""

    each: tuple[date, ...]

    @classmethod
    def only(cls, day: date) -> ObservationDates:
        return cls((day,))

    @property
    def first(self) -> date:
        return self.each[0]

    @property
    def last(self) -> date:
        return self.each[-1]

    @property
    def is_single(self) -> bool:
        return len(self.each) == 1

    def keys(self, spec: FeatureSpec) -> list[str]:
        """Return the grouping and join keys, omitting a constant date to avoid extra shuffles."""
        return spec.keys if self.is_single else [*spec.keys, AS_OF_COL]

    def stamp(self, rows: DataFrame) -> DataFrame:
        """Add ``prt_dt`` as a literal for a single date; otherwise it is already a key column."""
        return (
            rows.withColumn(AS_OF_COL, date_literal(self.last))
            if self.is_single
            else rows
        )


@dataclass(frozen=True)
class Population:
    """The spine of a feature table: the entities and dates that features are joined to.

    :param spine: one row per output row, with the entity, its ``prt_dt`` and pass-through columns
    :param size: the spine's row count, which determines whether it can be broadcast
    :param fingerprint: a hash of the entity IDs, used to match staged data to this population
    """

    spine: DataFrame
    entity: str
    size: int
    fingerprint: int | None
    dates: ObservationDates = ObservationDates.only(date(1970, 1, 1))

    @classmethod
    def of_cohort(
        cls, cohort: DataFrame, as_of: date | str, entity: str = "cust_id"
    ) -> Population:
        """Create a population from a cohort's distinct entities. All rows must be dated ``as_of``."""
        as_of = as_date(as_of)
        mismatched_date = F.expr(f"max(nullif(nvl({AS_OF_COL}, 'no date'), '{as_of}'))")
        rows = cohort.select(entity, F.col(AS_OF_COL).cast("string")).distinct()
        population, metrics = cls._measure(rows, entity, stray=mismatched_date)
        if population.size == 0:
            raise CohortError("the cohort is empty")
        if metrics["stray"] is not None:
            raise CohortError(
                f"the cohort must be dated {as_of}, but has {metrics['stray']!r}"
            )
        return population.on(as_of)

    @classmethod
    def of_members(
        cls, rows: DataFrame, as_of: date | str, entity: str = "cust_id"
    ) -> Population:
        """Create a population on ``as_of`` from a table's distinct entities, ignoring its dates."""
        population, _ = cls._measure(rows.select(entity).distinct(), entity)
        return population.on(as_date(as_of))

    @classmethod
    def of_snapshots(cls, snapshots: DataFrame, entity: str = "cust_id") -> Population:
        """Create a population from rows with their own ``prt_dt``, passing other columns through."""
        population, metrics = cls._measure(
            snapshots, entity, days=F.collect_set(AS_OF_COL)
        )
        if not metrics["days"]:
            return population
        return replace(
            population, dates=ObservationDates(tuple(sorted(metrics["days"])))
        )

    @classmethod
    def _measure(
        cls, rows: DataFrame, entity: str, **extra_aggs: Column
    ) -> tuple[Population, dict]:
        spine, metrics = materialize_with_metrics(
            rows, fingerprint=F.bit_xor(F.xxhash64(entity)), **extra_aggs
        )
        return cls(spine, entity, metrics["rows"], metrics["fingerprint"]), metrics

    @property
    def partitions(self) -> int:
        """The number of output files per staged block for this population."""
        return max(1, self.size // CUSTOMERS_PER_PARTITION)

    def on(self, as_of: date) -> Population:
        """Return a copy of this population with ``as_of`` as its observation date."""
        dates = ObservationDates.only(as_of)
        return replace(self, spine=dates.stamp(self.spine), dates=dates)

    def restrict(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to entities in the population with a semi join."""
        return self._join(rows, self.spine.select(self.entity), "left_semi")

    def narrow(self, events: DataFrame) -> DataFrame:
        """Filter events to the population if it can be broadcast; otherwise return them unchanged.

        Shuffle-joining raw events to a large population would skew partitions on hot keys. It is
        better to aggregate first and filter afterwards, with ``trim`` or a join.
        """
        return self.restrict(events) if self._is_small else events

    def trim(self, aggregated_df: DataFrame) -> DataFrame:
        """Apply the filter that ``narrow`` deferred, once there are only a few rows per entity."""
        if self._is_small:
            return aggregated_df
        return aggregated_df.join(
            self.spine.select(self.entity), self.entity, "left_semi"
        )

    def with_dates(self, events: DataFrame) -> DataFrame:
        """Filter events as ``narrow`` does and replicate them for each candidate ``prt_dt``.

        For a large population, events are exploded over all observation dates without a join. If
        there are more than ``MAX_INLINE_DATES``, events are instead joined to their own entity's
        dates in one salted shuffle, which is materialized for reuse by all downstream steps.
        """
        if self.dates.is_single:
            return self.dates.stamp(self.narrow(events))
        if not self._is_small and len(self.dates.each) <= MAX_INLINE_DATES:
            return events.withColumn(
                AS_OF_COL, F.explode(F.array(*map(date_literal, self.dates.each)))
            )
        dates_df = self.spine.groupBy(self.entity).agg(
            F.collect_set(AS_OF_COL).alias("_dates")
        )
        joined_df = self._join(events, dates_df, "inner")
        joined_df = joined_df if self._is_small else materialize(joined_df)
        return joined_df.withColumn(AS_OF_COL, F.explode("_dates")).drop("_dates")

    @property
    def _is_small(self) -> bool:
        return self.size <= joins.BROADCAST_ROWS

    def _join(self, rows: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        return joins.join_lookup(
            rows, lookup, [self.entity], how, lookup_rows=self.size, match_nulls=False
        )


def build_labelled_snapshots(outcomes: DataFrame, entity: str = "cust_id") -> DataFrame:
    """Deduplicate valid labels to one row per entity and date, resolving conflicts to 1."""
    return (
        outcomes.filter(has_valid_label())
        .groupBy(entity, AS_OF_COL)
        .agg(F.max("label").alias("label"))
    )
