"""Feature columns, feature binning and training set preparation."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from riskloom.functions.numeric import is_finite
from riskloom.functions.randomness import random_key, random_uniform
from riskloom.functions.sql import double_array
from riskloom.functions.vectors import to_matrix
from riskloom.operators.reshape import get_feature_columns
from riskloom.session import ship_package

MAX_BINS = 31
EDGE_SAMPLE_ROWS = 20_000


@dataclass(frozen=True)
class FeatureColumns:
    """A model's input features, given as named columns or a single array column."""

    names: tuple[str, ...]
    vector: str | None = None

    @classmethod
    def of_columns(cls, df: DataFrame, exclude: Iterable[str]) -> FeatureColumns:
        """Use all columns of ``df`` as features, except those in ``exclude``."""
        names = get_feature_columns(df, exclude)
        types = {field.name: field.dataType for field in df.schema}
        if non_numeric := [
            n for n in names if not isinstance(types[n], NumericType | BooleanType)
        ]:
            raise ValueError(
                f"features must be numbers; exclude or encode {non_numeric}"
            )
        if not names:
            raise ValueError("no column is left to be a feature")
        return cls(tuple(names))

    @classmethod
    def of_vector(cls, column: str, size: int) -> FeatureColumns:
        return cls(tuple(f"{column}[{i}]" for i in range(size)), column)

    def column(self) -> Column:
        """Return the features as a single ``ARRAY<DOUBLE>`` column."""
        if self.vector:
            return F.col(self.vector).cast("array<double>")
        return F.expr(double_array(self.names))


def compute_bin_edges(
    values: np.ndarray, counts: np.ndarray, max_bins: int
) -> np.ndarray:
    """Return inclusive upper edges for all but the last bin, from sorted distinct values and counts.

    With at most ``max_bins`` values, each gets its own bin. Otherwise, each dominant value gets its
    own bin and the remaining rows are split into equal-frequency bins.
    """
    if len(values) <= max_bins:
        return values[:-1]
    is_dominant = counts * max_bins > 2 * counts.sum()
    is_edge = is_dominant | np.append(is_dominant[1:], False)
    remaining_bins = max_bins - is_edge[:-1].sum()
    cum_counts = np.cumsum(counts * ~is_dominant)
    is_edge[
        np.searchsorted(
            cum_counts, np.arange(1, remaining_bins) * cum_counts[-1] / remaining_bins
        )
    ] = True
    return values[:-1][is_edge[:-1]]


@dataclass(frozen=True)
class FeatureBins:
    """The ascending bin edges of each feature. Bin 0 is reserved for missing values."""

    edges: tuple[tuple[float, ...], ...]

    @classmethod
    def measure(
        cls, df: DataFrame, features: int, sample_fraction: float, max_bins: int
    ) -> FeatureBins:
        """Compute bin edges for the ``vector`` column from a deterministic, key-based row sample.

        Each feature's global minimum and maximum are added to the sample, so that even very rare
        binary flags get their own bin.
        """
        if not 2 <= max_bins <= 255:
            raise ValueError(f"max_bins must lie from 2 to 255, not at {max_bins}")

        def explode_finite_values(input_df: DataFrame) -> DataFrame:
            exploded_df = input_df.selectExpr("posexplode(vector) AS (feature, value)")
            return exploded_df.filter(is_finite("value"))

        def compute_feature_edges(value_counts: pa.Table) -> pa.Table:
            values, value_idx = np.unique(
                value_counts["value"].to_numpy(), return_inverse=True
            )
            edges = compute_bin_edges(
                values,
                np.bincount(value_idx, value_counts["count"].to_numpy()),
                max_bins,
            )
            return pa.table({"feature": value_counts["feature"][:1], "edges": [edges]})

        ship_package(df.sparkSession)
        sample_df = explode_finite_values(
            df.filter(random_uniform(0, "key") < sample_fraction)
        )
        min_max = F.array(F.min("value"), F.max("value")).alias("ends")
        min_max_df = explode_finite_values(df).groupBy("feature").agg(min_max)
        edges_by_feature = dict(
            sample_df.groupBy("feature", "value")
            .count()
            .union(min_max_df.selectExpr("feature", "explode(ends)", "1L"))
            .groupBy("feature")
            .applyInArrow(compute_feature_edges, "feature INT, edges ARRAY<DOUBLE>")
            .collect()
        )
        return cls(
            tuple(
                tuple(edges_by_feature.get(feature, ())) for feature in range(features)
            )
        )

    @property
    def widths(self) -> tuple[int, ...]:
        """The number of bins per feature."""
        return tuple(len(edges) + 2 for edges in self.edges)

    def encode(self, vectors: pa.Array) -> np.ndarray:
        """Return bin indices, with one row per feature. Infinite values map to the outermost bins."""
        columns = to_matrix(vectors, len(self.edges)).T
        codes = np.empty(columns.shape, np.uint8)
        for feature, (edges, values) in enumerate(zip(self.edges, columns)):
            codes[feature] = np.where(
                np.isnan(values), 0, np.searchsorted(edges, values) + 1
            )
        return codes


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows assigned to numbered folds. Each model holds out at most one fold.

    :param rows: a DataFrame with the columns ``key``, ``label``, ``fold`` and ``vector``
    :param counts: the row count for each (fold, label)
    :param fingerprint: a hash of all rows, used to match stored results to this dataset
    """

    rows: DataFrame
    features: FeatureColumns
    bins: FeatureBins
    counts: dict[tuple[int, int], int]
    fingerprint: int

    @classmethod
    def prepare(
        cls,
        labelled_df: DataFrame,
        features: FeatureColumns,
        fold: Column | None = None,
        *,
        label: str = "label",
        id_col: str = "id",
        max_bins: int = MAX_BINS,
        edge_sample_rows: int = EDGE_SAMPLE_ROWS,
    ) -> TrainingSet:
        """Count the rows and compute bin edges. If ``fold`` is omitted, all rows are in fold 0.

        :param max_bins: the maximum bins per feature; more bins allow finer splits but slow each pass
        :param edge_sample_rows: the approximate sample size, used only to compute bin edges
        """
        training_df = labelled_df.select(
            random_key(0, id_col).alias("key"),
            F.col(label).cast("int").alias("label"),
            (F.lit(0) if fold is None else fold).cast("smallint").alias("fold"),
            features.column().alias("vector"),
        )
        checksum = F.bit_xor(F.xxhash64(*training_df.columns))
        class_stats = (
            training_df.groupBy("fold", "label").agg(F.count("*"), checksum).collect()
        )
        counts = {(f, y): n for f, y, n, _ in class_stats}
        if not counts or any(y not in (0, 1) for _, y in counts):
            raise ValueError("training needs rows, all of them labelled 0 or 1")
        sample_fraction = edge_sample_rows / sum(counts.values())
        bins = FeatureBins.measure(
            training_df, len(features.names), sample_fraction, max_bins
        )
        return cls(
            training_df, features, bins, counts, sum(row[-1] for row in class_stats)
        )

    @property
    def size(self) -> int:
        return sum(self.counts.values())

    def log_odds(self, held_out: int | None) -> float:
        """Return the log-odds of label 1 outside the held-out fold. An absent class counts as 0.5."""
        negatives, positives = (
            sum(
                n
                for (fold, y), n in self.counts.items()
                if y == label and fold != held_out
            )
            for label in (0, 1)
        )
        return math.log(max(positives, 0.5) / max(negatives, 0.5))
