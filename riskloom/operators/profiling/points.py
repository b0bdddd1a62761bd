"""Point-level chart data: samples for scatter and strip plots, and vertices for line plots."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numeric import is_finite
from riskloom.functions.randomness import random_uniform
from riskloom.operators.joins import join_lookup
from riskloom.operators.ordering import add_row_numbers, top_k
from riskloom.sources.folders import materialize_with_metrics

# A row with more than ``_few`` duplicates is expected to appear over 64 times in the pilot sample.
# The probability that it appears fewer than 10 times is about 1e-17.
PILOT_SAMPLE_HITS = 64
MIN_SAMPLE_HITS = 10


def _exponential_draw(seed: int, draw_index: Column) -> Column:
    """Return a deterministic exponential variate for each row key and draw index."""
    return -F.log(random_uniform(seed, "_key", draw_index))


def _select_sample_candidates(
    df: DataFrame, size: int, by: Sequence[str], seed: int
) -> DataFrame:
    """Filter map-side to the rows that could be sampled, keeping all their duplicates.

    Each row gets an exponentially distributed priority and is a candidate if that is at most the
    ``_deadline`` threshold. The minimum priority among c duplicates is the hash-based draw divided
    by c, so the hash alone excludes nearly all rows with at most ``_few`` duplicates. A pilot sample
    detects the more frequent rows. The number of rows passing either filter grows only with the
    square root of the table size.
    """
    # By the Chernoff bound, fewer than ``size`` rows meet the threshold with probability < 1e-17.
    oversample_size = math.ceil(size + 12 * math.sqrt(size) + 72)
    thresholds_df, metrics = materialize_with_metrics(
        df.groupBy(*by)
        .agg(F.count("*").alias("n_rows"))
        .selectExpr(
            "*",
            f"IF(n_rows > {oversample_size}, -log1p(-{oversample_size} / n_rows), double('inf')) AS _deadline",
            f"sqrt({PILOT_SAMPLE_HITS} * n_rows / {oversample_size}) AS _few",
        )
    )
    keyed_df = df.withColumn("_key", F.xxhash64(*df.columns))
    keyed_df = join_lookup(keyed_df, thresholds_df, by, lookup_rows=metrics["rows"])
    frequent_keys_df = (
        keyed_df.filter(F.rand(seed) * F.col("_few") < PILOT_SAMPLE_HITS)
        .groupBy("_key")
        .agg((F.count("*") >= MIN_SAMPLE_HITS).alias("_copied"))
        .filter("_copied")
    )
    may_meet_threshold = _exponential_draw(seed, F.lit(1)) <= F.col("_few") * F.col(
        "_deadline"
    )
    return join_lookup(keyed_df, frequent_keys_df, ["_key"], "left").filter(
        may_meet_threshold | F.col("_copied")
    )


def sample_rows(
    df: DataFrame, size: int, by: Sequence[str] = (), seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` rows from each group, uniformly and without replacement.

    Adds ``pick_no`` and the group size, ``n_rows``. Deterministic for the same rows and seed.
    """
    # Duplicates share a hash, so their priorities are generated as ascending order statistics: with
    # c duplicates remaining, the increment to the next is an exponential draw divided by c.
    duplicate_no = F.col("_copy")
    increment = _exponential_draw(seed, duplicate_no) / (
        F.col("_copies") - duplicate_no + 1
    )
    key_cols = [*df.columns, "n_rows", "_deadline", "_key"]
    candidates_df = (
        _select_sample_candidates(df, size, by, seed)
        .groupBy(*key_cols)
        .agg(F.count("*").alias("_copies"))
        .filter(
            _exponential_draw(seed, F.lit(1)) / F.col("_copies") <= F.col("_deadline")
        )
        .withColumn(
            "_copy", F.expr(f"explode(sequence(1, int(least(_copies, {size}))))")
        )
        .withColumn(
            "_wait",
            F.sum(increment).over(Window.partitionBy(*key_cols).orderBy(duplicate_no)),
        )
        .filter("_wait <= _deadline")
    )
    sample_df = top_k(candidates_df, ["_wait", *df.columns], size, by, name="pick_no")
    non_group_cols = [name for name in df.columns if name not in by]
    return sample_df.select(*by, "pick_no", *non_group_cols, "n_rows")


def line_means(
    df: DataFrame, x_col: str, y_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``mean`` of ``y_col`` per series and distinct ``x_col``, numbered in x order."""
    means_df = (
        df.filter(is_finite(x_col, y_col))
        .groupBy(*by, x_col)
        .agg(F.count("*").alias("n_rows"), F.avg(y_col).alias("mean"))
    )
    numbered_df = add_row_numbers(means_df, [x_col], by, name="point_no")
    return numbered_df.select(
        *by, F.col("point_no").cast("int"), x_col, "n_rows", "mean"
    )
