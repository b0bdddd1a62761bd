"""Cross-validation folds and holdout splits with exact sizes.

Assignment depends only on the IDs, which must be unique, and the seed. It is independent of the
input's row order and partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.randomness import random_key
from riskloom.operators.joins import join_lookup
from riskloom.operators.ordering import add_row_numbers

FOLD_SEED = 2020
HOLDOUT_SEED = 0
# Random keys are counted in 2^16 buckets, over which they are uniformly distributed.
BUCKET_BITS = 16


def _assign_random_splits(
    df: DataFrame,
    cut_points: Sequence[Fraction],
    id_col: str,
    by: Sequence[str],
    seed: int,
) -> DataFrame:
    """Add ``_run``: in random order, split i + 1 starts after ``ceil(n * cut_points[i])`` rows.

    The full table is neither sorted nor shuffled. Per-bucket key counts locate the bucket containing
    each split boundary, and ranking only those buckets gives the boundary keys. A row's split index
    is the number of boundary keys less than or equal to its own key.
    """
    keyed_df = df.withColumn("_key", random_key(seed, id_col))
    keys_df = keyed_df.select(
        *by, "_key", F.shiftright("_key", 64 - BUCKET_BITS).alias("_bucket")
    )
    group_window = Window.partitionBy(*by)
    bucket_size = F.col("count")
    rows_before = F.sum(bucket_size).over(group_window.orderBy("_bucket")) - bucket_size
    boundary_positions = (
        f"(_n * {p.numerator} + {p.denominator - 1}) DIV {p.denominator}"
        for p in cut_points
    )
    boundary_buckets_df = (
        keys_df.groupBy(*by, "_bucket")
        .count()
        .withColumns(
            {"_n": F.sum(bucket_size).over(group_window), "_before": rows_before}
        )
        .withColumn(
            "_place", F.expr(f"explode(array({', '.join(boundary_positions)}))")
        )
        .filter("_place - _before BETWEEN 0 AND count - 1")
        .select(*by, "_bucket", "_place", "_before")
    )
    rank = F.row_number().over(
        Window.partitionBy(*by, "_bucket", "_place").orderBy("_key")
    )
    boundary_keys_df = (
        join_lookup(keys_df, boundary_buckets_df, [*by, "_bucket"])
        .withColumn("_rank", rank)
        .filter("_before + _rank - 1 = _place")
        .groupBy(*by)
        .agg(F.collect_list("_key").alias("_starts"))
    )
    split_index_sql = " + ".join(
        f"IF(_key >= get(_starts, {i}), 1, 0)" for i in range(len(cut_points))
    )
    assigned_df = join_lookup(keyed_df, boundary_keys_df, by, "left").withColumn(
        "_run", F.expr(split_index_sql)
    )
    return assigned_df.drop("_key", "_starts")


def _validate_fold_count(num_folds: int) -> None:
    if num_folds < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, not {num_folds}")


def assign_shuffled_folds(
    df: DataFrame,
    num_folds: int,
    *,
    id_col: str = "id",
    stratify: str | None = None,
    seed: int = FOLD_SEED,
) -> DataFrame:
    """Add a random 1-based ``fold``. Fold sizes differ by at most one, per class if stratified."""
    _validate_fold_count(num_folds)
    cut_points = [Fraction(fold, num_folds) for fold in range(1, num_folds)]
    assigned_df = _assign_random_splits(
        df, cut_points, id_col, [stratify] if stratify else [], seed
    )
    return assigned_df.withColumn("fold", F.expr("_run + 1")).drop("_run")


def assign_ordered_folds(
    df: DataFrame, num_folds: int, *, id_col: str = "id", stratify: str | None = None
) -> DataFrame:
    """Add ``fold`` as equal-sized contiguous ranges of ascending ID, per class if stratified."""
    _validate_fold_count(num_folds)
    numbered_df = add_row_numbers(
        df, [id_col], [stratify] if stratify else [], name="_r", total="_n"
    )
    return numbered_df.withColumn(
        "fold", F.expr(f"int({num_folds} * (_r - 1) DIV _n + 1)")
    ).drop("_r", "_n")


def assign_holdout(
    df: DataFrame,
    test_fraction: float = 0.2,
    *,
    id_col: str = "id",
    seed: int = HOLDOUT_SEED,
) -> DataFrame:
    """Add ``side``: ``test`` for ``ceil(n * test_fraction)`` random rows, otherwise ``train``."""
    if not 0 < test_fraction < 1:
        raise ValueError(
            f"the test share must lie between 0 and 1, not at {test_fraction}"
        )
    assigned_df = _assign_random_splits(
        df, [Fraction(test_fraction).limit_denominator(100_000)], id_col, [], seed
    )
    return assigned_df.withColumn("side", F.expr("IF(_run = 0, 'test', 'train')")).drop(
        "_run"
    )


def split_train_valid(df: DataFrame, id_col: str = "id") -> tuple[DataFrame, DataFrame]:
    """Return the training and validation DataFrames of the default holdout split."""
    assigned_df = assign_holdout(df, id_col=id_col)
    return assigned_df.filter("side = 'train'").drop("side"), assigned_df.filter(
        "side = 'test'"
    ).drop("side")
