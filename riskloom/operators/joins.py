"""Join helpers that handle data skew by broadcasting or salting hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import quoted
from riskloom.sources.folders import materialize_with_metrics
from riskloom.sources.tables import create_local_df

# Broadcast threshold. Lookup rows hold a key and a few numbers, so this is tens of megabytes.
BROADCAST_ROWS = 1_000_000
# Target rows per salt bucket; a key with more rows is split across several tasks.
ROWS_PER_SHARE = 1_000_000
# The sampling fraction for detecting hot keys, and how many of the most frequent are salted.
PROBE_FRACTION = 0.001
MAX_HOT_KEYS = 100_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join with null-safe equality, so null keys match as they do in ``groupBy``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), F.expr(condition), how).drop(
        *right_keys.values()
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    lookup_rows: int | None = None,
    match_nulls: bool = True,
) -> DataFrame:
    """Join a large, possibly skewed table to a narrow lookup table with few rows per key.

    The lookup is counted, unless ``lookup_rows`` gives an upper bound, and broadcast if it is small.
    Otherwise both sides are shuffled, with each hot key salted in proportion to its row count.
    Without join keys, the lookup must be a single row of totals, which is added as literal columns.

    :param how: ``inner``, ``left``, ``left_semi`` or ``left_anti``
    """
    if not keys:
        return _join_as_literals(rows, lookup, how)
    if lookup_rows is None:
        lookup, metrics = materialize_with_metrics(lookup)
        lookup_rows = metrics["rows"]
    if lookup_rows <= BROADCAST_ROWS:
        return _join(rows, F.broadcast(lookup), keys, how, match_nulls)
    return join_salted(rows, lookup, keys, how, match_nulls=match_nulls)


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = True,
) -> DataFrame:
    """Run the salted shuffle join of :func:`join_lookup`; also suits lookups too wide to broadcast."""
    rows, lookup = _salt_hot_keys(rows, lookup, keys)
    return _join(rows, lookup, [*keys, "_salt"], how, match_nulls).drop("_salt")


def _join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, match_nulls: bool
) -> DataFrame:
    if match_nulls:
        return join_null_safe(rows, lookup, keys, how)
    return rows.join(lookup, list(keys), how)


def _join_as_literals(rows: DataFrame, totals_df: DataFrame, how: str) -> DataFrame:
    totals_row = totals_df.first()
    literal_cols = {
        field.name: F.lit(totals_row and totals_row[field.name]).cast(field.dataType)
        for field in totals_df.schema
    }
    return rows.withColumns(literal_cols).filter(
        F.lit(totals_row is not None or how == "left")
    )


def _salt_hot_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split each hot key's rows into salt buckets and replicate its lookup rows to every bucket.

    Sampling only affects partitioning; each row still joins to its match exactly once.
    """
    key_hash = F.xxhash64(
        *[F.col(key).try_cast(rows.schema[key].dataType) for key in keys]
    )
    num_buckets = F.ceil(F.count("*") / (PROBE_FRACTION * ROWS_PER_SHARE))
    hot_keys = (
        rows.select(key_hash.alias("_heavy"))
        .sample(PROBE_FRACTION, seed=0)
        .groupBy("_heavy")
        .agg(num_buckets.alias("_shares"))
        .filter("_shares > 1")
        .orderBy(F.desc("_shares"))
        .limit(MAX_HOT_KEYS)
        .collect()
    )

    def add_bucket_count(df: DataFrame) -> DataFrame:
        hot_keys_df = create_local_df(
            df.sparkSession, hot_keys, "_heavy BIGINT, _shares BIGINT"
        )
        joined_df = df.join(
            F.broadcast(hot_keys_df), key_hash == F.col("_heavy"), "left"
        )
        return joined_df.drop("_heavy").fillna({"_shares": 1})

    # Salt by partition ID, since a row hash would send exact duplicates to the same bucket.
    salted_df = add_bucket_count(rows).withColumn(
        "_salt", F.spark_partition_id() % F.col("_shares")
    )
    replicated_df = add_bucket_count(lookup).withColumn(
        "_salt", F.expr("explode(sequence(0L, _shares - 1))")
    )
    return salted_df.drop("_shares"), replicated_df.drop("_shares")
