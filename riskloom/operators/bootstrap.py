"""Bootstrap confidence intervals for means and AUC.

Rows are first aggregated to counts per distinct value, and resampling operates on those counts.
Groups that span several tasks use the Poisson bootstrap, which needs no coordination between tasks
and matches ordinary resampling for large groups (Hanley and MacGibbon, 2006). Every random stream
is seeded from the data it resamples, so the intervals do not depend on the input's partitioning.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.randomness import splitmix64, random_key
from riskloom.operators.joins import join_null_safe, join_lookup
from riskloom.operators.metrics import auc_from_slices, count_classes_by_score
from riskloom.operators.ordering import SLICE_COL
from riskloom.session import ship_package, get_shuffle_partitions
from riskloom.sources.folders import materialize

RESAMPLES = 1000
CONFIDENCE_LEVEL = 0.95
# Target number of distinct values per chunk. Larger groups are resampled in several chunks.
CHUNK_VALUES = 1024
# Number of distinct scores for which bootstrap weights are generated at a time.
SCORES_PER_BATCH = 128


def _tail_probabilities(level: float) -> list[float]:
    return [(1 - level) / 2, (1 + level) / 2]


def _make_rng(key: int) -> np.random.Generator:
    return np.random.default_rng(key % 2**64)


def _resampled_sums(
    rng: np.random.Generator,
    values: np.ndarray,
    counts: np.ndarray,
    sample_sizes: np.ndarray,
) -> np.ndarray:
    """Sample with replacement once per sample size and return the sum of each sample."""
    n_rows = counts.sum()
    # Sampling a row is several times cheaper than drawing a multinomial count for a value.
    if n_rows <= 8 * len(values) and (sample_sizes == n_rows).all():
        return np.repeat(values, counts)[
            rng.integers(n_rows, size=(n_rows, len(sample_sizes)))
        ].sum(axis=0)
    return rng.multinomial(sample_sizes, counts / n_rows) @ values


def _iter_chunks(
    keys: pa.Array, values: pa.Array, counts: pa.Array
) -> Iterator[tuple[np.random.Generator, np.ndarray, np.ndarray]]:
    for key, chunk_values, chunk_counts in zip(keys.to_pylist(), values, counts):
        yield _make_rng(
            key
        ), chunk_values.values.to_numpy(), chunk_counts.values.to_numpy()


def _chunk_value_counts(
    frame: DataFrame, value_col: str, by: Sequence[str], seed: int
) -> DataFrame:
    """Collect each group's distinct ``_values`` and their ``_counts`` into bounded-length arrays.

    ``_chunk`` is null for groups that fit in a single row.
    """
    counts_df = materialize(
        frame.groupBy(*by, F.col(value_col).cast("double").alias("_value")).count()
    )
    n_chunks = F.ceil(F.count("*") / CHUNK_VALUES).alias("_chunks")
    large_groups_df = counts_df.groupBy(*by).agg(n_chunks).filter("_chunks > 1")
    value_counts_sql = "sort_array(collect_list(struct(_value, count)))"
    return (
        join_lookup(counts_df, large_groups_df, by, "left")
        .withColumn("_chunk", F.expr("pmod(xxhash64(_value), _chunks)"))
        .repartition(get_shuffle_partitions(frame.sparkSession), *by, "_chunk")
        .groupBy(*by, "_chunk")
        .agg(
            F.expr(f"{value_counts_sql}._value AS _values"),
            F.expr(f"{value_counts_sql}.count AS _counts"),
            F.expr(
                f"aggregate({value_counts_sql}, 0D, (total, t) -> total + t._value * t.count) AS _sum"
            ),
            F.expr("sum(count) AS n_rows"),
            random_key(seed, *by, "_chunk").alias("_key"),
        )
    )


def _bootstrap_single_chunk_groups(
    groups_df: DataFrame, resamples: int, level: float
) -> DataFrame:
    @F.arrow_udf("array<double>")
    def compute_ci(keys: pa.Array, values: pa.Array, counts: pa.Array) -> pa.Array:
        means = np.empty((len(keys), resamples))
        for row, (rng, v, c) in zip(means, _iter_chunks(keys, values, counts)):
            row[:] = _resampled_sums(rng, v, c, np.full(resamples, c.sum())) / c.sum()
        means.sort(axis=1)
        return pa.array(
            np.quantile(means, _tail_probabilities(level), axis=1).T.tolist()
        )

    groups_df = groups_df.withColumn("mean", F.expr("_sum / n_rows"))
    zero_width_ci = F.expr("IF(n_rows > 1, array(mean, mean), NULL)")
    constant_df = groups_df.filter("size(_values) = 1").withColumn(
        "_band", zero_width_ci
    )
    non_constant_df = groups_df.filter("size(_values) > 1")
    return constant_df.union(
        non_constant_df.withColumn("_band", compute_ci("_key", "_values", "_counts"))
    )


def _bootstrap_multi_chunk_groups(
    chunks_df: DataFrame, by: Sequence[str], resamples: int, level: float
) -> DataFrame:
    @F.arrow_udf("array<array<double>>")
    def draw_sums_and_sizes(
        keys: pa.Array, values: pa.Array, counts: pa.Array
    ) -> pa.Array:
        results = []
        for rng, v, c in _iter_chunks(keys, values, counts):
            sample_sizes = rng.poisson(c.sum(), resamples)
            results.append(
                np.column_stack(
                    [_resampled_sums(rng, v, c, sample_sizes), sample_sizes]
                ).tolist()
            )
        return pa.array(results)

    draws = F.posexplode(draw_sums_and_sizes("_key", "_values", "_counts")).alias(
        "_resample", "_drawn"
    )
    ci_df = (
        chunks_df.select(*by, draws)
        .groupBy(*by, "_resample")
        .agg(F.expr("try_divide(sum(_drawn[0]), sum(_drawn[1])) AS _mean"))
        .groupBy(*by)
        .agg(F.percentile("_mean", _tail_probabilities(level)).alias("_band"))
    )
    group_aggs = F.expr("sum(_sum) / sum(n_rows) AS mean"), F.expr(
        "sum(n_rows) AS n_rows"
    )
    return join_null_safe(chunks_df.groupBy(*by).agg(*group_aggs), ci_df, by)


def bootstrap_mean_ci(
    frame: DataFrame,
    value_col: str,
    by: Sequence[str],
    resamples: int = RESAMPLES,
    level: float = CONFIDENCE_LEVEL,
    seed: int = 0,
) -> DataFrame:
    """Return each group's ``n_rows``, ``mean`` and confidence interval (``ci_low``, ``ci_high``).

    Values must be finite. The interval is null for single-row groups.
    """
    ship_package(frame.sparkSession)
    chunks_df = materialize(_chunk_value_counts(frame, value_col, by, seed))
    single_chunk_df = _bootstrap_single_chunk_groups(
        chunks_df.filter("_chunk IS NULL"), resamples, level
    )
    multi_chunk_df = _bootstrap_multi_chunk_groups(
        chunks_df.filter("_chunk IS NOT NULL"), by, resamples, level
    )
    columns = [
        *by,
        "n_rows",
        "mean",
        F.expr("_band[0] AS ci_low"),
        F.expr("_band[1] AS ci_high"),
    ]
    return single_chunk_df.select(*columns).union(multi_chunk_df.select(*columns))


@lru_cache(128)
def _poisson_quantiles(mean: int) -> np.ndarray:
    """Build an inverse-CDF lookup table that maps each 16-bit integer to a Poisson draw."""
    half_width = 10 + 6 * math.isqrt(mean)
    values = np.arange(max(0, mean - half_width), mean + half_width, dtype=float)
    log_weights = np.cumsum(np.log(mean / np.maximum(values, 1)))
    cum_weights = np.cumsum(np.exp(log_weights - log_weights.max()))
    return np.repeat(
        values,
        np.diff(np.rint(cum_weights / cum_weights[-1] * 2**16).astype(int), prepend=0),
    )


def _poisson_weights(
    keys: np.ndarray, counts: np.ndarray, resamples: int
) -> np.ndarray:
    """Return one row per key: its count, then Poisson draws with that mean, seeded by the key."""
    bits = splitmix64(
        keys[:, None] + splitmix64(np.arange(resamples // 4 + 1, dtype=np.uint64))
    )
    uniform = bits.view(np.uint16)[:, : resamples + 1]
    weights = _poisson_quantiles(1).take(uniform)
    for count in np.unique(counts[counts > 1]).tolist():
        weights[counts == count] = _poisson_quantiles(count).take(
            uniform[counts == count]
        )
    weights[:, 0] = counts
    return weights


def _accumulate_score_batch(
    totals: np.ndarray, keys: np.ndarray, n_pos: np.ndarray, n_neg: np.ndarray
) -> None:
    """Update each resample's totals in place from the class counts of a batch of ascending scores."""
    (total_pos, total_neg, wins), resamples = totals, totals.shape[1] - 1
    has_pos, has_neg = n_pos > 0, n_neg > 0
    pos_weights = _poisson_weights(
        keys[has_pos].view(np.uint64), n_pos[has_pos], resamples
    )
    neg_weights = _poisson_weights(
        ~keys[has_neg].view(np.uint64), n_neg[has_neg], resamples
    )
    # Mann-Whitney U: a positive counts 1 for each lower-scored negative and 0.5 for each tie.
    pairwise_wins = (
        np.sign(np.flatnonzero(has_pos)[:, None] - np.flatnonzero(has_neg)) + 1
    ) / 2
    wins += (
        np.einsum("ij,ij->j", pos_weights, pairwise_wins @ neg_weights)
        + pos_weights.sum(axis=0) * total_neg
    )
    total_pos += pos_weights.sum(axis=0)
    total_neg += neg_weights.sum(axis=0)


def _resample_slice(
    batches: Iterator[pa.RecordBatch], resamples: int
) -> Iterator[pa.RecordBatch]:
    """Accumulate positives, negatives and wins per group and resample over a sorted partition.

    Resample 0 includes every row exactly once, which gives the AUC point estimate.
    """
    totals = defaultdict(lambda: np.zeros((3, resamples + 1)))
    for batch in batches:
        *group_columns, keys, positives, negatives = batch.columns
        score_counts = np.array(
            [column.to_numpy() for column in (keys, positives, negatives)]
        )
        group_ends = sorted(
            {
                e
                for c in group_columns
                for e in pc.run_end_encode(c).run_ends.to_pylist()
            }
        )
        for group_start, group_end in zip([0, *group_ends], group_ends):
            group = tuple(column[group_start].as_py() for column in group_columns)
            for start in range(group_start, group_end, SCORES_PER_BATCH):
                _accumulate_score_batch(
                    totals[group],
                    *score_counts[:, start : min(start + SCORES_PER_BATCH, group_end)],
                )
    for group, group_totals in totals.items():
        fields = list(batch.schema)[: len(group)]
        columns = {
            f.name: pa.array([v] * (resamples + 1), f.type)
            for f, v in zip(fields, group)
        }
        columns["resample"] = np.arange(resamples + 1)
        yield pa.record_batch(
            columns | dict(zip(("positives", "negatives", "wins"), group_totals))
        )


def bootstrap_auc_ci(
    scored: DataFrame,
    score: str = "pred",
    label: str = "label",
    by: Sequence[str] = (),
    resamples: int = RESAMPLES,
    level: float = CONFIDENCE_LEVEL,
    seed: int = 0,
) -> DataFrame:
    """Return each group's ``n_rows``, exact ``auc`` and confidence interval (``ci_low``, ``ci_high``).

    Resamples that contain only one class are skipped.
    """
    spark = scored.sparkSession
    ship_package(spark)
    partitioned_df = (
        count_classes_by_score(scored, score, label, by)
        .repartitionByRange(get_shuffle_partitions(spark), *by, score)
        .sortWithinPartitions(*by, score)
        .withColumns(
            {SLICE_COL: F.spark_partition_id(), "_key": random_key(seed, *by, score)}
        )
        .select(*by, SLICE_COL, "_key", "positives", "negatives")
    )
    schema = partitioned_df.select(*by, SLICE_COL).schema.add("resample", "long")
    schema = (
        schema.add("positives", "double")
        .add("negatives", "double")
        .add("wins", "double")
    )
    slice_totals_df = partitioned_df.mapInArrow(
        partial(_resample_slice, resamples=resamples), schema
    )
    low, high = _tail_probabilities(level)
    return (
        auc_from_slices(slice_totals_df, [*by, "resample"])
        .groupBy(*by)
        .agg(
            F.expr(
                "bigint(max(n_positive + n_negative) FILTER (WHERE resample = 0)) AS n_rows"
            ),
            F.expr("max(auc) FILTER (WHERE resample = 0) AS auc"),
            F.expr(f"percentile(auc, {low}D) FILTER (WHERE resample > 0) AS ci_low"),
            F.expr(f"percentile(auc, {high}D) FILTER (WHERE resample > 0) AS ci_high"),
        )
    )
