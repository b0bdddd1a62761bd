"""Deterministic, size-bounded sampling for model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.texts import select_id_and_bytes


def _uniform_hash(*keys: str) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 62)) / (1 << 62)


def presample_by_hash(
    df: DataFrame, limit: int, population: int, *keys: str
) -> DataFrame:
    """Sample roughly ``2 * limit`` of about ``population`` rows by hash, without a shuffle."""
    return df.filter(_uniform_hash(*keys) < (2 * limit + 100) / max(population, 1))


def bounded_sample(df: DataFrame, limit: int, population: int, *keys: str) -> DataFrame:
    """Return up to ``limit`` of about ``population`` rows, taking the smallest hashes of ``keys``.

    The sample ends up in a single partition, so rows should be narrow and have distinct keys.
    """
    return (
        presample_by_hash(df, limit, population, *keys)
        .orderBy(_uniform_hash(*keys))
        .limit(limit)
    )


def sample_labelled_texts(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``limit`` ids sampled from ``labels``.

    Only labels of 0 or 1 are used. Null ids and ids with conflicting labels are excluded. An id
    that is duplicated in ``docs`` is also duplicated in the result.
    """
    labels = labels.select(F.col("doc_id").cast("long"), F.col("label").cast("int"))
    labels = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    consistent_labels = (
        labels.groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("other"))
        .filter("label = other")
        .drop("other")
    )
    sampled_labels = bounded_sample(consistent_labels, limit, labels.count(), "doc_id")
    return select_id_and_bytes(docs).join(F.broadcast(sampled_labels), "doc_id")
