"""Skew-resistant exact deduplication that resolves heavy hitters before shuffling.

Mergeable Misra-Gries summaries (Agarwal et al., 2012) find every digest that may be frequent. An
exact count verifies these candidates, and the row to keep for each is broadcast, so their
duplicates are resolved map-side. Only the remaining digests, none of which can be a hot key, are
shuffled. The implementation uses only built-in Spark SQL.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one
space. A null text is treated as empty, and texts are hashed in full. The smallest ``doc_id`` is
kept, with nulls ordered last. Identical rows are each counted, and only one is kept. Empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.texts import row_struct
from riskloom.session import get_shuffle_partitions
from riskloom.sources.folders import materialize, materialize_with_metrics

# Number of summaries merged per task.
FAN_IN = 64
# Maximum number of digests to broadcast (about 15 MB).
MAX_COUNTERS = 200_000
# Single spaces need no replacement, so skipping them avoids most regex matches.
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of the normalised ``text``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return F.unhex(F.sha2(F.regexp_replace(text, _WHITESPACE_PATTERN, " "), 256))


def misra_gries(digests: DataFrame, parts: int, counters: int) -> DataFrame:
    """Return at most ``counters`` digests, including all that exceed 1 / (counters + 1) of rows.

    One summary is built for each of the ``parts`` values of column ``part``, and the summaries are
    merged by tree aggregation. Both steps sum the counters, then subtract the largest counter that
    does not fit in the summary. Duplicates are combined map-side, so only their count is shuffled.
    """
    weight_window = (
        Window.partitionBy("part")
        .orderBy(F.desc("weight"))
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    decrement = F.coalesce(
        F.nth_value("weight", counters + 1).over(weight_window), F.lit(0)
    )

    def summarise(weights: DataFrame) -> DataFrame:
        summed = weights.groupBy("part", "digest").agg(F.sum("weight").alias("weight"))
        return summed.withColumn("weight", F.col("weight") - decrement).filter(
            "weight > 0"
        )

    summary = summarise(digests.select("part", "digest", F.lit(1).alias("weight")))
    while parts > 1:
        summary = summarise(summary.withColumn("part", F.expr(f"part DIV {FAN_IN}")))
        parts = -(-parts // FAN_IN)
    return summary.drop("part")


def _compute_digests_and_heavy_hitters(
    docs: DataFrame, counters: int | None
) -> tuple[DataFrame, DataFrame]:
    """Return every row's digest, and each verified heavy hitter's group size and row to keep."""
    counters = min(
        counters or max(1024, 4 * get_shuffle_partitions(docs.sparkSession)),
        MAX_COUNTERS,
    )
    digests, metrics = materialize_with_metrics(
        docs.select(
            "doc_id",
            text_digest().alias("digest"),
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("row_no"),
        ),
        last_part=F.max("part"),
    )
    # A 64-bit hash is enough for the summaries: a collision only adds a candidate to verify.
    short_digest = F.xxhash64("digest")
    num_partitions = (metrics["last_part"] or 0) + 1
    summary = misra_gries(
        digests.select("part", short_digest.alias("digest")), num_partitions, counters
    )
    candidates = summary.select(F.col("digest").alias("candidate"))
    heavy_hitters = (
        digests.join(
            F.broadcast(candidates), short_digest == F.col("candidate"), "left_semi"
        )
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("keep_id"),
            F.count("*").alias("group_size"),
            F.min_by("row_no", F.struct(F.isnull("doc_id"), "doc_id", "row_no")).alias(
                "keep_row"
            ),
        )
        .filter(F.col("group_size") * (counters + 1) > metrics["rows"])
    )
    return digests, F.broadcast(materialize(heavy_hitters))


def mark_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the binary ``digest`` per row.

    :param counters: the number of counters per summary. The default limits any shuffled group to a
        quarter of an average partition. It does not affect the result.
    """
    digests, heavy_hitters = _compute_digests_and_heavy_hitters(docs, counters)
    frequent_df = digests.join(heavy_hitters, "digest").withColumn(
        "kept", F.expr("row_no = keep_row")
    )
    dedup_window = Window.partitionBy("digest").orderBy(F.asc_nulls_last("doc_id"))
    group_window = dedup_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    infrequent_df = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "keep_id": F.min("doc_id").over(group_window),
            "group_size": F.count("*").over(group_window),
            "kept": F.row_number().over(dedup_window) == 1,
        }
    )
    columns = "doc_id", "keep_id", "group_size", "kept", "digest"
    return frequent_df.select(*columns).union(infrequent_df.select(*columns))


def drop_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Deduplicate by text, keeping all columns. Heavy-hitter duplicates are dropped map-side."""
    _, heavy_hitters = _compute_digests_and_heavy_hitters(docs, counters)
    dedup_window = Window.partitionBy("digest").orderBy(F.asc_nulls_last("row.doc_id"))
    return (
        docs.select(row_struct(docs), text_digest().alias("digest"))
        .join(heavy_hitters, "digest", "left")
        .filter("group_size IS NULL OR row.doc_id <=> keep_id")
        .withColumn("place", F.row_number().over(dedup_window))
        .filter("place = 1")
        .select("row.*")
    )
