"""SimHash near-duplicate detection using deletion variants (Zhang et al., 2013).

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, at least
one segment differs by at most one bit. Each fingerprint therefore gets 64 signatures, each a
segment with one bit masked out. A sort-merge self-join on signature finds and verifies every
near-duplicate pair. The join runs inside the tasks, which incrementally reduce the pairs to a
spanning forest, so a group's full pair list is never materialized. Fingerprints are deduplicated
first, and skewed signatures are salted across tasks. Signatures with adjacent wildcards share most
of their bits, so they are shuffled as one row, partitioned by those bits, and exploded afterwards:
9 shuffled rows instead of 64 at a distance of four.

Null, empty and blank texts have fingerprint zero and are matched like any other. Texts are never
truncated. A group is identified by its smallest ``doc_id``, or null if all its ids are null.
Duplicate rows share a group; a shared id alone is not a match. Empty input gives empty output.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import islice, repeat
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from riskloom.llm import hamming
from riskloom.llm.components import connected_components, union_edges
from riskloom.llm.texts import map_texts, utf8, row_struct
from riskloom.operators.joins import join_lookup
from riskloom.session import ship_package, get_shuffle_partitions
from riskloom.sources.folders import materialize

SHINGLE_SEED = 42
# Maximum number of a fingerprint's signatures that are shuffled as one row.
MASKS_PER_BUNDLE = 8
# Signatures with more fingerprints than this are salted into shards of about this size.
SHARE_SIZE = 32_768
# Skew detection samples one in this many fingerprints. It affects only partitioning, not results.
CROWD_PROBE = 256
_SHINGLE_BATCH_SIZE = 1 << 15
_PAIR_BATCH_SIZE = 1 << 20


def simhash(text: bytes, shingle_words: int = 4) -> int:
    """Return the signed 64-bit fingerprint: a bitwise majority vote of the shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    shifted = [
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    ]
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SHINGLE_SEED))
    votes = np.zeros(64, np.int64)
    while len(chunk := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts = (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        votes += 2 * bit_counts.astype(np.int64) - len(chunk)
    return int(np.packbits(votes > 0).view(np.int64)[0])


def fingerprint(text: Column | str = "text", shingle_words: int = 4) -> Column:
    """Compute the :func:`simhash` of a text column."""
    return map_texts(
        lambda texts: [simhash(x, shingle_words) for x in texts.to_pylist()],
        text,
        "BIGINT",
    )


def wildcard_masks(max_distance: int) -> list[int]:
    """Return one signed 64-bit mask per bit, selecting the other bits of its segment."""
    segments = _split_bit_segments(max_distance)
    masks = [
        sum(1 << bit for bit in bits if bit != wildcard)
        for bits in segments
        for wildcard in bits
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _split_bit_segments(max_distance: int) -> list[list[int]]:
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63")
    return [
        part.tolist() for part in np.array_split(np.arange(64), max_distance // 2 + 1)
    ]


def mask_bundles(max_distance: int) -> list[list[int]]:
    """Group the masks into bundles whose wildcards span at most about a third of a segment."""
    masks, bundles = wildcard_masks(max_distance), []
    for bits in _split_bit_segments(max_distance):
        parts = np.array_split(
            bits, min(len(bits), max(3, -(-len(bits) // MASKS_PER_BUNDLE)))
        )
        bundles += [[masks[bit] for bit in part] for part in parts]
    return bundles


def _long_array_sql(values: Iterable[int]) -> str:
    return f"array({', '.join(f'{value}L' for value in values)})"


def _add_routing_keys(fingerprints: DataFrame, bundles: list[list[int]]) -> DataFrame:
    """Emit a row per fingerprint and ``bundle``; ``route`` hashes the bits common to its masks."""
    common_masks = _long_array_sql(reduce(and_, masks) for masks in bundles)
    exploded_df = fingerprints.selectExpr(
        "fingerprint", f"posexplode({common_masks}) AS (bundle, mask)"
    )
    return exploded_df.selectExpr(
        "xxhash64(bundle, fingerprint & mask) AS route", "bundle", "fingerprint"
    )


def _explode_signatures(routed_df: DataFrame, bundles: list[list[int]]) -> DataFrame:
    """Explode each bundle into its signatures. Equal signatures always have the same route."""
    masks_sql = f"array({', '.join(map(_long_array_sql, bundles))})[bundle]"
    variants_df = routed_df.selectExpr(
        "route", "fingerprint", f"explode({masks_sql}) AS mask"
    )
    return variants_df.withColumn(
        "signature", F.expr("xxhash64(route, mask, fingerprint & mask)")
    )


def _salt_skewed_routes(fingerprints: DataFrame, bundles: list[list[int]]) -> DataFrame:
    """Add routing keys, splitting each route with a skewed signature into one per shard pair."""
    sample_df = fingerprints.filter(
        F.pmod(F.xxhash64("fingerprint"), F.lit(CROWD_PROBE)) == 0
    )
    skewed_df = (
        _explode_signatures(_add_routing_keys(sample_df, bundles), bundles)
        .groupBy("route", "signature")
        .agg(F.ceil(F.count("*") * CROWD_PROBE / SHARE_SIZE).alias("shares"))
        .filter("shares > 1")
        .groupBy("route")
        .agg(F.max("shares").alias("shares"))
    )
    salted_key = F.xxhash64(
        "route", F.least("share", "other"), F.greatest("share", "other")
    )
    return (
        join_lookup(
            _add_routing_keys(fingerprints, bundles),
            skewed_df,
            ["route"],
            "left",
            match_nulls=False,
        )
        .fillna({"shares": 1})
        .withColumn("share", F.pmod(F.hash("fingerprint"), "shares"))
        .withColumn("other", F.expr("explode(sequence(0L, shares - 1))"))
        .select(salted_key.alias("route"), "bundle", "fingerprint")
    )


def build_signature_index(fingerprints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Return (``signature``, ``fingerprint``) rows, co-partitioned and sorted by signature."""
    bundles = mask_bundles(max_distance)
    num_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    partitioned_df = _salt_skewed_routes(fingerprints, bundles).repartition(
        num_partitions, "route"
    )
    signatures_df = _explode_signatures(partitioned_df, bundles).select(
        "signature", "fingerprint"
    )
    return signatures_df.sortWithinPartitions("signature")


def _spanning_forest(rows: np.ndarray, max_distance: int) -> pa.RecordBatch:
    nodes, node_indices = np.unique(rows[1], return_inverse=True)
    roots = np.arange(len(nodes))
    pending_edges = []
    num_pairs = 0
    for pairs in hamming.find_near_duplicate_edges(
        rows[0], rows[1].view(np.uint64), max_distance
    ):
        left, right = edges = roots[node_indices[pairs]]
        pending_edges.append(edges[:, left != right])
        num_pairs += len(left)
        if num_pairs >= _PAIR_BATCH_SIZE:
            roots = union_edges(roots, *np.hstack(pending_edges))
            pending_edges = []
            num_pairs = 0
    if pending_edges:
        roots = union_edges(roots, *np.hstack(pending_edges))
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "root": nodes[roots[has_parent]]}
    )


def _self_join_sorted(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Self-join rows sorted by signature, buffering the last run as it may span batches."""
    rows = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack([rows, [column.to_numpy() for column in batch.columns]])
        if last_run_start := np.searchsorted(rows[0], rows[0, -1]):
            yield _spanning_forest(rows[:, :last_run_start], max_distance)
            rows = rows[:, last_run_start:]
    yield _spanning_forest(rows, max_distance)


def cluster_fingerprints(fingerprints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Map each distinct ``fingerprint`` to its component's minimum, ``root``; omit the roots."""
    ship_package(fingerprints.sparkSession)
    edges_df = build_signature_index(fingerprints, max_distance).mapInArrow(
        partial(_self_join_sorted, max_distance=max_distance),
        "node BIGINT, root BIGINT",
    )
    return connected_components(edges_df).withColumnRenamed("node", "fingerprint")


def _identity() -> Column:
    """Build a row key that sorts by id, nulls last, with the text hash as a tie-breaker."""
    fields = (
        F.isnull("doc_id").alias("no_id"),
        "doc_id",
        F.xxhash64(utf8()).alias("text_hash"),
    )
    return F.struct(*fields).alias("identity")


def _with_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``identity``, ``fingerprint`` and group ``winner`` (null if singleton)."""
    hashed_df = materialize(
        docs.select(
            _identity(), fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(
            F.min("identity").alias("first"), F.count("*").alias("n")
        )
    )
    components_df = cluster_fingerprints(
        distinct_df.select("fingerprint"), max_distance
    )
    members_df = distinct_df.join(components_df, "fingerprint", "left")
    members_df = materialize(
        members_df.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    representatives_df = (
        members_df.groupBy("root")
        .agg(F.min("first").alias("winner"), F.sum("n").alias("size"))
        .filter("size > 1")
        .drop("size")
    )
    lookup_df = join_lookup(members_df, representatives_df, ["root"]).select(
        "fingerprint", "winner"
    )
    return join_lookup(hashed_df, lookup_df, ["fingerprint"], "left")


def assign_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's min id)."""
    component_id = F.coalesce("winner", "identity")["doc_id"].alias("component_id")
    grouped_df = _with_group_representatives(docs, shingle_words, max_distance)
    return grouped_df.select("identity.doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per group, one with the smallest ``doc_id``, preserving all columns."""
    duplicates_df = (
        _with_group_representatives(docs, shingle_words, max_distance)
        .filter("winner IS NOT NULL")
        .groupBy("identity", F.expr("identity <=> winner").alias("wins"))
        .count()
        .filter("NOT wins OR count > 1")
        .select("identity.doc_id", "identity.text_hash", "wins")
    )
    keyed_df = docs.select(row_struct(docs), _identity()).select("row", "identity.*")
    flagged_df = join_lookup(keyed_df, duplicates_df, ["doc_id", "text_hash"], "left")
    deduplicated_df = flagged_df.filter("wins").dropDuplicates(["doc_id", "text_hash"])
    return (
        flagged_df.filter("wins IS NULL").unionByName(deduplicated_df).select("row.*")
    )
