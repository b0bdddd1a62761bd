"""Tests for SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm import jobs, simhash
from riskloom.llm.components import connected_components
from riskloom.sources.tables import read_table, create_local_df
from tests.llm.corpora import (
    assert_documents_equal,
    assert_same_rows,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import get_physical_plan, collect_rows


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[pos : pos + 4])
        for pos in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    bit_counts = [
        int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_connected_components(
    fingerprints: list[int], max_distance: int = 4
) -> list[int]:
    """Return the smallest index in each fingerprint's connected component."""
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    is_near = np.bitwise_count(values[:, None] ^ values) <= max_distance
    groups = np.arange(len(values))
    while not np.array_equal(
        updated := np.where(is_near, groups, len(values)).min(axis=1), groups
    ):
        groups = updated
    return groups.tolist()


def reference_simhash_dedup(rows) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = reference_connected_components(fingerprints)
    min_doc_ids = {}
    for (doc_id, _), group in zip(rows, groups):
        if doc_id is not None:
            min_doc_ids[group] = min(doc_id, min_doc_ids.get(group, doc_id))
    return [
        (row[0], f"{fp:016x}", min_doc_ids.get(g))
        for row, fp, g in zip(rows, fingerprints, groups)
    ]


def test_job_matches_brute_force(spark, supplied):
    rows = collect_rows(
        read_table(spark, supplied, "documents").select("doc_id", "text")
    )
    assert_same_rows(jobs.near_copies(spark, supplied), reference_simhash_dedup(rows))


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_rows_match_brute_force(spark, tmp_path):
    rows = [
        *((n, f"{generate_prose(n % 3, 400)} edit{n}") for n in range(30)),
        *make_edge_case_rows(),
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        jobs.near_copies(spark, str(tmp_path)), reference_simhash_dedup(rows)
    )


def test_keeps_exactly_one_full_row_per_group(spark):
    first, second, third = (generate_prose(seed, 900) for seed in range(3))
    expected = [(1, first), (2, second), (None, third), (4, None)]
    duplicates = [
        (1, first),
        (2, f"{first} more"),
        (None, first),
        (None, third),
        (5, " "),
    ]
    assert_documents_equal(
        simhash.drop_near_duplicates(make_documents_df(spark, duplicates + expected)),
        expected,
    )


@pytest.mark.parametrize("max_distance", [3, 4])
def test_skewed_signatures_are_tiled_without_losing_edges(
    spark, monkeypatch, max_distance
):
    monkeypatch.setattr(simhash, "SHARE_SIZE", 60)
    monkeypatch.setattr(simhash, "CROWD_PROBE", 2)
    rng = random.Random(max_distance)
    fingerprints = sorted(
        {sum(1 << bit for bit in rng.sample(range(20, 63), 5)) for _ in range(500)}
    )
    fingerprints_df = create_local_df(spark, zip(fingerprints), "fingerprint BIGINT")
    roots = [
        fingerprints[group]
        for group in reference_connected_components(fingerprints, max_distance)
    ]
    expected = [
        (value, root) for value, root in zip(fingerprints, roots) if value != root
    ]
    assert 0 < len(expected) < len(fingerprints) - 1
    assert_same_rows(
        simhash.cluster_fingerprints(fingerprints_df, max_distance), expected
    )


@given(st.sets(st.integers(0, 63), max_size=9))
def test_near_duplicate_fingerprints_share_a_signature(bits):
    difference = sum(1 << bit for bit in bits)
    assert any(mask & difference == 0 for mask in simhash.wildcard_masks(len(bits)))


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = random.Random(0).sample(range(-60, 60), 120)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(999, leaf) for leaf in range(500, 600)]
    actual = connected_components(
        create_local_df(spark, edges, "node BIGINT, root BIGINT")
    )
    expected = [(n, -60) for n in range(-59, 60)] + [
        (n, 500) for n in [*range(501, 600), 999]
    ]
    assert_same_rows(actual, expected)


def test_handles_empty_input(spark):
    assert simhash.assign_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("max_distance", [0, 4, 9, 63])
def test_masks_are_split_into_bundles_within_size_limit(max_distance):
    bundles = simhash.mask_bundles(max_distance)
    assert [mask for masks in bundles for mask in masks] == simhash.wildcard_masks(
        max_distance
    )
    assert all(1 <= len(masks) <= simhash.MASKS_PER_BUNDLE for masks in bundles)


def test_signatures_are_exploded_after_shuffle(spark):
    index = simhash.build_signature_index(
        spark.range(50).selectExpr("xxhash64(id) AS fingerprint")
    )
    assert "Generate" in get_physical_plan(index).partition("Exchange")[0]
    assert len(simhash.mask_bundles(4)) == 9 and index.distinct().count() == 50 * 64
