"""Test suffix-based deduplication against a brute-force substring scan."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import jobs, suffix_dedup
from riskloom.llm.prefix_free import PrefixFreeParser
from riskloom.llm.suffix_dedup import HOT_KEY_COUNT, remove_repeated_passages
from riskloom.sources.tables import read_table
from tests.llm.corpora import (
    assert_same_rows,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import collect_rows


def reference_suffix_dedup(rows, min_length: int) -> list[tuple]:
    """Return each row's ID, byte length, removed spans and remaining bytes."""
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    rows.sort(
        key=lambda row: (row[0] is None, row[0] or 0, xxhash.xxh3_64_intdigest(row[1]))
    )
    seen, results = set(), []
    for doc_id, text in rows:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if text[start : start + min_length] in seen:
                duplicate_mask[start : start + min_length] = b"x" * min_length
            seen.add(text[start : start + min_length])
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results.append((doc_id, len(text), spans, deduplicated))
    return results


def assert_dedup_matches_reference(spark, rows, min_length: int) -> None:
    actual = [
        (
            doc_id,
            n_bytes,
            tuple((span["start"], span["stop"]) for span in spans),
            deduplicated,
        )
        for doc_id, n_bytes, spans, deduplicated in collect_rows(
            remove_repeated_passages(make_documents_df(spark, rows), min_length)
        )
    ]
    assert sorted(actual, key=str) == sorted(
        reference_suffix_dedup(rows, min_length), key=str
    )


@pytest.mark.usefixtures("losing_shuffle_output")
def test_job_matches_reference_after_stage_retries(spark, supplied):
    rows = collect_rows(
        read_table(spark, supplied, "documents").select("doc_id", "text")
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated in reference_suffix_dedup(rows, 100)
    ]
    assert_same_rows(jobs.repeated_passages(spark, supplied), expected)


def test_handles_edge_cases_and_passages_near_min_length(spark):
    passage = generate_prose(1, 100).replace("ü", "y")
    rows = [
        (20, passage),
        (21, f"<{passage[:99]}>"),
        (22, f"<{passage[5:105]}>"),
        (23, passage[200:300] + passage[:100]),
        (24, passage[:60]),
        (25, passage[60:120]),
        (26, "\0" * 150 + "ab" * 200 + "é" * 101),
        *make_edge_case_rows(),
    ]
    assert_dedup_matches_reference(spark, rows, 100)


@pytest.mark.parametrize("size", [1, 2, 7, 16, 33])
def test_deduplicates_highly_repetitive_text_at_any_min_length(spark, size):
    rng = random.Random(size)
    motifs = ["".join(rng.choices("ab\0", k=size // 3 + 1)) for _ in range(9)]
    texts = ["".join(rng.choices(motifs, k=rng.randrange(40))) for _ in range(80)]
    assert_dedup_matches_reference(
        spark, list(zip(rng.sample(range(-50, 50), 80), texts)), size
    )


def test_handles_many_buckets_spanning_arrow_batches(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "HASHES_PER_BUCKET", 20)
    monkeypatch.setattr(suffix_dedup, "OCCURRENCES_PER_BUCKET", 10)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    rows = [
        (
            n,
            f"{generate_prose(n, 60)} {generate_prose(n % 7, 80)} {generate_prose(n, 30)}",
        )
        for n in range(50)
    ]
    assert_dedup_matches_reference(session, rows, 100)


def test_handles_hot_key_with_varying_context(spark):
    rng = random.Random(0)

    def random_padding() -> str:
        return "".join(rng.choices("abcdefgh", k=rng.randrange(9)))

    rows = [
        (n, f"{random_padding()}a very common line{random_padding()}")
        for n in range(HOT_KEY_COUNT + 2000)
    ]
    assert_dedup_matches_reference(spark, rows, 22)


@settings(deadline=None)
@given(st.text("ab\0", min_size=30, max_size=200), st.integers(1, 30))
def test_prefix_free_parse_yields_sorted_suffix_order(text, depth):
    parser, text = PrefixFreeParser(depth), text.encode()
    data = np.frombuffer(text, np.uint8)
    occurrences = parser.occurrences(
        data, parser.phrases(data, np.array([0, len(data)]))
    )
    indices, offsets, run_boundaries = parser.corpus_order(occurrences)
    starts = occurrences["origin"]["at"][indices] - parser.reach + offsets
    substrings = [text[start : start + depth] for start in starts]
    assert sorted(starts) == list(
        range(len(text) - depth + 1)
    ) and substrings == sorted(substrings)
    assert [substrings[run_start] for run_start in run_boundaries[:-1]] == sorted(
        set(substrings)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).isEmpty()
