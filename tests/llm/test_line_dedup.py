"""Tests for line deduplication against SQL with both lookup strategies, and its perfect hash."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import jobs, jobs_sql, line_dedup
from riskloom.llm.line_dedup import LineIndex, remove_common_lines
from riskloom.llm.perfect_hash import PerfectHash
from tests.llm.corpora import (
    assert_documents_equal,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import (
    assert_matches_sql,
    assert_same_table,
    get_physical_plan,
    run_sql,
)

FOOTER = "This footer is long enough to count as boilerplate"
ROWS = [
    *(
        (n, f"{generate_prose(n, 30)}\n{FOOTER}\n\n \t{FOOTER.upper()}\r\n")
        for n in range(40)
    ),
    *((n, "é" * 39 + "\n" + "ö" * 40) for n in range(50, 55)),
    (55, "Ö" * 40),
    *((n, f"{'four ' * 10}\n" * 3) for n in range(60, 64)),
    *[(70, "repeated " * 6)] * 5,
    *[(None, "without id " * 6)] * 5,
    (None, FOOTER),
    *make_edge_case_rows(),
]


def test_job_matches_sql_without_joining_or_shuffling_documents(spark, supplied):
    actual = jobs.common_lines(spark, supplied)
    assert not any(node in get_physical_plan(actual) for node in ("Join", "Exchange"))
    assert_matches_sql(actual, jobs_sql.COMMON_LINES, supplied)


@pytest.mark.parametrize("resident_shards", [32, 0], ids=["in place", "at the shards"])
@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
@pytest.mark.usefixtures("as_if_large")
def test_edge_case_rows_match_sql(spark, monkeypatch, rows, resident_shards):
    monkeypatch.setattr(line_dedup, "RESIDENT_SHARDS", resident_shards)
    monkeypatch.setattr(line_dedup, "HOT_DOCS", 30)
    docs = make_documents_df(spark, rows)
    cleaned = remove_common_lines(docs, LineIndex.build(docs))
    digest = F.sha2("row.text", 256).alias("kept_sha256")
    expected = run_sql(
        jobs_sql.COMMON_LINES, documents=docs.select("doc_id", "text").toArrow()
    )
    assert_same_table(
        cleaned.select("row.doc_id", "n_lines", "n_dropped", digest), expected
    )


def test_index_is_compact_and_applies_to_unseen_documents(spark):
    rows = [(n, f"{generate_prose(n, 24_000)}\n{FOOTER}") for n in range(10)]
    index = LineIndex.build(make_documents_df(spark, rows))
    shards = list(Path(urlparse(index.folder).path).glob("*.npz"))
    assert (
        len(shards) > 1 and sum(shard.stat().st_size for shard in shards) < 5 * 20_000
    )
    unseen_text = generate_prose(99, 6000)
    cleaned = remove_common_lines(
        make_documents_df(spark, [(50, f"{FOOTER}\n{unseen_text}")]), index
    )
    assert_documents_equal(cleaned.select("row.*"), [(50, unseen_text)])


@pytest.mark.parametrize("size", [0, 1, 2, 64, 50_000])
def test_hash_is_minimal_and_perfect_when_keys_share_64_bits(size):
    keys = np.stack([np.arange(size) % 7, np.arange(size) // 7], axis=1).astype(
        np.uint64
    )
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert 8 * perfect_hash.bits.nbytes <= 3.2 * size + 512


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 2), np.uint64))
