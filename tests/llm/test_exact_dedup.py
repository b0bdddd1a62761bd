"""Tests for exact deduplication against reference SQL, and for heavy-hitter split guarantees."""

from collections import Counter

import pytest

from riskloom.llm import exact_dedup, jobs, jobs_sql
from riskloom.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    misra_gries,
)
from riskloom.sources.tables import create_local_df
from tests.llm.corpora import (
    assert_documents_equal,
    assert_same_rows,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    words,
)
from tests.support import assert_matches_sql, get_physical_plan, collect_rows, run_sql

WHITESPACE_VARIANTS = ["a b", "a  b", "a\tb", "a \r\n\x0b\x0c b", " a b", "a b", "A b"]
ROWS = [
    *(
        (n, "a third of all rows" if n % 3 == 1 else generate_prose(n % 170, 8))
        for n in range(300)
    ),
    *enumerate(WHITESPACE_VARIANTS, 500),
    *[(1, "a third of all rows")] * 4,
    *[(None, "often, but never with an id")] * 60,
    *make_edge_case_rows(),
]


def test_job_matches_sql(spark, supplied):
    assert_matches_sql(
        jobs.exact_copies(spark, supplied), jobs_sql.EXACT_COPIES, supplied
    )


@pytest.mark.parametrize("counters", [1, 8, None])
def test_heavy_hitter_split_does_not_affect_results(spark, counters):
    docs = make_documents_df(spark, ROWS)
    sql_result = run_sql(
        jobs_sql.EXACT_COPIES, documents=docs.select("doc_id", "text").toArrow()
    )
    expected = [
        (*row, bytes.fromhex(digest)) for *row, digest in collect_rows(sql_result)
    ]
    assert_same_rows(mark_exact_duplicates(docs, counters), expected)


def test_keeps_one_full_row_per_text_without_python_udfs(spark):
    rows = [
        (5, "x  y"),
        (3, "x y"),
        (3, "x y"),
        (None, "x\ny"),
        (7, None),
        (8, ""),
        (None, "z"),
    ]
    deduped = drop_exact_duplicates(make_documents_df(spark, rows), counters=2)
    assert_documents_equal(deduped, [(3, "x y"), (7, None), (None, "z")])
    assert not any(
        node in get_physical_plan(deduped) for node in ("Python", "Arrow", "Pandas")
    )


def test_merged_summaries_keep_heavy_hitters_within_error_bound(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "FAN_IN", 3)
    items = words(0, 3000) + ["bunched at the end"] * 200
    rows = [(pos // 320, item) for pos, item in enumerate(items)]
    digests = create_local_df(spark, rows, "part INT, digest STRING")
    summary = dict(collect_rows(misra_gries(digests, parts=10, counters=40)))
    assert len(summary) <= 40
    for item, count in Counter(items).items():
        assert count - len(items) / 41 <= summary.get(item, 0) <= count


def test_duplicates_are_partially_aggregated_before_first_shuffle(spark):
    digests = spark.range(0, 300, numPartitions=3).selectExpr(
        "id DIV 100 AS part", "id % 2 digest"
    )
    pre_shuffle_plan = get_physical_plan(misra_gries(digests, 3, 8)).rpartition(
        "Exchange"
    )[2]
    assert "partial_sum" in pre_shuffle_plan


def test_handles_empty_input(spark):
    assert drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()
    assert mark_exact_duplicates(make_documents_df(spark, [])).isEmpty()
