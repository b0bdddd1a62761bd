"""Tests for benchmark contamination: injected copies, paraphrases and recall vs. brute force."""

import math
import random
import re
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm import decontamination, jobs, latent
from riskloom.llm.decontamination import ContaminationDetector
from riskloom.llm.item_blocks import MAX_CACHED_BLOCKS
from riskloom.llm.overlap import BenchmarkItem, OverlapRule
from riskloom.llm.passages import hashes_to_terms
from riskloom.llm.texts import Words, select_id_and_bytes
from riskloom.sources.tables import create_local_df
from tests.llm.corpora import (
    VOCABULARY,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    words,
)
from tests.support import collect_rows

ITEM_SCHEMA = "item_id BIGINT, text STRING, answer STRING"


def plain_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def paraphrase(text: list[str], fraction: float, seed: int) -> str:
    """Return a synthetic paraphrase, replacing a fraction of the words with 0-2 words each."""
    rng = random.Random(seed)
    changed = set(rng.sample(range(len(text)), int(fraction * len(text))))
    replacements = (words(rng.getrandbits(40), rng.randrange(3)) for _ in text)
    parts = (
        next(replacements) if pos in changed else [word]
        for pos, word in enumerate(text)
    )
    return " ".join(word for part in parts for word in part)


def find_leaks(spark, rows, items, **options) -> list[tuple]:
    docs = make_documents_df(spark, rows)
    detector = ContaminationDetector.fit(
        docs, create_local_df(spark, items, ITEM_SCHEMA), **options
    )
    return collect_rows(docs.select("doc_id", detector.leaks()))


@given(
    st.lists(st.integers(1, 4), max_size=80), st.lists(st.integers(1, 5), max_size=80)
)
def test_bit_parallel_lcs_matches_dynamic_programming(item, text):
    row = [0] * (len(text) + 1)
    for word in item:
        prev_row, row = row, [0]
        for pos, text_word in enumerate(text):
            row.append(
                prev_row[pos] + 1
                if word == text_word
                else max(prev_row[pos + 1], row[-1])
            )
    assert BenchmarkItem(0, tuple(item), ()).common_subsequence(text) == row[-1]


def test_job_flags_documents_containing_benchmark_items(spark, supplied):
    docs, items = (
        pd.read_parquet(f"{supplied}/{t}.parquet") for t in ("documents", "benchmark")
    )
    texts, item_texts = (t.text.map(plain_words).map(" ".join) for t in (docs, items))
    expected = {
        doc_id: [
            item_id
            for item_id, item in sorted(zip(items.item_id, item_texts))
            if item in text
        ]
        for doc_id, text in zip(docs.doc_id, texts)
    }
    actual = jobs.benchmark_leaks(spark, supplied).collect()
    assert {row.doc_id: row.item_ids for row in actual} == expected
    assert all(
        row.contaminated == bool(row.item_ids) == (row.lcs_ratio == 1) for row in actual
    )


@pytest.mark.parametrize(
    "n_items", [100, 1500], ids=["few items", "more items than the rank"]
)
def test_paraphrase_recall_is_close_to_brute_force(spark, monkeypatch, n_items):
    monkeypatch.setattr(decontamination, "BLOCK_PASSAGES", 2000)
    items = [words(10_000 + n, 12 + n % 100) for n in range(n_items)]
    rows = [
        (
            n,
            f"{generate_prose(n, 3 * n)} {paraphrase(items[n], n % 4 * 0.12, n)} {generate_prose(500 + n, 100)}",
        )
        for n in range(100)
    ]
    rows += [(n, generate_prose(n, 300)) for n in range(100, 130)]
    candidates = [
        BenchmarkItem(n, tuple(item), tuple(item[-4:])) for n, item in enumerate(items)
    ]
    texts = [(n, plain_words(text)) for n, text in rows]
    rule = OverlapRule()
    expected = {
        (n, i.item_id)
        for n, text in texts
        for i in candidates
        if rule.best_match(i, text)
    }
    benchmark = [(n, " ".join(item), None) for n, item in enumerate(items)]
    actual = {
        (n, leak["item_id"])
        for n, leaks in find_leaks(spark, rows, benchmark)
        for leak in leaks
    }
    assert expected == {(n, n) for n in range(100)} and actual <= expected
    assert len(actual) >= 0.95 * len(expected) and actual >= {
        (n, n) for n in range(0, 100, 4)
    }


def test_detects_frequent_short_item_in_large_benchmark(spark):
    rng = random.Random(0)
    items = [rng.sample(VOCABULARY, 15 + n % 45) for n in range(12_000)]
    injected = {n: " ".join(items[0]) for n in range(0, 300, 3)}
    injected |= {n: paraphrase(items[0], 0.2, n) for n in range(1, 300, 15)}
    rows = [
        (
            n,
            f"{generate_prose(n, 20 + n % 64)} {injected.get(n, '')} {generate_prose(500 + n, 40)}",
        )
        for n in range(300)
    ]
    benchmark = [(n, " ".join(item), None) for n, item in enumerate(items)]
    docs = make_documents_df(spark, rows)
    detector = ContaminationDetector.fit(
        docs, create_local_df(spark, benchmark, ITEM_SCHEMA)
    )
    actual = dict(collect_rows(docs.select("doc_id", detector.leaks()["item_id"])))
    assert actual == {n: [0] if n in injected else [] for n in range(300)}
    assert detector.term_vectors.value.shape[1] > decontamination.MIN_RANK

    # Exact copies are detected even if no cosine similarity reaches the threshold.
    exact_only = replace(detector, min_likeness=math.inf)
    actual = dict(collect_rows(docs.select("doc_id", exact_only.leaks()["item_id"])))
    assert all(actual[n] == [0] for n in range(0, 300, 3))


def test_detects_excerpts_of_long_items(spark):
    excerpt_specs = [
        (150, 45, 60),
        (200, 70, 80),
        (300, 180, 120),
        (59, 20, 25),
        (200, 57, 13),
    ]
    items = [
        [f"i{n}w{pos}" for pos in range(size)]
        for n, (size, _, _) in enumerate(excerpt_specs)
    ]
    excerpts = [
        " ".join(item[pos : pos + size])
        for item, (_, pos, size) in zip(items, excerpt_specs)
    ]
    # Synthetic cases: a passage with every fourth word replaced, and an n-gram one word too short.
    excerpts.append(
        " ".join(w if pos % 4 else "other" for pos, w in enumerate(items[1][64:128]))
    )
    excerpts.append(" ".join(items[1][57:69]))
    rows = [
        (n, f"{generate_prose(n, 90)} {excerpt} {generate_prose(50 + n, 90)}")
        for n, excerpt in enumerate(excerpts)
    ]
    actual = dict(
        find_leaks(
            spark, rows, [(n, " ".join(item), None) for n, item in enumerate(items)]
        )
    )
    item_ids = [[leak["item_id"] for leak in actual[n]] for n, _ in rows]
    assert item_ids == [[0], [1], [2], [3], [4], [1], []]
    for n, (size, _, excerpt_size) in enumerate(excerpt_specs):
        (leak,) = actual[n]
        assert rows[n][1][leak["start"] : leak["stop"]] == excerpts[n]
        assert leak["lcs_ratio"] == excerpt_size / size


def test_detects_short_questions_with_their_answers(spark):
    # Synthetic questions and answers.
    question = "Which river runs past the old mill?"
    answer = generate_prose(77, 20)
    items = [
        (1, question, answer),
        (2, "Capital of Zembla?", "Onhava"),
        (3, "17 + 25", "42"),
    ]
    items += [
        (4, "Name the five blue moons", None),
        (5, "Who keeps the key of the tower", "Ulm"),
    ]
    items += [(6, None, "Elsewhere")]
    cases = [
        (f"{question} Answer: {answer}", [1]),
        ("CAPITAL of Zembla:\nOnhava.", [2]),
        ("é 17+25 = 42", [3]),
        ("Name the five blue moons!", [4]),
        ("Who keeps the key of the tower? Answer: Ulm", [5]),
        (question, []),
        ("Capital of Zembla? Elsewhere", []),
        ("17 × 25 = 42", []),
        ("Name the five pale blue moons", []),
    ]
    rows = [
        (n, f"{generate_prose(n, 30)} {snippet} {generate_prose(50 + n, 90)}")
        for n, (snippet, _) in enumerate(cases)
    ]
    actual = dict(find_leaks(spark, rows, items))
    assert [[leak["item_id"] for leak in actual[n]] for n, _ in rows] == [
        ids for _, ids in cases
    ]
    assert all(leak["lcs_ratio"] == 1 for leaks in actual.values() for leak in leaks)
    assert rows[2][1][actual[2][0]["start"] : actual[2][0]["stop"]] == "17+25 = 42"


def test_loose_paraphrase_requires_matching_answer_and_edge_cases_are_not_flagged(
    spark,
):
    question = [f"q{n}" for n in range(20)]
    trailing_item = " ".join(f"c{n}" for n in range(10))
    paraphrased = " ".join(
        word if pos % 2 else "other" for pos, word in enumerate(question)
    )
    items = [
        (1, " ".join(question), "Forty two"),
        (2, trailing_item, None),
        (2, trailing_item, None),
    ]
    items += [(3, None, None), (4, "1 2", None), (None, generate_prose(4242, 20), None)]
    long_text = (
        f"{generate_prose(7, 60_000)} «{trailing_item.upper().replace(' ', ',\n')}»"
    )
    rows = [
        (1, f"{paraphrased}: forty-two!"),
        (2, f"{paraphrased}: forty-one!"),
        (3, long_text),
    ]
    actual = find_leaks(
        spark, [*rows, (4, generate_prose(4242, 20)), *make_edge_case_rows()], items
    )
    leaks = {
        n: [tuple(leak.values()) for leak in doc_leaks]
        for n, doc_leaks in actual
        if doc_leaks
    }
    assert len(actual) == 4 + len(make_edge_case_rows(0)) and leaks.keys() == {1, 3, 4}
    assert leaks[1][0][:3] == (1, 0.5, True) and leaks[4][0][:2] == (None, 1)
    assert leaks[3] == [(2, 1, True, long_text.index("C0"), len(long_text) - 1)]


def test_searches_all_blocks_when_they_exceed_worker_cache(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_PASSAGES", 2)
    items = [(n, generate_prose(3000 + n, 24), None) for n in range(30)]
    rows = [
        (n, f"{generate_prose(n, 50)} {items[n][1]} {items[n + 15][1]}")
        for n in range(15)
    ]
    docs = make_documents_df(spark, [*rows, (99, generate_prose(99, 200))])
    detector = ContaminationDetector.fit(
        docs, create_local_df(spark, items, ITEM_SCHEMA)
    )
    assert len(detector.blocks) > 2 * MAX_CACHED_BLOCKS
    actual = dict(collect_rows(docs.select("doc_id", detector.leaks()["item_id"])))
    assert actual == {n: [n, n + 15] for n in range(15)} | {99: []}


def test_background_passages_are_deduplicated(spark):
    rows = [(n, generate_prose(min(n, 20), 100)) for n in range(100)]
    texts = select_id_and_bytes(make_documents_df(spark, rows))
    passages = collect_rows(decontamination.build_background_passages(texts))
    assert len(passages) == len(set(passages)) == 21 * 2


def test_latent_space_covers_every_word_of_every_document(spark):
    # Synthetic texts that share only one word, which appears in every tile.
    texts = [
        " ".join(f"d{n}w{pos}" if pos % 32 else "the" for pos in range(150))
        for n in range(8)
    ]
    items = create_local_df(
        spark, [(1, " ".join(texts[0].split()[:64]), None)], ITEM_SCHEMA
    )
    detector = ContaminationDetector.fit(
        make_documents_df(spark, list(enumerate(texts))), items, background=4
    )
    terms = hashes_to_terms(Words.of(pa.array(texts, pa.binary())).hashes)
    assert np.linalg.norm(detector.term_vectors.value[terms], axis=1).min() > 0.01
    assert np.linalg.matrix_rank(detector.term_vectors.value) == 8 * 3


def test_term_counts_are_exact_when_corpus_far_exceeds_background_weight(
    spark, monkeypatch
):
    # Synthetic texts: one word in all of them, one in every seventh and one in a single text.
    rows = [
        (n, "every" + " seventh" * (n % 7 == 0) + " single" * (n == 5))
        for n in range(7000)
    ]
    inverse_frequencies = latent.inverse_frequencies
    captured_idfs = []

    def spy_inverse_frequencies(counts):
        captured_idfs.append(inverse_frequencies(counts))
        return captured_idfs[-1]

    monkeypatch.setattr(latent, "inverse_frequencies", spy_inverse_frequencies)
    items = create_local_df(spark, [(1, generate_prose(1, 20), None)], ITEM_SCHEMA)
    ContaminationDetector.fit(
        make_documents_df(spark, rows), items, rank=4, background=4
    )
    terms = hashes_to_terms(Words.of(pa.array([b"every seventh single"])).hashes)
    np.testing.assert_allclose(
        captured_idfs[0][terms], np.log1p(7001 / np.array([7001, 1001, 2])), 1e-6
    )


def test_svd_of_term_bags_matches_exact_tf_idf_svd(spark):
    rng = np.random.default_rng(0)
    pool = np.append(np.arange(12).repeat(2), [latent.NUM_TERMS] * 3).astype(np.int16)
    terms = [np.sort(rng.permutation(pool)[:8]) for _ in range(200)]
    idf = rng.uniform(1, 2, latent.NUM_TERMS).astype(np.float32)
    bags_df = create_local_df(
        spark, [(bag.tobytes(),) for bag in terms], "terms BINARY"
    )
    rows_df = create_local_df(
        spark, [([3], [1.0], 1.0)], f"{latent.TERM_ROW_SCHEMA}, weight DOUBLE"
    )
    actual = latent.randomised_svd(
        rows_df, 1, idf, rank=4, bags=latent.TermBags(bags_df, 200, 0.2)
    )
    dense = np.array([np.bincount(bag, minlength=12)[:12] for bag in terms]) * idf[:12]
    exact = np.linalg.svd(np.vstack([0.2 * latent.l2_normalize(dense), np.eye(12)[3]]))[
        2
    ][:4]
    np.testing.assert_allclose(np.abs(exact @ actual[:12]), np.eye(4), atol=1e-3)


def test_handles_empty_benchmark_or_corpus(spark):
    assert find_leaks(spark, [(1, generate_prose(1, 50))], []) == [(1, [])]
    assert (
        find_leaks(spark, [], [(1, generate_prose(1, 50), None)])
        == find_leaks(spark, [], [])
        == []
    )


def test_question_and_answer_word_counts_use_one_python_worker_per_task(spark, capsys):
    # Synthetic items; the second question ends in a truncated UTF-8 character.
    items = [
        (1, b"one two three four", b"five"),
        (2, b"one two\xe4\xb8", b"\xadthree"),
        (3, b"", b"one two three four five"),
        (4, b"", b"yes"),
    ]
    items_df = spark.createDataFrame(
        items, "item_id BIGINT, text BINARY, answer BINARY"
    )
    with_answers = decontamination._append_answers_to_short_questions(
        items_df, min_words=4
    )
    counts = with_answers.select("item_id", "question_words", "n_words")
    assert collect_rows(counts) == [(1, 4, 4), (2, 2, 3), (3, 5, 5)]
    with_answers.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
