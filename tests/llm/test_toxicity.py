"""Test toxic passage detection: maximal segments, calibration and held-out accuracy."""

import random

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm import jobs
from riskloom.llm.lexicon import Lexicon
from riskloom.llm.segments import ExtremeValueDistribution, find_maximal_segments
from riskloom.llm.toxicity import ToxicityModel
from tests.llm.corpora import (
    make_documents_df,
    labels,
    make_edge_case_rows,
    generate_prose,
    words,
)
from tests.support import brute_force_auc, data_dir, collect_rows

# Synthetic nonsense words used as placeholders for insults.
INSULTS = ["quorx", "wumph", "jyxxer", "chwoqish", "chwoqing"]


def generate_toxic_text(seed: int) -> str:
    tokens = words(seed, 100) + random.Random(seed).sample(INSULTS, 3)
    return " ".join(random.Random(seed).sample(tokens, len(tokens)))


def reference_max_segments(scores: list[int], low: int, high: int) -> list[tuple]:
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    segments = [
        (a, b, sum(scores[a:b]))
        for a in range(low, high)
        for b in range(a + 1, high + 1)
    ]
    best = max(
        segments,
        key=lambda segment: (segment[2], segment[0] - segment[1]),
        default=(0, 0, 0),
    )
    if best[2] <= 0:
        return []
    return [
        *reference_max_segments(scores, low, best[0]),
        best,
        *reference_max_segments(scores, best[1], high),
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_prose(n, 100) if n % 5 else generate_toxic_text(n))
        for n in range(300)
    ]
    near_duplicates = [
        (n, f"{generate_toxic_text(0)} bystander copy{n}") for n in range(300, 600, 5)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n, _ in rows + near_duplicates]
    label_rows += [
        (None, 1),
        (9001, 0),
        (9002, None),
        (9004, 0),
        (9004, 0),
        (9005, 0),
        (9005, 1),
    ]
    return ToxicityModel.fit(
        make_documents_df(spark, rows + near_duplicates + make_edge_case_rows(100)),
        labels(spark, label_rows),
    )


@given(st.lists(st.integers(-4, 4), max_size=30))
def test_maximal_segments_match_reference(scores):
    assert find_maximal_segments(np.array(scores, float)) == reference_max_segments(
        scores, 0, len(scores)
    )


@pytest.mark.parametrize("length", [200, 2000])
def test_false_positive_rate_is_calibrated_at_any_length(length):
    rng = np.random.default_rng(length)
    token_scores = np.where(
        rng.random((400, length)) < 0.01, rng.exponential(1, (400, length)), -0.1
    )
    scores_by_doc = [
        [segment.score for segment in find_maximal_segments(row)]
        for row in token_scores
    ]
    scores = np.concatenate(scores_by_doc)
    null_distribution = ExtremeValueDistribution.fit(
        token_scores.size, len(scores), scores.sum(), scores @ scores
    )
    false_positive_rate = np.mean(
        [
            null_distribution.evidence(doc_scores, length, 0.05) > -np.log(0.1)
            for doc_scores in scores_by_doc
        ]
    )
    assert 0.04 < false_positive_rate < 0.18


def test_held_out_predictions_match_labels(spark):
    table_dir = data_dir("sf0.1")
    scored = jobs.toxicity_scores(spark, table_dir).toPandas()
    assert len(scored) == len(pd.read_parquet(f"{table_dir}/documents.parquet"))
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.3)).all()
    )
    held_out = scored[scored.held_out].merge(
        pd.read_parquet(f"{table_dir}/labels.parquet")
    )
    false_positive_rate, recall = held_out.groupby("toxic").predicted.mean()
    assert brute_force_auc(held_out.score, held_out.toxic) >= 0.95
    assert false_positive_rate < 0.02 and recall > 0.9


def test_returns_offsets_of_each_toxic_passage_in_long_text(spark, model):
    first = "Quorx, é WUMPH"
    last = "jyxxer and chwoqed"
    text = f"{generate_prose(1, 600)} {first} {generate_prose(2, 60_000)} {last}"
    result = make_documents_df(spark, [(1, text)]).select(model.assess()).first()[0]
    assert [text[passage.start : passage.stop] for passage in result.passages] == [
        first,
        last,
    ]
    assert (
        all(passage.expected <= 0.05 for passage in result.passages)
        and result.score > 0.3
    )


def test_edge_cases_and_benign_words_from_duplicates_are_not_flagged(spark, model):
    rows = [*make_edge_case_rows(), (1, "bystander " * 5)]
    results = collect_rows(make_documents_df(spark, rows).select(model.assess()))
    assert len(results) == len(rows)
    assert all(
        0 <= result["score"] < 0.3 and not result["passages"] for (result,) in results
    )


def test_training_dedup_keeps_texts_that_only_share_a_passage(spark, monkeypatch):
    training_texts, original_count = [], Lexicon.count

    def spy_count(examples, test):
        training_texts.extend(
            text.decode() for (text,) in collect_rows(examples.select("text"))
        )
        return original_count(examples, test)

    monkeypatch.setattr(Lexicon, "count", spy_count)
    distinct_texts = [
        f"{generate_prose(1000, 100)} {generate_prose(n, 60)}" for n in range(100)
    ] + ["ba do", "do ba", ""]
    near_duplicates = [f"{generate_prose(2000, 2000)} copy{n // 2}" for n in range(20)]
    rows = list(enumerate(distinct_texts + near_duplicates))
    ToxicityModel.fit(
        make_documents_df(spark, rows), labels(spark, [(n, 0) for n, _ in rows])
    )
    assert sum(text in training_texts for text in distinct_texts) == len(distinct_texts)
    assert len(training_texts) == len(distinct_texts) + 1


def test_model_fitted_on_empty_input_flags_nothing(spark):
    model = ToxicityModel.fit(make_documents_df(spark, []), labels(spark, []))
    assert make_documents_df(spark, []).select(model.assess()).isEmpty()
    result = (
        make_documents_df(spark, [(1, generate_toxic_text(1))])
        .select(model.assess())
        .first()[0]
    )
    assert result == (pytest.approx(0.1), [])
