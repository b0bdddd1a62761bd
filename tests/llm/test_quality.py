"""Tests for the quality classifier against brute-force k-NN, and its SVD against exact SVD."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from riskloom.llm import jobs, latent
from riskloom.llm.quality import QualityModel, knn_vote
from riskloom.sources.tables import create_local_df
from tests.llm.corpora import (
    make_documents_df,
    labels,
    make_edge_case_rows,
    generate_prose,
    words,
)
from tests.support import brute_force_auc, collect_rows


def generate_text(n: int) -> str:
    """Return prose for even ``n``, or synthetic junk (all caps or keyword stuffing) for odd."""
    all_caps = "!!! ".join(words(n, 80)).upper()
    keyword_stuffing = " ".join(sorted(words(n, 5) * 16))
    return (generate_prose(n, 80), all_caps, generate_prose(n, 200), keyword_stuffing)[
        n % 4
    ]


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents_df(
        spark, [*((n, generate_text(n)) for n in range(200)), *make_edge_case_rows(100)]
    )
    invalid_labels = [
        (None, 1),
        (9001, None),
        (9002, 0),
        (9002, 1),
        (9003, 7),
        (777, 1),
    ]
    label_rows = [
        *((n, 1 - n % 2) for n in range(200)),
        (9004, 1),
        (9004, 1),
        *invalid_labels,
    ]
    return QualityModel.fit(docs, labels(spark, label_rows), max_examples=120, rank=16)


def test_held_out_predictions_match_labels(spark, supplied):
    scored = jobs.quality_scores(spark, supplied).toPandas()
    assert len(scored) == len(pd.read_parquet(f"{supplied}/documents.parquet"))
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.3)).all()
    )
    held_out = scored[scored.held_out].merge(
        pd.read_parquet(f"{supplied}/labels.parquet")
    )
    assert brute_force_auc(held_out.score, held_out.quality) >= 0.98
    assert (held_out.predicted == held_out.quality).mean() >= 0.97


def test_scores_match_brute_force_knn_on_sampled_examples(spark, model):
    examples, example_labels = model.examples.value
    assert 115 <= len(example_labels) <= 120
    rows = [(n, generate_text(n)) for n in range(300, 340)] + [
        (0, f"{generate_text(1)} {generate_text(2)}")
    ]
    expected = []
    for vector in model.embed(pa.array([text for _, text in rows], pa.binary())):
        nearest = sorted(zip(examples @ vector, example_labels), reverse=True)[:15]
        expected.append(
            np.average([y for _, y in nearest], weights=[c**8 for c, _ in nearest])
        )
    scores = dict(
        collect_rows(make_documents_df(spark, rows).select("doc_id", model.score()))
    )
    np.testing.assert_allclose([scores[n] for n, _ in rows], expected, atol=1e-5)
    assert all(round(scores[n]) == 1 - n % 2 for n in range(300, 340))


def test_scores_edge_case_rows(spark, model):
    scored = collect_rows(
        make_documents_df(spark, make_edge_case_rows()).select("doc_id", model.score())
    )
    assert len(scored) == len(make_edge_case_rows(0)) and all(
        0 <= score <= 1 for _, score in scored
    )
    scores = dict(scored)
    assert scores[9001] == scores[9002] == scores[9003] == 0 and scores[9004] > 0.9


def test_knn_vote_includes_ties_for_kth_neighbour():
    cosines = np.array([[1, 0.5, 0.5, 0.1], [0, -1, 0, 0]], np.float32)
    assert knn_vote(
        cosines, np.array([1, 0, 1, 0]), neighbours=2, sharpness=1
    ).tolist() == [0.75, 0.5]


def test_empty_training_set_gives_neutral_score(spark):
    model = QualityModel.fit(make_documents_df(spark, []), labels(spark, []))
    assert make_documents_df(spark, []).select(model.score()).isEmpty()
    assert (
        make_documents_df(spark, [(1, "text")]).select(model.score()).first()[0] == 0.5
    )


def test_distributed_svd_finds_leading_singular_vectors(spark):
    rng = np.random.default_rng(0)
    dense = (rng.random((300, 4)) ** 4 * [8, 6, 4, 3]) @ rng.random((4, 60)) ** 6
    dense += 0.02 * rng.random(dense.shape)
    idf = rng.uniform(1, 2, latent.NUM_TERMS).astype(np.float32)
    rows = [(list(range(60)), row, 1.0) for row in dense.tolist()]
    rows_df = create_local_df(spark, rows, f"{latent.TERM_ROW_SCHEMA}, weight DOUBLE")
    actual = latent.randomised_svd(rows_df, len(rows), idf, rank=4)
    exact = np.linalg.svd(latent.l2_normalize(dense * idf[:60]))[2][:4]
    np.testing.assert_allclose(np.abs(exact @ actual[:60]), np.eye(4), atol=1e-3)
