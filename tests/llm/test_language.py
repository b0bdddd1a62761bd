"""Tests for language identification against reference naive Bayes and on held-out documents."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskloom.llm import jobs
from riskloom.llm.language import LanguageModel, NGramHasher
from riskloom.sources.tables import create_local_df
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_prose
from tests.support import collect_rows

LABELLED_SCHEMA = "lang STRING, text STRING"


def ngrams(text: str, max_n: int) -> Counter:
    text = f" {text.lower()} "
    sizes = range(1, max_n + 1)
    return Counter(
        text[pos : pos + n] for n in sizes for pos in range(len(text) - n + 1)
    )


def test_predicts_language_of_held_out_documents(spark, supplied):
    docs = pd.read_parquet(f"{supplied}/documents.parquet")
    scored = jobs.languages(spark, supplied).toPandas().merge(docs, validate="1:1")
    assert len(scored) == len(docs) and scored.held_out.mean() == pytest.approx(
        0.25, abs=0.05
    )
    assert (scored.lang_pred == scored.lang)[scored.held_out].mean() >= 0.99
    assert scored.score.between(0, 1).all()


def test_scores_match_reference_naive_bayes(spark):
    rows = [
        ("x", "Abab ba"),
        ("x", "aab"),
        ("y", "bäcä cb"),
        (None, "aaa"),
        ("z", None),
    ]
    hasher = NGramHasher(3, 20)
    model = LanguageModel.fit(
        create_local_df(spark, rows, LABELLED_SCHEMA), hasher, smoothing=0.1
    )

    def log_joint(text: str, language: str) -> float:
        doc_ngrams = [
            ngrams(train_text, 3) for label, train_text in rows if label == language
        ]
        counts = sum(doc_ngrams, Counter())
        return math.log(len(doc_ngrams) / 3) + sum(
            n * math.log(0.9 * counts[gram] / counts.total() + 0.1 / hasher.columns)
            for gram, n in ngrams(text, 3).items()
        )

    texts = ["ab", "", "CÄ b", "q"]
    assert model.languages == ("x", "y")
    expected = [[log_joint(text, language) for language in "xy"] for text in texts]
    np.testing.assert_allclose(
        model.log_joint(pa.array(texts, pa.binary())), expected, rtol=1e-5
    )


def test_scores_edge_cases_without_truncation_and_breaks_ties_by_language_order(spark):
    train_rows = [
        ("b", generate_prose(1, 500)),
        ("a", generate_prose(1, 500)),
        ("z", "z" * 50),
    ]
    model = LanguageModel.fit(create_local_df(spark, train_rows, LABELLED_SCHEMA))
    rows = [*make_edge_case_rows(), (1, f"{generate_prose(2, 45_000)} {'z' * 900_000}")]
    scored = collect_rows(
        make_documents_df(spark, rows).select("doc_id", model.predict())
    )
    predictions = {doc_id: tuple(prediction.values()) for doc_id, prediction in scored}
    assert len(scored) == len(rows)
    assert {predictions[doc_id] for doc_id in (9001, 9002, 9003, 9007)} == {("und", 0)}
    assert predictions[9008] == ("a", 0.5) and predictions[1] == predictions[9009] == (
        "z",
        1,
    )


def test_empty_training_set_predicts_undetermined(spark):
    empty_df = make_documents_df(spark, []).withColumn("lang", F.lit("x"))
    model = LanguageModel.fit(empty_df)
    assert empty_df.select(model.predict()).isEmpty()
    assert make_documents_df(spark, [(1, "text")]).select(model.predict()).first()[
        0
    ] == ("und", 0)
