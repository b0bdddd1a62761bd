"""Tests for the boosted-tree jobs, evaluated on held-out rows of the supplied tables."""

import math
import shutil
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from riskloom.cli import discover_jobs
from riskloom.operators.boosting.validation import grid_cv
from riskloom.plans import models
from tests.support import brute_force_auc


@pytest.fixture(scope="module")
def workdirs(tmp_path_factory):
    return tmp_path_factory.mktemp("model-jobs")


@pytest.fixture(scope="module")
def train(supplied):
    return pd.read_parquet(f"{supplied}/model_train.parquet").dropna(subset="label")


@pytest.fixture(scope="module")
def test(supplied):
    return pd.read_parquet(f"{supplied}/model_test.parquet")


def assert_auc_exceeds_external_score(
    predictions: pd.DataFrame, table: pd.DataFrame
) -> None:
    merged = predictions.merge(table, on=["id", "label"], validate="1:1")
    assert (
        len(merged) == len(predictions) == len(table)
        and merged.pred.between(0, 1).all()
    )
    assert brute_force_auc(merged.pred, merged.label) > brute_force_auc(
        merged.ext_score_a, merged.label
    )


def assert_valid_ranking(ranking: pd.DataFrame, id_col: str = "id") -> None:
    ordered = ranking.sort_values(["pred", id_col], ascending=[False, True])
    assert list(ordered.rank_no) == list(range(1, len(ranking) + 1))


def assert_early_stopping(
    curve: pd.DataFrame, scores: pd.Series, patience: int
) -> None:
    best_round = int(np.argmax(scores)) + 1
    assert list(curve.round_no) == list(range(1, best_round + patience + 1))
    assert best_round + patience < min(curve.tree_limit)
    assert list(curve.round_no[curve.is_best]) == [best_round] and best_round > 1


def assert_valid_trials(trials: pd.DataFrame) -> None:
    assert list(trials.trial_no) == list(range(1, len(trials) + 1))
    assert (
        trials.learning_rate.between(0.01, 0.1).all()
        and trials.num_leaves.between(16, 32).all()
    )
    assert (
        trials.reg_alpha.between(0, 1).all() and trials.reg_lambda.between(0, 1).all()
    )
    assert set(trials.colsample_bytree) <= {0.7, 0.8, 0.9}
    assert (trials.accuracy == trials.n_correct / trials.n_valid).all()
    assert list(trials.index[trials.is_best]) == [trials.accuracy.idxmax()]
    assert trials.accuracy.max() >= 0.75


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    key = expected.columns[0]
    assert (
        actual.set_index(key).sort_index().equals(expected.set_index(key).sort_index())
    )
