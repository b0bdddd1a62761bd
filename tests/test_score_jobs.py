"""Tests for data splitting and model score evaluation."""

import math

import numpy as np
import pytest

from riskloom.operators import bootstrap, metrics, splits
from riskloom.plans import scores, scores_sql
from riskloom.sources.tables import create_local_df
from tests.support import (
    assert_all_match_sql,
    assert_matches_sql,
    assert_same_table,
    brute_force_auc,
    collect_rows,
    run_sql,
)

JOBS = {
    scores.score_auc: scores_sql.SCORE_AUC,
    scores.score_roc_curve: scores_sql.SCORE_ROC_CURVE,
    scores.score_accuracy: scores_sql.SCORE_ACCURACY,
    scores.blended_score_ranking: scores_sql.BLENDED_SCORE_RANKING,
    scores.score_top_300: scores_sql.SCORE_TOP_300,
    scores.score_hit_ratios: scores_sql.SCORE_HIT_RATIOS,
    scores.branch_score_report: scores_sql.BRANCH_SCORE_REPORT,
}
LABELLED_IDS_SQL = "SELECT id, label FROM model_train WHERE label IN (0, 1)"


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
@pytest.mark.usefixtures("as_if_large")
def test_job_matches_sql_on_edge_case_tables(spark, awkward, job):
    assert_matches_sql(job(spark, awkward), JOBS[job], awkward)


def test_jobs_match_sql_on_supplied_tables(spark, supplied):
    assert_all_match_sql(spark, JOBS, supplied)


def test_auc_and_hit_report_on_small_dataset(spark):
    rows = [(1, 0.9, 1), (2, 0.8, 1), (3, 0.8, 0), (4, 0.4, 1), (5, 0.2, 0)]
    scored_df = create_local_df(spark, rows, "id INT, pred DOUBLE, label INT")
    assert collect_rows(metrics.roc_auc(scored_df)) == [(3, 2, 0.75)]
    assert collect_rows(metrics.roc_auc(scored_df.filter("label = 1"))) == [
        (3, 0, None)
    ]
    assert {row[4:] for row in collect_rows(metrics.hit_report(scored_df, 300))} == {
        (3, 0.01, 5, 3)
    }


@pytest.mark.usefixtures("as_if_large")
def test_top_k_hit_ratios_match_full_ranking(spark):
    scored_df = spark.range(0, 60_000, 1, 4).selectExpr(
        "id",
        "id % 2 AS g",
        "double(hash(id) % IF(g = 0, 20, 1000000)) AS pred",
        "id % 3 AS label",
    )
    actual_df = metrics.hit_ratios(scored_df, [10, 700], ["g"]).select(
        "g", "k", "n_taken", "hits"
    )
    sql = """
        SELECT g, k, count(*) AS n_taken, count(*) FILTER (label = 1) AS hits
        FROM (SELECT *, unnest([10, 700]) AS k,
                     row_number() OVER (PARTITION BY g ORDER BY pred DESC, id) AS place FROM scored)
        WHERE place <= k GROUP BY ALL"""
    assert_same_table(actual_df, run_sql(sql, scored=scored_df.toArrow()))


def assert_folds_randomly_assigned(folds):
    fold_sizes = np.bincount(folds)[1:]
    assert len(fold_sizes) == 4 and np.ptp(fold_sizes) <= 1
    assert abs((np.diff(folds) == 0).sum() - len(folds) / 4) <= 3 * math.sqrt(
        len(folds)
    )


def test_folds_are_balanced_and_randomly_assigned(spark, tables):
    folds_df = scores.kfold_assignment(spark, tables)
    assert_matches_sql(folds_df.drop("fold"), LABELLED_IDS_SQL, tables)
    assert_folds_randomly_assigned(folds_df.toPandas().sort_values("id").fold)


def test_stratified_folds_are_balanced_within_each_class(spark, tables):
    folds_df = scores.stratified_kfold_assignment(spark, tables)
    assert_matches_sql(folds_df.drop("fold"), LABELLED_IDS_SQL, tables)
    for _, class_rows in folds_df.toPandas().sort_values("id").groupby("label"):
        assert_folds_randomly_assigned(class_rows.fold)


def test_holdout_randomly_samples_exactly_20_percent(spark, tables):
    split_df = scores.holdout_split(spark, tables)
    assert_matches_sql(split_df.drop("side"), LABELLED_IDS_SQL, tables)
    is_test = (split_df.toPandas().sort_values("id").side == "test").to_numpy()
    assert is_test.sum() == math.ceil(len(is_test) / 5)
    assert abs((is_test[1:] & is_test[:-1]).sum() - len(is_test) / 25) <= math.sqrt(
        len(is_test)
    )


@pytest.mark.parametrize("rows", [1, 3, 300_001])
def test_split_sizes_are_exact_for_any_row_count(spark, rows):
    ids_df = spark.range(rows).selectExpr(
        "string(id) AS id", "nullif(id % 2, 0) AS label"
    )
    counts_df = (
        splits.assign_shuffled_folds(ids_df, 4, stratify="label")
        .groupBy("label", "fold")
        .count()
    )
    for _, fold_sizes in counts_df.toPandas().groupby("label", dropna=False)["count"]:
        assert np.ptp(np.pad(fold_sizes, (0, 4 - len(fold_sizes)))) <= 1
    assert splits.assign_holdout(ids_df).filter("side = 'test'").count() == math.ceil(
        rows / 5
    )


def test_splits_depend_on_seed_but_not_on_partitioning(spark):
    ids_df = spark.range(500)
    baseline = sorted(collect_rows(splits.assign_shuffled_folds(ids_df, 4)))
    assert (
        sorted(collect_rows(splits.assign_shuffled_folds(ids_df.repartition(7), 4)))
        == baseline
    )
    assert (
        sorted(collect_rows(splits.assign_shuffled_folds(ids_df, 4, seed=1)))
        != baseline
    )


def test_auc_confidence_intervals_contain_exact_auc(spark, tables):
    intervals = scores.score_auc_bands(spark, tables).toArrow()
    point_estimates = intervals.select(["score_name", "n_rows", "auc"])
    assert_same_table(point_estimates, run_sql(scores_sql.TEST_SCORE_AUC, tables))
    assert all(
        0 <= low < auc < high <= 1 for _, _, auc, low, high in collect_rows(intervals)
    )


def test_auc_ci_matches_naive_bootstrap_regardless_of_partitioning(spark):
    rng = np.random.default_rng(1)
    labels = (rng.random(500) < 0.3).astype(int)
    preds = (labels + rng.normal(size=500)).round(1)
    resamples = rng.integers(500, size=(3000, 500))
    reference_aucs = [
        brute_force_auc(preds[indices], labels[indices]) for indices in resamples
    ]
    scored_df = create_local_df(
        spark, zip(preds.tolist(), labels.tolist()), "pred DOUBLE, label INT"
    )
    interval = bootstrap.bootstrap_auc_ci(scored_df).first()
    bounds = np.percentile(reference_aucs, [0.5, 6, 94, 99.5])
    assert (
        bounds[0] < interval.ci_low < bounds[1]
        and bounds[2] < interval.ci_high < bounds[3]
    )
    assert bootstrap.bootstrap_auc_ci(scored_df.repartition(5)).first() == interval


@pytest.mark.parametrize("count", [1, 2, 7, 10**7])
def test_bootstrap_weights_are_independent_poisson_draws(count):
    keys = np.random.default_rng(0).integers(2**64, size=200, dtype=np.uint64)
    weights = bootstrap._poisson_weights(keys, np.full(200, count), 1000)
    assert weights.shape == (200, 1001) and (weights[:, 0] == count).all()
    z_scores = (weights[:, 1:] - count) / np.sqrt(count)
    assert abs(z_scores.mean()) < 0.01 and z_scores.var() == pytest.approx(1, abs=0.02)
    assert z_scores.sum(axis=0).var() == pytest.approx(200, rel=0.15)
