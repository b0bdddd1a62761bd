"""Jobs that train, tune and apply boosted trees."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.numeric import has_valid_label
from riskloom.functions.sql import quoted
from riskloom.operators import metrics
from riskloom.operators.boosting import validation
from riskloom.operators.boosting.dataset import FeatureColumns, TrainingSet
from riskloom.operators.boosting.model import load_models, predict, save_models
from riskloom.operators.boosting.params import LOSS_STOPPING, TreeParams
from riskloom.operators.boosting.training import Candidate, fit_all
from riskloom.operators.boosting.validation import (
    GRID,
    GRID_PARAMS,
    HOLDOUT_FOLD,
    SEARCH_PARAMS,
    SEARCH_SPACE,
    FoldModels,
    nan_to_none,
)
from riskloom.operators.joins import join_lookup
from riskloom.operators.search import TrialLog, trial_table
from riskloom.operators.splits import split_train_valid
from riskloom.plans.inputs import read_labelled_applications, read_measurements
from riskloom.plans.settings import (
    NUM_FOLDS,
    MEASUREMENT_SIZE,
    NON_FEATURE_COLUMNS,
    TOP_K,
)
from riskloom.session import run_concurrently
from riskloom.sources.datasets import store
from riskloom.sources.folders import join, materialize, create_work_folder
from riskloom.sources.tables import read_table, create_local_df

log = logging.getLogger(__name__)

# Job defaults: shallow trees, which suit noisy loan-default labels. Early stopping ends training.
FOLD_PARAMS = TreeParams(learning_rate=0.15, tree_limit=5000, num_leaves=8, max_depth=3)
SAMPLED_PARAMS = replace(
    FOLD_PARAMS, tree_limit=2000, subsample=0.9, colsample_bytree=0.8, seed=0
)
# Number of trees for models trained without a validation set for early stopping.
FIXED_TREES = 60
# Concurrent trials in a short search. Kept small so that most trials can use earlier results.
SMALL_TRIAL_BATCH_SIZE = 5

PARAMS_SCHEMA = """
    learning_rate DOUBLE, reg_alpha DOUBLE, reg_lambda DOUBLE, num_leaves INT,
    colsample_bytree DOUBLE"""
OUTCOME_SCHEMA = "n_valid BIGINT, n_correct BIGINT, accuracy DOUBLE, is_best BOOLEAN"
MEASUREMENT_FEATURES = FeatureColumns.of_vector("features", MEASUREMENT_SIZE)


def fit_application_folds(
    spark: SparkSession,
    data_dir: str,
    params: TreeParams,
    stratified: bool = False,
    **options,
) -> FoldModels:
    """Train one model per cross-validation fold on the labelled applications."""
    train_df = read_table(spark, data_dir, "model_train")
    folds_df, training_set = validation.build_kfold_set(
        train_df, NUM_FOLDS, NON_FEATURE_COLUMNS, stratified=stratified
    )
    return FoldModels.fit(folds_df, training_set, NUM_FOLDS, params, **options)


def report_hits(ranking: DataFrame, path: str) -> None:
    """Write and log the number of hits in a ranking's top 300, along with its total row count."""
    summary = store(metrics.hit_summary(ranking, TOP_K), path).first()
    log.info("top %d: %s", TOP_K, summary.asDict())


def boosted_fit_and_score(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    params: TreeParams = replace(SAMPLED_PARAMS, tree_limit=FIXED_TREES),
) -> DataFrame:
    """Fit one model with row and feature sampling, save it, and score with the reloaded model."""
    train_df = read_labelled_applications(spark, data_dir)
    training_set = TrainingSet.prepare(
        train_df, FeatureColumns.of_columns(train_df, NON_FEATURE_COLUMNS)
    )
    model_path = join(workdir or create_work_folder(spark, "model"), "model.json")
    save_models(spark, fit_all(training_set, [Candidate(params)])[0].models, model_path)
    scored_df = predict(
        read_table(spark, data_dir, "model_test"), load_models(spark, model_path)
    )
    return scored_df.select(
        "id", "label", "pred", metrics.predicted_class("pred").alias("predicted")
    )


def boosted_auc_curves(
    spark: SparkSession, data_dir: str, params: TreeParams = FOLD_PARAMS
) -> DataFrame:
    """Return each fold's training and validation AUC per boosting round, until early stopping."""
    fold_models = fit_application_folds(spark, data_dir, params, track_training=True)
    rows = [
        (
            fold,
            round_no,
            params.tree_limit,
            nan_to_none(train.auc),
            nan_to_none(valid.auc),
            round_no == fit.best_round,
        )
        for fold, fit in enumerate(fold_models.fits, 1)
        for round_no, (train, valid) in enumerate(zip(fit.train, fit.valid), 1)
    ]
    schema = """fold INT, round_no INT, tree_limit INT, train_auc DOUBLE, valid_auc DOUBLE,
                is_best BOOLEAN"""
    return create_local_df(spark, rows, schema)


def boosted_logloss_curve(
    spark: SparkSession, data_dir: str, params: TreeParams = SAMPLED_PARAMS
) -> DataFrame:
    """Return per-round training and holdout log-loss on the measurements, until early stopping."""
    train_df, valid_df = split_train_valid(
        read_measurements(spark, data_dir).filter(has_valid_label())
    )
    training_set = validation.build_holdout_set(
        train_df, valid_df, MEASUREMENT_FEATURES
    )
    (fit,) = fit_all(
        training_set,
        [Candidate(params, (HOLDOUT_FOLD,))],
        LOSS_STOPPING,
        track_training=True,
    )
    rows = [
        (
            round_no,
            params.tree_limit,
            train.log_loss,
            valid.log_loss,
            valid.correct / valid.rows,
            round_no == fit.best_round,
        )
        for round_no, (train, valid) in enumerate(zip(fit.train, fit.valid), 1)
    ]
    schema = """round_no INT, tree_limit INT, train_loss DOUBLE, valid_loss DOUBLE,
                valid_accuracy DOUBLE, is_best BOOLEAN"""
    return create_local_df(spark, rows, schema)


def oof_predictions(
    spark: SparkSession, data_dir: str, params: TreeParams = FOLD_PARAMS
) -> DataFrame:
    """Return the out-of-fold prediction for every training row, along with its fold's AUC."""
    fold_models = fit_application_folds(spark, data_dir, params, stratified=True)
    scored_df = materialize(
        fold_models.out_of_fold().select("id", "label", "fold", "pred")
    )
    fold_auc_df = metrics.roc_auc(scored_df, by=["fold"]).selectExpr(
        "fold", "auc AS fold_auc"
    )
    return join_lookup(scored_df, fold_auc_df, ["fold"], lookup_rows=NUM_FOLDS)


def kfold_feature_importance(
    spark: SparkSession, data_dir: str, params: TreeParams = FOLD_PARAMS
) -> DataFrame:
    """Rank the application features by how often the fold models split on them."""
    return fit_application_folds(spark, data_dir, params).importance()


def kfold_test_ranking(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    params: TreeParams = FOLD_PARAMS,
) -> DataFrame:
    """Rank the test table by the mean probability of four fold models.

    Also writes the ``out_of_fold`` scores, the feature ``importance`` and a ``hit_summary``.
    """
    workdir = workdir or create_work_folder(spark, "kfold")
    train_df, test_df = (
        read_table(spark, data_dir, name) for name in ("model_train", "model_test")
    )
    result = validation.kfold_score(
        train_df, test_df, NUM_FOLDS, params, NON_FEATURE_COLUMNS, keep_features=False
    )
    write_actions = [
        partial(store, result.out_of_fold, join(workdir, "out_of_fold")),
        partial(store, result.importance, join(workdir, "importance")),
        partial(report_hits, result.ranking, join(workdir, "hit_summary")),
    ]
    run_concurrently(spark, write_actions)
    return result.ranking.drop("branch")


def ranked_test_table(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    params: TreeParams = FOLD_PARAMS,
) -> DataFrame:
    """Return the test table with all its original columns, scored and ranked by four fold models.

    Also logs each fold's best and last round, and writes the feature ``importance``.
    """
    train_df, test_df = (
        read_table(spark, data_dir, name) for name in ("model_train", "model_test")
    )
    result = validation.kfold_score(
        train_df, test_df, NUM_FOLDS, params, NON_FEATURE_COLUMNS
    )
    store(
        result.importance,
        join(workdir or create_work_folder(spark, "kfold"), "importance"),
    )
    return result.ranking.select(*map(quoted, test_df.columns), "pred", "rank_no")


def kfold_hit_report(
    spark: SparkSession, data_dir: str, params: TreeParams = FOLD_PARAMS
) -> DataFrame:
    """Return the top 300 test rows as scored by stratified fold models, with their hit ratio."""
    models = fit_application_folds(spark, data_dir, params, stratified=True).models
    return metrics.hit_report(
        predict(read_table(spark, data_dir, "model_test"), models), TOP_K
    )


def boosted_grid_cv(
    spark: SparkSession, data_dir: str, tree_limit: int = GRID_PARAMS.tree_limit
) -> DataFrame:
    """Cross-validate all 216 combinations in the default parameter grid together; flag the best."""
    train_df = read_table(spark, data_dir, "model_train")
    params = replace(GRID_PARAMS, tree_limit=tree_limit)
    return validation.grid_cv(
        train_df, NUM_FOLDS, NON_FEATURE_COLUMNS, params=params
    ).scores


def grid_best_then_rank(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    tree_limit: int = GRID_PARAMS.tree_limit,
) -> DataFrame:
    """Run a grid search, then rank the test table with fold models using the best parameters.

    Also writes the scores of all parameter combinations to ``grid_scores``.
    """
    train_df, test_df = (
        read_table(spark, data_dir, name) for name in ("model_train", "model_test")
    )
    params = replace(GRID_PARAMS, tree_limit=tree_limit)
    grid_result = validation.grid_cv(
        train_df, NUM_FOLDS, NON_FEATURE_COLUMNS, params=params
    )
    store(
        grid_result.scores,
        join(workdir or create_work_folder(spark, "grid"), "grid_scores"),
    )
    fold_models = fit_application_folds(spark, data_dir, grid_result.best_params)
    ranking_df = validation.score_and_rank(fold_models.models, test_df)
    param_cols = [
        F.lit(getattr(grid_result.best_params, name)).alias(name)
        for name in [*GRID, "tree_limit"]
    ]
    auc_col = F.lit(grid_result.best_auc).cast("double").alias("auc_mean")
    return ranking_df.select("id", "label", "pred", "rank_no", *param_cols, auc_col)


def boosted_search(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    trials: int = 100,
    tree_limit: int = SEARCH_PARAMS.tree_limit,
) -> DataFrame:
    """Tune boosted trees on the measurements by adaptive search, scored by holdout accuracy."""
    train_df, valid_df = split_train_valid(
        read_measurements(spark, data_dir).filter(has_valid_label())
    )
    search_result = validation.tune(
        replace(SEARCH_PARAMS, tree_limit=tree_limit),
        SEARCH_SPACE,
        train_df,
        valid_df,
        trials,
        features=MEASUREMENT_FEATURES,
        trial_log=TrialLog(
            spark, join(workdir or create_work_folder(spark, "search"), "trials")
        ),
    )
    schema = f"trial_no INT, {PARAMS_SCHEMA}, tree_limit INT, best_round INT, {OUTCOME_SCHEMA}"
    return trial_table(spark, search_result.trials, schema)


def boosted_search_resume(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    tree_limit: int = SEARCH_PARAMS.tree_limit,
) -> DataFrame:
    """Run a 20-trial search in two attempts; the second resumes from the ten logged trials."""
    train_df, valid_df = split_train_valid(
        read_measurements(spark, data_dir).filter(has_valid_label())
    )
    trial_log = TrialLog(
        spark, join(workdir or create_work_folder(spark, "search"), "trials")
    )
    params = replace(SEARCH_PARAMS, tree_limit=tree_limit)
    for total_trials in (10, 20):
        options = {
            "features": MEASUREMENT_FEATURES,
            "trial_log": trial_log,
            "wave": SMALL_TRIAL_BATCH_SIZE,
        }
        validation.tune(
            params, SEARCH_SPACE, train_df, valid_df, total_trials, **options
        )
    schema = f"trial_no INT, attempt INT, {PARAMS_SCHEMA}, {OUTCOME_SCHEMA}"
    return trial_table(spark, trial_log.read(), schema)


def boosted_search_then_test(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    trials: int = 100,
    tree_limit: int = SEARCH_PARAMS.tree_limit,
) -> DataFrame:
    """Tune on a holdout of the training table, then evaluate the best model on the test table.

    The gap between ``valid_accuracy`` and ``test_accuracy`` shows how much the search overfitted
    the validation set.
    """
    train_df, valid_df = split_train_valid(read_labelled_applications(spark, data_dir))
    search_result = validation.tune(
        replace(SEARCH_PARAMS, tree_limit=tree_limit),
        SEARCH_SPACE,
        train_df,
        valid_df,
        trials,
        features=FeatureColumns.of_columns(train_df, NON_FEATURE_COLUMNS),
        trial_log=TrialLog(
            spark, join(workdir or create_work_folder(spark, "search"), "trials")
        ),
    )
    scored_df = predict(
        read_table(spark, data_dir, "model_test"), [search_result.best_model()]
    )
    scored_df = materialize(scored_df.select("id", "label", "pred"))
    test_metrics_df = metrics.classification_report(scored_df.filter(has_valid_label()))
    result_df = scored_df.select(
        "*",
        metrics.predicted_class("pred").alias("predicted"),
        F.lit(trials).alias("n_trials"),
        *[
            F.lit(value).alias(name)
            for name, value in search_result.best.setting.items()
        ],
        F.lit(search_result.best.score).alias("valid_accuracy"),
    )
    return join_lookup(
        result_df, test_metrics_df.selectExpr("accuracy AS test_accuracy"), keys=[]
    )
