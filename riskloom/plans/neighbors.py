"""Jobs that run k-nearest neighbours (k-NN) classification and tune k."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.numeric import is_finite_vector, has_valid_label
from riskloom.operators.boosting.dataset import FeatureColumns, TrainingSet
from riskloom.operators.boosting.params import TreeParams
from riskloom.operators.boosting.validation import FoldModels
from riskloom.operators.metrics import predicted_class
from riskloom.operators.neighbors.classify import (
    cross_validate_k,
    to_points,
    classify,
    classify_out_of_fold,
    search_k,
)
from riskloom.operators.search import TrialLog, trial_table
from riskloom.operators.splits import assign_ordered_folds
from riskloom.plans.inputs import read_measurements
from riskloom.plans.models import FIXED_TREES, FOLD_PARAMS
from riskloom.plans.settings import EMBEDDING_SIZE, MEASUREMENT_SIZE
from riskloom.session import run_concurrently
from riskloom.sources.folders import join, create_work_folder
from riskloom.sources.tables import read_table

DEFAULT_K = 5
NUM_FOLDS = 5
# An approximate neighbour's distance may exceed the exact neighbour's by up to this fraction.
APPROX_SLACK = 0.5


def _read_labelled_and_unlabelled(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    points_df = to_points(read_measurements(spark, data_dir), "features")
    return points_df.filter(has_valid_label()), points_df.filter("label IS NULL")


def _read_labelled_with_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_ordered_folds(
        _read_labelled_and_unlabelled(spark, data_dir)[0], NUM_FOLDS, stratify="label"
    )


def knn_classify(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Classify the unlabelled measurements by majority vote of their exact nearest neighbours."""
    predictions_df = classify(
        *_read_labelled_and_unlabelled(spark, data_dir), k
    ).filter("votes > 0")
    return predictions_df.selectExpr(
        "id",
        "predicted",
        "size(array_remove(neighbor_labels, 0)) AS votes_for_1",
        "neighbor_ids[0] AS nearest_id",
        "last_distance",
    )


def knn_classify_approx(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K, slack: float = APPROX_SLACK
) -> DataFrame:
    """Classify the unlabelled measurements with approximate k-NN, which probes fewer cells."""
    predictions_df = classify(*_read_labelled_and_unlabelled(spark, data_dir), k, slack)
    return predictions_df.selectExpr(
        "id", "neighbor_ids", "nvl(predicted, 0) AS predicted"
    )


def knn_accuracy_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the classifier for every k from 1 to 49."""
    return cross_validate_k(_read_labelled_with_folds(spark, data_dir), NUM_FOLDS).drop(
        "n_rows"
    )


def knn_accuracy_by_k_approx(
    spark: SparkSession, data_dir: str, slack: float = APPROX_SLACK
) -> DataFrame:
    """Estimate cross-validated accuracy per k with approximate k-NN, which probes fewer cells."""
    accuracy_df = cross_validate_k(
        _read_labelled_with_folds(spark, data_dir), NUM_FOLDS, slack=slack
    )
    return accuracy_df.select("k", "n_rows", "accuracy", "is_best")


def knn_search(
    spark: SparkSession, data_dir: str, workdir: str | None = None, trials: int = 20
) -> DataFrame:
    """Tune k by adaptive search, scored by five-fold cross-validated accuracy."""
    trial_log = TrialLog(
        spark, join(workdir or create_work_folder(spark, "knn-search"), "trials")
    )
    completed_trials = search_k(
        _read_labelled_with_folds(spark, data_dir),
        NUM_FOLDS,
        trials,
        trial_log=trial_log,
    )
    return trial_table(
        spark, completed_trials, "trial_no INT, k INT, accuracy DOUBLE, is_best BOOLEAN"
    )


def knn_tune_then_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select k by cross-validation, then classify the unlabelled measurements."""
    best = (
        cross_validate_k(_read_labelled_with_folds(spark, data_dir), NUM_FOLDS)
        .filter("is_best")
        .first()
    )
    predictions_df = classify(
        *_read_labelled_and_unlabelled(spark, data_dir), best.k
    ).filter("votes > 0")
    accuracy_col = F.lit(best.accuracy).cast("double").alias("cv_accuracy")
    return predictions_df.select(
        "id", "predicted", F.lit(best.k).alias("k"), accuracy_col
    )


def knn_multiclass_oof(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Predict each embedding's multiclass label from its nearest neighbours in other folds."""
    is_valid = (
        is_finite_vector("embedding", EMBEDDING_SIZE) & F.col("label").isNotNull()
    )
    embeddings_df = read_table(spark, data_dir, "embeddings").filter(is_valid)
    folds_df = assign_ordered_folds(
        to_points(embeddings_df, "embedding", "vec_id"), NUM_FOLDS, stratify="label"
    )
    predictions_df = classify_out_of_fold(folds_df, k)
    return predictions_df.selectExpr(
        "id AS vec_id", "label", "fold", "predicted", "votes"
    )


def knn_versus_boosted(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_K,
    params: TreeParams = replace(FOLD_PARAMS, tree_limit=FIXED_TREES),
) -> DataFrame:
    """Compare k-NN and boosted-tree predictions for each measurement, using the same folds.

    Early stopping is disabled so that validation labels do not leak into either model.
    """
    folds_df = _read_labelled_with_folds(spark, data_dir)

    def predict_knn() -> DataFrame:
        predictions_df = classify_out_of_fold(folds_df, k)
        return predictions_df.selectExpr("id", "nvl(predicted, 0) AS knn_predicted")

    def predict_boosted() -> DataFrame:
        features = FeatureColumns.of_vector("vector", MEASUREMENT_SIZE)
        training_set = TrainingSet.prepare(folds_df, features, F.col("fold"))
        return FoldModels.fit(
            folds_df, training_set, NUM_FOLDS, params, stopping=None
        ).out_of_fold()

    knn_df, boosted_df = run_concurrently(spark, [predict_knn, predict_boosted])
    return boosted_df.join(knn_df, "id").select(
        "id",
        "label",
        "fold",
        "knn_predicted",
        F.col("pred").alias("boosted_pred"),
        predicted_class("pred").alias("boosted_predicted"),
    )
