"""Jobs that split the applications and evaluate their credit agency scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.numeric import is_finite
from riskloom.operators import bootstrap, metrics, splits
from riskloom.operators.joins import join_null_safe
from riskloom.operators.ordering import score_desc_order, rank_by_score, top_k
from riskloom.operators.reshape import (
    COLUMN_NO,
    melt,
    restore_column_names,
    complete_column_summary,
)
from riskloom.plans.inputs import read_labelled_applications
from riskloom.plans.settings import AGENCY_SCORES, NUM_FOLDS, TOP_K
from riskloom.sources.tables import read_table, create_local_df

CUTOFFS = (300, 3_000, 30_000, 300_000)


def _unpivot_agency_scores(applications_df: DataFrame) -> DataFrame:
    """Unpivot to one row per application and agency, keeping only finite scores in ``value``."""
    return melt(applications_df, AGENCY_SCORES, keep=["id", "label"]).filter(
        is_finite("value")
    )


def kfold_assignment(
    spark: SparkSession, data_dir: str, folds: int = NUM_FOLDS
) -> DataFrame:
    """Assign the labelled applications to shuffled, equal-sized folds deterministically."""
    return splits.assign_shuffled_folds(
        read_labelled_applications(spark, data_dir).select("id", "label"), folds
    )


def stratified_kfold_assignment(
    spark: SparkSession, data_dir: str, folds: int = NUM_FOLDS
) -> DataFrame:
    """Assign the labelled applications to shuffled folds, stratified by label."""
    labelled_df = read_labelled_applications(spark, data_dir).select("id", "label")
    return splits.assign_shuffled_folds(labelled_df, folds, stratify="label")


def holdout_split(
    spark: SparkSession, data_dir: str, test_share: float = 0.2
) -> DataFrame:
    """Create a reproducible random train/test split of the labelled applications."""
    return splits.assign_holdout(
        read_labelled_applications(spark, data_dir).select("id", "label"), test_share
    )


def score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each agency score over the training table."""
    scores_df = _unpivot_agency_scores(read_labelled_applications(spark, data_dir))
    auc_df = metrics.roc_auc(scores_df, "value", by=[COLUMN_NO])
    return complete_column_summary(
        auc_df, AGENCY_SCORES, "score_name", ["n_positive", "n_negative"]
    )


def score_auc_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each agency score's AUC on the test table."""
    scores_df = _unpivot_agency_scores(
        read_labelled_applications(spark, data_dir, "model_test")
    )
    intervals_df = bootstrap.bootstrap_auc_ci(scores_df, "value", by=[COLUMN_NO])
    return complete_column_summary(
        intervals_df, AGENCY_SCORES, "score_name", ["n_rows"]
    )


def score_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agency score's full ROC curve, with the accuracy at every threshold."""
    scores_df = _unpivot_agency_scores(read_labelled_applications(spark, data_dir))
    curves_df = metrics.roc_curve(scores_df, "value", by=[COLUMN_NO])
    return restore_column_names(curves_df, AGENCY_SCORES, "score_name")


def score_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each agency score as a classifier: confusion matrix, accuracy and log-loss."""
    scores_df = _unpivot_agency_scores(read_labelled_applications(spark, data_dir))
    report_df = metrics.classification_report(scores_df, "value", by=[COLUMN_NO])
    count_cols = ["true_pos", "false_pos", "true_neg", "false_neg"]
    return complete_column_summary(report_df, AGENCY_SCORES, "score_name", count_cols)


def blended_score_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the whole test table by the mean of each row's finite agency scores.

    The mean is rounded to nine decimals so that equal means tie regardless of summation order.
    """
    finite_scores = [F.when(is_finite(name), F.col(name)) for name in AGENCY_SCORES]
    score_count = sum(score.isNotNull().cast("int") for score in finite_scores)
    mean_score = F.try_divide(
        sum(F.zeroifnull(score) for score in finite_scores), score_count
    )
    applications_df = read_table(spark, data_dir, "model_test")
    return rank_by_score(
        applications_df.select(
            "id", score_count.alias("n_scores"), F.round(mean_score, 9).alias("pred")
        )
    )


def score_top_300(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` test rows for each agency score."""
    scores_df = _unpivot_agency_scores(read_table(spark, data_dir, "model_test"))
    top_df = top_k(scores_df, score_desc_order("value", "id"), k, [COLUMN_NO])
    result_df = top_df.selectExpr(COLUMN_NO, "rank_no", "id", "value AS score", "label")
    return restore_column_names(result_df, AGENCY_SCORES, "score_name")


def score_hit_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the loan defaults captured in each agency score's top 300 and at larger cutoffs."""
    scores_df = melt(
        read_table(spark, data_dir, "model_test"), AGENCY_SCORES, keep=["id", "label"]
    )
    scores_df = scores_df.withColumn(
        "value", F.when(is_finite("value"), F.col("value"))
    )
    hit_ratios_df = metrics.hit_ratios(scores_df, CUTOFFS, [COLUMN_NO], "value")
    report_keys = [
        (column_no, k) for column_no in range(len(AGENCY_SCORES)) for k in CUTOFFS
    ]
    report_keys_df = create_local_df(spark, report_keys, f"{COLUMN_NO} INT, k INT")
    report_df = report_keys_df.join(hit_ratios_df, [COLUMN_NO, "k"], "left")
    return restore_column_names(report_df.fillna(0), AGENCY_SCORES, "score_name")


def branch_score_report(
    spark: SparkSession, data_dir: str, score: str = "ext_score_a", k: int = TOP_K
) -> DataFrame:
    """Evaluate one score per branch: AUC, accuracy and the hit ratio of the top ``k`` rows."""
    scored_df = read_labelled_applications(spark, data_dir).filter(is_finite(score))
    group_cols = ["branch"]
    top_df = top_k(
        scored_df.select(*group_cols, "id", "label", score),
        score_desc_order(score, "id"),
        k,
        group_cols,
    )
    report_df = metrics.roc_auc(scored_df, score, by=group_cols)
    report_df = join_null_safe(
        report_df,
        metrics.classification_report(scored_df, score, by=group_cols),
        group_cols,
    )
    report_df = join_null_safe(
        report_df,
        top_df.groupBy(*group_cols).agg(F.sum("label").alias("hits")),
        group_cols,
    )
    return report_df.selectExpr(
        "branch",
        "n_positive + n_negative AS n_rows",
        "n_positive",
        "auc",
        "accuracy",
        "hits",
        f"hits / {k} AS hit_ratio",
    )
