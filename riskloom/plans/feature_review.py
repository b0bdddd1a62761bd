"""Jobs that profile features and measure how well each one predicts default."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import metrics
from riskloom.operators.features.builder import build_features
from riskloom.operators.features.population import Population
from riskloom.operators.features.spec import LOAN_SPEC, TRANSACTION_SPEC
from riskloom.operators.profiling import bins, columns, density, quantiles
from riskloom.operators.profiling.correlations import pair_correlations
from riskloom.operators.reshape import (
    COLUMN_NO,
    get_feature_columns,
    melt,
    restore_column_names,
    complete_column_summary,
)
from riskloom.plans.inputs import (
    read_labelled_population,
    read_labelled_applications,
    read_members,
)
from riskloom.plans.settings import NON_FEATURE_COLUMNS, OBSERVATION_DATE, TRAINING_DATE
from riskloom.sources.tables import read_table

SPECS = {"loan_events": LOAN_SPEC, "txn_events": TRANSACTION_SPEC}


def _build_event_features(
    spark: SparkSession, data_dir: str, table: str, population: Population
) -> tuple[DataFrame, list[str]]:
    wide_df = build_features(
        read_table(spark, data_dir, table), population, SPECS[table]
    )
    return wide_df, get_feature_columns(wide_df, exclude=population.spine.columns)


def loan_feature_catalog(
    spark: SparkSession, data_dir: str, as_of: date = OBSERVATION_DATE
) -> DataFrame:
    """List the 218 repayment features with their coverage, range and mean over the cohort."""
    cohort = read_members(spark, data_dir, as_of)
    return columns.value_ranges(
        *_build_event_features(spark, data_dir, "loan_events", cohort)
    )


def loan_feature_auc(
    spark: SparkSession, data_dir: str, as_of: date = TRAINING_DATE
) -> DataFrame:
    """Compute the exact univariate AUC of each repayment feature against the default label.

    Values are rounded to six decimals so that ratios differing only by their epsilon term tie.
    """
    population = read_labelled_population(spark, data_dir, as_of)
    wide_df, feature_cols = _build_event_features(
        spark, data_dir, "loan_events", population
    )
    # Skip zeros: most values are 0, and rounding a double is slow.
    rounded_value = F.expr("IF(value = 0, 0D, round(value, 6))")
    long_df = melt(wide_df, feature_cols, ["label"]).withColumn("value", rounded_value)
    auc_df = metrics.roc_auc(long_df, "value", by=[COLUMN_NO])
    return complete_column_summary(
        auc_df.select(COLUMN_NO, "auc"), feature_cols, "feature"
    )


def txn_feature_boxes(
    spark: SparkSession, data_dir: str, as_of: date = TRAINING_DATE
) -> DataFrame:
    """Compute box plot statistics for each transaction feature, grouped by default label."""
    population = read_labelled_population(spark, data_dir, as_of)
    wide_df, feature_cols = _build_event_features(
        spark, data_dir, "txn_events", population
    )
    stats_df = quantiles.box_stats(
        melt(wide_df, feature_cols, ["label"]), "value", [COLUMN_NO, "label"]
    )
    return restore_column_names(stats_df, feature_cols, "feature").withColumnRenamed(
        "n_rows", "n_customers"
    )


def txn_feature_correlations(
    spark: SparkSession, data_dir: str, as_of: date = OBSERVATION_DATE
) -> DataFrame:
    """Compute pairwise correlations of the transaction features to identify redundant windows."""
    cohort = read_members(spark, data_dir, as_of)
    correlations_df = pair_correlations(
        *_build_event_features(spark, data_dir, "txn_events", cohort)
    )
    return correlations_df.select("feature_x", "feature_y", "correlation")


def model_input_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row, positive and missing counts per application feature for train and test."""

    def summarise_source(source: str) -> DataFrame:
        df = read_table(spark, data_dir, f"model_{source}")
        summary_df = columns.input_summary(
            df, get_feature_columns(df, NON_FEATURE_COLUMNS)
        )
        return summary_df.select(F.lit(source).alias("source"), "*")

    return summarise_source("train").unionByName(summarise_source("test"))


def feature_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the AUC of every application feature to within 0.001 in a single scan."""
    applications_df = read_labelled_applications(spark, data_dir)
    return metrics.screen_features(
        applications_df, get_feature_columns(applications_df, NON_FEATURE_COLUMNS)
    )


def feature_densities_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density curve of every application feature, per class."""
    applications_df = read_labelled_applications(spark, data_dir)
    feature_cols = get_feature_columns(applications_df, NON_FEATURE_COLUMNS)
    long_df = melt(applications_df, feature_cols, ["label"])
    curves_df = density.density_curves(
        long_df, "value", [COLUMN_NO, "label"], exact=False
    )
    return restore_column_names(curves_df, feature_cols, "feature")


def feature_pair_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2D bin counts for a pair plot of the application features."""
    train_df = read_table(spark, data_dir, "model_train")
    return bins.pair_bins(train_df, get_feature_columns(train_df, NON_FEATURE_COLUMNS))


def feature_pair_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the covariance and correlation of every pair of application features."""
    train_df = read_table(spark, data_dir, "model_train")
    return pair_correlations(
        train_df, get_feature_columns(train_df, NON_FEATURE_COLUMNS)
    )
