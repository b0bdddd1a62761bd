"""Shared readers for the standard tables used as job inputs."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.dates import date_literal
from riskloom.functions.numeric import is_finite_vector, has_valid_label
from riskloom.operators.features.builder import build_features
from riskloom.operators.features.population import Population, build_labelled_snapshots
from riskloom.operators.features.spec import AS_OF_COL, LOAN_SPEC, TRANSACTION_SPEC
from riskloom.plans.settings import MEASUREMENT_SIZE, OBSERVATION_DATE
from riskloom.sources.tables import read_table


def read_cohort(spark: SparkSession, data_dir: str, as_of: date) -> Population:
    """Read the cohort and validate that it is a single snapshot dated ``as_of``."""
    return Population.of_cohort(read_table(spark, data_dir, "cohort"), as_of)


def read_members(
    spark: SparkSession, data_dir: str, as_of: date = OBSERVATION_DATE
) -> Population:
    """Read the cohort's customers with observation date ``as_of``, ignoring the cohort's date."""
    return Population.of_members(read_table(spark, data_dir, "cohort"), as_of)


def read_labels(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    """Return the ``label`` of each customer whose outcome after ``as_of`` is known."""
    outcomes_df = read_table(spark, data_dir, "outcomes")
    return build_labelled_snapshots(
        outcomes_df.filter(F.col(AS_OF_COL) == date_literal(as_of))
    )


def read_labelled_population(
    spark: SparkSession, data_dir: str, as_of: date
) -> Population:
    """Return the customers labelled for ``as_of`` as a population that includes ``label``."""
    return Population.of_snapshots(read_labels(spark, data_dir, as_of))


def build_all_features(
    spark: SparkSession, data_dir: str, population: Population
) -> DataFrame:
    """Build the 218 repayment and 38 transaction features for a single-date population."""
    loan_features_df = build_features(
        read_table(spark, data_dir, "loan_events"), population, LOAN_SPEC
    )
    members = replace(population, spine=population.spine.select("cust_id"))
    txn_features_df = build_features(
        read_table(spark, data_dir, "txn_events"), members, TRANSACTION_SPEC
    )
    return loan_features_df.join(txn_features_df.hint("merge"), "cust_id")


def read_labelled_applications(
    spark: SparkSession, data_dir: str, table: str = "model_train"
) -> DataFrame:
    """Read the applications that have a valid label."""
    return read_table(spark, data_dir, table).filter(has_valid_label())


def read_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the measurements whose feature vector is complete and finite."""
    is_valid = is_finite_vector("features", MEASUREMENT_SIZE)
    return read_table(spark, data_dir, "measurements").filter(is_valid)
