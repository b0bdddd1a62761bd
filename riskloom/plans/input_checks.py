"""Jobs that validate events and customer samples before features are built from them."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.features import audit
from riskloom.operators.features.spec import (
    LOAN_SPEC,
    TRANSACTION_SPEC,
    WINDOWS,
    FeatureSpec,
)
from riskloom.plans.settings import OBSERVATION_DATE
from riskloom.sources.tables import read_table

SOURCES = {
    "loan": ("loan_events", LOAN_SPEC),
    "txn": ("txn_events", TRANSACTION_SPEC),
    "legacy": ("legacy_repayments", LOAN_SPEC),
}


def _check_sources(
    spark: SparkSession,
    data_dir: str,
    as_of: date,
    check: Callable[[DataFrame, DataFrame, date, FeatureSpec], DataFrame],
    sources: list[str],
) -> DataFrame:
    cohort_df = read_table(spark, data_dir, "cohort")
    reports = []
    for source in sources:
        table, spec = SOURCES[source]
        report_df = check(read_table(spark, data_dir, table), cohort_df, as_of, spec)
        reports.append(report_df.select(F.lit(source).alias("source"), "*"))
    return reduce(DataFrame.unionByName, reports)


def sample_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each customer sample against its run date and compute its output partition count."""
    members_df = read_table(spark, data_dir, "sample_members")
    validation_df = audit.validate_samples(
        read_table(spark, data_dir, "sample_runs"), members_df
    )
    return audit.add_sample_sizes(validation_df, members_df).select(
        "run_id",
        "watch_time",
        "n_rows",
        "n_customers",
        "n_dates",
        "verdict",
        "n_partitions",
    )


def window_coverage(
    spark: SparkSession, data_dir: str, as_of: date = OBSERVATION_DATE
) -> DataFrame:
    """Count the cohort's events and active customers per window, and flag empty windows."""
    return _check_sources(spark, data_dir, as_of, audit.coverage, ["loan", "txn"])


def event_input_audit(
    spark: SparkSession, data_dir: str, as_of: date = OBSERVATION_DATE
) -> DataFrame:
    """Count raw event rows by audit status: used by a feature build, or the reason for exclusion."""
    return _check_sources(spark, data_dir, as_of, audit.event_fates, list(SOURCES))


def loan_coverage_approx(
    spark: SparkSession,
    data_dir: str,
    since: date = date(2024, 1, 1),
    as_of: date = OBSERVATION_DATE,
) -> DataFrame:
    """Estimate distinct customer and loan counts per window for each candidate observation date."""
    events_df = read_table(spark, data_dir, "loan_events")
    distinct_count_cols = {"n_customers": "cust_id", "n_loans": "loan_id"}
    return audit.daily_coverage(events_df, since, as_of, distinct_count_cols, WINDOWS)
