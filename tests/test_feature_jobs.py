"""Tests comparing the feature and input-check jobs with their reference SQL queries."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from riskloom.operators.features import builder
from riskloom.plans import features, features_sql, input_checks, input_checks_sql
from riskloom.sources.tables import read_table
from tests.support import (
    assert_all_match_sql,
    assert_matches_sql,
    collect_rows,
    run_sql,
)

JOBS = {
    features.loan_features: features_sql.LOAN_FEATURES,
    features.loan_features_wide: features_sql.LOAN_FEATURES_WIDE,
    features.txn_features: features_sql.TXN_FEATURES,
    features.loan_features_resume: features_sql.LOAN_FEATURES,
    features.loan_window_blocks: features_sql.LOAN_WINDOW_BLOCKS,
    features.legacy_loan_features: features_sql.LEGACY_LOAN_FEATURES,
    features.per_loan_features: features_sql.PER_LOAN_FEATURES,
    features.txn_features_whole_day: features_sql.TXN_FEATURES_WHOLE_DAY,
    features.txn_type_features: features_sql.TXN_TYPE_FEATURES,
    features.customer_feature_table: features_sql.CUSTOMER_FEATURE_TABLE,
    features.labelled_loan_features: features_sql.LABELLED_LOAN_FEATURES,
    features.txn_feature_backfill: features_sql.TXN_FEATURE_BACKFILL,
    features.txn_features_late_upsert: features_sql.TXN_FEATURES_LATE_UPSERT,
    features.txn_features_roll_forward: features_sql.TXN_FEATURES_ROLL_FORWARD,
    features.loan_shortfalls: features_sql.LOAN_SHORTFALLS,
    features.latest_customer_state: features_sql.LATEST_CUSTOMER_STATE,
    input_checks.sample_validation: input_checks_sql.SAMPLE_VALIDATION,
    input_checks.window_coverage: input_checks_sql.WINDOW_COVERAGE,
    input_checks.event_input_audit: input_checks_sql.EVENT_INPUT_AUDIT,
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
@pytest.mark.usefixtures("as_if_large")
def test_job_matches_sql_on_edge_case_tables(spark, awkward, job):
    assert_matches_sql(job(spark, awkward), JOBS[job], awkward)


def test_jobs_match_sql_on_supplied_tables(spark, supplied):
    assert_all_match_sql(spark, JOBS, supplied)


def test_window_blocks_do_not_overflow_on_max_shortfall(spark, supplied, tmp_path):
    max_amount = Decimal("99999999999999.9999")
    loan_event = {
        "cust_id": 1,
        "event_tm": "2024-06-30",
        "shld_prncp": max_amount,
        "real_prncp": -max_amount,
    }
    for name, values in (("loan_events", loan_event), ("cohort", {"cust_id": 1})):
        df = read_table(spark, supplied, name).limit(1)
        overrides = {
            key: F.lit(value).cast(df.schema[key].dataType)
            for key, value in values.items()
        }
        df.withColumns(overrides).write.parquet(str(tmp_path / f"{name}.parquet"))
    blocks_df = features.loan_window_blocks(spark, str(tmp_path))
    shortfalls_df = blocks_df.select(
        "min_unpay_prncp", "max_unpay_prncp", "sum_unpay_prncp"
    )
    assert [dtype for _, dtype in shortfalls_df.dtypes] == ["decimal(19,4)"] * 2 + [
        "decimal(29,4)"
    ]
    assert collect_rows(shortfalls_df) == [(2 * max_amount,) * 3] * 6


def test_approx_daily_coverage_is_close_to_exact_counts(spark, tables):
    approx_rows = sorted(collect_rows(input_checks.loan_coverage_approx(spark, tables)))
    exact_rows = sorted(
        collect_rows(run_sql(input_checks_sql.EXACT_LOAN_COVERAGE, tables))
    )
    assert len(approx_rows) == 182 * 6
    for estimate, exact in zip(approx_rows, exact_rows, strict=True):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(
            exact[3:], rel=0.05, abs=2 if exact[2] else 0
        )


@pytest.mark.parametrize(
    "job", [features.labelled_loan_features, features.loan_window_blocks]
)
def test_events_per_aggregation_task_are_bounded(spark, supplied, monkeypatch, job):
    in_each_window = builder.in_each_window
    max_partition_sizes = []

    def spy_in_each_window(df, spec):
        sizes_df = df.groupBy(F.spark_partition_id()).count()
        max_partition_sizes.append(sizes_df.agg(F.max("count")).first()[0])
        return in_each_window(df, spec)

    monkeypatch.setattr(builder, "in_each_window", spy_in_each_window)
    monkeypatch.setattr(builder, "EVENTS_PER_TASK", 1500)
    assert_matches_sql(job(spark, supplied), JOBS[job], supplied)
    assert len(max_partition_sizes) == 2 and max(max_partition_sizes) < 2250
