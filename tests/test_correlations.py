"""Test pairwise correlations against reference SQL, and against NumPy for numerical precision."""

from itertools import combinations

import numpy as np
import pytest

from riskloom.operators.profiling.correlations import pair_correlations
from riskloom.plans import feature_review, feature_review_sql
from riskloom.sources.tables import create_local_df
from tests.support import assert_all_match_sql, get_physical_plan, collect_rows

JOBS = {
    feature_review.feature_pair_correlations: feature_review_sql.FEATURE_PAIR_CORRELATIONS,
    feature_review.txn_feature_correlations: feature_review_sql.TXN_FEATURE_CORRELATIONS,
}


def test_jobs_match_sql(spark, tables):
    assert_all_match_sql(spark, JOBS, tables)


def test_handles_large_offsets_missing_values_and_outliers_across_batches_and_partitions(
    spark,
):
    rng = np.random.default_rng(0)
    values = rng.normal(size=(4, 500)) + rng.normal(size=500)
    values[0] += 1e8
    values[1, ::3], values[2, ::3], values[2, :200] = 1e15, np.inf, np.nan
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    df = create_local_df(
        session, values.T.tolist(), "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE"
    )
    correlations_df = pair_correlations(df.repartition(3), df.columns)
    assert "Generate" not in get_physical_plan(correlations_df)
    for actual, pair in zip(
        sorted(collect_rows(correlations_df)), combinations(values, 2), strict=True
    ):
        finite_values = np.array(pair)[:, np.isfinite(pair).all(axis=0)]
        expected = (
            finite_values.shape[1],
            np.cov(finite_values)[0, 1],
            np.corrcoef(finite_values)[0, 1],
        )
        assert actual[2:] == pytest.approx(expected, rel=1e-6)


@pytest.mark.parametrize(
    "rows", [[], [(0.1, 1.0), (0.1, 2.0), (0.1, 3.0), (7.0, None)]]
)
def test_empty_or_zero_variance_pair_has_null_statistics(spark, rows):
    correlations_df = pair_correlations(
        create_local_df(spark, rows, "a DOUBLE, b DOUBLE"), ["b", "a"]
    )
    assert collect_rows(correlations_df) == [("a", "b", len(rows[:3]), None, None)]
