"""Tests for the feature builder, using small tables with results that can be verified by hand."""

import re
from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal
from statistics import stdev

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.operators.features import population
from riskloom.operators.features.builder import build_active_features, build_features
from riskloom.operators.features.population import CohortError, Population
from riskloom.operators.features.spec import (
    LOAN_SPEC,
    TRANSACTION_SPEC,
    WINDOWS,
    FeatureSpec,
)
from riskloom.plans import features
from riskloom.sources.tables import read_table, create_local_df
from tests.support import assert_same_table, get_physical_plan, collect_rows

OBSERVATION_DATE = date(2020, 6, 30)
TXN_SCHEMA = "cust_id BIGINT, event_tm DATE, txt_amt DECIMAL(18,4)"
RECENCY_COLUMN = "txn_event_tm_last_interval_transform_AllDays"


def make_cohort(spark, *cust_ids) -> Population:
    df = create_local_df(
        spark,
        [(cust_id, OBSERVATION_DATE) for cust_id in cust_ids],
        "cust_id BIGINT, prt_dt DATE",
    )
    return Population.of_cohort(df, OBSERVATION_DATE)


def make_transactions_df(spark, rows):
    """Build a transactions DataFrame from (cust_id, days before the observation date, amount)."""
    return create_local_df(
        spark,
        [(cust, OBSERVATION_DATE - timedelta(age), amt) for cust, age, amt in rows],
        TXN_SCHEMA,
    )


@pytest.fixture
def transactions(spark):
    rows = [
        (1, 0, 10),
        (1, 7, 20),
        (1, 8, 60),
        (1, -1, 999),
        (2, 1, 5),
        (3, 3, 8),
        (3, 2, None),
    ]
    return make_transactions_df(spark, [*rows, (4, 546, 7), (9, 0, 1)])


def test_seven_day_and_full_history_features(spark, transactions):
    features_df = build_features(
        transactions, make_cohort(spark, 1, 1, 2, 3, 4, 5), TRANSACTION_SPEC
    )
    feature_cols = [
        name for name in features_df.columns if name.endswith(("_7Days", "_AllDays"))
    ]
    assert {
        row[0]: row[1:]
        for row in collect_rows(features_df.select("cust_id", *feature_cols))
    } == {
        1: pytest.approx((20, 10, 30, 15, 7.071068, 2, 10, 366)),
        2: (5, 5, 5, 5, 0, 1, 5, 0),
        3: (8, 8, 8, 8, 0, 1, 0, -366),
        4: pytest.approx((0, 0, 0, 0, 0, 0, 7, -0.671560)),
        5: (0, 0, 0, 0, 0, 0, 0, 0),
    }


def test_elapsed_recency_without_null_fill(spark, transactions):
    spec = replace(TRANSACTION_SPEC, recency="elapsed", fill=None)
    features_df = build_features(transactions, make_cohort(spark, 1, 2, 3, 5), spec)
    actual_df = features_df.select(
        "cust_id", RECENCY_COLUMN, "txn_last_txt_amt_AllDays", "txn_count_txt_amt_7Days"
    )
    expected = [(1, 366, 10, 2), (2, 183, 5, 1), (3, 122, None, 1), (5, None, None, 0)]
    assert sorted(collect_rows(actual_df)) == expected


@pytest.mark.parametrize(("whole_day", "total"), [(False, 6), (True, 14)])
def test_cutoff_is_start_of_observation_date_unless_whole_day_is_set(
    spark, whole_day, total
):
    midnight = datetime(2020, 6, 30)
    microsecond = timedelta(microseconds=1)
    week = timedelta(7)
    offsets = [-week - microsecond, -week, timedelta(0), microsecond, timedelta(1)]
    rows = [(1, midnight + offset, 2**i) for i, offset in enumerate(offsets)]
    events_df = create_local_df(
        spark, rows, "cust_id BIGINT, event_tm TIMESTAMP_NTZ, txt_amt INT"
    )
    features_df = build_active_features(
        events_df, OBSERVATION_DATE, replace(TRANSACTION_SPEC, whole_day=whole_day)
    )
    assert features_df.first().txn_sum_txt_amt_7Days == total


def test_decimal_amounts_cancel_exactly(spark):
    events_df = make_transactions_df(
        spark, [(1, 0, Decimal(amount)) for amount in ("0.1", "0.2", "-0.3")]
    )
    assert (
        build_active_features(events_df, OBSERVATION_DATE, TRANSACTION_SPEC)
        .first()
        .txn_sum_txt_amt_7Days
        == 0
    )


@pytest.mark.parametrize(
    "days",
    [
        [],
        ["2020-06-29"],
        ["2020-06-30", "2020-06-29"],
        ["2020-06-30", None],
        ["2020-6-30"],
    ],
)
def test_cohort_must_be_single_snapshot_on_observation_date(spark, days):
    cohort_df = create_local_df(
        spark, [(1, day) for day in days], "cust_id BIGINT, prt_dt STRING"
    )
    with pytest.raises(CohortError):
        Population.of_cohort(cohort_df, "2020-06-30")


@pytest.mark.parametrize(
    ("dropped", "max_window", "count"),
    [((), 366, 218), ((), 60, 110), ((), 6, 2), (("prncp_bal",), 366, 193)],
)
def test_feature_set_depends_on_input_columns_and_max_window(
    spark, awkward, dropped, max_window, count
):
    events_df = read_table(spark, awkward, "loan_events").drop(*dropped)
    spec = LOAN_SPEC.resolve(events_df.columns, max_window)
    assert len(spec.feature_names) == count
    assert (
        build_active_features(events_df, OBSERVATION_DATE, spec).columns[2:]
        == spec.feature_names
    )


def test_recency_is_computed_without_amount_column(spark, transactions):
    features_df = build_features(
        transactions.drop("txt_amt"), make_cohort(spark, 1), TRANSACTION_SPEC
    )
    assert (features_df.columns, collect_rows(features_df)) == (
        ["cust_id", "prt_dt", RECENCY_COLUMN],
        [(1, OBSERVATION_DATE, 366)],
    )


def test_rejects_invalid_specs():
    with pytest.raises(ValueError, match="event_tm"):
        LOAN_SPEC.resolve(["cust_id"])
    with pytest.raises(ValueError, match="median"):
        FeatureSpec("x", statistics=("median",))
    with pytest.raises(ValueError, match="rising"):
        FeatureSpec("x", windows=(30, 7))


EVENT_STRATEGY = st.tuples(
    st.integers(1, 3),
    st.integers(-2, 9) | st.integers(0, 400),
    st.none() | st.decimals(-(10**9), 10**9, places=4),
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(EVENT_STRATEGY, min_size=10, max_size=60),
    partitions=st.integers(1, 4),
)
def test_window_aggregates_match_python_reference(spark, rows, partitions):
    events_df = make_transactions_df(spark, rows).repartition(partitions)
    for row in build_features(
        events_df, make_cohort(spark, 1, 2), TRANSACTION_SPEC
    ).collect():
        customer_events = [
            (age, amt)
            for cust, age, amt in rows
            if cust == row.cust_id and amt is not None
        ]
        for days in WINDOWS:
            amounts = [amt for age, amt in customer_events if 0 <= age <= days]
            expected_stddev = float(stdev(amounts)) if len(amounts) > 1 else 0
            assert row[f"txn_count_txt_amt_{days}Days"] == len(amounts)
            assert row[f"txn_sum_txt_amt_{days}Days"] == float(sum(amounts))
            assert row[f"txn_stddev_txt_amt_{days}Days"] == pytest.approx(
                expected_stddev
            )


def test_results_do_not_depend_on_time_zone_or_ansi_mode(spark, awkward):
    expected = features.txn_features_whole_day(spark, awkward).toArrow()
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    other_session.conf.set("spark.sql.ansi.enabled", "false")
    assert_same_table(features.txn_features_whole_day(other_session, awkward), expected)


def test_plan_prunes_columns_pushes_down_filters_and_avoids_python_udfs(
    spark, supplied
):
    cohort = Population.of_cohort(read_table(spark, supplied, "cohort"), "2024-06-30")
    plan = get_physical_plan(
        build_features(read_table(spark, supplied, "loan_events"), cohort, LOAN_SPEC)
    )
    assert "GreaterThanOrEqual(event_tm,2023-07-01)" in plan
    assert not any(
        fragment in plan
        for fragment in ("posted_tm", "Python", "rangepartitioning", "Expand")
    )
    # One shuffle each for the spine, latest events, distinct loans, window aggregates and pivot.
    assert plan.count("Exchange hashpartitioning") == 5


@pytest.mark.parametrize(
    ("table", "spec"), [("loan_events", LOAN_SPEC), ("txn_events", TRANSACTION_SPEC)]
)
@pytest.mark.usefixtures("as_if_large")
def test_multi_date_plan_pushes_down_filters_and_aggregates_before_shuffle(
    spark, supplied, table, spec
):
    outcomes_df = population.build_labelled_snapshots(
        read_table(spark, supplied, "outcomes")
    )
    events_df = read_table(spark, supplied, table)
    plan = get_physical_plan(
        build_features(events_df, Population.of_snapshots(outcomes_df), spec)
    )
    # Only the scan for the latest event reads the whole history.
    assert (
        plan.count("GreaterThanOrEqual(event_tm,2022-12-31")
        == plan.count("FileScan") - 1
        > 0
    )
    nodes = re.findall(r"Exchange|partial_|FileScan", plan)
    assert all(
        parent == "partial_"
        for parent, node in zip(nodes, nodes[1:])
        if node == "FileScan"
    )


def test_many_dates_produce_same_features_from_single_scan(spark, awkward, request):
    rows = [
        (6_000_000_001 + n % 9, date(2024, 6, 30) - timedelta(n)) for n in range(40)
    ]
    snapshots = Population.of_snapshots(
        create_local_df(spark, rows, "cust_id BIGINT, prt_dt DATE")
    )
    assert len(snapshots.dates.each) > population.MAX_INLINE_DATES
    events_df = read_table(spark, awkward, "txn_events")
    expected = build_features(events_df, snapshots, TRANSACTION_SPEC).toArrow()
    request.getfixturevalue("as_if_large")
    features_df = build_features(events_df, snapshots, TRANSACTION_SPEC)
    assert "FileScan" not in get_physical_plan(features_df)
    assert_same_table(features_df, expected)


def test_date_partitions_are_pruned(spark, transactions, tmp_path):
    events_df = transactions.selectExpr("*", "event_tm AS event_dt")
    events_df.write.partitionBy("event_dt").parquet(str(tmp_path / "events"))
    features_df = build_active_features(
        spark.read.parquet(str(tmp_path / "events")), OBSERVATION_DATE, TRANSACTION_SPEC
    )
    assert "PartitionFilters: [isnotnull(event_dt" in get_physical_plan(features_df)
    assert_same_table(
        features_df,
        build_active_features(transactions, OBSERVATION_DATE, TRANSACTION_SPEC),
    )
