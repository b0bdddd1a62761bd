"""Tests for persisted feature builds: staging, resuming, publishing and incremental refresh."""

import logging
import shutil
from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.operators.features import builder
from riskloom.operators.features import population as populations
from riskloom.operators.features.builder import build_features
from riskloom.operators.features.incremental import RollingFeatures
from riskloom.operators.features.population import Population
from riskloom.operators.features.spec import LOAN_SPEC, TRANSACTION_SPEC
from riskloom.operators.features.staging import (
    MANIFEST_FILE,
    EmptyWindowError,
    StagedBuild,
    build_loan_features,
    build_transaction_features,
)
from riskloom.plans import feature_runs, features, features_sql
from riskloom.sources.tables import read_table, create_local_df
from tests.support import (
    assert_matches_sql,
    assert_same_table,
    get_file_mtimes,
    collect_rows,
)

OBSERVATION_DATE = date(2020, 6, 30)


@pytest.fixture
def cohort(spark):
    return create_local_df(
        spark, [(n, OBSERVATION_DATE) for n in range(40)], "cust_id BIGINT, prt_dt DATE"
    )


@pytest.fixture
def events(spark):
    rows = [
        (n % 50, OBSERVATION_DATE - timedelta(n % 97), float(n)) for n in range(400)
    ]
    return create_local_df(spark, rows, "cust_id BIGINT, event_tm DATE, txt_amt DOUBLE")


def test_missing_staging_dir_raises(events, cohort, tmp_path):
    with pytest.raises(FileNotFoundError):
        build_transaction_features(
            events, cohort, OBSERVATION_DATE, staging=str(tmp_path / "missing")
        )


def test_build_partitions_blocks_by_cohort_size_and_logs_features(
    events, cohort, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(populations, "CUSTOMERS_PER_PARTITION", 15)
    with caplog.at_level(logging.INFO, "riskloom"):
        build_transaction_features(
            events, cohort, OBSERVATION_DATE, 60, "app", staging=str(tmp_path)
        )
    block_dirs = [manifest.parent for manifest in tmp_path.rglob(MANIFEST_FILE)]
    assert [len(list(block_dir.glob("*.parquet"))) for block_dir in block_dirs] == [
        2,
        2,
        2,
        2,
    ]
    assert "20 features: app_max_txt_amt_7Days" in caplog.text


@pytest.mark.usefixtures("as_if_large")
def test_loan_build_raises_on_empty_window_before_writing(events, cohort, tmp_path):
    no_recent_cohort_events_df = events.filter(
        "cust_id >= 40 OR event_tm < '2020-06-23'"
    )
    with pytest.raises(EmptyWindowError):
        build_loan_features(
            no_recent_cohort_events_df, cohort, OBSERVATION_DATE, staging=str(tmp_path)
        )
    assert not get_file_mtimes(tmp_path)


def test_empty_window_overwrites_stale_block_with_zeros(events, cohort, tmp_path):
    build_transaction_features(
        events, cohort, OBSERVATION_DATE, 30, staging=str(tmp_path)
    )
    older_events_df = events.filter("event_tm < '2020-06-23'")
    wide_df = build_transaction_features(
        older_events_df, cohort, OBSERVATION_DATE, 30, staging=str(tmp_path)
    )
    count_7d, count_30d = (
        wide_df.groupBy()
        .sum("txn_count_txt_amt_7Days", "txn_count_txt_amt_30Days")
        .first()
    )
    assert count_7d == 0 < count_30d


@pytest.fixture
def ledger(spark):
    """Return skewed loan events with duplicate rows and nulls in every column.

    One customer accounts for about a third of the rows.
    """
    rows = [
        (n % 50 if n % 3 else 7, n % 131, OBSERVATION_DATE - timedelta(n % 97), n / 4)
        for n in range(1200)
    ]
    rows += [
        (None, 1, OBSERVATION_DATE, 1.0),
        (1, None, OBSERVATION_DATE, 2.0),
        (2, 1, None, 3.0),
        (3, 1, OBSERVATION_DATE, None),
    ] * 30
    schema = "cust_id BIGINT, loan_id BIGINT, event_tm DATE, prncp_bal DOUBLE"
    return create_local_df(spark, rows + rows[:50], schema)


def test_build_scans_once_each_for_history_windows_and_distinct_counts(
    spark, ledger, cohort, tmp_path, monkeypatch
):
    monkeypatch.setattr(builder, "EVENTS_PER_TASK", 200)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = ledger.mapInArrow(count_rows_read, ledger.schema)
    build_loan_features(
        instrumented_df, cohort, OBSERVATION_DATE, staging=str(tmp_path)
    )
    assert rows_read.value == 3 * ledger.count()


@pytest.mark.parametrize("large", [False, True])
def test_staged_build_spreads_skewed_key_and_matches_unstaged_build(
    ledger, cohort, tmp_path, monkeypatch, request, large
):
    expected = build_features(
        ledger, Population.of_cohort(cohort, OBSERVATION_DATE), LOAN_SPEC
    ).toArrow()
    if large:
        request.getfixturevalue("as_if_large")
    original_in_each_window = builder.in_each_window
    max_partition_sizes = []

    def spy_in_each_window(df, spec):
        partition_sizes_df = df.groupBy(F.spark_partition_id()).count()
        max_partition_sizes.append(partition_sizes_df.agg(F.max("count")).first()[0])
        return original_in_each_window(df, spec)

    monkeypatch.setattr(builder, "in_each_window", spy_in_each_window)
    monkeypatch.setattr(builder, "EVENTS_PER_TASK", 200)
    assert_same_table(
        build_loan_features(ledger, cohort, OBSERVATION_DATE, staging=str(tmp_path)),
        expected,
    )
    assert max(max_partition_sizes) < 300


@pytest.mark.parametrize("kept", ["false", "cust_id >= 40"])
def test_cohort_without_events_fails_loan_build_and_zero_fills_txn_features(
    events, cohort, tmp_path, kept
):
    with pytest.raises(EmptyWindowError):
        build_loan_features(
            events.filter(kept), cohort, OBSERVATION_DATE, staging=str(tmp_path)
        )
    wide_df = build_transaction_features(
        events.filter(kept), cohort, OBSERVATION_DATE, 7, staging=str(tmp_path)
    )
    assert sorted(collect_rows(wide_df)) == [
        (n, OBSERVATION_DATE, *[0] * 8) for n in range(40)
    ]


def test_run_validates_sample_once_for_loan_and_txn_builds(
    spark, awkward, tmp_path, monkeypatch
):
    data_dir = copy_tables_with_transform(
        spark, awkward, tmp_path / "one", "sample_runs", lambda df: df.limit(1)
    )
    original_of_cohort = Population.of_cohort
    calls = []
    monkeypatch.setattr(
        Population,
        "of_cohort",
        lambda *args: calls.append(args) or original_of_cohort(*args),
    )
    report = feature_runs.staged_feature_runs(spark, data_dir).toPandas()
    assert set(report.source) == {"loan", "txn"} and len(calls) == 1


def test_resume_skips_completed_blocks_and_rebuilds_the_rest(events, cohort, tmp_path):
    population = Population.of_cohort(cohort, OBSERVATION_DATE)
    build = StagedBuild(events, population, TRANSACTION_SPEC, str(tmp_path))
    build.stage([7, 30, 60])
    StagedBuild(
        events,
        population.on(OBSERVATION_DATE - timedelta(9)),
        TRANSACTION_SPEC,
        str(tmp_path),
    ).stage([90])
    other_population = Population.of_members(
        cohort.selectExpr("cust_id + 1 AS cust_id"), OBSERVATION_DATE
    )
    StagedBuild(events, other_population, TRANSACTION_SPEC, str(tmp_path)).stage([180])
    Path(build.block_path(30), MANIFEST_FILE).unlink()
    next(Path(build.block_path(60)).glob("*.parquet")).unlink()
    mtimes_before = get_file_mtimes(build.block_path(7))

    assert build.unfinished() == [30, 60, 90, 180, 365, None]
    build.resume()
    assert build.unfinished() == []
    assert get_file_mtimes(build.block_path(7)) == mtimes_before
    assert_same_table(
        build.wide_table(), build_features(events, population, TRANSACTION_SPEC)
    )


def copy_tables_with_transform(
    spark, data_dir: str, target_dir: Path, table_name: str, transform
) -> str:
    """Copy all tables to ``target_dir``, applying ``transform`` to ``table_name``, and return the path."""
    shutil.copytree(
        data_dir, target_dir, ignore=shutil.ignore_patterns(f"{table_name}.parquet")
    )
    transform(read_table(spark, data_dir, table_name)).write.parquet(
        str(target_dir / f"{table_name}.parquet")
    )
    return str(target_dir)


@pytest.fixture
def a_day_earlier(spark, awkward, tmp_path) -> dict:
    """Return job arguments for a cohort dated one day earlier."""

    def shift_to_previous_day(cohort_df):
        return cohort_df.selectExpr("cust_id", "prt_dt - 1 AS prt_dt")

    data_dir = copy_tables_with_transform(
        spark, awkward, tmp_path / "earlier", "cohort", shift_to_previous_day
    )
    return {"data_dir": data_dir, "workdir": str(tmp_path), "as_of": date(2024, 6, 29)}


@pytest.mark.parametrize("job", [features.txn_features, features.loan_features])
def test_run_for_another_date_leaves_first_result_readable(
    spark, awkward, a_day_earlier, job
):
    first_df = job(spark, awkward, a_day_earlier["workdir"], max_window=7)
    expected = first_df.toArrow()
    job(spark, **a_day_earlier, max_window=7)
    assert_same_table(first_df.select("*"), expected)


def test_staged_jobs_respect_max_window_and_prefix(spark, awkward, tmp_path):
    txn_df = features.txn_features(spark, awkward, max_window=30, prefix="app")
    assert (
        txn_df.columns[2:]
        == replace(TRANSACTION_SPEC, prefix="app", windows=(7, 30)).feature_names
    )
    loan_df = features.loan_features(
        spark, awkward, str(tmp_path), max_window=30, prefix="car"
    )
    assert set(loan_df.toPandas().window_days) == {7, 30}
    assert "car_min_real_prncp_7Days" in pd.read_parquet(
        tmp_path / "car_2024-06-30" / "features"
    )


def test_republishing_overwrites_only_target_snapshot(
    spark, awkward, a_day_earlier, tmp_path
):
    features.customer_feature_table(spark, **a_day_earlier)
    prior_day_mtimes = get_file_mtimes(
        tmp_path / "customer_features" / "prt_dt=2024-06-29"
    )
    features.customer_feature_table(spark, awkward, str(tmp_path))
    subset_dir = copy_tables_with_transform(
        spark, awkward, tmp_path / "fewer", "cohort", lambda df: df.limit(5)
    )
    republished_df = features.customer_feature_table(spark, subset_dir, str(tmp_path))
    assert_matches_sql(republished_df, features_sql.CUSTOMER_FEATURE_TABLE, subset_dir)
    assert (
        prior_day_mtimes
        and get_file_mtimes(tmp_path / "customer_features" / "prt_dt=2024-06-29")
        == prior_day_mtimes
    )


def test_backfill_rerun_deletes_invalid_run_and_preserves_other_runs(
    spark, awkward, tmp_path
):
    first_df = features.txn_feature_backfill(spark, awkward, str(tmp_path))
    invalid_run_id, unrequested_run_id, *other_run_ids = sorted(
        set(first_df.toPandas().run_id)
    )
    data_dir = awkward
    for name, run_id in (
        ("sample_members", invalid_run_id),
        ("sample_runs", unrequested_run_id),
    ):
        predicate = f"run_id <> {run_id}"
        data_dir = copy_tables_with_transform(
            spark, data_dir, tmp_path / name, name, lambda df: df.filter(predicate)
        )
    rerun_df = features.txn_feature_backfill(spark, data_dir, str(tmp_path))
    assert_matches_sql(rerun_df, features_sql.TXN_FEATURE_BACKFILL, data_dir)
    stored_df = spark.read.parquet(str(tmp_path / "txn_features"))
    assert set(stored_df.toPandas().run_id) == {unrequested_run_id, *other_run_ids}


def test_requested_runs_are_staged_independently_and_reported(spark, events, tmp_path):
    runs = [
        (1, OBSERVATION_DATE, 30),
        (2, OBSERVATION_DATE + timedelta(8), 7),
        (3, OBSERVATION_DATE, 7),
    ]
    members = [
        (n, str(run_date), run_id)
        for run_id, run_date, _ in runs[:2]
        for n in (0, 1, 1, 45, 60)
    ]
    tables = {
        "txn_events": events.replace(0.0, None, "txt_amt"),
        "loan_events": events.withColumnRenamed("txt_amt", "prncp_bal"),
        "sample_runs": create_local_df(
            spark, runs, "run_id BIGINT, watch_time DATE, max_window INT"
        ),
        "sample_members": create_local_df(
            spark, members, "cust_id LONG, prt_dt STRING, run_id LONG"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    report = feature_runs.staged_feature_runs(
        spark, str(tmp_path), str(tmp_path)
    ).toPandas()
    assert report.groupby(["run_id", "source", "status"]).feature.count().to_dict() == {
        (1, "loan", "built"): 10,
        (1, "txn", "built"): 14,
        (2, "loan", "empty_window"): 0,
        (2, "txn", "built"): 8,
        (3, "loan", "invalid_sample"): 0,
        (3, "txn", "invalid_sample"): 0,
    }
    population = Population.of_members(tables["sample_members"], OBSERVATION_DATE)
    spec = replace(TRANSACTION_SPEC, prefix="run1_txn", windows=(7, 30), fill=None)
    unfilled_features = build_features(
        tables["txn_events"], population, spec
    ).toPandas()
    for name in spec.feature_names:
        values = unfilled_features[name]
        populated_count = (values > 0).sum() if "count" in name else values.count()
        expected = [4, populated_count, *values.fillna(0).agg(["min", "max", "mean"])]
        assert report[report.feature == name].iloc[0, 4:].tolist() == pytest.approx(
            expected
        )


def test_late_upsert_rewrites_only_affected_customers_and_is_idempotent(
    spark, awkward, tmp_path
):
    merged = features.txn_features_late_upsert(spark, awkward, str(tmp_path)).toArrow()
    base_dir, changes_dir = sorted((tmp_path / "txn_features").iterdir())
    refreshed_count = sum(merged["refreshed"].to_pylist())
    assert (
        0
        < spark.read.parquet(str(changes_dir)).count()
        == refreshed_count
        < len(merged)
    )
    mtimes_before = get_file_mtimes(base_dir)
    assert_same_table(
        features.txn_features_late_upsert(spark, awkward, str(tmp_path)), merged
    )
    assert get_file_mtimes(base_dir) == mtimes_before


@pytest.mark.parametrize(
    ("whole_day", "max_parts"), [(False, 16), (True, 16), (False, 1)]
)
def test_incremental_update_requires_only_new_events(
    spark, cohort, tmp_path, whole_day, max_parts
):
    # Use large, nearly equal amounts, for which a sum-of-squares variance would lose precision.
    rows = [
        (
            n % 3,
            datetime(2020, 7, 1) - n * timedelta(hours=8),
            10**9 + Decimal(n % 7) / 100,
        )
        for n in range(200)
    ]
    # This customer's only event expires from the longest window as the date advances.
    rows.append((7, datetime(2020, 5, 30), Decimal(5)))
    events_df = create_local_df(
        spark, rows, "cust_id BIGINT, event_tm TIMESTAMP_NTZ, txt_amt DEC(18,4)"
    )
    spec = replace(TRANSACTION_SPEC, windows=(7, 30), whole_day=whole_day, fill=None)
    population = Population.of_cohort(cohort, OBSERVATION_DATE)
    rolling = RollingFeatures(population, spec, str(tmp_path), max_parts)
    rolling.advance(events_df, OBSERVATION_DATE - timedelta(2))
    rolling.advance(events_df.filter("event_tm > '2020-06-28'"), OBSERVATION_DATE)
    mtimes_before = get_file_mtimes(tmp_path)
    rolling.advance(events_df, OBSERVATION_DATE)
    assert get_file_mtimes(tmp_path) == mtimes_before
    # A crash between the state write and the snapshot write must not double-count the day.
    (tmp_path / "snapshots" / f"prt_dt={OBSERVATION_DATE}" / "_SUCCESS").unlink()
    rolling.advance(events_df, OBSERVATION_DATE)

    incremental_rows = sorted(
        collect_rows(rolling.snapshots().filter("prt_dt = '2020-06-30'"))
    )
    rebuilt_rows = sorted(collect_rows(build_features(events_df, population, spec)))
    for actual, expected in zip(incremental_rows, rebuilt_rows, strict=True):
        assert actual[2:] == pytest.approx(expected[2:], abs=1e-6)
    with pytest.raises(ValueError, match="cannot go back"):
        rolling.advance(events_df, OBSERVATION_DATE - timedelta(1))
