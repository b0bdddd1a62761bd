"""Tests that streaming jobs match their batch equivalents, including after failure recovery."""

import shutil
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import DataStreamWriter

from riskloom.operators.boosting.model import predict
from riskloom.streaming import features, final_results_sql, ledger, profile
from tests.support import assert_matches_sql

FILE_SINK_JOBS = {ledger.stream_txn_landing}


def delete_last_commit(workdir: Path) -> None:
    """Simulate a crash after each stream writes its third and final micro-batch but before it commits."""
    commit_files = list(workdir.glob("checkpoints/*/commits/*2*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()


def test_state_partitions_are_applied_without_changing_session_conf(
    spark, awkward, tmp_path
):
    original_start = DataStreamWriter.start
    observed_shuffle_partitions = set()

    def spy_start(writer, **options):
        observed_shuffle_partitions.add(spark.conf.get("spark.sql.shuffle.partitions"))
        return original_start(writer, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataStreamWriter, "start", spy_start)
        profile.stream_bill_profile(spark, awkward, str(tmp_path), state_partitions=3)
    assert observed_shuffle_partitions == {"8"}
    assert len(list(tmp_path.glob("checkpoints/main/state/0/[0-9]*"))) == 3


def test_landing_writes_valid_rows_unchanged_exactly_once_and_quarantines_invalid_rows(
    spark, awkward, tmp_path
):
    ledger.stream_txn_landing(spark, awkward, str(tmp_path))
    delete_last_commit(tmp_path)
    summary_df = ledger.stream_txn_landing(spark, awkward, str(tmp_path))
    assert_matches_sql(summary_df, final_results_sql.STREAM_TXN_LANDING, awkward)
    sql = """SELECT DISTINCT *, event_tm::DATE AS event_dt FROM txn_events
             WHERE cust_id IS NOT NULL AND event_tm IS NOT NULL"""
    assert_matches_sql(spark.read.parquet(str(tmp_path / "events")), sql, awkward)
    assert (tmp_path / "events" / "event_dt=2024-06-30").is_dir()
    assert set(pd.read_parquet(tmp_path / "quarantine").status) == {
        "no_customer",
        "no_time",
    }
