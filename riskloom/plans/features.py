"""Jobs that build, publish and refresh feature tables."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.dates import date_literal
from riskloom.operators.features import audit, builder, layouts
from riskloom.operators.features.incremental import RollingFeatures, merge_late_events
from riskloom.operators.features.population import (
    ObservationDates,
    Population,
    build_labelled_snapshots,
)
from riskloom.operators.features.spec import (
    AS_OF_COL,
    LOAN_SPEC,
    MAX_WINDOW,
    RECENCY_FEATURE,
    TRANSACTION_SPEC,
    FeatureSpec,
)
from riskloom.operators.features.staging import (
    StagedBuild,
    get_staging_path,
    build_loan_features,
    build_transaction_features,
)
from riskloom.operators.joins import join_lookup
from riskloom.plans.inputs import read_cohort, read_members, build_all_features
from riskloom.plans.settings import OBSERVATION_DATE
from riskloom.sources.datasets import (
    KeyedTable,
    overwrite_writer,
    overwrite_partitions,
    store,
)
from riskloom.sources.folders import exists, join, create_work_folder
from riskloom.sources.tables import read_table

log = logging.getLogger(__name__)

# The morning build only includes events posted up to this time on the observation date.
POSTING_CUTOFF = datetime(2024, 6, 30, 6)


def write_and_unpivot_features(
    wide_df: DataFrame, spec: FeatureSpec, workdir: str, as_of: date
) -> DataFrame:
    """Write the wide table to ``<prefix>_<date>/features`` and return it unpivoted by window."""
    path = join(get_staging_path(workdir, spec.prefix, as_of), "features")
    return layouts.unpivot_by_window(store(wide_df, path), spec)


def loan_features(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    as_of: date = OBSERVATION_DATE,
    max_window: int = MAX_WINDOW,
    prefix: str = LOAN_SPEC.prefix,
) -> DataFrame:
    """Build the 218 repayment features for each cohort customer using a staged build.

    Writes the wide table alongside the staged blocks and returns one row per customer and window.
    """
    workdir = workdir or create_work_folder(spark, "loan-features")
    events_df = read_table(spark, data_dir, "loan_events")
    cohort_df = read_table(spark, data_dir, "cohort")
    wide_df = build_loan_features(
        events_df, cohort_df, as_of, max_window, prefix, staging=workdir
    )
    spec = replace(LOAN_SPEC, prefix=prefix).resolve(events_df.columns, max_window)
    return write_and_unpivot_features(wide_df, spec, workdir, as_of)


def loan_features_wide(
    spark: SparkSession,
    data_dir: str,
    as_of: date = OBSERVATION_DATE,
    max_window: int = MAX_WINDOW,
) -> DataFrame:
    """Return the repayment features as model input, one row per customer, without writing them."""
    events_df = read_table(spark, data_dir, "loan_events")
    spec = LOAN_SPEC.resolve(events_df.columns, max_window)
    return builder.build_features(events_df, read_cohort(spark, data_dir, as_of), spec)


def txn_features(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    as_of: date = OBSERVATION_DATE,
    max_window: int = MAX_WINDOW,
    prefix: str = TRANSACTION_SPEC.prefix,
) -> DataFrame:
    """Build the 38 transaction features for each cohort customer using a staged build."""
    return build_transaction_features(
        read_table(spark, data_dir, "txn_events"),
        read_table(spark, data_dir, "cohort"),
        as_of,
        max_window,
        prefix,
        staging=workdir or create_work_folder(spark, "txn-features"),
    )


def loan_features_resume(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    as_of: date = OBSERVATION_DATE,
) -> DataFrame:
    """Build the repayment features in two runs, with the second resuming the first.

    The first run stops after the 60-day block. The second recovers its progress from the staging
    folder alone.
    """
    workdir = workdir or create_work_folder(spark, "loan-features")
    events_df = read_table(spark, data_dir, "loan_events")
    cohort = read_cohort(spark, data_dir, as_of)
    first_run = StagedBuild(events_df, cohort, LOAN_SPEC, workdir)
    first_run.stage(
        [period for period in first_run.unfinished() if period in (7, 30, 60)]
    )
    second_run = StagedBuild(events_df, cohort, LOAN_SPEC, workdir)
    second_run.resume()
    return write_and_unpivot_features(
        second_run.wide_table(), second_run.spec, workdir, as_of
    )


def loan_window_blocks(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    as_of: date = OBSERVATION_DATE,
) -> DataFrame:
    """Stage per-window repayment statistics and read them back, preserving decimals and nulls.

    Shortfalls have one more digit of precision than the ledger amounts, so subtracting two amounts
    cannot overflow.
    """
    events_df = read_table(spark, data_dir, "loan_events")
    workdir = workdir or create_work_folder(spark, "loan-blocks")
    spec = replace(LOAN_SPEC, keep_decimals=True)
    build = StagedBuild(events_df, read_cohort(spark, data_dir, as_of), spec, workdir)
    build.stage(build.spec.windows)
    return build.window_blocks()


def legacy_loan_features(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    as_of: date = OBSERVATION_DATE,
) -> DataFrame:
    """Build the 69 repayment features the legacy export supports, with windows of up to 90 days.

    The export stores dates as strings and lacks several amount columns. Rows with unparseable
    dates are ignored.
    """
    events_df = read_table(spark, data_dir, "legacy_repayments")
    spec = replace(LOAN_SPEC, prefix="legacy").resolve(events_df.columns, max_window=90)
    wide_df = builder.build_features(
        events_df, read_cohort(spark, data_dir, as_of), spec
    )
    return write_and_unpivot_features(
        wide_df, spec, workdir or create_work_folder(spark, "legacy-features"), as_of
    )


def per_loan_features(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    as_of: date = OBSERVATION_DATE,
) -> DataFrame:
    """Build 212 repayment features for every loan in the ledger, regardless of customer."""
    events_df = read_table(spark, data_dir, "loan_events")
    spec = replace(LOAN_SPEC, entity="loan_id").resolve(events_df.columns)
    wide_df = builder.build_active_features(events_df, as_of, spec)
    return write_and_unpivot_features(
        wide_df, spec, workdir or create_work_folder(spark, "per-loan-features"), as_of
    )


def txn_features_whole_day(
    spark: SparkSession, data_dir: str, as_of: date = OBSERVATION_DATE
) -> DataFrame:
    """Build transaction features for an end-of-day run, with windows of up to 60 days.

    Includes the full observation day. Recency decays with elapsed days, and nulls are not filled.
    """
    events_df = read_table(spark, data_dir, "txn_events")
    spec = replace(TRANSACTION_SPEC, whole_day=True, recency="elapsed", fill=None)
    cohort = read_cohort(spark, data_dir, as_of)
    return builder.build_features(
        events_df, cohort, spec.resolve(events_df.columns, max_window=60)
    )


def txn_type_features(
    spark: SparkSession, data_dir: str, as_of: date = OBSERVATION_DATE
) -> DataFrame:
    """Build the transaction features per cohort customer and observed transaction type."""
    cohort = read_members(spark, data_dir, as_of)
    events_df = cohort.narrow(read_table(spark, data_dir, "txn_events"))
    spec = replace(TRANSACTION_SPEC, segments=("txn_type",))
    return cohort.trim(builder.build_active_features(events_df, as_of, spec))


def customer_feature_table(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    as_of: date = OBSERVATION_DATE,
) -> DataFrame:
    """Publish the cohort's 256 features to the ``as_of`` partition of ``customer_features``.

    Other partitions are preserved. Returns the written snapshot with one row per customer and
    statistic.
    """
    wide_df = build_all_features(spark, data_dir, read_cohort(spark, data_dir, as_of))
    path = join(
        workdir or create_work_folder(spark, "feature-table"), "customer_features"
    )
    snapshot_df = overwrite_partitions(wide_df, path, AS_OF_COL).filter(
        F.col(AS_OF_COL) == date_literal(as_of)
    )
    return layouts.unpivot_by_statistic(snapshot_df, [LOAN_SPEC, TRANSACTION_SPEC])


def labelled_loan_features(
    spark: SparkSession, data_dir: str, workdir: str | None = None
) -> DataFrame:
    """Build a training table with point-in-time repayment features for every labelled snapshot.

    Writes it to ``training_table`` and returns one row per snapshot and statistic.
    """
    snapshots = Population.of_snapshots(
        build_labelled_snapshots(read_table(spark, data_dir, "outcomes"))
    )
    wide_df = builder.build_features(
        read_table(spark, data_dir, "loan_events"), snapshots, LOAN_SPEC
    )
    path = join(
        workdir or create_work_folder(spark, "labelled-features"), "training_table"
    )
    return layouts.unpivot_by_statistic(store(wide_df, path), [LOAN_SPEC])


def txn_feature_backfill(
    spark: SparkSession, data_dir: str, workdir: str | None = None
) -> DataFrame:
    """Backfill the transaction features for all requested runs in one build, partitioned by run.

    Runs with an invalid sample are logged and skipped, and all validation results are written to
    ``run_verdicts``. Features are computed once per customer and date, even if several runs need
    them. A rerun overwrites that run's partition, or empties it if the sample is now invalid.
    Partitions of runs that are no longer requested are retained, but only valid requested runs
    are returned.
    """
    workdir = workdir or create_work_folder(spark, "backfill")
    members_df = read_table(spark, data_dir, "sample_members")
    validation_df = audit.validate_samples(
        read_table(spark, data_dir, "sample_runs"), members_df
    )
    validation_df = store(validation_df, join(workdir, "run_verdicts"))
    valid_runs_df = validation_df.filter("verdict = 'ok'")
    requests_df = join_lookup(
        members_df.select("run_id", "cust_id").distinct(),
        valid_runs_df.select(
            "run_id", F.col("watch_time").alias(AS_OF_COL), "max_window"
        ),
        ["run_id"],
    )
    events_df = read_table(spark, data_dir, "txn_events")
    spec = TRANSACTION_SPEC.resolve(events_df.columns)
    wide_df = builder.build_features(
        events_df, Population.of_snapshots(requests_df), spec
    )
    masked_df = layouts.mask_windows_beyond_limit(wide_df, spec, "max_window").drop(
        "max_window"
    )
    path = join(workdir, "txn_features")
    for run in validation_df.filter("verdict <> 'ok'").toLocalIterator():
        log.warning("skipping run %d: its sample is judged %s", run.run_id, run.verdict)
        if exists(spark, partition_path := join(path, f"run_id={run.run_id:d}")):
            overwrite_writer(masked_df.drop("run_id").limit(0)).parquet(partition_path)
    stored_df = overwrite_partitions(masked_df, path, "run_id")
    return join_lookup(
        stored_df, valid_runs_df.select("run_id"), ["run_id"], "left_semi"
    )


def txn_features_late_upsert(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    cutoff: datetime = POSTING_CUTOFF,
) -> DataFrame:
    """Write the transaction features as of ``cutoff``, then upsert updates from late events.

    Only customers affected by late-arriving events are recomputed and written. Their rows are
    flagged as ``refreshed``.
    """
    events_df = read_table(spark, data_dir, "txn_events")
    cohort = read_members(spark, data_dir, cutoff.date())
    path = join(workdir or create_work_folder(spark, "late-upsert"), "txn_features")
    table = KeyedTable(spark, path, ["cust_id"])
    is_on_time = F.expr(f"posted_tm <= TIMESTAMP_NTZ '{cutoff}'")
    if not table.exists():
        initial_df = builder.build_features(
            events_df.filter(is_on_time), cohort, TRANSACTION_SPEC
        )
        table.upsert(initial_df.withColumn("refreshed", F.lit(False)), version=0)
    merge_late_events(
        table, 1, events_df, events_df.filter(~is_on_time), cohort, TRANSACTION_SPEC
    )
    return table.read()


def txn_features_roll_forward(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    as_of: date = OBSERVATION_DATE,
    days: int = 7,
) -> DataFrame:
    """Incrementally build daily transaction features up to ``as_of``, reading each event once."""
    events_df = read_table(spark, data_dir, "txn_events")
    cohort = read_members(spark, data_dir, as_of)
    rolling_features = RollingFeatures(
        cohort, TRANSACTION_SPEC, workdir or create_work_folder(spark, "roll-forward")
    )
    for days_back in reversed(range(days)):
        rolling_features.advance(events_df, as_of - timedelta(days_back))
    return rolling_features.snapshots()


def loan_shortfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unpaid principal, interest and penalty for each of the cohort's loan events."""
    cohort = read_members(spark, data_dir)
    events_df = cohort.restrict(read_table(spark, data_dir, "loan_events"))
    spec = LOAN_SPEC.resolve(events_df.columns)
    shortfall_cols = [difference.name for difference in spec.differences]
    prepared_df = builder.prepare(events_df, spec)
    return prepared_df.select(
        "event_id", "cust_id", "loan_id", "event_tm", *shortfall_cols
    )


def latest_customer_state(
    spark: SparkSession, data_dir: str, as_of: date = OBSERVATION_DATE
) -> DataFrame:
    """Return each customer's latest balance and latest transaction, with the recency of each."""

    def get_latest_state(table: str, spec: FeatureSpec, time_alias: str) -> DataFrame:
        events_df = read_table(spark, data_dir, table)
        spec = spec.resolve(events_df.columns)
        observed_df = builder.observe_all_entities(events_df, as_of, spec)
        return builder.history_statistics(
            observed_df, spec, ObservationDates.only(as_of)
        ).select(
            "cust_id",
            F.col("last_time").alias(time_alias),
            *(f"last_{name}" for name in spec.latest),
            F.col("last_interval").alias(f"{spec.prefix}_interval"),
            F.col(RECENCY_FEATURE).alias(f"{spec.prefix}_recency"),
        )

    loan_state_df = get_latest_state("loan_events", LOAN_SPEC, "last_loan_dt")
    return loan_state_df.join(
        get_latest_state("txn_events", TRANSACTION_SPEC, "last_txn_tm"),
        "cust_id",
        "full",
    )
