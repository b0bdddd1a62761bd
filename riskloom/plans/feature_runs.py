"""Run a batch of feature builds in a shared staging folder and report on each build's output."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.features.population import CohortError, Population
from riskloom.operators.features.spec import LOAN_SPEC, TRANSACTION_SPEC
from riskloom.operators.features.staging import EmptyWindowError, StagedBuild
from riskloom.operators.profiling.columns import value_ranges
from riskloom.session import run_concurrently
from riskloom.sources import folders
from riskloom.sources.tables import read_table, create_local_df

log = logging.getLogger(__name__)

SOURCES = {"loan_events": LOAN_SPEC, "txn_events": TRANSACTION_SPEC}
OUTCOME_SCHEMA = "run_id BIGINT, source STRING, status STRING"
REPORT_SCHEMA = f"""{OUTCOME_SCHEMA}, feature STRING, n_customers BIGINT, n_defined BIGINT,
             min_value DOUBLE, max_value DOUBLE, mean_value DOUBLE"""


def _summarise_built_features(build: StagedBuild) -> DataFrame:
    ranges_df = value_ranges(build.wide_table(), build.spec.feature_names).drop(
        "n_nonzero"
    )
    customer_count = F.lit(build.population.size).cast("bigint")
    return ranges_df.join(build.defined_counts(), "feature").withColumn(
        "n_customers", customer_count
    )


def staged_feature_runs(
    spark: SparkSession, data_dir: str, staging: str | None = None
) -> DataFrame:
    """Run the staged loan and transaction builds for each requested run and summarise the features.

    Each build uses its run's sample, date and maximum window, with the prefix ``run<id>_<source>``.
    A build that fails with ``invalid_sample`` or ``empty_window`` is reported as a single status
    row and does not stop the other builds. The ``staging`` folder must exist.
    """
    staging = staging or folders.create_work_folder(spark, "feature-runs")
    if not folders.is_folder(spark, staging):
        raise FileNotFoundError(f"the staging folder {staging} does not exist")
    members_df = read_table(spark, data_dir, "sample_members")
    events_by_table = {table: read_table(spark, data_dir, table) for table in SOURCES}
    reports_dir = folders.create_work_folder(spark, "feature-run-reports")

    def get_valid_sample(run: Row) -> Population | None:
        try:
            return Population.of_cohort(
                members_df[members_df.run_id == run.run_id], run.watch_time
            )
        except CohortError as error:
            log.warning("skipping run%s: %s", run.run_id, error)
            return None

    def build_and_report(run: Row, sample: Population | None, table: str) -> DataFrame:
        source = SOURCES[table].prefix
        spec = replace(SOURCES[table], prefix=f"run{run.run_id}_{source}")
        spec = spec.resolve(events_by_table[table].columns, run.max_window)
        if sample is None:
            return create_local_df(
                spark, [(run.run_id, source, "invalid_sample")], OUTCOME_SCHEMA
            )
        build = StagedBuild(events_by_table[table], sample, spec, staging)
        try:
            build.stage(build.periods, require_events=source == LOAN_SPEC.prefix)
        except EmptyWindowError as error:
            log.warning("skipping %s: %s", spec.prefix, error)
            return create_local_df(
                spark, [(run.run_id, source, "empty_window")], OUTCOME_SCHEMA
            )
        outcome_cols = F.lit(run.run_id).cast("bigint"), F.lit(source), F.lit("built")
        return _summarise_built_features(build).withColumns(
            dict(zip(("run_id", "source", "status"), outcome_cols))
        )

    def write_report(run: Row, sample: Population | None, table: str) -> str:
        path = folders.join(reports_dir, f"{table}-{run.run_id}")
        build_and_report(run, sample, table).write.parquet(path)
        return path

    def write_run_reports(run: Row) -> list[str]:
        sample = get_valid_sample(run)
        return [write_report(run, sample, table) for table in SOURCES]

    runs = read_table(spark, data_dir, "sample_runs").toLocalIterator()
    paths_per_run = run_concurrently(
        spark, [partial(write_run_reports, run) for run in runs]
    )
    return spark.read.schema(REPORT_SCHEMA).parquet(
        *(path for paths in paths_per_run for path in paths)
    )
