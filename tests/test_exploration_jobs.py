"""Tests for the chart data and feature review jobs."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from riskloom.operators import bootstrap
from riskloom.operators.profiling import bins, density, points, quantiles
from riskloom.plans import (
    exploration,
    exploration_sql,
    feature_review,
    feature_review_sql,
)
from riskloom.plans.exploration import CHARTS, FACETS
from riskloom.sources.tables import create_local_df
from tests.support import (
    assert_all_match_sql,
    assert_matches_sql,
    assert_same_table,
    data_dir,
    get_physical_plan,
    collect_rows,
    run_sql,
)

JOBS = {
    exploration.bill_preview: exploration_sql.BILL_PREVIEW,
    exploration.bill_histogram: exploration_sql.BILL_HISTOGRAM,
    exploration.bill_density: exploration_sql.BILL_DENSITY,
    exploration.bill_tip_joint_bins: exploration_sql.BILL_TIP_JOINT_BINS,
    exploration.bill_tip_margin_densities: exploration_sql.BILL_TIP_MARGIN_DENSITIES,
    exploration.smoker_swarm_bins: exploration_sql.SMOKER_SWARM_BINS,
    exploration.smoker_box_stats: exploration_sql.SMOKER_BOX_STATS,
    exploration.smoker_box_outliers: exploration_sql.SMOKER_BOX_OUTLIERS,
    exploration.tip_line_means: exploration_sql.TIP_LINE_MEANS,
    feature_review.loan_feature_catalog: feature_review_sql.LOAN_FEATURE_CATALOG,
    feature_review.loan_feature_auc: feature_review_sql.LOAN_FEATURE_AUC,
    feature_review.txn_feature_boxes: feature_review_sql.TXN_FEATURE_BOXES,
    feature_review.model_input_summary: feature_review_sql.MODEL_INPUT_SUMMARY,
    feature_review.feature_pair_bins: feature_review_sql.FEATURE_PAIR_BINS,
}
FINITE_POINTS_SQL = "FROM bills WHERE isfinite(total_bill) AND isfinite(tip)"


def make_values_df(spark, values):
    return create_local_df(spark, zip(values), "v DOUBLE")


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
@pytest.mark.usefixtures("as_if_large")
def test_job_matches_sql_on_edge_case_tables(spark, awkward, job):
    assert_matches_sql(job(spark, awkward), JOBS[job], awkward)


def test_jobs_match_sql_on_supplied_tables(spark, supplied):
    assert_all_match_sql(spark, JOBS, supplied)


@pytest.mark.parametrize(
    ("values", "count", "expected"),
    [
        ([0, 5, 10], 2, [(0, 0, 5, 1, 1 / 15), (1, 5, 10, 2, 2 / 15)]),
        ([3, 3, None, math.nan], None, [(0, 3, 3, 2, None)]),
        ([1] * 7 + [9], None, [(0, 1, 5, 7, 7 / 32), (1, 5, 9, 1, 1 / 32)]),
        ([math.inf], None, []),
    ],
)
def test_histogram_on_small_inputs(spark, values, count, expected):
    assert (
        sorted(collect_rows(bins.histogram(make_values_df(spark, values), "v", count)))
        == expected
    )


def test_box_stats_on_small_input(spark):
    stats_df = quantiles.box_stats(make_values_df(spark, [1, 2, 3, 4, 5, 100]), "v")
    assert collect_rows(stats_df) == [(6, 2.25, 3.5, 4.75, 1, 5, 1)]


def test_density_is_empty_for_constant_column(spark):
    df = make_values_df(spark, [1, 2, 3]).selectExpr("v", "0.1D AS constant")
    assert density.density_curves(df, "constant").isEmpty()
    assert density.joint_density(df, "v", "constant").isEmpty()


def test_joint_density_is_within_one_percent_of_exact_kde(spark, tables):
    bills = run_sql(FINITE_POINTS_SQL, tables).to_pandas()
    surface = (
        exploration.bill_tip_density(spark, tables)
        .toPandas()
        .sort_values(["x_no", "y_no"])
    )
    kernels = []
    for values, actual_grid in (
        (bills.total_bill, surface.x[::100]),
        (bills.tip, surface.y[:100]),
    ):
        bandwidth = values.std() * len(values) ** (-1 / 6)
        grid = np.linspace(
            values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 100
        )
        np.testing.assert_allclose(actual_grid, grid)
        distances = np.subtract.outer(grid, values.to_numpy()) / bandwidth
        kernels.append(np.exp(-(distances**2) / 2) / (bandwidth * math.sqrt(math.tau)))
    expected = (kernels[0] @ kernels[1].T / len(bills)).ravel()
    assert surface.density.min() >= 0
    assert np.abs(surface.density - expected).max() <= 0.01 * expected.max()


def test_feature_densities_are_within_one_percent(spark, tables):
    actual = feature_review.feature_densities_approx(spark, tables).toArrow()
    expected = run_sql(feature_review_sql.EXACT_FEATURE_DENSITIES, tables)
    assert_same_table(actual.drop_columns("density"), expected.drop_columns("density"))
    merged = actual.to_pandas().merge(
        expected.to_pandas(), on=["feature", "label", "point_no"]
    )
    for _, curve in merged.groupby(["feature", "label"]):
        assert (
            curve.density_x - curve.density_y
        ).abs().max() <= 0.01 * curve.density_y.max()


def test_approx_auc_is_within_error_bound(spark, tables):
    actual = sorted(collect_rows(feature_review.feature_auc_approx(spark, tables)))
    expected = sorted(
        collect_rows(run_sql(feature_review_sql.EXACT_FEATURE_AUC, tables))
    )
    assert actual == [pytest.approx(row, abs=0.001) for row in expected]
    assert [row[3] for row in actual if row[0] == "form_version"] == [0.5]


def test_approx_box_stats_have_accurate_quartiles_and_consistent_whiskers(
    spark, tables
):
    sql = "SELECT txn_type, list(txt_amt::DOUBLE) FROM txn_events WHERE txt_amt NOTNULL GROUP BY 1"
    amounts = {
        txn_type: np.array(values)
        for txn_type, values in collect_rows(run_sql(sql, tables))
    }
    for box in exploration.txn_box_stats_approx(spark, tables).collect():
        values = amounts.pop(box.txn_type)
        assert (box.n_rows, box.min_amt, box.max_amt) == (
            len(values),
            min(values),
            max(values),
        )
        for p, estimate in ((0.25, box.q1), (0.5, box.q2), (0.75, box.q3)):
            assert (values < estimate).sum() <= (p + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (p - 0.001) * len(values) - 1
        fence_offset = 1.5 * (box.q3 - box.q1) + 1e-9
        inliers = values[
            (values >= box.q1 - fence_offset) & (values <= box.q3 + fence_offset)
        ]
        assert box[-3:] == (min(inliers), max(inliers), len(values) - len(inliers))
    assert not amounts


@pytest.mark.parametrize(
    ("job", "size", "by", "source"),
    [
        (exploration.bill_scatter_sample, 2000, [], FINITE_POINTS_SQL),
        (exploration.bill_facet_sample, 100, list(FACETS), FINITE_POINTS_SQL),
        (
            exploration.smoker_strip_sample,
            500,
            ["smoker"],
            "FROM bills WHERE isfinite(total_bill)",
        ),
    ],
    ids=["scatter", "facets", "strip"],
)
def test_sampling_is_uniform_within_each_group(spark, tables, job, size, by, source):
    def split_by_group(pdf: pd.DataFrame) -> dict:
        return dict(list(pdf.groupby([str(list(row)) for row in pdf[by].to_numpy()])))

    samples = split_by_group(job(spark, tables).toPandas())
    populations = split_by_group(run_sql(source, tables).to_pandas())
    assert samples.keys() == populations.keys()
    for sample, population in (
        (samples[group], populations[group]) for group in populations
    ):
        assert sorted(sample.pick_no) == list(range(1, min(size, len(population)) + 1))
        assert set(sample.n_rows) == {len(population)}
        sampled, available = (
            Counter(zip(pdf.bill_id, pdf.total_bill)) for pdf in (sample, population)
        )
        assert sampled <= available
        for column in ("bill_id", "total_bill"):
            ecdfs = [
                np.searchsorted(np.sort(pdf[column]), population[column], "right")
                / len(pdf)
                for pdf in (sample, population)
            ]
            assert np.abs(ecdfs[0] - ecdfs[1]).max() <= 3 / math.sqrt(len(sample))


@pytest.mark.parametrize("rows", [30_000, 200_000])
def test_sampling_is_unbiased_for_duplicates_and_independent_of_partitioning(
    spark, rows
):
    df = spark.range(rows).selectExpr("IF(id % 3 = 0, -1, id) AS v")
    sample = points.sample_rows(df, 900).toArrow()
    assert 250 < sample["v"].to_pylist().count(-1) < 350
    assert_same_table(points.sample_rows(df.repartition(5), 900), sample)
    assert sorted(collect_rows(points.sample_rows(df, 900, seed=1))) != sorted(
        collect_rows(sample)
    )


def test_sampling_is_uniform_across_duplicate_counts_and_prefilters_candidates(spark):
    copies_expr = "element_at(array(1, 30, 400, 20000), int(id DIV 1000000) + 1)"
    df = spark.range(4_000_000).selectExpr(
        f"{copies_expr} AS copies", f"id DIV {copies_expr} AS v"
    )
    sample_counts = Counter(points.sample_rows(df, 800).toArrow()["copies"].to_pylist())
    assert len(sample_counts) == 4 and all(
        160 < count < 240 for count in sample_counts.values()
    )

    candidates_df = points._select_sample_candidates(
        spark.range(4_000_000), 800, [], seed=0
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(candidates_df)
    assert candidates_df.count() < 0.15 * 4_000_000


def is_plausible_band(values, low, high) -> bool:
    means = np.random.default_rng(0).choice(values, (4000, len(values))).mean(axis=1)
    limits = np.percentile(means, [0.5, 6, 94, 99.5]) + [-1e-9, 1e-9, -1e-9, 1e-9]
    return limits[0] <= low <= limits[1] and limits[2] <= high <= limits[3]


def test_confidence_bands_match_reference_bootstrap(spark, tables):
    sql = f"SELECT {', '.join(FACETS)}, total_bill, list(tip) {FINITE_POINTS_SQL} GROUP BY ALL"
    groups = {row[:-1]: row[-1] for row in collect_rows(run_sql(sql, tables))}
    band_checks = []
    for *group_key, n_rows, mean, low, high in collect_rows(
        exploration.tip_line_bands(spark, tables)
    ):
        tips = groups.pop(tuple(group_key))
        assert (n_rows, mean) == (len(tips), pytest.approx(np.mean(tips)))
        if n_rows == 1:
            assert low is None and high is None
            continue
        assert np.diff([min(tips), low, mean, high, max(tips)]).min() > -1e-9
        assert (low < high) == (min(tips) < max(tips))
        if n_rows >= 15:
            band_checks.append(is_plausible_band(tips, low, high))
    assert not groups and band_checks
    assert band_checks.count(False) <= math.ceil(len(band_checks) / 100)


def test_chunked_bootstrap_ci_is_plausible_and_deterministic(spark, monkeypatch):
    monkeypatch.setattr(bootstrap, "CHUNK_VALUES", 100)
    values = np.random.default_rng(2).exponential(size=1500).round(3)
    df = make_values_df(spark, values.tolist()).selectExpr("v", "string(NULL) AS g")
    band = bootstrap.bootstrap_mean_ci(df, "v", ["g"]).toArrow()
    ((_, n_rows, mean, low, high),) = collect_rows(band)
    assert (n_rows, mean) == (1500, pytest.approx(values.mean()))
    assert is_plausible_band(values, low, high)
    assert_same_table(bootstrap.bootstrap_mean_ci(df.repartition(3), "v", ["g"]), band)


def test_report_writes_every_chart(spark, tmp_path):
    manifest = exploration.exploration_report(
        spark, data_dir("sf0.001"), str(tmp_path)
    ).collect()
    assert len(manifest) == sum(map(len, CHARTS.values()))
    for entry in manifest:
        chart_data = pd.read_parquet(tmp_path / entry.section / entry.chart)
        assert 0 < len(chart_data) == entry.n_rows
        assert ", ".join(chart_data.columns) == entry.column_names
