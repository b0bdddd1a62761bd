"""Jobs that give the data behind distribution, relation and category charts of the bills."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.numeric import is_finite
from riskloom.operators import bootstrap, ordering
from riskloom.operators.profiling import bins, density, points, quantiles
from riskloom.operators.reshape import COLUMN_NO, melt, restore_column_names
from riskloom.plans.feature_review import feature_pair_bins, feature_pair_correlations
from riskloom.session import run_concurrently
from riskloom.sources.datasets import store
from riskloom.sources.folders import join, create_work_folder
from riskloom.sources.tables import read_table, create_local_df

# A faceted chart's panel column, panel row, colour and marker.
FACETS = ("sex", "meal_time", "smoker", "bill_day")
# Densities below this are shown as 0.
NEGLIGIBLE_DENSITY = 1e-12


def _read_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bills")


def _read_bill_points(
    spark: SparkSession, data_dir: str, *categories: str
) -> DataFrame:
    complete = _read_bills(spark, data_dir).filter(is_finite("total_bill", "tip"))
    return complete.select(*categories, "bill_id", "total_bill", "tip")


def bill_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Show the bills with the lowest numbers, as a first look at the table."""
    return ordering.preview(_read_bills(spark, data_dir), ["bill_id"], n)


def bill_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give the histogram of bill totals, with a bin count chosen from their spread."""
    return bins.histogram(_read_bills(spark, data_dir), "total_bill")


def bill_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give the exact Gaussian density curve of bill totals."""
    curve = density.density_curves(_read_bills(spark, data_dir), "total_bill")
    shown = F.when(F.col("density") < NEGLIGIBLE_DENSITY, 0.0).otherwise(
        F.col("density")
    )
    return curve.select("point_no", "x", "bandwidth", shown.alias("density"))


def bill_tip_joint_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise bill against tip as cell counts, with both marginals and the correlation."""
    return bins.joint_bins(_read_bills(spark, data_dir), "total_bill", "tip")


def bill_tip_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the joint density of bill and tip on a 100 by 100 grid."""
    return density.joint_density(_read_bills(spark, data_dir), "total_bill", "tip")


def bill_tip_margin_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give the two curves in the margins of the joint density, over the same complete rows."""
    measures = ["total_bill", "tip"]
    values = melt(_read_bill_points(spark, data_dir), measures)
    return restore_column_names(
        density.density_curves(values, "value", [COLUMN_NO]), measures, "measure"
    )


def bill_scatter_sample(
    spark: SparkSession, data_dir: str, size: int = 2000, seed: int = 0
) -> DataFrame:
    """Draw a repeatable uniform sample of bills and tips, small enough for a scatter plot."""
    return points.sample_rows(_read_bill_points(spark, data_dir), size, seed=seed)


def bill_facet_sample(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 0
) -> DataFrame:
    """Sample bills and tips within every facet of a scatter plot, so small groups stay visible."""
    return points.sample_rows(
        _read_bill_points(spark, data_dir, *FACETS), size, FACETS, seed
    )


def smoker_strip_sample(
    spark: SparkSession, data_dir: str, size: int = 500, seed: int = 0
) -> DataFrame:
    """Sample the bill totals of each smoker category for a strip plot."""
    totals = _read_bills(spark, data_dir).select("smoker", "bill_id", "total_bill")
    return points.sample_rows(
        totals.filter(is_finite("total_bill")), size, ["smoker"], seed
    )


def smoker_swarm_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give a swarm plot of bill totals by smoker category, as counts on shared bins."""
    return bins.category_bins(_read_bills(spark, data_dir), "total_bill", ["smoker"])


def smoker_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give exact box-plot statistics of bill totals for each smoker category."""
    return quantiles.box_stats(_read_bills(spark, data_dir), "total_bill", ["smoker"])


def smoker_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bills that the box plot by smoker category draws beyond its whiskers."""
    totals = _read_bills(spark, data_dir).select("bill_id", "smoker", "total_bill")
    return quantiles.box_outliers(totals, "total_bill", ["smoker"])


def tip_line_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give the lines of a faceted line plot: the mean tip at each distinct bill total."""
    lines = points.line_means(_read_bills(spark, data_dir), "total_bill", "tip", FACETS)
    return lines.withColumnRenamed("mean", "mean_tip")


def tip_line_bands(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Put a 95% bootstrap band around the mean tip at every point of the faceted line plot."""
    rows = _read_bill_points(spark, data_dir, *FACETS)
    bands = bootstrap.bootstrap_mean_ci(rows, "tip", [*FACETS, "total_bill"], seed=seed)
    return bands.withColumnRenamed("mean", "mean_tip")


def txn_box_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give box-plot statistics of all transaction amounts by type, from sketched quartiles."""
    events = read_table(spark, data_dir, "txn_events")
    boxes = quantiles.approximate_box_stats(events, "txt_amt", ["txn_type"])
    return boxes.withColumnsRenamed({"min_value": "min_amt", "max_value": "max_amt"})


CHARTS = {
    "table": (bill_preview,),
    "distribution": (
        bill_histogram,
        bill_density,
        bill_tip_joint_bins,
        bill_tip_density,
        bill_tip_margin_densities,
        feature_pair_bins,
        feature_pair_correlations,
    ),
    "relation": (
        bill_scatter_sample,
        bill_facet_sample,
        tip_line_means,
        tip_line_bands,
    ),
    "category": (
        smoker_swarm_bins,
        smoker_strip_sample,
        smoker_box_stats,
        smoker_box_outliers,
    ),
}


def exploration_report(
    spark: SparkSession, data_dir: str, workdir: str | None = None
) -> DataFrame:
    """Write the data of every chart to ``<section>/<chart>`` in a report folder.

    The charts are independent and run side by side. Returns the report's table of contents.
    """
    workdir = workdir or create_work_folder(spark, "exploration")

    def write(section: str, chart) -> tuple:
        stored = store(chart(spark, data_dir), join(workdir, section, chart.__name__))
        return section, chart.__name__, stored.count(), ", ".join(stored.columns)

    writes = [
        partial(write, section, chart)
        for section in CHARTS
        for chart in CHARTS[section]
    ]
    schema = "section STRING, chart STRING, n_rows BIGINT, column_names STRING"
    contents = create_local_df(spark, run_concurrently(spark, writes), schema)
    return store(contents, join(workdir, "contents"))
