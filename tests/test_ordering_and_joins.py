"""Tests comparing the skew-safe operators with Spark's built-in window functions and joins."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from riskloom.operators.joins import join_null_safe, join_lookup
from riskloom.operators.ordering import (
    SLICE_COL,
    add_range_slices,
    add_row_numbers,
    add_running_totals,
    top_k,
)
from riskloom.sources.folders import materialize
from tests.support import assert_same_table, get_physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where half of the rows share one key and a tenth have a null key."""
    group_expr = (
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 = 1 THEN NULL ELSE id % 301 END AS g"
    )
    return spark.range(0, 3000, 1, 16).selectExpr(
        "id", group_expr, "nullif(id % 7, 3) AS v"
    )


@pytest.mark.parametrize("by", [[], ["g"]])
def test_row_numbers(rows, by):
    order_by = [F.desc("v"), "id"]
    window = Window.partitionBy(*by)
    row_number = F.row_number().over(window.orderBy(*order_by)).cast("bigint")
    expected_df = rows.withColumns(
        {"n": F.count("*").over(window), "rank_no": row_number}
    )
    assert_same_table(add_row_numbers(rows, order_by, by, total="n"), expected_df)


@pytest.mark.parametrize("by", [[], ["g"]])
def test_running_totals(rows, by):
    rows = rows.fillna(0, "v")
    window = Window.partitionBy(*by)
    sums = {
        "v_through": F.sum("v").over(window.orderBy("id")),
        "v_total": F.sum("v").over(window),
    }
    sliced_df = materialize(add_range_slices(rows, [*by, "id"]))
    assert_same_table(
        add_running_totals(sliced_df, ["id"], ["v"], by), rows.withColumns(sums)
    )


@pytest.mark.parametrize("by", [[], ["g"]])
def test_top_k_applies_limit_before_shuffle(rows, by):
    order_by = [F.desc("v"), "id"]
    window = Window.partitionBy(*by)
    ranked_df = rows.withColumn(
        "rank_no", F.row_number().over(window.orderBy(*order_by))
    )
    top_df = top_k(rows, order_by, 9, by)
    assert_same_table(top_df, ranked_df.filter("rank_no <= 9"))
    assert (
        "row_number(), 9, Partial" if by else "TakeOrderedAndProject"
    ) in get_physical_plan(top_df)


def test_range_slices_split_skewed_group(rows):
    sizes = add_range_slices(rows, ["g", "id"]).groupBy(SLICE_COL).count().collect()
    assert max(size for _, size in sizes) < 3000 / 4


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    lookup_df = spark.range(200).selectExpr(
        "int(nullif(id DIV 2, 7)) AS g", "id AS extra"
    )
    assert_same_table(
        join_lookup(rows, lookup_df, ["g"], how),
        join_null_safe(rows, lookup_df, ["g"], how),
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, rows):
    joined_df = join_lookup(rows, spark.range(400).toDF("g"), ["g"])
    partition_ids = {
        pid
        for key, pid in joined_df.select("g", F.spark_partition_id()).collect()
        if key == 0
    }
    assert len(partition_ids) >= 5
