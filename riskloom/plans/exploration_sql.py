"""DuckDB SQL reference queries for the ``exploration`` jobs."""

_FINITE_BILL_TOTALS = (
    "(SELECT *, total_bill AS value FROM bills WHERE isfinite(total_bill))"
)
_FINITE_BILL_POINTS = "(FROM bills WHERE isfinite(total_bill) AND isfinite(tip))"
_FACETS = "sex, meal_time, smoker, bill_day"


def bin_index_sql(value: str, lo: str, hi: str, num_bins: int | str) -> str:
    raw_index = f"floor({num_bins} * ({value} - {lo}) / ({hi} - {lo}))"
    return f"IF({hi} = {lo}, 0, least({raw_index}, {num_bins} - 1))::INT"


def _flag_outliers_sql(relation: str, group_by: str) -> str:
    return f"""(
        SELECT *, CASE WHEN value < q1 - (1.5 * (q3 - q1) + 1e-9) THEN 'low'
                       WHEN value > q3 + (1.5 * (q3 - q1) + 1e-9) THEN 'high' END AS side
        FROM (SELECT *, quantile_cont(value, 0.25) OVER g AS q1,
                     quantile_cont(value, 0.5) OVER g AS q2, quantile_cont(value, 0.75) OVER g AS q3
              FROM {relation} WINDOW g AS (PARTITION BY {group_by})))"""


def box_stats_sql(group_by: str, relation: str, count_alias: str = "n_rows") -> str:
    """Return SQL that computes box plot statistics of ``value`` per group."""
    return f"""
        SELECT {group_by}, count(*) AS {count_alias}, q1, q2, q3,
               min(value) FILTER (side IS NULL) AS whisker_low,
               max(value) FILTER (side IS NULL) AS whisker_high, count(side) AS n_outliers
        FROM {_flag_outliers_sql(relation, group_by)} GROUP BY {group_by}, q1, q2, q3"""


def density_curves_sql(group_by: str, relation: str) -> str:
    """Return SQL that computes the exact Gaussian KDE of ``value`` per group."""
    return f"""
        SELECT {group_by}, point_no, n_rows, h AS bandwidth, x,
               avg(exp(-pow((x - value) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
        FROM (SELECT *, lo - 3 * h + point_no * (hi - lo + 6 * h) / 99 AS x
              FROM (SELECT {group_by}, count(*) AS n_rows, min(value) AS lo, max(value) AS hi,
                           stddev_samp(value) * pow(count(*), -0.2) AS h,
                           unnest(range(100))::INT AS point_no
                    FROM {relation} GROUP BY {group_by} HAVING lo < hi))
        JOIN {relation} USING ({group_by})
        GROUP BY ALL"""


BILL_PREVIEW = """
    SELECT (row_number() OVER (ORDER BY bill_id))::INT AS row_no, *
    FROM bills QUALIFY row_no <= 5"""

BILL_HISTOGRAM = f"""
    WITH shape AS (
        SELECT count(*) AS n, min(value) AS lo, max(value) AS hi,
               2 * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) / pow(n, 1 / 3) AS h,
               IF(hi = lo, 1, least(50, IF(h = 0, floor(sqrt(n)), ceil((hi - lo) / h))))::INT AS b
        FROM {_FINITE_BILL_TOTALS} HAVING n > 0)
    SELECT bin_no, lo + bin_no * (hi - lo) / b AS bin_lo,
           lo + (bin_no + 1) * (hi - lo) / b AS bin_hi,
           count(value) AS n_rows, n_rows / nullif(n * (hi - lo) / b, 0) AS density
    FROM (SELECT *, unnest(range(b))::INT AS bin_no FROM shape)
    LEFT JOIN {_FINITE_BILL_TOTALS} ON bin_no = {bin_index_sql("value", "lo", "hi", "b")}
    GROUP BY bin_no, n, lo, hi, b"""

BILL_DENSITY = f"""
    SELECT point_no, x, bandwidth, IF(density < 1e-12, 0, density) AS density
    FROM ({density_curves_sql("whole", f"(SELECT true AS whole, value FROM {_FINITE_BILL_TOTALS})")})"""

BILL_TIP_MARGIN_DENSITIES = density_curves_sql(
    "measure",
    f"(FROM {_FINITE_BILL_POINTS} UNPIVOT (value FOR measure IN (total_bill, tip)))",
)

BILL_TIP_JOINT_BINS = f"""
    SELECT x_bin, y_bin, x0 + x_bin * (x1 - x0) / 50 AS x_lo, y0 + y_bin * (y1 - y0) / 50 AS y_lo,
           count(*) AS n_rows, (sum(count(*)) OVER (PARTITION BY x_bin))::BIGINT AS x_total,
           (sum(count(*)) OVER (PARTITION BY y_bin))::BIGINT AS y_total,
           IF(x0 < x1 AND y0 < y1, r, NULL) AS correlation
    FROM (SELECT *, {bin_index_sql("total_bill", "x0", "x1", 50)} AS x_bin,
                 {bin_index_sql("tip", "y0", "y1", 50)} AS y_bin
          FROM (SELECT total_bill, tip,
                       min(total_bill) OVER () AS x0, max(total_bill) OVER () AS x1,
                       min(tip) OVER () AS y0, max(tip) OVER () AS y1,
                       corr(total_bill, tip) OVER () AS r
                FROM {_FINITE_BILL_POINTS}))
    GROUP BY x_bin, y_bin, x0, x1, y0, y1, r"""

SMOKER_SWARM_BINS = f"""
    SELECT smoker, bin_no, lo + bin_no * (hi - lo) / 50 AS bin_lo,
           lo + (bin_no + 1) * (hi - lo) / 50 AS bin_hi, count(*) AS n_rows,
           count(*) / sum(count(*)) OVER (PARTITION BY smoker) AS share
    FROM (SELECT *, {bin_index_sql("value", "lo", "hi", 50)} AS bin_no
          FROM (SELECT *, min(value) OVER () AS lo, max(value) OVER () AS hi FROM {_FINITE_BILL_TOTALS}))
    GROUP BY smoker, bin_no, lo, hi"""

SMOKER_BOX_STATS = box_stats_sql("smoker", _FINITE_BILL_TOTALS)

SMOKER_BOX_OUTLIERS = f"""
    SELECT bill_id, smoker, total_bill, side FROM {_flag_outliers_sql(_FINITE_BILL_TOTALS, "smoker")} WHERE side NOTNULL"""

TIP_LINE_MEANS = f"""
    SELECT {_FACETS}, (row_number() OVER (PARTITION BY {_FACETS} ORDER BY total_bill))::INT
               AS point_no, total_bill, count(*) AS n_rows, avg(tip) AS mean_tip
    FROM {_FINITE_BILL_POINTS} GROUP BY {_FACETS}, total_bill"""
