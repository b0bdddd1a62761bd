"""DuckDB SQL reference queries for the ``feature_review`` jobs."""

from riskloom.plans.exploration_sql import (
    bin_index_sql,
    box_stats_sql,
    density_curves_sql,
)
from riskloom.plans.features_sql import (
    COHORT,
    LABELLED,
    TXN_FEATURES,
    unpivot_wide_sql,
    wide_loan_features_sql,
    wide_txn_features_sql,
)
from riskloom.plans.scores_sql import auc_sql

_TRAINING_CUSTOMERS = f"(FROM {LABELLED} WHERE prt_dt = DATE '2024-03-31')"
_FEATURES = (
    "age tenure_months income loan_amt debt_ratio utilization avg_balance late_count idle_days "
    "has_mortgage form_version ext_score_a ext_score_b ext_score_c"
).split()
_FEATURE_NAMES = f"(SELECT unnest({_FEATURES}) AS feature)"


def _unpivot_features_sql(table: str) -> str:
    return f"""(
        SELECT id, label, feature, IF(isfinite(given), given, NULL) AS value
        FROM (SELECT id, label, unnest({_FEATURES}) AS feature,
                     unnest([{", ".join(_FEATURES)}]) AS given FROM {table}))"""


def _input_summary_sql(source: str) -> str:
    return f"""
        SELECT '{source}' AS source, feature, list_position({_FEATURES}, feature) AS feature_no,
               count(id) AS n_rows, count(*) FILTER (label IN (0, 1)) AS n_labelled,
               count(*) FILTER (label = 1) AS n_positive, count(id) - count(value) AS n_missing,
               min(value) AS min_value, max(value) AS max_value
        FROM {_FEATURE_NAMES} LEFT JOIN {_unpivot_features_sql(f"model_{source}")} USING (feature)
        GROUP BY feature"""


_FINITE_VALUES = (
    f"(FROM {_unpivot_features_sql('model_train')} WHERE value IS NOT NULL)"
)
_LABELLED_VALUES = (
    f"(SELECT *, value AS score FROM {_FINITE_VALUES} WHERE label IN (0, 1))"
)

LOAN_FEATURE_CATALOG = f"""
    SELECT feature, count(*) FILTER (value <> 0) AS n_nonzero, min(value) AS min_value,
           max(value) AS max_value, avg(value) AS mean_value
    FROM {unpivot_wide_sql(wide_loan_features_sql(COHORT))} GROUP BY feature"""

_ROUNDED_LOAN_VALUES = f"""(
    SELECT feature, label, round(value, 6) AS score
    FROM {unpivot_wide_sql(wide_loan_features_sql(_TRAINING_CUSTOMERS))})"""
LOAN_FEATURE_AUC = (
    f"SELECT feature, auc FROM {auc_sql('feature', _ROUNDED_LOAN_VALUES)}"
)

TXN_FEATURE_BOXES = box_stats_sql(
    "feature, label",
    unpivot_wide_sql(wide_txn_features_sql(_TRAINING_CUSTOMERS)),
    "n_customers",
)

TXN_FEATURE_CORRELATIONS = f"""
    WITH cells AS MATERIALIZED (FROM {unpivot_wide_sql(TXN_FEATURES)})
    SELECT x.feature AS feature_x, y.feature AS feature_y,
           IF(min(x.value) < max(x.value) AND min(y.value) < max(y.value),
              corr(x.value, y.value), NULL) AS correlation
    FROM cells x JOIN cells y ON x.cust_id = y.cust_id AND x.feature < y.feature
    GROUP BY ALL"""

MODEL_INPUT_SUMMARY = (
    f"{_input_summary_sql('train')} UNION ALL {_input_summary_sql('test')}"
)

FEATURE_PAIR_BINS = f"""
    WITH binned AS MATERIALIZED (
        SELECT id, feature, {bin_index_sql("value", "lo", "hi", 10)} AS bin_no
        FROM (SELECT *, min(value) OVER f AS lo, max(value) OVER f AS hi FROM {_FINITE_VALUES}
              WINDOW f AS (PARTITION BY feature)))
    SELECT x.feature AS feature_x, y.feature AS feature_y, x.bin_no AS x_bin, y.bin_no AS y_bin,
           count(*) AS n_rows
    FROM binned x JOIN binned y ON x.id = y.id AND x.feature <= y.feature
    GROUP BY ALL"""

FEATURE_PAIR_CORRELATIONS = f"""
    WITH centred AS MATERIALIZED (
        SELECT id, feature, value - median(value) OVER (PARTITION BY feature) AS value
        FROM {_FINITE_VALUES})
    SELECT feature_x, feature_y, count(x) AS n_rows,
           IF(min(x) < max(x) AND min(y) < max(y), covar_samp(x, y), NULL) AS covariance,
           IF(covariance IS NULL, NULL, corr(x, y)) AS correlation
    FROM (SELECT a.feature AS feature_x, b.feature AS feature_y
          FROM {_FEATURE_NAMES} a JOIN {_FEATURE_NAMES} b ON a.feature < b.feature)
    LEFT JOIN (SELECT a.feature AS feature_x, b.feature AS feature_y, a.value AS x, b.value AS y
               FROM centred a JOIN centred b USING (id)) USING (feature_x, feature_y)
    GROUP BY feature_x, feature_y"""

# Exact baselines for ``feature_auc_approx`` and ``feature_densities_approx``.
EXACT_FEATURE_AUC = f"""
    SELECT feature, coalesce(n_positive, 0) AS n_positive,
           coalesce(n_negative, 0) AS n_negative, auc
    FROM {_FEATURE_NAMES} LEFT JOIN {auc_sql("feature", _LABELLED_VALUES)} USING (feature)"""

EXACT_FEATURE_DENSITIES = density_curves_sql("feature, label", _LABELLED_VALUES)
