"""DuckDB SQL reference queries for the ``features`` jobs.

Each feature is written as a single filtered aggregate over a plain join, independently of the
query plan and feature spec used by the Spark code.
"""

from __future__ import annotations

from collections.abc import Sequence

_WINDOWS = (7, 30, 60, 90, 180, 365)
_REPAYMENT_COMPONENTS = ("prncp", "intrst", "pent_intrst")
_AMOUNTS = (
    *(f"real_{component}" for component in (*_REPAYMENT_COMPONENTS, "total")),
    *(
        f"{kind}_{component}"
        for kind in ("shld", "unpay")
        for component in _REPAYMENT_COMPONENTS
    ),
    "prncp_bal",
)

COHORT = "(SELECT DISTINCT cust_id, DATE '2024-06-30' AS prt_dt FROM cohort)"
LABELLED = """(
    SELECT cust_id, prt_dt, max(label) AS label FROM outcomes WHERE label IN (0, 1) GROUP BY ALL)"""
LOAN_EVENTS = """(
    SELECT *, event_id AS serial, shld_prncp - real_prncp AS unpay_prncp,
           shld_intrst - real_intrst AS unpay_intrst,
           shld_pent_intrst - real_pent_intrst AS unpay_pent_intrst
    FROM loan_events)"""
TXN_EVENTS = "(SELECT *, txn_id AS serial FROM txn_events)"
LEGACY_DATE = r"""
    CASE WHEN regexp_full_match(event_tm, ' *\d{4}-\d\d-\d\d *')
         THEN TRY_CAST(trim(event_tm, ' ') AS DATE) END"""
_LEGACY_EVENTS = f"""(
    SELECT * REPLACE ({LEGACY_DATE} AS event_tm), shld_prncp - real_prncp AS unpay_prncp
    FROM legacy_repayments)"""


def _min_max_sum_stats(amount_cols: Sequence[str]) -> dict[str, str]:
    agg_funcs = ("min", "max", "sum")
    return {
        f"{agg}_{col}": f"({agg}({col}) {{held}})::DOUBLE"
        for col in amount_cols
        for agg in agg_funcs
    }


def _last_value_stat(amount_col: str) -> dict[str, str]:
    return {
        f"last_{amount_col}": f"first({amount_col} ORDER BY event_tm DESC, serial DESC)::DOUBLE"
    }


# SQL templates keyed by statistic name. Templates with a {held} placeholder (the window's FILTER
# clause) are computed per window; the rest are computed over the full history.
_DISTINCT_LOAN_COUNT = {"unique_loan_id": "count(DISTINCT loan_id) {held}"}
_BALANCE_RATIO = {
    "prncp_bal_ratio": "(min(prncp_bal) {held})::DOUBLE / ((max(prncp_bal) {held})::DOUBLE + 1e-10)"
}
_INTEREST_RATIO = {
    "intrst_total_ratio": """
        (sum(real_intrst) {held})::DOUBLE / ((sum(real_total) {held})::DOUBLE + 1e-10)"""
}
_RECENCY = {
    "event_tm_last_interval_transform": "366 / nullif(1 + max(event_tm::DATE - s.prt_dt), 0)"
}
_BALANCE_STATS = (
    _BALANCE_RATIO | _INTEREST_RATIO | _last_value_stat("prncp_bal") | _RECENCY
)
_LOAN_STATS = _min_max_sum_stats(_AMOUNTS) | _DISTINCT_LOAN_COUNT | _BALANCE_STATS
_LEGACY_AMOUNTS = (
    "real_prncp",
    "real_intrst",
    "real_total",
    "shld_prncp",
    "unpay_prncp",
)
_LEGACY_STATS = (
    _min_max_sum_stats(_LEGACY_AMOUNTS)
    | _DISTINCT_LOAN_COUNT
    | _INTEREST_RATIO
    | _RECENCY
)
_TXN_STATS = {
    **{
        f"{agg}_txt_amt": f"({agg}(txt_amt) {{held}})::DOUBLE"
        for agg in ("max", "min", "sum", "avg")
    },
    "stddev_txt_amt": "stddev_samp(txt_amt) {held}",
    "count_txt_amt": "count(txt_amt) {held}",
    **_last_value_stat("txt_amt"),
    **_RECENCY,
}


def _statistic_sql(template: str, days: int | str, fill: str = "0") -> str:
    window_filter = f"FILTER (event_tm >= s.prt_dt - {days})"
    return f"coalesce({template.format(held=window_filter)}, {fill})"


def _aggregate_events_sql(
    agg_exprs: Sequence[str],
    spine: str,
    events: str,
    same: str = "e.cust_id = s.cust_id",
    seen: str = "event_tm <= s.prt_dt",
) -> str:
    return f"""
        SELECT s.*, {", ".join(agg_exprs)}
        FROM {spine} s LEFT JOIN {events} e ON {same} AND {seen}
        GROUP BY ALL"""


def _wide_column_exprs(
    prefix: str,
    statistics: dict[str, str],
    windows: Sequence[int] = _WINDOWS,
    fill: str = "0",
) -> list[str]:
    return [
        f"{_statistic_sql(template, days, fill)} AS {prefix}_{name}_{days}Days"
        for days in (*windows, "All")
        for name, template in statistics.items()
        if ("{held}" in template) == (days != "All")
    ]


def _features_by_window_sql(
    statistics: dict[str, str],
    spine: str,
    events: str,
    windows: Sequence[int] = _WINDOWS,
    key: str = "cust_id",
) -> str:
    agg_exprs = [
        f"{_statistic_sql(template, 's.window_days')} AS {name}"
        + ("" if "{held}" in template else "_AllDays")
        for name, template in statistics.items()
    ]
    windowed_spine = f"(SELECT *, unnest({list(windows)}) AS window_days FROM {spine})"
    return _aggregate_events_sql(
        agg_exprs, windowed_spine, events, same=f"e.{key} = s.{key}"
    )


def _features_by_statistic_sql(wide_query: str, keys: str) -> str:
    value_exprs = ", ".join(
        f"max(value) FILTER (ends_with(feature, '_{days}Days')) AS value_{days}Days"
        for days in (*_WINDOWS, "All")
    )
    return f"""
        SELECT {keys}, regexp_replace(feature, '_[^_]+$', '') AS statistic, {value_exprs}
        FROM {unpivot_wide_sql(wide_query)} GROUP BY ALL"""


def wide_loan_features_sql(spine: str) -> str:
    return _aggregate_events_sql(
        _wide_column_exprs("loan", _LOAN_STATS), spine, LOAN_EVENTS
    )


def wide_txn_features_sql(spine: str) -> str:
    return _aggregate_events_sql(
        _wide_column_exprs("txn", _TXN_STATS), spine, TXN_EVENTS
    )


def unpivot_wide_sql(wide_query: str) -> str:
    """Return SQL that unpivots a wide table into its key columns, ``feature`` and ``value``."""
    return f"({wide_query}) UNPIVOT (value FOR feature IN (COLUMNS('Days$')))"


LOAN_FEATURES = _features_by_window_sql(_LOAN_STATS, COHORT, LOAN_EVENTS)

LOAN_FEATURES_WIDE = wide_loan_features_sql(COHORT)

LEGACY_LOAN_FEATURES = _features_by_window_sql(
    _LEGACY_STATS, COHORT, _LEGACY_EVENTS, _WINDOWS[:4]
)

PER_LOAN_FEATURES = _features_by_window_sql(
    _min_max_sum_stats(_AMOUNTS) | _BALANCE_STATS,
    """(SELECT DISTINCT loan_id, DATE '2024-06-30' AS prt_dt FROM loan_events
        WHERE loan_id IS NOT NULL AND event_tm <= DATE '2024-06-30')""",
    LOAN_EVENTS,
    key="loan_id",
)

LOAN_WINDOW_BLOCKS = f"""
    SELECT s.cust_id, window_days,
           {", ".join(f"{agg}({col}) AS {agg}_{col}" for col in _AMOUNTS for agg in ("min", "max", "sum"))},
           count(DISTINCT loan_id) AS unique_loan_id,
           min(prncp_bal)::DOUBLE / (max(prncp_bal)::DOUBLE + 1e-10) AS prncp_bal_ratio,
           sum(real_intrst)::DOUBLE / (sum(real_total)::DOUBLE + 1e-10) AS intrst_total_ratio
    FROM (SELECT *, unnest({list(_WINDOWS)}) AS window_days FROM {COHORT}) s
    JOIN {LOAN_EVENTS} e ON e.cust_id = s.cust_id AND event_tm BETWEEN prt_dt - window_days AND prt_dt
    GROUP BY ALL"""

TXN_FEATURES = wide_txn_features_sql(COHORT)

_ELAPSED_RECENCY = {
    "event_tm_last_interval_transform": "366 / (1 + min(s.prt_dt - event_tm::DATE))"
}
TXN_FEATURES_WHOLE_DAY = _aggregate_events_sql(
    _wide_column_exprs("txn", _TXN_STATS | _ELAPSED_RECENCY, _WINDOWS[:3], fill="NULL"),
    COHORT,
    TXN_EVENTS,
    seen="event_tm::DATE <= s.prt_dt",
)

TXN_TYPE_FEATURES = _aggregate_events_sql(
    _wide_column_exprs("txn", _TXN_STATS),
    f"""(SELECT DISTINCT cust_id, txn_type, prt_dt FROM txn_events JOIN {COHORT} USING (cust_id)
         WHERE event_tm <= prt_dt)""",
    TXN_EVENTS,
    same="e.cust_id = s.cust_id AND e.txn_type IS NOT DISTINCT FROM s.txn_type",
)

CUSTOMER_FEATURE_TABLE = " UNION ALL ".join(
    _features_by_statistic_sql(wide_query, "cust_id, prt_dt")
    for wide_query in (LOAN_FEATURES_WIDE, TXN_FEATURES)
)

LABELLED_LOAN_FEATURES = _features_by_statistic_sql(
    wide_loan_features_sql(LABELLED), "cust_id, prt_dt, label"
)

_BACKFILL_REQUESTS = """(
    SELECT DISTINCT run_id, cust_id, watch_time AS prt_dt, max_window
    FROM sample_members m JOIN sample_runs USING (run_id)
    QUALIFY bool_and(m.prt_dt IS NOT DISTINCT FROM watch_time::VARCHAR)
        OVER (PARTITION BY run_id))"""
TXN_FEATURE_BACKFILL = f"""
    SELECT run_id, cust_id, prt_dt,
           {", ".join(f"IF(max_window >= {days}, COLUMNS('_{days}Days$'), NULL)" for days in _WINDOWS)},
           COLUMNS('_AllDays$')
    FROM ({wide_txn_features_sql(_BACKFILL_REQUESTS)})"""

TXN_FEATURES_LATE_UPSERT = f"""
    SELECT *, EXISTS (
        FROM txn_events late
        WHERE late.cust_id = f.cust_id AND event_tm <= f.prt_dt
          AND posted_tm > TIMESTAMP '2024-06-30 06:00:00') AS refreshed
    FROM ({TXN_FEATURES}) f"""

TXN_FEATURES_ROLL_FORWARD = wide_txn_features_sql(
    f"(SELECT cust_id, prt_dt - unnest(range(7))::INT AS prt_dt FROM {COHORT})"
)

LOAN_SHORTFALLS = f"""
    SELECT event_id, cust_id, loan_id, event_tm, unpay_prncp, unpay_intrst, unpay_pent_intrst
    FROM {LOAN_EVENTS} WHERE cust_id IN (SELECT cust_id FROM cohort)"""


def _latest_event_sql(
    events: str, time_alias: str, amount_col: str, prefix: str
) -> str:
    return f"""(
        SELECT cust_id, event_tm AS {time_alias}, {amount_col} AS last_{amount_col},
               (event_tm::DATE - DATE '2024-06-30')::INT AS {prefix}_interval,
               366 / nullif(1 + {prefix}_interval, 0) AS {prefix}_recency
        FROM {events} WHERE cust_id IS NOT NULL AND event_tm <= DATE '2024-06-30'
        QUALIFY row_number() OVER (PARTITION BY cust_id ORDER BY event_tm DESC, serial DESC) = 1)"""


LATEST_CUSTOMER_STATE = f"""
    SELECT * FROM {_latest_event_sql(LOAN_EVENTS, "last_loan_dt", "prncp_bal", "loan")}
    FULL JOIN {_latest_event_sql(TXN_EVENTS, "last_txn_tm", "txt_amt", "txn")} USING (cust_id)"""
