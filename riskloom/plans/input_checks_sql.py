"""DuckDB SQL reference queries for the ``input_checks`` jobs."""

from riskloom.plans.features_sql import LEGACY_DATE

SAMPLE_VALIDATION = """
    SELECT run_id, watch_time, count(cust_id) AS n_rows, count(DISTINCT cust_id) AS n_customers,
           count(DISTINCT [prt_dt]) FILTER (cust_id IS NOT NULL) AS n_dates,
           CASE WHEN n_rows = 0 THEN 'empty'
                WHEN n_dates > 1 THEN 'several_dates'
                WHEN max(prt_dt) = watch_time::VARCHAR THEN 'ok'
                ELSE 'wrong_date' END AS verdict,
           greatest(1, n_customers // 100000)::INT AS n_partitions
    FROM sample_runs LEFT JOIN sample_members USING (run_id)
    GROUP BY run_id, watch_time"""

WINDOW_COVERAGE = """
    WITH seen AS (
        FROM (SELECT 'loan' AS source, cust_id, event_tm::TIMESTAMP AS event_tm FROM loan_events
              UNION ALL SELECT 'txn', cust_id, event_tm FROM txn_events)
        WHERE cust_id IN (SELECT cust_id FROM cohort) AND event_tm <= DATE '2024-06-30'),
    periods AS (
        SELECT source, unnest([7, 30, 60, 90, 180, 365, NULL]) AS days
        FROM (VALUES ('loan'), ('txn')) t(source))
    SELECT p.source, coalesce(days::VARCHAR, 'All') || 'Days' AS look_back,
           count(cust_id) AS n_events, count(DISTINCT cust_id) AS n_active,
           (SELECT count(DISTINCT cust_id) FROM cohort) AS n_cohort, n_events = 0 AS is_empty
    FROM periods p LEFT JOIN seen s
      ON s.source = p.source AND event_tm >= coalesce(DATE '2024-06-30' - days, DATE '0001-01-01')
    GROUP BY p.source, days"""


def _audit_status_sql(source: str, table: str, time_expr: str) -> str:
    return f"""
        SELECT '{source}' AS source, cust_id, copies,
               CASE WHEN cust_id IS NULL THEN 'no_customer'
                    WHEN {time_expr} IS NULL THEN 'no_time'
                    WHEN cust_id NOT IN (SELECT cust_id FROM cohort) THEN 'outside_cohort'
                    WHEN {time_expr} > DATE '2024-06-30' THEN 'future'
                    WHEN {time_expr} < DATE '2024-06-30' - 365 THEN 'history_only'
                    ELSE 'in_window' END AS fate
        FROM (SELECT *, count(*) AS copies FROM {table} GROUP BY ALL)"""


EVENT_INPUT_AUDIT = f"""
    SELECT source, fate, coalesce(sum(copies), 0)::BIGINT AS n_rows,
           count(copies) AS n_distinct_rows, count(DISTINCT cust_id) AS n_customers
    FROM (SELECT source, unnest(['no_customer', 'no_time', 'outside_cohort', 'future',
                                 'history_only', 'in_window']) AS fate
          FROM (VALUES ('loan'), ('txn'), ('legacy')) t(source))
    LEFT JOIN ({_audit_status_sql("loan", "loan_events", "event_tm")}
               UNION ALL {_audit_status_sql("txn", "txn_events", "event_tm")}
               UNION ALL {_audit_status_sql("legacy", "legacy_repayments", LEGACY_DATE)}) USING (source, fate)
    GROUP BY source, fate"""

# Exact baseline for ``loan_coverage_approx``.
EXACT_LOAN_COVERAGE = """
    SELECT prt_dt, window_days, count(event_id) AS n_events,
           count(DISTINCT cust_id) AS n_customers, count(DISTINCT loan_id) AS n_loans
    FROM (SELECT DATE '2024-01-01' + range::INT AS prt_dt,
                 unnest([7, 30, 60, 90, 180, 365]) AS window_days FROM range(182))
    LEFT JOIN loan_events ON event_tm BETWEEN prt_dt - window_days AND prt_dt
    GROUP BY ALL"""
