"""DuckDB reference queries for the streaming jobs' results after all input is processed.

The two feature streams must match the batch queries in ``riskloom.plans.features_sql``.
"""

STREAM_TXN_LANDING = """
    SELECT CASE WHEN cust_id IS NULL THEN 'no_customer' WHEN event_tm IS NULL THEN 'no_time'
                ELSE 'landed' END AS status,
           event_tm::DATE AS event_dt, count(*) AS n_rows, count(DISTINCT cust_id) AS n_customers,
           sum(txt_amt)::DECIMAL(28, 4) AS sum_txt_amt
    FROM (SELECT DISTINCT * FROM txn_events) GROUP BY ALL"""

STREAM_LATEST_BALANCE = """
    SELECT cust_id, event_id, loan_id, event_tm, prncp_bal FROM loan_events
    WHERE cust_id IS NOT NULL AND event_tm IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cust_id ORDER BY event_tm DESC, event_id DESC) = 1"""

STREAM_TXN_WEEKLY_LOOKBACK = """
    SELECT cust_id, prt_dt,
           max(txt_amt)::DOUBLE AS max_txt_amt, min(txt_amt)::DOUBLE AS min_txt_amt,
           sum(txt_amt)::DOUBLE AS sum_txt_amt, avg(txt_amt) AS avg_txt_amt,
           coalesce(stddev_samp(txt_amt), 0) AS stddev_txt_amt, count(*) AS count_txt_amt
    FROM (SELECT *, event_tm::DATE + unnest(range(31))::INT AS prt_dt FROM txn_events
          WHERE txt_amt IS NOT NULL AND cust_id IN (SELECT cust_id FROM cohort))
    WHERE dayname(prt_dt) = 'Sunday' AND event_tm <= prt_dt
    GROUP BY ALL"""

STREAM_TOP_300 = """
    SELECT *, count(*) FILTER (label = 1) OVER () AS hits, hits / 300 AS hit_ratio,
           (SELECT count(*) FROM model_test) AS n_test,
           (SELECT count(*) FROM model_test t WHERE t.label = 1) AS n_positive
    FROM (SELECT (row_number() OVER (ORDER BY ext_score_a DESC, id))::INT AS rank_no, id,
                 ext_score_a AS score, label
          FROM model_test WHERE isfinite(ext_score_a) QUALIFY rank_no <= 300)"""

STREAM_BILL_PROFILE = """
    SELECT smoker, 5 * floor(total_bill / 5) AS bin_lo, count(*) AS n_rows,
           count(*) FILTER (isfinite(tip)) AS n_tips, avg(tip) FILTER (isfinite(tip)) AS mean_tip
    FROM bills WHERE isfinite(total_bill) GROUP BY ALL"""
