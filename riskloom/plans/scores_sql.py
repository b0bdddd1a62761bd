"""DuckDB reference queries for the ``scores`` jobs."""


def _scores(table: str) -> str:
    return f"""(
        FROM (SELECT id, label, unnest(['ext_score_a', 'ext_score_b', 'ext_score_c']) AS score_name,
                     unnest([ext_score_a, ext_score_b, ext_score_c]) AS score FROM {table})
        WHERE isfinite(score))"""


def auc_sql(group_col: str, source_sql: str) -> str:
    """Build a subquery for the per-group AUC of ``score`` against ``label`` (rank-sum formula)."""
    return f"""(
        SELECT {group_col}, count(*) FILTER (label = 1) AS n_positive,
               count(*) FILTER (label = 0) AS n_negative,
               (sum(mid_rank) FILTER (label = 1) - n_positive * (n_positive + 1) / 2)
                   / nullif(n_positive * n_negative, 0) AS auc
        FROM (SELECT *, rank() OVER (PARTITION BY {group_col} ORDER BY score)
                        + (count(*) OVER (PARTITION BY {group_col}, score) - 1) / 2 AS mid_rank
              FROM {source_sql} WHERE label IN (0, 1))
        GROUP BY {group_col})"""


_SCORE_NAMES = (
    "(SELECT unnest(['ext_score_a', 'ext_score_b', 'ext_score_c']) AS score_name)"
)
_TRAINING_SCORES = f"(FROM {_scores('model_train')} WHERE label IN (0, 1))"
_RANKED_SCORES = f"""(
    SELECT score_name, (row_number() OVER (PARTITION BY score_name ORDER BY score DESC, id))::INT
               AS rank_no, id, score, label
    FROM {_scores("model_test")})"""

SCORE_AUC = f"""
    SELECT score_name, coalesce(n_positive, 0) AS n_positive, coalesce(n_negative, 0) AS n_negative,
           auc
    FROM {_SCORE_NAMES} LEFT JOIN {auc_sql("score_name", _TRAINING_SCORES)} USING (score_name)"""

# Covers only the columns of ``score_auc_bands`` that are computed exactly, without bootstrapping.
TEST_SCORE_AUC = f"""
    SELECT score_name, coalesce(n_positive + n_negative, 0) AS n_rows, auc
    FROM {_SCORE_NAMES} LEFT JOIN {auc_sql("score_name", _scores("model_test"))} USING (score_name)"""

SCORE_ROC_CURVE = f"""
    SELECT score_name, threshold, true_pos, false_pos, true_pos / nullif(positives, 0) AS tpr,
           false_pos / nullif(negatives, 0) AS fpr,
           (true_pos + negatives - false_pos) / (positives + negatives) AS accuracy
    FROM (SELECT DISTINCT score_name, score AS threshold,
                 count(*) FILTER (label = 1) OVER down AS true_pos,
                 count(*) FILTER (label = 0) OVER down AS false_pos,
                 count(*) FILTER (label = 1) OVER (PARTITION BY score_name) AS positives,
                 count(*) FILTER (label = 0) OVER (PARTITION BY score_name) AS negatives
          FROM {_TRAINING_SCORES} WINDOW down AS (PARTITION BY score_name ORDER BY score DESC))"""

SCORE_ACCURACY = f"""
    SELECT score_name,
           count(*) FILTER (score > 0.5 AND label = 1) AS true_pos,
           count(*) FILTER (score > 0.5 AND label = 0) AS false_pos,
           count(*) FILTER (score <= 0.5 AND label = 0) AS true_neg,
           count(*) FILTER (score <= 0.5 AND label = 1) AS false_neg,
           (true_pos + true_neg) / nullif(count(score), 0) AS accuracy,
           avg(-ln(greatest(IF(label = 1, score, 1 - score), 1e-15))) FILTER (score IS NOT NULL)
               AS log_loss
    FROM {_SCORE_NAMES} LEFT JOIN {_TRAINING_SCORES} USING (score_name)
    GROUP BY score_name"""

BLENDED_SCORE_RANKING = f"""
    SELECT *, row_number() OVER (ORDER BY pred DESC NULLS LAST, id) AS rank_no
    FROM (SELECT id, count(score)::INT AS n_scores, round(avg(score), 9) AS pred
          FROM model_test LEFT JOIN {_scores("model_test")} USING (id) GROUP BY id)"""

SCORE_TOP_300 = f"SELECT * FROM {_RANKED_SCORES} WHERE rank_no <= 300"

SCORE_HIT_RATIOS = f"""
    SELECT c.score_name, k, count(id) AS n_taken, count(*) FILTER (label = 1) AS hits,
           hits / k AS hit_ratio, (SELECT count(*) FROM model_test) AS n_test,
           (SELECT count(*) FROM model_test t WHERE t.label = 1) AS n_positive
    FROM (SELECT score_name, unnest([300, 3000, 30000, 300000]) AS k FROM {_SCORE_NAMES}) c
    LEFT JOIN {_RANKED_SCORES} r ON r.score_name = c.score_name AND rank_no <= k
    GROUP BY c.score_name, k"""

BRANCH_SCORE_REPORT = f"""
    WITH used AS (
        SELECT branch, label, ext_score_a AS score,
               row_number() OVER (PARTITION BY branch ORDER BY ext_score_a DESC, id) AS place
        FROM model_train WHERE isfinite(ext_score_a) AND label IN (0, 1))
    SELECT u.branch, count(*) AS n_rows, n_positive, auc,
           avg(((score > 0.5) = (label = 1))::INT) AS accuracy,
           count(*) FILTER (label = 1 AND place <= 300) AS hits, hits / 300 AS hit_ratio
    FROM used u JOIN {auc_sql("branch", "used")} a ON a.branch IS NOT DISTINCT FROM u.branch
    GROUP BY u.branch, n_positive, auc"""
