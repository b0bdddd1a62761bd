"""Brute-force DuckDB reference queries for the ``neighbors`` jobs. For small tables only."""


def _valid_vectors_sql(table: str, id_col: str, vector_col: str, size: int) -> str:
    return f"""(
        SELECT {id_col} AS id, label, {vector_col}::DOUBLE[] AS v FROM {table}
        WHERE len({vector_col}) = {size} AND len([x FOR x IN {vector_col} IF isfinite(x)]) = {size})"""


def _assign_folds_sql(source_sql: str) -> str:
    return f"""(
        SELECT *, (5 * (row_number() OVER (PARTITION BY label ORDER BY id) - 1)
                   // count(*) OVER (PARTITION BY label) + 1)::INT AS fold
        FROM {source_sql})"""


def _ranked_neighbors_sql(query_sql: str, labelled_sql: str, k: int) -> str:
    return f"""(
        SELECT q.id, n.id AS neighbor_id, n.label AS vote, list_distance(q.v, n.v) AS distance,
               row_number() OVER (PARTITION BY q.id ORDER BY distance, n.id) AS place
        FROM {query_sql} q JOIN {labelled_sql} n ON n.fold <> q.fold
        QUALIFY place <= {k})"""


_MEASUREMENTS = _valid_vectors_sql("measurements", "id", "features", 30)
_LABELLED_MEASUREMENTS = _assign_folds_sql(
    f"(FROM {_MEASUREMENTS} WHERE label IN (0, 1))"
)
_UNLABELLED_MEASUREMENTS = (
    f"(SELECT *, 0 AS fold FROM {_MEASUREMENTS} WHERE label IS NULL)"
)
_EMBEDDINGS = _valid_vectors_sql("embeddings", "vec_id", "embedding", 64)
_LABELLED_EMBEDDINGS = _assign_folds_sql(
    f"(FROM {_EMBEDDINGS} WHERE label IS NOT NULL)"
)

KNN_CLASSIFY = f"""
    SELECT id, (avg(vote) > 0.5)::INT AS predicted, sum(vote)::INT AS votes_for_1,
           arg_min(neighbor_id, place) AS nearest_id, max(distance) AS last_distance
    FROM {_ranked_neighbors_sql(_UNLABELLED_MEASUREMENTS, _LABELLED_MEASUREMENTS, 5)} GROUP BY id"""

KNN_ACCURACY_BY_K = f"""
    WITH judged AS (
        SELECT k, fold, (coalesce(avg(vote), 0) > 0.5)::INT = label AS is_right
        FROM (SELECT id, label, fold, unnest(range(1, 50))::INT AS k FROM {_LABELLED_MEASUREMENTS}) q
        LEFT JOIN {_ranked_neighbors_sql(_LABELLED_MEASUREMENTS, _LABELLED_MEASUREMENTS, 49)} n ON n.id = q.id AND place <= k
        GROUP BY k, q.id, fold, label)
    SELECT k, {", ".join(f"max(share) FILTER (fold = {f}) AS accuracy_{f}" for f in range(1, 6))},
           avg(share) AS accuracy,
           row_number() OVER (ORDER BY round(avg(share), 12) DESC, k) = 1 AS is_best
    FROM (SELECT range::INT AS k FROM range(1, 50))
    LEFT JOIN (SELECT k, fold, avg(is_right::INT) AS share FROM judged GROUP BY ALL) USING (k)
    GROUP BY k"""

KNN_TUNE_THEN_CLASSIFY = f"""
    WITH best AS MATERIALIZED (FROM ({KNN_ACCURACY_BY_K}) ORDER BY is_best DESC LIMIT 1)
    SELECT id, (avg(vote) > 0.5)::INT AS predicted, k, accuracy AS cv_accuracy
    FROM {_ranked_neighbors_sql(_UNLABELLED_MEASUREMENTS, _LABELLED_MEASUREMENTS, 49)} JOIN best ON place <= k
    GROUP BY id, k, accuracy"""


def _out_of_fold_votes_sql(source_sql: str, id_alias: str) -> str:
    return f"""
        SELECT id AS {id_alias}, label, fold, vote AS predicted, count(vote)::INT AS votes
        FROM {source_sql} LEFT JOIN {_ranked_neighbors_sql(source_sql, source_sql, 5)} USING (id)
        GROUP BY id, label, fold, vote
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY count(vote) DESC, vote) = 1"""


KNN_MULTICLASS_OOF = _out_of_fold_votes_sql(_LABELLED_EMBEDDINGS, "vec_id")

# Covers only the k-NN predictions of ``knn_versus_boosted``.
MEASUREMENT_OOF_VOTES = f"""
    SELECT id, label, fold, coalesce(predicted, 0) AS knn_predicted
    FROM ({_out_of_fold_votes_sql(_LABELLED_MEASUREMENTS, "id")})"""
