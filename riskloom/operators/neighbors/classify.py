"""k-NN classification by unweighted majority vote. Ties are broken by the lowest label."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.neighbors.search import nearest_neighbors
from riskloom.operators.ordering import top_k
from riskloom.operators.search import SCORE_DECIMALS, Choice, Trial, TrialLog, search

MAX_K = 49


def to_points(
    df: DataFrame, vector_col: str, id_col: str = "id", label: str = "label"
) -> DataFrame:
    """Project ``df`` to the ``id``, ``label`` and ``vector`` schema that these operators expect."""
    return df.select(
        F.col(id_col).alias("id"),
        F.col(label).alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )


def _add_vote_priority(neighbors_df: DataFrame) -> DataFrame:
    """Add ``standing``, a (negated running vote count, label) key. Its minimum is the top label."""
    running_votes = F.row_number().over(
        Window.partitionBy("id", "neighbor_label").orderBy("neighbor_no")
    )
    return neighbors_df.withColumn(
        "standing", F.struct((-running_votes).alias("lack"), "neighbor_label")
    )


def _majority_vote(neighbors_df: DataFrame) -> DataFrame:
    sorted_neighbors = (
        "sort_array(collect_list(struct(neighbor_no, neighbor_id, neighbor_label)))"
    )
    return (
        _add_vote_priority(neighbors_df)
        .groupBy("id", "label", "fold")
        .agg(
            F.expr("min(standing).neighbor_label AS predicted"),
            F.expr("IF(count(distance) = 0, 0, -min(standing).lack) AS votes"),
            F.expr(f"array_compact({sorted_neighbors}.neighbor_id) AS neighbor_ids"),
            F.expr(
                f"array_compact({sorted_neighbors}.neighbor_label) AS neighbor_labels"
            ),
            F.max("distance").alias("last_distance"),
        )
    )


def classify(
    reference_df: DataFrame, queries: DataFrame, k: int, slack: float = 0.0
) -> DataFrame:
    """Predict each query's label from its ``k`` nearest reference rows.

    Adds ``predicted`` and its ``votes``, ``neighbor_ids`` and ``neighbor_labels`` sorted by
    distance, and ``last_distance``. If there are no reference rows, ``predicted`` is null.
    """
    search_inputs = queries.withColumn("fold", F.lit(0)), reference_df.withColumn(
        "fold", F.lit(1)
    )
    return _majority_vote(nearest_neighbors(*search_inputs, k, slack)).drop("fold")


def classify_out_of_fold(folds_df: DataFrame, k: int, slack: float = 0.0) -> DataFrame:
    """Like ``classify``, but predict each row's label from the rows outside its own ``fold``."""
    return _majority_vote(nearest_neighbors(folds_df, None, k, slack))


def cross_validate_k(
    folds_df: DataFrame, folds: int, max_k: int = MAX_K, slack: float = 0.0
) -> DataFrame:
    """Cross-validate every ``k`` up to ``max_k`` using running vote counts from a single search.

    Returns ``n_rows``, ``accuracy_<fold>`` for each fold, the mean ``accuracy`` over non-empty
    folds, and ``is_best``, which marks the lowest ``k`` with the highest mean. A row with no
    neighbours is treated as predicting 0.
    """
    neighbor_window = Window.partitionBy("id").orderBy("neighbor_no")
    running_window = neighbor_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # With fewer than max_k neighbours, the last prediction is carried forward to all higher k.
    last_k = F.lead("neighbor_no", default=max_k + 1).over(neighbor_window) - 1
    fold_accuracy_df = (
        _add_vote_priority(nearest_neighbors(folds_df, None, max_k, slack))
        .withColumns(
            {"leader": F.min("standing").over(running_window), "until": last_k}
        )
        .withColumn("k", F.expr("explode(sequence(neighbor_no, until))"))
        .groupBy("k", "fold")
        .agg(
            F.count("*").alias("n_rows"),
            F.expr(
                "avg(int(nvl(leader.neighbor_label = label, string(label) = '0'))) AS accuracy"
            ),
        )
    )
    k_values_df = folds_df.sparkSession.range(1, max_k + 1, numPartitions=1).selectExpr(
        "int(id) AS k"
    )
    fold_aggs = [
        f"max(IF(fold = {f}, accuracy, NULL)) AS accuracy_{f}"
        for f in range(1, folds + 1)
    ]
    summary_df = (
        fold_accuracy_df.unionByName(k_values_df, allowMissingColumns=True)
        .groupBy("k")
        .agg(
            *map(
                F.expr,
                [
                    "nvl(sum(n_rows), 0) AS n_rows",
                    *fold_aggs,
                    "avg(accuracy) AS accuracy",
                ],
            )
        )
    )
    ranked_df = top_k(
        summary_df, [F.round("accuracy", SCORE_DECIMALS).desc(), "k"], max_k
    )
    return ranked_df.withColumn("is_best", F.expr("rank_no = 1")).drop("rank_no")


def search_k(
    folds_df: DataFrame,
    folds: int,
    num_trials: int = 20,
    max_k: int = MAX_K,
    trial_log: TrialLog | None = None,
) -> list[Trial]:
    """Tune ``k`` with a guided hyperparameter search. All trials reuse one neighbour search."""
    accuracy_by_k = dict(
        cross_validate_k(folds_df, folds, max_k).select("k", "accuracy").collect()
    )

    def objective(param_sets):
        return (
            (index, accuracy_by_k[params["k"]], {})
            for index, params in enumerate(param_sets)
        )

    search_space = {"k": Choice(range(1, max_k + 1))}
    scores = [
        score and round(score, SCORE_DECIMALS)
        for _, score in sorted(accuracy_by_k.items())
    ]
    return search(
        objective,
        search_space,
        num_trials,
        5,
        trial_log=trial_log,
        identity={"data": repr(scores)},
    )
