"""Evaluation metrics for binary classifiers.

Unless stated otherwise, input rows must have a finite score and a label of 0 or 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numeric import is_finite
from riskloom.operators.joins import join_null_safe, join_lookup
from riskloom.operators.ordering import (
    SLICE_COL,
    score_desc_order,
    add_range_slices,
    add_row_numbers,
    add_running_totals,
    top_k,
)
from riskloom.operators.reshape import COLUMN_NO, melt, complete_column_summary
from riskloom.sources.folders import materialize

# A probability above this threshold predicts class 1.
DECISION_THRESHOLD = 0.5
# Probabilities are clipped to this minimum to keep the log loss finite.
PROBABILITY_EPSILON = 1e-15
# Quantile sketches have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def predicted_class(score: str) -> Column:
    return (F.col(score) > DECISION_THRESHOLD).cast("int")


def count_classes_by_score(
    scored_df: DataFrame, score: str, label: str, by: Sequence[str]
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per distinct score, collapsing ties into one row."""
    return scored_df.groupBy(*by, score).agg(
        F.count_if(F.col(label) == 1).alias("positives"),
        F.count_if(F.col(label) == 0).alias("negatives"),
    )


def _merge_score_ranges(
    ranges_df: DataFrame, order_col: str, by: Sequence[str]
) -> DataFrame:
    """Aggregate each group's score ranges into a single row.

    ``wins`` counts concordant (positive, negative) pairs, in which the positive scores higher.
    Each positive in a range forms one such pair with every negative in the lower ranges.
    """
    negatives_below = F.sum("negatives").over(
        Window.partitionBy(*by).orderBy(order_col)
    ) - F.col("negatives")
    return (
        ranges_df.withColumn(
            "wins", F.col("wins") + F.col("positives").cast("double") * negatives_below
        )
        .groupBy(*by)
        .agg(*[F.sum(name).alias(name) for name in ("positives", "negatives", "wins")])
    )


def auc_from_slices(slices_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's AUC from its per-slice ``positives``, ``negatives`` and ``wins``."""
    return _merge_score_ranges(slices_df, SLICE_COL, by).select(
        *by,
        F.zeroifnull("positives").alias("n_positive"),
        F.zeroifnull("negatives").alias("n_negative"),
        F.expr("try_divide(wins, double(positives) * negatives) AS auc"),
    )


def roc_auc(
    scored_df: DataFrame,
    score: str = "pred",
    label: str = "label",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and the exact ``auc`` for each group.

    Tied pairs count as 0.5. The AUC is null unless both classes are present.
    """
    counts_df = add_range_slices(
        count_classes_by_score(scored_df, score, label, by), [*by, score]
    )
    ties_df = counts_df.withColumn("wins", F.expr("double(positives) * negatives / 2"))
    return auc_from_slices(_merge_score_ranges(ties_df, score, [*by, SLICE_COL]), by)


def approximate_roc_auc(
    scored_df: DataFrame,
    score: str,
    label: str,
    by: Sequence[str],
    num_quantiles: int = 2000,
) -> DataFrame:
    """Approximate ``roc_auc`` in a single scan that shuffles only quantile sketches.

    Each class is represented by ``num_quantiles`` evenly spaced quantiles. This shifts its
    distribution by up to half a quantile step plus the sketch error, so the AUC is accurate to
    within ``1 / num_quantiles + 0.0002``.
    """
    percentiles = F.expr(
        f"array({', '.join(f'{(i + 0.5) / num_quantiles}D' for i in range(num_quantiles))})"
    )
    quantiles_df = (
        scored_df.groupBy(*by, label)
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx(score, percentiles, SKETCH_ACCURACY).alias("q"),
        )
        .withColumn(score, F.explode("q"))
    )
    is_positive = F.col(label) == 1
    score_window = Window.partitionBy(*by).orderBy(score)
    negatives_at_or_below = F.count_if(~is_positive).over(score_window)
    tied_negatives = F.count_if(~is_positive).over(score_window.rangeBetween(0, 0))
    return (
        quantiles_df.withColumn("beaten", negatives_at_or_below - tied_negatives / 2)
        .groupBy(*by)
        .agg(
            F.zeroifnull(F.max(F.when(is_positive, F.col("n")))).alias("n_positive"),
            F.zeroifnull(F.max(F.when(~is_positive, F.col("n")))).alias("n_negative"),
            (F.sum(F.when(is_positive, F.col("beaten"))) / num_quantiles**2).alias(
                "auc"
            ),
        )
        .withColumn("auc", F.expr("IF(n_negative > 0, auc, NULL)"))
    )


def screen_features(
    labelled_df: DataFrame, columns: Sequence[str], label: str = "label"
) -> DataFrame:
    """Compute class counts and approximate AUC for each ``feature``, using finite values only."""
    values_df = melt(labelled_df, columns, [label]).filter(is_finite("value"))
    auc_df = approximate_roc_auc(values_df, "value", label, [COLUMN_NO])
    return complete_column_summary(
        auc_df, columns, "feature", ["n_positive", "n_negative"]
    )


def roc_curve(
    scored_df: DataFrame,
    score: str = "pred",
    label: str = "label",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one ROC point per distinct score, predicting class 1 at or above ``threshold``."""
    counts_df = materialize(
        add_range_slices(
            count_classes_by_score(scored_df, score, label, by), [*by, F.desc(score)]
        )
    )
    return add_running_totals(
        counts_df, [F.desc(score)], ["positives", "negatives"], by
    ).select(
        *by,
        F.col(score).alias("threshold"),
        F.expr("positives_through AS true_pos"),
        F.expr("negatives_through AS false_pos"),
        F.expr("try_divide(positives_through, positives_total) AS tpr"),
        F.expr("try_divide(negatives_through, negatives_total) AS fpr"),
        F.expr("""(positives_through + negatives_total - negatives_through)
                  / (positives_total + negatives_total) AS accuracy"""),
    )


def classification_report(
    scored_df: DataFrame,
    score: str = "pred",
    label: str = "label",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the confusion matrix counts, ``accuracy`` and ``log_loss`` for each group."""
    predicted_positive = predicted_class(score) == 1
    is_positive = F.col(label) == 1
    true_class_probability = F.when(is_positive, F.col(score)).otherwise(
        1 - F.col(score)
    )
    return scored_df.groupBy(*by).agg(
        F.count_if(predicted_positive & is_positive).alias("true_pos"),
        F.count_if(predicted_positive & ~is_positive).alias("false_pos"),
        F.count_if(~predicted_positive & ~is_positive).alias("true_neg"),
        F.count_if(~predicted_positive & is_positive).alias("false_neg"),
        F.avg((predicted_positive == is_positive).cast("int")).alias("accuracy"),
        F.avg(
            -F.log(F.greatest(true_class_probability, F.lit(PROBABILITY_EPSILON)))
        ).alias("log_loss"),
    )


def label_count_aggs(label: str = "label") -> list[Column]:
    """Return aggregates that count all rows (``n_test``) and rows labelled 1 (``n_positive``)."""
    return [
        F.count("*").alias("n_test"),
        F.count_if(F.col(label) == 1).alias("n_positive"),
    ]


def hit_summary(ranked_df: DataFrame, k: int, label: str = "label") -> DataFrame:
    """Return one row with the hits in the top ``k`` by ``rank_no`` and the overall label counts."""
    hits = F.count_if((F.col("rank_no") <= k) & (F.col(label) == 1))
    return ranked_df.agg(
        hits.alias("hits"), (hits / k).alias("hit_ratio"), *label_count_aggs(label)
    )


def add_hit_metrics(top_df: DataFrame, k: int, label: str = "label") -> DataFrame:
    """Add the overall ``hits`` and ``hit_ratio`` to every row of a top-``k`` result.

    The denominator is ``k`` even if there are fewer rows, and a null label counts as a miss.
    """
    hits = F.count_if(F.col(label) == 1).over(Window.partitionBy())
    return top_df.withColumns({"hits": hits, "hit_ratio": hits / k})


def hit_report(
    scored_df: DataFrame,
    k: int,
    score: str = "pred",
    label: str = "label",
    id_col: str = "id",
) -> DataFrame:
    """Return the top ``k`` rows by score, with hit metrics and the full table's label counts."""
    top_df = top_k(
        scored_df.select(id_col, label, score), score_desc_order(score, id_col), k
    )
    hits_df = add_hit_metrics(top_df.select("rank_no", id_col, label, score), k, label)
    return join_lookup(hits_df, scored_df.agg(*label_count_aggs(label)), keys=[])


def hit_ratios(
    scored_df: DataFrame,
    cutoffs: Sequence[int],
    by: Sequence[str] = (),
    score: str = "pred",
    label: str = "label",
    id_col: str = "id",
) -> DataFrame:
    """Compute each group's hits in its top ``k`` rows by score, for every ``k`` in ``cutoffs``.

    Scores and labels may be null. Cutoffs can be too large for a single task, so a quantile sketch
    first finds a score threshold that enough rows are guaranteed to meet, and only those rows are
    ranked.
    """
    top_fractions = [0.5**i for i in range(1, 13)]
    quantiles = F.percentile_approx(
        score, [1 - fraction for fraction in top_fractions], SKETCH_ACCURACY
    )
    totals_df = materialize(
        scored_df.groupBy(*by).agg(
            *label_count_aggs(label), F.count(score).alias("n"), quantiles.alias("q")
        )
    )
    when_clauses = " ".join(
        f"WHEN n * {fraction - 1 / SKETCH_ACCURACY}D - 1 >= {max(cutoffs)} THEN q[{i}]"
        for i, fraction in reversed(list(enumerate(top_fractions)))
    )
    thresholds_df = totals_df.select(
        *by, F.expr(f"CASE {when_clauses} ELSE double('-Infinity') END AS _floor")
    )
    candidates_df = join_lookup(scored_df, thresholds_df, by).filter(
        F.col(score) >= F.col("_floor")
    )
    exploded_cutoffs = F.explode(F.lit(list(cutoffs))).alias("k")
    hits_df = (
        add_row_numbers(
            candidates_df.select(*by, id_col, score, label),
            score_desc_order(score, id_col),
            by,
        )
        .select("*", exploded_cutoffs)
        .filter("rank_no <= k")
        .groupBy(*by, "k")
        .agg(F.count("*").alias("n_taken"), F.count_if(F.col(label) == 1).alias("hits"))
    )
    return (
        join_null_safe(
            totals_df.select("*", exploded_cutoffs), hits_df, [*by, "k"], "left"
        )
        .fillna(0, ["n_taken", "hits"])
        .withColumn("hit_ratio", F.expr("hits / k"))
        .select(*by, "k", "n_taken", "hits", "hit_ratio", "n_test", "n_positive")
    )
