"""K-fold training, grid search and hyperparameter tuning for gradient-boosted trees."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, fields, replace
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import has_valid_label
from riskloom.functions.sql import quoted
from riskloom.operators import splits
from riskloom.operators.boosting.dataset import (
    EDGE_SAMPLE_ROWS,
    MAX_BINS,
    FeatureColumns,
    TrainingSet,
)
from riskloom.operators.boosting.model import (
    BoostedModel,
    predict,
    predict_probabilities,
)
from riskloom.operators.boosting.params import (
    AUC_STOPPING,
    LOSS_STOPPING,
    EarlyStopping,
    TreeParams,
)
from riskloom.operators.boosting.training import Candidate, FitResult, fit_all, fit_each
from riskloom.operators.ordering import rank_by_score, top_k
from riskloom.operators.search import (
    Choice,
    Setting,
    Space,
    Trial,
    TrialLog,
    Uniform,
    best_trial,
    search,
)
from riskloom.sources.folders import materialize
from riskloom.sources.tables import create_local_df

log = logging.getLogger(__name__)

# Default parameter grid (216 combinations) and the base parameters shared by all of them.
GRID = {
    "learning_rate": (0.02, 0.05),
    "max_depth": (4, 5, 6),
    "num_leaves": (15, 20, 25),
    "reg_alpha": (0.0, 0.01, 0.05, 0.1),
    "reg_lambda": (0.0, 0.01, 0.05),
}
GRID_PARAMS = TreeParams(tree_limit=5000, seed=2020)

# Default hyperparameter search space and the base parameters shared by all trials.
SEARCH_SPACE = {
    "learning_rate": Uniform(0.01, 0.1),
    "reg_alpha": Uniform(0.0, 1.0),
    "reg_lambda": Uniform(0.0, 1.0),
    "num_leaves": Choice(range(16, 33)),
    "colsample_bytree": Choice((0.7, 0.8, 0.9)),
}
SEARCH_PARAMS = TreeParams(tree_limit=2000, subsample=0.9, seed=0)
# Number of concurrent trials sharing each pass over the data. When one ends, a new one starts.
TRIALS_PER_BATCH = 25

# Fold number assigned to the validation rows of a holdout set.
HOLDOUT_FOLD = 1


def nan_to_none(value: float) -> float | None:
    """Return ``None`` if the value is NaN, otherwise the value itself."""
    return None if math.isnan(value) else value


def build_kfold_set(
    table: DataFrame,
    folds: int,
    exclude: Iterable[str] = (),
    label: str = "label",
    stratified: bool = False,
    *,
    id_col: str = "id",
    **binning_options: int,
) -> tuple[DataFrame, TrainingSet]:
    """Return the labelled rows with a random ``fold`` column, and the training set built from them.

    Every column except ``exclude``, the id, the label and the fold is used as a feature. The table
    is scanned several times, so store or materialize it first if it is expensive to compute.

    :param binning_options: forwarded to ``TrainingSet.prepare``
    """
    features = FeatureColumns.of_columns(table, [*exclude, id_col, label, "fold"])
    selected_cols = [id_col, label, *features.names]
    labelled_df = table.filter(has_valid_label(label)).select(
        *map(quoted, selected_cols)
    )
    stratify_col = label if stratified else None
    folds_df = splits.assign_shuffled_folds(
        labelled_df, folds, id_col=id_col, stratify=stratify_col
    )
    options = {"label": label, "id_col": id_col, **binning_options}
    return folds_df, TrainingSet.prepare(folds_df, features, F.col("fold"), **options)


def build_holdout_set(
    train: DataFrame, valid: DataFrame, features: FeatureColumns, **options
) -> TrainingSet:
    """Build a training set with the validation rows assigned to ``HOLDOUT_FOLD``."""
    folds_df = train.withColumn("fold", F.lit(0)).unionByName(
        valid.withColumn("fold", F.lit(HOLDOUT_FOLD))
    )
    return TrainingSet.prepare(folds_df, features, F.col("fold"), **options)


@dataclass(frozen=True)
class FoldModels:
    """One model per fold, trained on all the other folds."""

    rows: DataFrame
    fits: list[FitResult]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        data: TrainingSet,
        folds: int,
        params: TreeParams,
        stopping: EarlyStopping | None = AUC_STOPPING,
        track_training: bool = False,
    ) -> FoldModels:
        """Fit all fold models together, truncating each at its best round on its validation fold."""
        candidates = [Candidate(params, (fold,)) for fold in range(1, folds + 1)]
        fits = fit_all(data, candidates, stopping, track_training=track_training)
        for fold, fit in enumerate(fits, 1):
            log.info(
                "fold %d: best round %d, last round %d",
                fold,
                fit.best_round,
                fit.last_round,
            )
        return cls(rows, fits)

    @property
    def models(self) -> list[BoostedModel]:
        return [fit.models[0] for fit in self.fits]

    def out_of_fold(self) -> DataFrame:
        """Return the training rows with their out-of-fold prediction in ``pred``."""
        fold_predictions = predict_probabilities(self.rows.sparkSession, self.models)
        return self.rows.withColumn(
            "pred", F.element_at(fold_predictions, F.col("fold"))
        )

    def split_counts(self) -> DataFrame:
        """Return the number of tree ``splits`` per ``feature`` and ``fold``."""
        rows = [
            (feature, fold, count)
            for fold, model in enumerate(self.models, 1)
            for feature, count in model.split_counts().items()
        ]
        return create_local_df(
            self.rows.sparkSession, rows, "feature STRING, fold INT, splits BIGINT"
        )

    def importance(self) -> DataFrame:
        """Return each feature's split count per fold, ranked by the total across folds."""
        per_fold_splits = [
            F.expr(f"sum(splits) FILTER (WHERE fold = {fold}) AS splits_{fold}")
            for fold in range(1, len(self.fits) + 1)
        ]
        total_splits = F.sum("splits").alias("importance")
        importance_df = (
            self.split_counts().groupBy("feature").agg(*per_fold_splits, total_splits)
        )
        return top_k(
            importance_df,
            [F.desc("importance"), "feature"],
            len(self.models[0].features.names),
        )


class KFoldResult(NamedTuple):
    """The ranked test table, out-of-fold predictions, feature importances and fold models."""

    ranking: DataFrame
    out_of_fold: DataFrame
    importance: DataFrame
    models: list[BoostedModel]


def kfold_score(
    train: DataFrame,
    test: DataFrame,
    folds: int,
    params: TreeParams,
    exclude: Iterable[str] = (),
    label: str = "label",
    stratified: bool = False,
    *,
    id_col: str = "id",
    keep_features: bool = True,
    max_bins: int = MAX_BINS,
    edge_sample_rows: int = EDGE_SAMPLE_ROWS,
) -> KFoldResult:
    """Train one model per fold and rank the test table by the mean predicted probability of label 1.

    The test table does not need a label column.

    :param keep_features: if false, drop the feature columns from the ranking, which makes it
        cheaper to sort
    :param max_bins: maximum number of bins per feature, up to 255
    :param edge_sample_rows: approximate number of rows sampled to compute the bin edges
    """
    binning_options = {"max_bins": max_bins, "edge_sample_rows": edge_sample_rows}
    folds_df, data = build_kfold_set(
        train, folds, exclude, label, stratified, id_col=id_col, **binning_options
    )
    shapes = (data.size, len(train.columns)), (test.count(), len(test.columns))
    log.info("training table: %s rows by columns; test table: %s", *shapes)
    fold_models = FoldModels.fit(folds_df, data, folds, params)
    return KFoldResult(
        score_and_rank(fold_models.models, test, id_col, keep_features),
        fold_models.out_of_fold().select(id_col, label, "fold", "pred"),
        fold_models.importance(),
        fold_models.models,
    )


def score_and_rank(
    models: Sequence[BoostedModel],
    table: DataFrame,
    id_col: str = "id",
    keep_features: bool = False,
) -> DataFrame:
    """Add the models' predictions to a table, with a ``rank_no`` based on the mean prediction."""
    cols_to_drop = () if keep_features else models[0].features.names
    # Ranking samples its input before sorting, so materialize to avoid scoring rows twice.
    scored_df = materialize(predict(table, models).drop(*cols_to_drop))
    return rank_by_score(scored_df, "pred", id_col)


class GridResult(NamedTuple):
    """One row of ``scores`` per combination, and the first combination with the highest mean AUC."""

    scores: DataFrame
    best_params: TreeParams
    best_auc: float | None


def grid_cv(
    table: DataFrame,
    folds: int,
    exclude: Iterable[str] = (),
    label: str = "label",
    *,
    grid: Mapping[str, Sequence] = GRID,
    params: TreeParams = GRID_PARAMS,
    id_col: str = "id",
    max_bins: int = MAX_BINS,
    edge_sample_rows: int = EDGE_SAMPLE_ROWS,
) -> GridResult:
    """Score every parameter combination in the grid by mean AUC over the same stratified folds.

    Early stopping applies jointly to a combination's fold models, based on their mean AUC.

    :param max_bins: maximum number of bins per feature, up to 255
    :param edge_sample_rows: approximate number of rows sampled to compute the bin edges
    """
    binning_options = {"max_bins": max_bins, "edge_sample_rows": edge_sample_rows}
    _, data = build_kfold_set(
        table, folds, exclude, label, stratified=True, id_col=id_col, **binning_options
    )
    combinations = list(product(*grid.values()))
    param_sets = [replace(params, **dict(zip(grid, values))) for values in combinations]
    unique_param_sets = list(
        dict.fromkeys(param_set.effective() for param_set in param_sets)
    )
    candidates = [
        Candidate(param_set, tuple(range(1, folds + 1)))
        for param_set in unique_param_sets
    ]
    fits_by_params = dict(
        zip(
            unique_param_sets,
            fit_all(data, candidates, AUC_STOPPING, keep_models=False),
        )
    )

    fits = [fits_by_params[param_set.effective()] for param_set in param_sets]
    aucs = [nan_to_none(fit.best.auc) for fit in fits]
    best_index = max(range(len(fits)), key=lambda index: aucs[index] or 0)
    rows = [
        (
            index + 1,
            *values,
            params.tree_limit,
            fit.best_round,
            auc,
            index == best_index,
        )
        for index, (values, fit, auc) in enumerate(zip(combinations, fits, aucs))
    ]
    int_params = {field.name for field in fields(TreeParams) if field.type != "float"}
    params_ddl = ", ".join(
        f"{name} {'INT' if name in int_params else 'DOUBLE'}" for name in grid
    )
    results_ddl = "tree_limit INT, best_round INT, auc_mean DOUBLE, is_best BOOLEAN"
    schema = f"setting_no INT, {params_ddl}, {results_ddl}"
    return GridResult(
        create_local_df(table.sparkSession, rows, schema),
        param_sets[best_index],
        aucs[best_index],
    )


class TuningResult(NamedTuple):
    """Search results. ``best_model()`` refits only if the best trial ran before a restart."""

    trials: list[Trial]
    best: Trial
    best_params: TreeParams
    best_model: Callable[[], BoostedModel]


def tune(
    params: TreeParams,
    space: Space,
    train: DataFrame,
    valid: DataFrame,
    n_trials: int = 100,
    *,
    features: FeatureColumns,
    wave: int = TRIALS_PER_BATCH,
    trial_log: TrialLog | None = None,
    score: str = "accuracy",
    max_bins: int = MAX_BINS,
    edge_sample_rows: int = EDGE_SAMPLE_ROWS,
    **column_names: str,
) -> TuningResult:
    """Search ``space`` for the overrides to ``params`` that score best on ``valid``.

    The validation rows drive both early stopping and model selection, so the best score is
    optimistic. Evaluate the selected model on a separate test set.

    :param score: ``accuracy`` or ``auc``, measured at the trial's lowest validation log-loss
    :param max_bins: maximum number of bins per feature, up to 255
    :param edge_sample_rows: approximate number of rows sampled to compute the bin edges
    :param column_names: the ``label`` and ``id_col`` column names
    """
    binning_options = {"max_bins": max_bins, "edge_sample_rows": edge_sample_rows}
    data = build_holdout_set(train, valid, features, **binning_options, **column_names)
    models_by_params: dict[TreeParams, BoostedModel] = {}

    def objective(
        settings: Iterator[Setting],
    ) -> Iterator[tuple[int, float | None, dict]]:
        candidates = (
            Candidate(replace(params, **setting), (HOLDOUT_FOLD,))
            for setting in settings
        )
        for index, fit in fit_each(data, candidates, LOSS_STOPPING, at_once=wave):
            models_by_params[fit.params] = fit.models[0]
            n_valid, n_correct, _, auc = fit.best
            scores = {
                "accuracy": n_correct / n_valid if n_valid else None,
                "auc": nan_to_none(auc),
            }
            tree_counts = {
                "tree_limit": fit.params.tree_limit,
                "best_round": fit.best_round,
            }
            yield index, scores[score], tree_counts | {
                "n_valid": n_valid,
                "n_correct": n_correct,
            }

    search_identity = {
        "params": repr(params),
        "score": score,
        "data": data.fingerprint,
        **binning_options,
    }
    options = {"seed": params.seed, "trial_log": trial_log, "identity": search_identity}
    completed_trials = search(objective, space, n_trials, wave, **options)
    best = best_trial(completed_trials)
    best_params = replace(params, **best.setting)

    def get_best_model() -> BoostedModel:
        if best_params in models_by_params:
            return models_by_params[best_params]
        return fit_all(data, [Candidate(best_params, (HOLDOUT_FOLD,))], LOSS_STOPPING)[
            0
        ].models[0]

    return TuningResult(completed_trials, best, best_params, get_best_model)
