"""Train many boosted models concurrently over shared data passes, with per-candidate early stopping."""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, closing, nullcontext
from dataclasses import dataclass
from itertools import cycle
from statistics import fmean
from typing import NamedTuple

from pyspark import inheritable_thread_target

from riskloom.operators.boosting.blocks import LeafPaths, PassRequest, NodeHistograms
from riskloom.operators.boosting.dataset import TrainingSet
from riskloom.operators.boosting.growth import (
    TreeBuilder,
    HistogramQuery,
    update_node_statistics,
)
from riskloom.operators.boosting.model import BoostedModel
from riskloom.operators.boosting.params import EarlyStopping, TreeParams
from riskloom.operators.boosting.passes import STRIPE_ROWS, TEAM_MODELS, PassExecutor
from riskloom.operators.boosting.tally import EvalMetrics
from riskloom.operators.boosting.trees import MARGIN_UNITS, Tree

# Minimum and maximum passes between margin checkpoints. Checkpointing has a cost, but every pass
# must replay the trees added since the last one. The interval shrinks as per-task load grows.
PASSES_PER_STORE = (15, 96)
# Memory budget for the cached histograms of open nodes; limits how many candidates share passes.
HISTOGRAM_BYTES = 384 * 2**20
# Above this many models the rows must be replicated anyway, so two batches are pipelined: executors
# compute histograms for one while the driver finds splits for the other. Results are unaffected.
SHIFT_MODELS = TEAM_MODELS


class Candidate(NamedTuple):
    """A hyperparameter set and the validation fold of each of its models, which stop together."""

    params: TreeParams
    held_out: tuple[int | None, ...] = (None,)


@dataclass(frozen=True)
class FitResult:
    """The result of training one candidate.

    :param models: one model per held-out fold, truncated to ``best_round`` trees
    :param valid: validation metrics for each round until stopping; log loss and AUC are fold averages
    :param train: the same metrics on the training rows, if tracked
    """

    params: TreeParams
    models: list[BoostedModel]
    best_round: int
    valid: list[EvalMetrics]
    train: list[EvalMetrics]

    @property
    def best(self) -> EvalMetrics:
        return self.valid[self.best_round - 1]

    @property
    def last_round(self) -> int:
        """The number of boosting rounds completed before stopping."""
        return len(self.valid) or self.best_round


class _Booster:
    """Training state of one model: completed trees, in-progress trees and metric history."""

    def __init__(
        self,
        data: TrainingSet,
        params: TreeParams,
        held_out: int | None,
        eval_sets: Sequence[str],
    ) -> None:
        self.params = params
        self.held_out = held_out
        self.base = round(data.log_odds(held_out) * MARGIN_UNITS)
        self.finished = 0
        self.trees: list[Tree] = []
        self.unstored = [LeafPaths.of([()], [self.base])]
        self.drafts: deque[TreeBuilder] = deque()
        self.questions: list[HistogramQuery] = []
        self.scores: dict[str, list[EvalMetrics]] = {
            eval_set: [] for eval_set in eval_sets
        }

    def request(self) -> PassRequest:
        builders, params = self.drafts, self.params
        if len(builders) < min(params.overlap, params.tree_limit - self.finished):
            builders.append(TreeBuilder(self.finished + len(builders), params))
        self.questions = [
            query for builder in builders for query in builder.questions(self.finished)
        ]
        return PassRequest(
            params,
            self.held_out,
            new_trees=self.unstored,
            step=self.finished,
            paths=[query.node.path for query in self.questions],
            tallies=(),
        )

    def score_request(self) -> PassRequest:
        """Build a metrics request for every completed round that has not been evaluated yet."""
        num_evaluated = min(map(len, self.scores.values()), default=self.finished)
        evals = [
            (eval_set, n + 1)
            for n in range(num_evaluated, self.finished)
            for eval_set in self.scores
        ]
        return PassRequest(
            self.params, self.held_out, self.unstored, self.finished, (), evals
        )

    def advance(self, keep_trees: bool) -> None:
        """Regrow the in-progress trees, and finalise the oldest if it has no pending queries."""
        for builder in self.drafts:
            builder.regrow()
        if self.drafts and not self.drafts[0].questions(self.finished):
            tree, paths = self.drafts.popleft().finish()
            self.finished += 1
            self.unstored.append(LeafPaths.of(paths, tree.values))
            if keep_trees:
                self.trees.append(tree)


def _mean_over_folds(scores: Sequence[EvalMetrics]) -> EvalMetrics:
    rows, correct, *metrics = zip(*scores)
    non_nan = (
        [value for value in values if not math.isnan(value)] for values in metrics
    )
    return EvalMetrics(
        sum(rows), sum(correct), *(fmean(v) if v else math.nan for v in non_nan)
    )


class _CandidateState:
    """Tracks a candidate's models and applies early stopping to their mean validation metric."""

    def __init__(
        self, boosters: list[_Booster], stopping: EarlyStopping | None
    ) -> None:
        self.boosters = boosters
        self.stopping = stopping
        self.limit = boosters[0].params.tree_limit
        self.judged = 0
        self.best_round = 1 if stopping else self.limit
        self._best = -math.inf

    def may_be_done(self) -> bool:
        """Return whether training would stop if the unevaluated rounds show no improvement."""
        stop_round = (
            self.best_round + self.stopping.patience if self.stopping else self.limit
        )
        return all(
            booster.finished >= min(stop_round, self.limit) for booster in self.boosters
        )

    def is_done(self) -> bool:
        """Process the rounds newly evaluated for all models and return whether training should stop."""
        num_evaluated = min(
            min([b.finished, *map(len, b.scores.values())]) for b in self.boosters
        )
        while self.judged < num_evaluated:
            self.judged += 1
            if self.stopping:
                metrics = self._scores("valid", self.judged)
                score = (
                    metrics.auc if self.stopping.metric == "auc" else -metrics.log_loss
                )
                if score > self._best:
                    self._best, self.best_round = score, self.judged
                if self.judged - self.best_round >= self.stopping.patience:
                    return True
        return self.judged == self.limit

    def curve(self, eval_set: str) -> list[EvalMetrics]:
        is_tracked = eval_set in self.boosters[0].scores
        return [
            self._scores(eval_set, num_trees)
            for num_trees in range(1, self.judged + 1)
            if is_tracked
        ]

    def _scores(self, eval_set: str, num_trees: int) -> EvalMetrics:
        return _mean_over_folds(
            [booster.scores[eval_set][num_trees - 1] for booster in self.boosters]
        )


class _ModelBatch:
    """Models that share passes. A pass runs asynchronously between ``start_pass`` and ``finish_pass``."""

    def __init__(self, data: TrainingSet, num_models: int, keep_trees: bool) -> None:
        self.passes = PassExecutor(data, num_models)
        self.keep_trees = keep_trees
        self.active: dict[int, _Booster] = {}
        self.since_store = 0
        self._threads = ThreadPoolExecutor(2)
        self._job = inheritable_thread_target(data.rows.sparkSession)(
            self._store_and_measure
        )
        self._score_job = inheritable_thread_target(data.rows.sparkSession)(
            self.passes.score
        )
        self._to_score: dict[int, PassRequest] = {}
        self._answers: Future | None = None

    def start_pass(self, candidates: Sequence[_CandidateState]) -> None:
        boosters = [booster for state in candidates for booster in state.boosters]
        running = set(boosters)
        self.active = {
            model_id: b for model_id, b in self.active.items() if b in running
        }
        registered = set(self.active.values())
        for booster in boosters:
            if booster not in registered:
                self.active[self.passes.admit(self.active)] = booster
        if not self.active:
            return
        # Evaluate trees before they are merged into the checkpoint, or when stopping depends on them.
        should_checkpoint = self._is_time_to_store()
        new_trees = {}
        to_evaluate = {
            b
            for state in candidates
            if should_checkpoint or state.may_be_done()
            for b in state.boosters
        }
        eval_requests = {
            model_id: b.score_request()
            for model_id, b in self.active.items()
            if b in to_evaluate
        }
        self._to_score = {
            model_id: request
            for model_id, request in eval_requests.items()
            if request.tallies
        }
        if should_checkpoint:
            for model_id, booster in self.active.items():
                new_trees[model_id], booster.unstored = booster.unstored, []
        self.since_store = 1 if should_checkpoint else self.since_store + 1
        requests = {
            model_id: booster.request() for model_id, booster in self.active.items()
        }
        self._answers = self._threads.submit(self._job, new_trees, requests)

    def finish_pass(self) -> None:
        if not (active := self.active):
            return
        metrics_by_model, group_results = self._answers.result()
        for model_id, request in self._to_score.items():
            for (eval_set, _), metrics in zip(
                request.tallies, metrics_by_model[model_id]
            ):
                active[model_id].scores[eval_set].append(metrics)
        for model_ids, result in group_results:
            queries = [
                query for model_id in model_ids for query in active[model_id].questions
            ]
            update_node_statistics(
                queries, result.histograms, result.rows, self.passes.widths
            )
        for booster in active.values():
            booster.advance(self.keep_trees)

    def _is_time_to_store(self) -> bool:
        (_, num_shards, num_groups), (min_passes, max_passes) = (
            self.passes.layout,
            PASSES_PER_STORE,
        )
        task_load = (
            len(self.active) / num_groups * self.passes.rows / num_shards / STRIPE_ROWS
        )
        return self.since_store >= max(
            min_passes, min(max_passes, max_passes / math.sqrt(2 * task_load))
        )

    def _store_and_measure(
        self, new_trees: dict[int, list[LeafPaths]], requests: dict[int, PassRequest]
    ) -> tuple[dict[int, list[EvalMetrics]], list[tuple[list[int], NodeHistograms]]]:
        """Run the pass and evaluation concurrently. Evaluation must finish before its margins are released."""
        eval_future = (
            self._threads.submit(self._score_job, self._to_score)
            if self._to_score
            else None
        )
        with self.passes.storing_margins(new_trees) if new_trees else nullcontext():
            group_results = self.passes.run(requests)
            return eval_future.result() if eval_future else {}, group_results

    def close(self) -> None:
        self._threads.shutdown()
        self.passes.close()


def fit_each(
    data: TrainingSet,
    candidates: Iterable[Candidate],
    stopping: EarlyStopping | None = None,
    *,
    at_once: float = math.inf,
    track_training: bool = False,
    keep_models: bool = True,
) -> Iterator[tuple[int, FitResult]]:
    """Fit candidates concurrently, yielding ``(index, result)`` as each one completes.

    :param stopping: if ``None``, every model trains ``tree_limit`` trees without validation
    :param at_once: maximum number of concurrent candidates; the next is consumed only when one finishes
    :param keep_models: if false, keep only the metrics, which saves memory in a large grid search
    """
    eval_sets = ["valid"] * bool(stopping) + ["train"] * track_training
    pending, running = enumerate(candidates), {}
    max_total_leaves = HISTOGRAM_BYTES / (32 * sum(data.bins.widths))

    def schedule_candidates() -> list[_Booster]:
        boosters = [booster for state in running.values() for booster in state.boosters]
        while (
            len(running) < at_once
            and sum(b.params.num_leaves for b in boosters) < max_total_leaves
        ):
            if (item := next(pending, None)) is None:
                break
            idx, (params, folds) = item
            fold_boosters = [_Booster(data, params, fold, eval_sets) for fold in folds]
            running[idx] = _CandidateState(fold_boosters, stopping)
            boosters += fold_boosters
        return boosters

    num_models = max(1, len(schedule_candidates()))
    num_batches = 2 if num_models > SHIFT_MODELS else 1
    with ExitStack() as stack:
        batches = [
            stack.enter_context(
                closing(
                    _ModelBatch(data, math.ceil(num_models / num_batches), keep_models)
                )
            )
            for _ in range(num_batches)
        ]
        for batch_idx, batch in cycle(enumerate(batches)):
            batch.finish_pass()
            for idx in [
                i
                for i in running
                if i % num_batches == batch_idx and running[i].is_done()
            ]:
                yield idx, _build_fit_result(data, running.pop(idx), keep_models)
            if not schedule_candidates():
                return
            batch.start_pass(
                [state for i, state in running.items() if i % num_batches == batch_idx]
            )


def fit_all(
    data: TrainingSet,
    candidates: Sequence[Candidate],
    stopping: EarlyStopping | None = None,
    **options,
) -> list[FitResult]:
    """Like ``fit_each``, but wait for all candidates and return the results in input order."""
    results = dict(fit_each(data, candidates, stopping, **options))
    return [results[idx] for idx in range(len(candidates))]


def _build_fit_result(
    data: TrainingSet, state: _CandidateState, keep_models: bool
) -> FitResult:
    best_round = state.best_round
    models = [
        BoostedModel(
            data.features, data.bins, booster.base, tuple(booster.trees[:best_round])
        )
        for booster in state.boosters
        if keep_models
    ]
    params = state.boosters[0].params
    return FitResult(
        params, models, best_round, state.curve("valid"), state.curve("train")
    )
