"""Split finding and leaf value computation from gradient histograms.

Uses histogram subtraction: only the sibling with the smaller hessian is computed from the data,
and the other's histogram is derived by subtracting it from the parent's.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from operator import attrgetter
from typing import NamedTuple

import numpy as np

from riskloom.operators.boosting.blocks import GRADIENT_SCALE, Path, encode_condition
from riskloom.operators.boosting.params import TreeParams
from riskloom.operators.boosting.trees import MARGIN_UNITS, SplitRule, Splits, Tree

# Minimum hessian per leaf, and maximum absolute Newton step before the learning rate is applied.
MIN_HESSIAN = 1e-3
MAX_STEP = 10.0
# Approximate number of bins evaluated per batch during split finding.
_BIN_BATCH_SIZE = 30_000


@dataclass(slots=True)
class Node:
    """A node of an in-progress tree, with heap indexing: node n has children 2n and 2n + 1.

    :param step: number of completed trees when the gradient and hessian sums were computed
    :param children: child nodes of the best split; empty if not yet evaluated or no split exists
    """

    number: int
    path: Path
    gradient: float = 0.0
    hessian: float = 0.0
    step: int = -1
    examined: bool = False
    rows: int = 0
    histogram: np.ndarray | None = None
    gain: float = 0.0
    rule: SplitRule | None = None
    children: tuple[Node, ...] = ()


class HistogramQuery(NamedTuple):
    """A request for a node's histogram. If ``parent`` is set, the sibling's is derived by subtraction."""

    draft: TreeBuilder
    step: int
    node: Node
    parent: Node | None = None


class TreeBuilder:
    """Grows a tree leaf-wise (best-first) from the splits evaluated so far.

    The builder requests histograms for new leaves. The tree is complete when no queries remain.
    """

    def __init__(self, number: int, params: TreeParams) -> None:
        self.number = number
        self.params = params
        self._root = Node(1, ())
        self._leaves = [self._root]
        self._splits: Splits = ()
        self._unexplored: list[Node] = []

    def questions(self, step: int) -> list[HistogramQuery]:
        """Return the histogram queries for a pass that runs after ``step`` completed trees."""
        if not self._root.examined:
            return [HistogramQuery(self, step, self._root)]
        queries = []
        for parent in self._unexplored:
            left, right = parent.children
            if parent.step == step:
                smaller_child = left if left.hessian <= right.hessian else right
                queries.append(HistogramQuery(self, step, smaller_child, parent))
            else:
                queries += HistogramQuery(self, step, left), HistogramQuery(
                    self, step, right
                )
        if queries or self.number > step:
            return queries
        return [
            HistogramQuery(self, step, leaf)
            for leaf in self._leaves
            if leaf.step < step
        ]

    def regrow(self) -> None:
        """Rebuild the tree, up to ``num_leaves`` leaves, after more nodes have been evaluated."""
        max_leaves = self.params.num_leaves
        root = self._root
        leaves, splits, unexplored = [root], [], []
        heap = [(-root.gain, 1, 0)] if root.children else []
        while heap and len(leaves) < max_leaves:
            leaf_idx = heapq.heappop(heap)[2]
            parent = leaves[leaf_idx]
            leaves[leaf_idx], right = parent.children
            leaves.append(right)
            splits.append((leaf_idx, parent.rule))
            # Once a split reaches the leaf limit, its children cannot be split further.
            can_split = (
                len(leaves) < max_leaves and len(right.path) != self.params.max_depth
            )
            if can_split and not right.examined:
                unexplored.append(parent)
            for child_idx in (leaf_idx, len(splits)):
                if (child := leaves[child_idx]).children:
                    heapq.heappush(heap, (-child.gain, child.number, child_idx))
        self._leaves, self._splits, self._unexplored = leaves, tuple(splits), unexplored

    def finish(self) -> tuple[Tree, list[Path]]:
        """Return the completed tree and the path to each of its leaves."""
        values = tuple(leaf_value(leaf, self.params) for leaf in self._leaves)
        return Tree(self._splits, values), [leaf.path for leaf in self._leaves]

    @property
    def is_growing(self) -> bool:
        return bool(self._unexplored) or not self._root.examined


def leaf_value(leaf: Node, params: TreeParams) -> int:
    """Return the leaf's regularised Newton step, in margin units."""
    shrunk_grad = math.copysign(
        max(abs(leaf.gradient) / GRADIENT_SCALE - params.reg_alpha, 0), leaf.gradient
    )
    step = -shrunk_grad / max(
        leaf.hessian / GRADIENT_SCALE + params.reg_lambda, MIN_HESSIAN
    )
    return round(
        max(-MAX_STEP, min(step, MAX_STEP)) * params.learning_rate * MARGIN_UNITS
    )


@lru_cache(256)
def _sample_feature_mask(
    seed: int, tree_number: int, share: float, widths: tuple[int, ...]
) -> np.ndarray:
    """Return a boolean mask over bins that selects the features sampled for one tree."""
    permutation = np.random.default_rng([seed, tree_number]).permutation(len(widths))
    return np.repeat(permutation < max(1, round(len(widths) * share)), widths)


@lru_cache(8)
def _build_split_rules(widths: tuple[int, ...]) -> tuple[np.ndarray, list[SplitRule]]:
    """Return each feature's bin offset and the per-bin split rules (missing left, then missing right)."""
    cuts = [
        (feature, bin_idx)
        for feature, width in enumerate(widths)
        for bin_idx in range(width)
    ]
    return np.cumsum(widths) - widths, [
        (*cut, missing_right) for missing_right in (False, True) for cut in cuts
    ]


def update_node_statistics(
    queries: Sequence[HistogramQuery],
    histograms: np.ndarray,
    row_counts: np.ndarray,
    widths: tuple[int, ...],
) -> None:
    """Update the statistics of queried nodes and their siblings, and find splits for growing trees.

    :param histograms: gradient and hessian sums with shape (queries, 2, bins), cumulative within
        each feature; ``widths`` gives the number of bins per feature
    """
    candidates, totals = [], histograms[:, :, widths[0] - 1].tolist()
    for query, histogram, row_count, total in zip(
        queries, histograms, row_counts.tolist(), totals
    ):
        builder, step, node, parent = query
        (node.gradient, node.hessian), node.step = total, step
        if builder.is_growing:
            candidates.append((builder, node, histogram, row_count))
        if parent is not None:
            sibling = parent.children[node is parent.children[0]]
            candidates.append(
                (
                    builder,
                    sibling,
                    parent.histogram - histogram,
                    parent.rows - row_count,
                )
            )
            parent.histogram = None
    for _, node, _, row_count in candidates:
        node.examined, node.rows = True, row_count
    candidates = [
        c for c in candidates if c[3] >= max(2, 2 * c[0].params.min_child_samples)
    ]
    batch_size = max(1, _BIN_BATCH_SIZE // sum(widths))
    for start in range(0, len(candidates), batch_size):
        builders, nodes, batch_histograms, _ = zip(
            *candidates[start : start + batch_size]
        )
        _find_best_splits(builders, nodes, batch_histograms, widths)


def _find_best_splits(
    builders: Sequence[TreeBuilder],
    nodes: Sequence[Node],
    histograms: Sequence[np.ndarray],
    widths: tuple[int, ...],
) -> None:
    bin_offsets, rules = _build_split_rules(widths)
    get_params = attrgetter(
        "params.reg_alpha", "params.reg_lambda", "params.min_child_samples"
    )
    reg_alpha, reg_lambda, min_child_samples = np.array(
        list(map(get_params, builders))
    ).T[:, :, None]

    def compute_leaf_gain(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        """Return the loss reduction at the optimal leaf value, up to a constant factor."""
        leaf_gain = np.abs(gradient)
        if reg_alpha.any():
            leaf_gain -= reg_alpha * GRADIENT_SCALE
            leaf_gain *= leaf_gain > 0
        leaf_gain *= leaf_gain
        leaf_gain /= hessian + (reg_lambda * GRADIENT_SCALE + 1e-12)
        return leaf_gain

    left = np.stack(histograms, axis=1, dtype=float, casting="unsafe")
    total = left[:, :, widths[0] - 1, None]
    if (missing := left[:, :, bin_offsets]).any():
        left = np.concatenate([left, left - np.repeat(missing, widths, axis=2)], axis=2)
    right = total - left
    min_child_hessian = (
        total[1] * min_child_samples / [[node.rows] for node in nodes] * (1 - 1e-9)
    )
    valid_mask = np.minimum(left[1], right[1]) >= np.maximum(
        min_child_hessian, MIN_HESSIAN * GRADIENT_SCALE
    )
    for node_mask, builder in zip(
        valid_mask.reshape(len(nodes), -1, len(rules) // 2), builders
    ):
        if (feature_fraction := builder.params.colsample_bytree) < 1:
            node_mask &= _sample_feature_mask(
                builder.params.seed, builder.number, feature_fraction, widths
            )
    split_scores = compute_leaf_gain(*left)
    split_scores += compute_leaf_gain(*right)
    split_scores *= valid_mask
    node_idx = np.arange(len(nodes))
    best_idx = split_scores.argmax(axis=1)
    gains = split_scores[node_idx, best_idx] - compute_leaf_gain(*total).ravel() * (
        1 + 1e-12
    )
    best_sums = zip(
        left[:, node_idx, best_idx].T.tolist(), right[:, node_idx, best_idx].T.tolist()
    )
    for node, histogram, gain, rule_idx, child_sums in zip(
        nodes, histograms, gains.tolist(), best_idx, best_sums
    ):
        if gain > 0:
            node.gain, node.rule, node.histogram = gain, rules[rule_idx], histogram
            left_condition = encode_condition(node.rule)
            node.children = (
                Node(
                    2 * node.number,
                    (*node.path, left_condition),
                    *child_sums[0],
                    node.step,
                ),
                Node(
                    2 * node.number + 1,
                    (*node.path, left_condition + 1),
                    *child_sums[1],
                    node.step,
                ),
            )
