"""Hyperparameters for gradient-boosted trees."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Literal, NamedTuple


@dataclass(frozen=True)
class TreeParams:
    """Training hyperparameters for a single model.

    :param tree_limit: maximum number of trees
    :param num_leaves: maximum number of leaves per tree; the highest-gain splits are chosen first
    :param max_depth: maximum tree depth; ``None`` for no limit
    :param reg_alpha: L1 penalty on leaf values
    :param reg_lambda: L2 penalty on leaf values
    :param min_child_samples: minimum number of rows in each child of a split, estimated from the
        child's fraction of the node's hessian
    :param subsample: fraction of rows sampled for each boosting round
    :param colsample_bytree: fraction of features sampled for each tree
    :param overlap: maximum number of trees built concurrently; 1 is standard boosting. Higher
        values complete a tree in almost every pass, but choose its upper splits from gradients that
        are a few trees stale. This costs some accuracy, especially for deep trees.
    """

    learning_rate: float = 0.1
    tree_limit: int = 100
    num_leaves: int = 31
    max_depth: int | None = None
    reg_alpha: float = 0.0
    reg_lambda: float = 0.0
    min_child_samples: int = 20
    subsample: float = 1.0
    colsample_bytree: float = 1.0
    seed: int = 2020
    overlap: int = 1

    def __post_init__(self) -> None:
        checks = {
            "learning_rate": 0 < self.learning_rate <= 1,
            "tree_limit": 1 <= self.tree_limit <= 10_000,
            "num_leaves": 2 <= self.num_leaves <= 256,
            "max_depth": self.max_depth is None or self.max_depth >= 1,
            "reg_alpha": self.reg_alpha >= 0,
            "reg_lambda": self.reg_lambda >= 0,
            "min_child_samples": self.min_child_samples >= 0,
            "subsample": 0 < self.subsample <= 1,
            "colsample_bytree": 0 < self.colsample_bytree <= 1,
            "seed": self.seed >= 0,
            "overlap": self.overlap >= 1,
        }
        if invalid := [
            f"{name}={getattr(self, name)}"
            for name, is_valid in checks.items()
            if not is_valid
        ]:
            raise ValueError(f"out of range: {', '.join(invalid)}")

    def effective(self) -> TreeParams:
        """Return equivalent parameters with ``num_leaves`` capped at what ``max_depth`` allows."""
        if self.max_depth is None:
            return self
        return replace(self, num_leaves=min(self.num_leaves, 2**self.max_depth))


class EarlyStopping(NamedTuple):
    """Stop training when the validation ``metric`` has not improved for ``patience`` consecutive rounds."""

    metric: Literal["auc", "log_loss"]
    patience: int


AUC_STOPPING = EarlyStopping("auc", 50)
LOSS_STOPPING = EarlyStopping("log_loss", 20)
