"""Exact evaluation metrics computed from margin counts that can be merged across blocks."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from riskloom.operators.boosting.trees import MARGIN_UNITS

# Merging rewrites all the counts, so buffer up to this many chunks first.
MAX_CHUNKS = 16


class EvalMetrics(NamedTuple):
    """A model's evaluation metrics on a set of rows. Undefined metrics are NaN."""

    rows: int
    correct: int
    log_loss: float
    auc: float


@dataclass(frozen=True)
class MarginCounts:
    """Row counts by margin and label.

    Each chunk in ``pieces`` holds sorted keys, ``2 * margin + label``, and their counts. Margins are
    integers in a narrow range, so the structure stays small regardless of the row count.
    """

    pieces: tuple[tuple[np.ndarray, np.ndarray], ...]

    @classmethod
    def of(cls, keys: np.ndarray) -> MarginCounts:
        unique_keys, counts = np.unique(keys, return_counts=True)
        return cls(((unique_keys, counts.astype(np.min_scalar_type(len(keys)))),))

    def __add__(self, other: MarginCounts) -> MarginCounts:
        combined = MarginCounts(self.pieces + other.pieces)
        return (
            combined
            if len(combined.pieces) <= MAX_CHUNKS
            else MarginCounts((combined._merged(),))
        )

    def _merged(self) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = map(np.concatenate, zip(*self.pieces))
        order = keys.argsort(kind="stable")
        keys = keys[order]
        starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
        return keys[starts], np.add.reduceat(counts[order], starts, dtype=np.int64)

    def scores(self) -> EvalMetrics:
        keys, counts = self._merged()
        margins = keys >> 1
        is_positive = (keys & 1).astype(bool)
        positives = counts.astype(float) * is_positive
        negatives = counts - positives
        # At equal margins, negatives sort just before positives. Tied pairs count as half in the AUC.
        ties = (positives[1:] * negatives[:-1]) @ (margins[1:] == margins[:-1])
        u_statistic = positives @ negatives.cumsum() - ties / 2
        wrong_class_logits = np.where(is_positive, -margins, margins) / MARGIN_UNITS
        losses = np.maximum(wrong_class_logits, 0) + np.log1p(
            np.exp(-np.abs(wrong_class_logits))
        )
        num_rows = int(counts.sum())
        num_pairs = positives.sum() * negatives.sum()
        return EvalMetrics(
            num_rows,
            correct=int(counts[(margins > 0) == is_positive].sum()),
            log_loss=float(counts @ losses / num_rows) if num_rows else np.nan,
            auc=float(u_statistic / num_pairs) if num_pairs else np.nan,
        )
