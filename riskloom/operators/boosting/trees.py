"""Representation of fitted trees and routing of rows to their leaves."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Leaf values are quantised to multiples of 1 / MARGIN_UNITS in log-odds. Margins therefore sum
# exactly and have few enough distinct values to compute an exact AUC from counts after every tree.
MARGIN_UNITS = 8192

# (feature, bin, missing_right): rows above the bin go right; missing values go right if the flag is set.
SplitRule = tuple[int, int, bool]
# The split at index s, stored as (leaf, rule), moves that leaf's right-branch rows to new leaf s + 1.
Splits = tuple[tuple[int, SplitRule], ...]


class Tree(NamedTuple):
    """A fitted tree with one value per leaf, in margin units."""

    splits: Splits
    values: tuple[int, ...]


class LeafRouter:
    """Routes a batch of binned rows to tree leaves.

    Recent results are cached because trees often share split rules and similar models share whole trees.
    """

    REMEMBERED = 2048

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self._known: dict[SplitRule | Splits, np.ndarray] = {}

    def margins(self, trees: Iterable[Tree]) -> np.ndarray:
        """Return the sum of leaf values for each row."""
        total = np.zeros(self.codes.shape[1], np.int32)
        for splits, values in trees:
            total += np.array(values, np.int32).take(self.leaves(splits))
        return total

    def leaves(self, splits: Splits) -> np.ndarray:
        """Return the leaf index for each row."""
        if (cached := self._known.get(splits)) is not None:
            return cached
        if len(self._known) > self.REMEMBERED:
            self._known.clear()
        membership = np.ones((len(splits) + 1, self.codes.shape[1]), bool)
        leaf_masks = list(membership)
        for right_mask, (leaf_idx, rule) in zip(leaf_masks[1:], splits):
            np.logical_and(leaf_masks[leaf_idx], self._goes_right(rule), right_mask)
            leaf_masks[leaf_idx] ^= right_mask
        leaf_indices = np.arange(len(membership), dtype=np.uint8)[:, None]
        return self._known.setdefault(
            splits, (membership.view(np.uint8) * leaf_indices).max(axis=0)
        )

    def _goes_right(self, rule: SplitRule) -> np.ndarray:
        if (cached := self._known.get(rule)) is not None:
            return cached
        feature, threshold, missing_right = rule
        codes = self.codes[feature]
        return self._known.setdefault(
            rule, (codes > threshold) | ((codes == 0) & missing_right)
        )


def margin_to_probability(margins: np.ndarray) -> np.ndarray:
    """Convert margins to positive-class probabilities using the sigmoid function."""
    return 1 / (1 + np.exp(np.minimum(-margins / MARGIN_UNITS, 700)))
