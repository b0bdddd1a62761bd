"""Bundles of sparse features, grouped by the rows where they have non-default values.

Most customers have no events in a short window, so each of that window's features puts them in one
default bin. Those rows can be skipped: their sum is the node total minus the sum of the other rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# A feature joins a bundle if the extra rows scanned are at most this fraction of all rows.
_BUNDLE_TOLERANCE = 1 / 12
# Selecting a bundle's active rows costs as much as a full scan of this many features.
_BUNDLE_OVERHEAD = 2


class FeatureBundle(NamedTuple):
    """A group of features and a bitmap of the rows where any is outside its default (``usual``) bin.

    :param codes: for each feature, its default bin followed by the bins of the active rows
    """

    features: np.ndarray
    usual: np.ndarray
    active: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(
        cls,
        codes: np.ndarray,
        default_bins: np.ndarray,
        features: np.ndarray,
        active_mask: np.ndarray,
    ) -> FeatureBundle:
        active_codes = codes[features].take(
            np.flatnonzero(np.unpackbits(active_mask)), axis=1
        )
        return cls(
            features,
            default_bins[features],
            active_mask,
            np.hstack([default_bins[features, None], active_codes]),
        )

    def columns(self) -> np.ndarray:
        """Return each row's column index in ``codes``."""
        is_active = np.unpackbits(self.active).view(bool)
        columns = np.zeros(len(is_active), np.min_scalar_type(len(is_active)))
        columns[np.flatnonzero(is_active)] = np.arange(
            1, self.codes.shape[1], dtype=columns.dtype
        )
        return columns


class BundledCodes:
    """A compressed feature-by-row bin matrix that omits the default bins implied by the bundles.

    Every pass transfers all bin codes to a Python worker, which is slower than summing sparse ones.
    """

    def __init__(self, codes: np.ndarray, bundles: Sequence[FeatureBundle]) -> None:
        self.bundles = bundles
        self.owner, self.place = np.full((2, len(codes)), -1)
        for bundle_id, bundle in enumerate(bundles):
            self.owner[bundle.features] = bundle_id
            self.place[bundle.features] = np.arange(len(bundle.features))
        self.dense = codes[self.owner < 0]
        self.place[self.owner < 0] = np.arange(len(self.dense))

    def __len__(self) -> int:
        return len(self.owner)

    def __getitem__(self, features: np.ndarray) -> np.ndarray:
        bundle_ids = self.owner[features]
        positions = self.place[features]
        num_rows = self.dense.shape[1]
        result = np.empty((len(features), num_rows), np.uint8)
        result[bundle_ids < 0] = self.dense[positions[bundle_ids < 0]]
        for bundle_id in set(bundle_ids[bundle_ids >= 0].tolist()):
            bundle = self.bundles[bundle_id]
            in_bundle = bundle_ids == bundle_id
            result[in_bundle] = bundle.codes[positions[in_bundle]].take(
                bundle.columns()[:num_rows], axis=1
            )
        return result


def visited_row_fraction(codes: np.ndarray | BundledCodes) -> float:
    """Return the average fraction of rows scanned per feature."""
    if isinstance(codes, np.ndarray):
        return 1.0
    num_stored = codes.dense.size + sum(bundle.codes.size for bundle in codes.bundles)
    return num_stored / (len(codes) * codes.dense.shape[1])


def bin_entries(
    codes: np.ndarray | BundledCodes,
    rows: np.ndarray,
    origins: np.ndarray,
    amounts: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(feature, histogram indices, amounts to add)`` for the given rows.

    A row's histogram index is its base offset in ``origins`` plus its bin. Among consecutive rows
    with the same offset, those in a bundle's default bins are pre-aggregated into a single entry.
    """
    is_dense = isinstance(codes, np.ndarray)
    dense_features = (
        enumerate(codes)
        if is_dense
        else zip(np.flatnonzero(codes.owner < 0), codes.dense)
    )
    for feature, feature_codes in dense_features:
        yield feature, origins + feature_codes.take(rows, mode="clip"), amounts
    if is_dense or not len(rows):
        return
    group_starts = np.flatnonzero(np.diff(origins, prepend=-1))
    for bundle in codes.bundles:
        columns = bundle.columns().take(rows)
        active_idx = np.flatnonzero(columns > 0)
        default_amounts = np.add.reduceat(
            np.where(columns > 0, 0, amounts), group_starts
        )
        bundle_amounts = np.concatenate([amounts.take(active_idx), default_amounts])
        bundle_offsets = origins.take(np.concatenate([active_idx, group_starts]))
        columns = np.concatenate(
            [columns.take(active_idx), np.zeros_like(group_starts)]
        )
        for feature, feature_codes in zip(bundle.features, bundle.codes):
            yield feature, bundle_offsets + feature_codes.take(
                columns, mode="clip"
            ), bundle_amounts


def find_sparse_bundles(codes: np.ndarray) -> tuple[FeatureBundle, ...]:
    """Greedily find disjoint feature bundles that reduce the cost of scanning a bin matrix."""
    num_rows = codes.shape[1]
    default_bins = np.array(
        [np.bincount(feature_codes).argmax() for feature_codes in codes], np.uint8
    )
    non_default = np.packbits(codes != default_bins[:, None], axis=1)
    non_default_counts = np.bitwise_count(non_default).sum(axis=1, dtype=int)
    active_masks = np.zeros_like(non_default)
    bundle_ids = np.empty(len(codes), int)
    (bundle_sizes, active_counts), num_bundles = np.zeros((2, len(codes)), int), 0
    for feature in np.argsort(-non_default_counts, kind="stable"):
        union_counts = np.bitwise_count(
            active_masks[: num_bundles + 1] | non_default[feature]
        ).sum(axis=1, dtype=int)
        costs = union_counts + bundle_sizes[: num_bundles + 1] * (
            union_counts - active_counts[: num_bundles + 1]
        )
        costs[num_bundles] += int(_BUNDLE_TOLERANCE * num_rows)
        bundle_ids[feature] = best = costs.argmin()
        active_masks[best] |= non_default[feature]
        bundle_sizes[best] += 1
        active_counts[best], num_bundles = union_counts[best], max(
            num_bundles, best + 1
        )
    return tuple(
        FeatureBundle.of(
            codes,
            default_bins,
            np.flatnonzero(bundle_ids == bundle_id),
            active_masks[bundle_id].copy(),
        )
        for bundle_id in np.flatnonzero(
            bundle_sizes * (num_rows - active_counts) > _BUNDLE_OVERHEAD * num_rows
        )
    )
