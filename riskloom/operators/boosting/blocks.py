"""Per-task statistics over a block of rows, computed for a group of models at once.

All statistics are integers, so the totals and the fitted trees are deterministic regardless of
partitioning, task completion order or retries.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache, lru_cache, reduce
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from riskloom.operators.boosting.bundles import (
    FeatureBundle,
    BundledCodes,
    bin_entries,
    visited_row_fraction,
)
from riskloom.operators.boosting.params import TreeParams
from riskloom.operators.boosting.trees import (
    MARGIN_UNITS,
    SplitRule,
    margin_to_probability,
)

BLOCK_ROWS = 32_768
# Fixed-point scale for summing gradients and hessians. It resolves a probability of 1e-6 to one
# percent, and 64-bit gradient sums cannot overflow for up to MAX_ROWS rows.
GRADIENT_SCALE = 2**26
MAX_ROWS = 2**37 - 1
# Beyond this margin, the quantized gradient and hessian are constant.
SATURATION_MARGIN = 19 * MARGIN_UNITS
# Nodes are processed in batches of about this many (node, row) pairs.
_PAIR_BATCH_SIZE = 2**18
# Nodes with at least this many rows in a block are aggregated separately, two features at a time.
_LARGE_NODE_ROWS = 1200
_NO_FOLD = -(2**15)

# The encoded split conditions that a row must satisfy to reach a node.
Path = tuple[int, ...]


def encode_condition(rule: SplitRule) -> int:
    """Encode the left branch of ``rule`` as an integer. Add 1 for the right branch."""
    feature, threshold, missing_right = rule
    return feature << 10 | threshold << 2 | missing_right << 1


_ALWAYS_TRUE = encode_condition((0, 255, False))


class LeafPaths(NamedTuple):
    """A fitted tree flattened into concatenated leaf paths, path lengths and leaf values."""

    conditions: np.ndarray
    depths: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, paths: Sequence[Path], values: Sequence[int] = ()) -> LeafPaths:
        fields = chain.from_iterable(paths), map(len, paths), values
        return cls(*(np.fromiter(field, np.int32) for field in fields))


class PassRequest(NamedTuple):
    """The statistics that one model requests from the next pass.

    :param new_trees: fitted trees not yet applied to the stored margins
    :param step: the number of fitted trees, used to seed row subsampling
    :param paths: the nodes that need histograms
    :param tallies: the requested scores, each a subset (``valid`` or ``train``) and a tree count;
        the last tree counted must be in ``new_trees``
    """

    params: TreeParams
    held_out: int | None
    new_trees: Sequence[LeafPaths]
    step: int
    paths: Sequence[Path]
    tallies: Sequence[tuple[str, int]]


class TreeUpdates(NamedTuple):
    """New trees for several models: model IDs, leaves, and each tree's model index and leaf count."""

    models: np.ndarray
    leaves: LeafPaths
    owners: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, trees_by_model: Mapping[int, Sequence[LeafPaths]]) -> TreeUpdates:
        trees = list(chain.from_iterable(trees_by_model.values()))
        return cls(
            np.fromiter(trees_by_model, int),
            LeafPaths(*map(np.concatenate, zip(LeafPaths.of(()), *trees))),
            np.arange(len(trees_by_model)).repeat(
                [len(model_trees) for model_trees in trees_by_model.values()]
            ),
            np.array([len(tree.values) for tree in trees], int),
        )


@lru_cache(4096)
def _sample_multiplier(seed: int, step: int) -> int:
    return int(np.random.SeedSequence([seed, step]).generate_state(1)[0]) | 1


class RequestBatch(NamedTuple):
    """The requests of a group of models, packed into arrays.

    :param askers: for each node, the requesting model's index, its held-out fold, and the hash
        multiplier and inclusive upper bound it uses to subsample rows by key
    """

    new_trees: TreeUpdates
    nodes: LeafPaths
    askers: np.ndarray

    @classmethod
    def of(cls, requests: Mapping[int, PassRequest]) -> RequestBatch:
        paths, node_specs = [], []
        for model_idx, (params, held_out, _, step, model_paths, _) in enumerate(
            requests.values()
        ):
            fold = _NO_FOLD if held_out is None else held_out
            sampling = _sample_multiplier(params.seed, step), int(
                params.subsample * (2**32 - 1)
            )
            paths += model_paths
            node_specs += [(model_idx, fold, *sampling)] * len(model_paths)
        new_trees = TreeUpdates.of(
            {model_id: request.new_trees for model_id, request in requests.items()}
        )
        return cls(
            new_trees,
            LeafPaths.of(paths),
            np.array(node_specs, np.int64).reshape(-1, 4),
        )

    def answer_bytes(self, num_bins: int) -> int:
        """Return the size of the requested histograms in bytes."""
        return 16 * len(self.askers) * num_bins


@dataclass(frozen=True)
class NodeHistograms:
    """The result of a ``RequestBatch``: histograms and a row count for each node."""

    histograms: np.ndarray
    rows: np.ndarray

    def __add__(self, other: NodeHistograms) -> NodeHistograms:
        return NodeHistograms(
            self.histograms + other.histograms, self.rows + other.rows
        )

    def accumulated(self, widths: Sequence[int]) -> NodeHistograms:
        """Return per-feature cumulative histograms. Each feature's bins must sum to the node total."""
        cumulative = self.histograms.cumsum(axis=2)
        cumulative -= cumulative[:, :, widths[0] - 1, None] * np.repeat(
            np.arange(len(widths)), widths
        )
        return replace(self, histograms=cumulative)


@cache
def _gradient_table() -> np.ndarray:
    """Build a log-loss lookup table of ``gradient + 1j * hessian`` for each ``2 * margin + label``."""
    p = margin_to_probability(np.arange(-SATURATION_MARGIN, SATURATION_MARGIN + 1))[
        :, None
    ]
    hessian = np.maximum(np.rint(p * (1 - p) * GRADIENT_SCALE), 1)
    return (np.rint((p - [0, 1]) * GRADIENT_SCALE) + 1j * hessian).ravel()


class Block(NamedTuple):
    """Up to ``BLOCK_ROWS`` binned rows. ``keys`` are hashes of the row IDs."""

    codes: np.ndarray | BundledCodes
    labels: np.ndarray
    folds: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(
        cls, codes: np.ndarray, labels: pa.Array, folds: pa.Array, keys: pa.Array
    ) -> Block:
        downcast = labels.to_numpy().astype(np.int8), folds.to_numpy().astype(np.int16)
        return cls(codes, *downcast, keys.to_numpy().astype(np.uint32))

    @classmethod
    def from_bytes(cls, *buffers: bytes) -> Block:
        codes, labels, *rest = map(
            np.frombuffer, buffers, (np.uint8, np.int8, np.int16, np.uint32)
        )
        return cls(codes.reshape(-1, len(labels)), labels, *rest)

    def tested(self, nodes: LeafPaths) -> tuple[np.ndarray, np.ndarray]:
        """Return a row bitmap per distinct condition, and each node's path as bitmap indices.

        A node's rows are the bitwise AND of the bitmaps on its path. Padding bits are undefined.
        """
        conditions = np.append(nodes.conditions, _ALWAYS_TRUE)
        rules, rule_idx = np.unique(conditions >> 1, return_inverse=True)
        bitmap_idx = rule_idx + len(rules) * (conditions & 1)
        on_path = np.arange(nodes.depths.max(initial=1)) < nodes.depths[:, None]
        paths = np.full(on_path.shape, bitmap_idx[-1])
        paths[on_path] = bitmap_idx[:-1]
        goes_right = np.empty((len(rules), -(-len(self.labels) // 8)), np.uint8)
        features, feature_idx = np.unique(rules >> 9, return_inverse=True)
        codes = self.codes[features]
        thresholds = (rules[:, None] >> 1).astype(np.uint8)
        for batch in self.batches(len(rules)):
            goes_right[batch] = np.packbits(
                codes[feature_idx[batch]] > thresholds[batch], axis=1
            )
        missing_right = np.flatnonzero(rules & 1)
        nullable_features, nullable_idx = np.unique(
            feature_idx[missing_right], return_inverse=True
        )
        goes_right[missing_right] |= np.packbits(codes[nullable_features] == 0, axis=1)[
            nullable_idx
        ]
        return np.vstack([~goes_right, goes_right]), paths

    def batches(self, count: int) -> Iterator[slice]:
        """Split ``count`` items, each needing one value per row, into bounded-size slices."""
        batch_size = _PAIR_BATCH_SIZE // len(self.labels)
        return (
            slice(start, start + batch_size) for start in range(0, count, batch_size)
        )

    def leaf_values(self, updates: TreeUpdates) -> Iterator[np.ndarray]:
        """Yield each row's leaf value, one array per tree."""
        bitmaps, paths = self.tested(updates.leaves)
        leaf_offsets = np.cumsum(updates.sizes) - updates.sizes
        num_rows = len(self.labels)
        for batch in self.batches(len(leaf_offsets)):
            leaf_counts = updates.sizes[batch]
            is_leaf = (
                np.arange(1 << int(leaf_counts.max() - 1).bit_length())
                < leaf_counts[:, None]
            )
            leaf_masks = np.zeros((*is_leaf.shape, bitmaps.shape[1]), np.uint8)
            batch_paths = paths[leaf_offsets[batch.start] :][: leaf_counts.sum()]
            leaf_masks[is_leaf] = reduce(
                np.bitwise_and, (bitmaps[level] for level in batch_paths.T)
            )
            # Build leaf indices from the top bit down: a bit is set for rows in the upper half.
            leaf_idx = np.zeros((len(leaf_counts), num_rows), np.uint8)
            while half := leaf_masks.shape[1] // 2:
                lower = leaf_masks[:, :half]
                upper = leaf_masks[:, half:]
                leaf_idx += leaf_idx
                leaf_idx += np.unpackbits(
                    np.bitwise_or.reduce(upper, axis=1), axis=1, count=num_rows
                )
                leaf_masks = lower | upper
            for offset, tree_leaf_idx in zip(leaf_offsets[batch].tolist(), leaf_idx):
                yield updates.leaves.values[offset:].take(tree_leaf_idx, mode="clip")

    def trained_on(self, held_out: int, multiplier: int, max_hash: int) -> np.ndarray:
        """Return a bitmap of the subsampled rows outside the held-out fold."""
        is_train = self.folds != held_out
        if max_hash < 2**32 - 1:
            is_train &= self.keys * np.uint32(multiplier) <= max_hash
        return np.packbits(is_train)


class _FeaturePairs:
    """Sums gradients into joint histograms of feature pairs, halving the number of row scans.

    Bundled features are paired within their bundle and scan only its active rows.
    """

    def __init__(
        self,
        codes: np.ndarray | BundledCodes,
        widths: Sequence[int],
        bundles: Sequence[FeatureBundle],
    ) -> None:
        self.side = max(widths)
        self.is_bin = np.arange(self.side) < np.array(widths)[:, None]
        self.sparse = []
        is_dense = np.ones(len(codes), bool)
        for bundle in bundles:
            pairs, is_dense[bundle.features] = self._paired(bundle.codes), False
            self.sparse.append((bundle.features, bundle.usual, bundle.columns(), pairs))
        self.dense = np.flatnonzero(is_dense)
        self.dense_pairs = self._paired(codes[self.dense] if bundles else codes)

    def sums(self, rows: np.ndarray, gradients: np.ndarray) -> np.ndarray:
        """Compute per-feature histograms for each row of ``gradients``."""
        histograms = np.empty((len(gradients), *self.is_bin.shape), complex)
        dense_histograms = self._singles(self.dense_pairs, rows, gradients)
        histograms[:, self.dense] = dense_histograms[:, : len(self.dense)]
        totals = gradients.sum(axis=1, keepdims=True) if self.sparse else None
        for features, default_bins, row_to_column, pairs in self.sparse:
            columns = row_to_column.take(rows, mode="clip")
            active_idx = np.flatnonzero(columns > 0)
            columns = columns.take(active_idx)
            active_grads = gradients.take(active_idx, axis=1)
            histograms[:, features] = self._singles(pairs, columns, active_grads)[
                :, : len(features)
            ]
            histograms[:, features, default_bins] += totals - active_grads.sum(
                axis=1, keepdims=True
            )
        return histograms.reshape(len(gradients), -1).compress(
            self.is_bin.ravel(), axis=1
        )

    def _paired(self, codes: np.ndarray) -> np.ndarray:
        pairs = codes[::2] * np.uint16(self.side)
        pairs[: len(codes) // 2] += codes[1::2]
        return pairs

    def _singles(
        self, pairs: np.ndarray, rows: np.ndarray, gradients: np.ndarray
    ) -> np.ndarray:
        joint = np.zeros((len(gradients), len(pairs), self.side**2), complex)
        by_model = list(zip(joint, gradients))
        for pair_idx, codes in enumerate(pairs):
            bins = codes.take(rows, mode="clip").astype(np.intp)
            for model_joint, model_grads in by_model:
                np.add.at(model_joint[pair_idx], bins, model_grads)
        joint = joint.reshape(len(gradients), len(pairs), self.side, self.side)
        marginals = np.stack([joint.sum(axis=3), joint.sum(axis=2)], axis=2)
        return marginals.reshape(len(gradients), -1, self.side)


class Tile(NamedTuple):
    """A block of rows with its stored margins per model. Margins default to zero for other models.

    :param padding: filler bytes that reduce the transfer latency of small tiles
    """

    block: Block
    margins: Mapping[int, np.ndarray]
    bundles: Sequence[FeatureBundle] = ()
    padding: bytes = b""

    def margins_after(self, updates: TreeUpdates) -> np.ndarray:
        """Return the margins after applying ``updates``, with one row per model."""
        margins = np.empty((len(updates.models), len(self.block.labels)), np.int32)
        for model_margins, model_id in zip(margins, updates.models.tolist()):
            model_margins[:] = self.margins.get(model_id, 0)
        for model_idx, values in zip(
            updates.owners.tolist(), self.block.leaf_values(updates)
        ):
            margins[model_idx] += values
        return margins

    def tally_keys(self, model_id: int, request: PassRequest) -> Iterator[np.ndarray]:
        """Yield ``2 * margin + label`` for each tally's rows. Tree counts must be non-decreasing."""
        block = self.block
        margins = self.margins.get(model_id, 0)
        tree_outputs = block.leaf_values(TreeUpdates.of({model_id: request.new_trees}))
        is_valid = block.folds == request.held_out
        num_applied = request.step - len(request.new_trees)
        rows_by_subset = {
            "valid": np.flatnonzero(is_valid),
            "train": np.flatnonzero(~is_valid),
        }
        for subset, num_trees in request.tallies:
            margins = sum(islice(tree_outputs, num_trees - num_applied), margins)
            num_applied = num_trees
            yield (2 * margins + block.labels).take(rows_by_subset[subset])

    def measure(self, order: RequestBatch, widths: Sequence[int]) -> NodeHistograms:
        """Compute this block's partial histograms, with the bins of all features concatenated."""
        block = self.block
        num_rows = len(self.block.labels)
        num_bins = sum(widths)
        lookup_idx = self.margins_after(order.new_trees).clip(
            -SATURATION_MARGIN, SATURATION_MARGIN
        )
        lookup_idx += lookup_idx
        lookup_idx += block.labels + np.int32(2 * SATURATION_MARGIN)
        bitmaps, paths = block.tested(order.nodes)
        node_masks = reduce(np.bitwise_and, (bitmaps[level] for level in paths.T))
        get_train_mask = cache(block.trained_on)
        for mask, sampling in zip(node_masks, order.askers[:, 1:].tolist()):
            mask &= get_train_mask(*sampling)
        row_counts = np.bitwise_count(node_masks).sum(axis=1, dtype=np.int64)
        model_idx = order.askers[:, 0]
        sums = np.zeros((len(node_masks), num_bins), complex)

        # Joint histograms are only worthwhile when the scanned rows outnumber the joint bins.
        scanned_rows = row_counts * visited_row_fraction(block.codes)
        is_large = (row_counts >= _LARGE_NODE_ROWS) & (scanned_rows >= max(widths) ** 2)
        pairs = (
            _FeaturePairs(block.codes, widths, self.bundles) if is_large.any() else None
        )
        # Models with similar hyperparameters grow similar trees, so many nodes have identical rows.
        nodes_by_mask = defaultdict(list)
        for node in np.flatnonzero(is_large):
            nodes_by_mask[node_masks[node].tobytes()].append(node)
        for nodes in nodes_by_mask.values():
            rows = np.flatnonzero(np.unpackbits(node_masks[nodes[0]]).view(bool))
            for batch in block.batches(len(nodes)):
                batch_lookup_idx = lookup_idx[model_idx[nodes[batch]]].take(
                    rows, axis=1, mode="clip"
                )
                sums[nodes[batch]] = pairs.sums(
                    rows, _gradient_table().take(batch_lookup_idx)
                )

        small_nodes = np.flatnonzero(~is_large)
        flat_sums = sums.ravel()
        offsets = np.cumsum(widths) - widths
        batch_size = _PAIR_BATCH_SIZE // max(
            -(-num_rows // 8), row_counts[small_nodes].max(initial=1)
        )
        for nodes in (
            np.split(small_nodes, range(batch_size, len(small_nodes), batch_size))
            if len(small_nodes)
            else ()
        ):
            sizes = row_counts[nodes]
            rows = np.flatnonzero(np.unpackbits(node_masks[nodes]).view(bool))
            rows -= (np.arange(len(nodes)) * 8 * node_masks.shape[1]).repeat(sizes)
            batch_lookup_idx = lookup_idx.take(
                (model_idx[nodes] * num_rows).repeat(sizes) + rows
            )
            gradients = _gradient_table().take(batch_lookup_idx)
            node_offsets = (nodes * num_bins).repeat(sizes)
            for feature, bin_idx, amounts in bin_entries(
                block.codes, rows, node_offsets, gradients
            ):
                np.add.at(flat_sums[offsets[feature] :], bin_idx, amounts)
        histograms = np.stack(
            [sums.real, sums.imag], axis=1, dtype=np.int64, casting="unsafe"
        )
        return NodeHistograms(histograms, row_counts)
