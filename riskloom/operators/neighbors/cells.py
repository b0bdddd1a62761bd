"""K-d tree partitioning of the vector space into cells with roughly equal row counts."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.randomness import random_uniform
from riskloom.functions.vectors import to_matrix
from riskloom.session import ship_package

# Maximum number of principal axes to split on.
MAX_AXES = 16
# The splits are sent to every task and take 9 bytes per cell: 72 MiB at this depth.
MAX_DEPTH = 23
# Maximum number of tree levels fitted from one sample, and rows sampled per resulting cell.
LEVELS_PER_SAMPLE = 10
SAMPLE_ROWS_PER_CELL = 16


def _compute_kd_splits(
    points: np.ndarray, levels: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's split axis and value, using the median of its highest-variance axis."""
    split_axes = np.zeros(2**levels, np.int8)
    split_values = np.zeros(2**levels)
    points_by_node = {1: points}
    for node in range(1, 2**levels):
        node_points = points_by_node.pop(node)
        if len(node_points):
            split_axes[node] = node_points.var(axis=0).argmax()
            split_values[node] = np.median(node_points[:, split_axes[node]])
        is_right = node_points[:, split_axes[node]] > split_values[node]
        points_by_node[2 * node], points_by_node[2 * node + 1] = (
            node_points[~is_right],
            node_points[is_right],
        )
    return split_axes, split_values


@dataclass(frozen=True)
class Cells:
    """A complete k-d tree over the principal axes of a sample. Each leaf is a cell.

    The axes are orthonormal, so a projected distance never exceeds the true distance. Nodes use
    binary heap indexing: the root is 1, and node n has children 2n and 2n + 1.
    """

    centre: np.ndarray
    axes: np.ndarray
    cut_axis: np.ndarray
    cut_value: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, levels: int) -> Cells:
        """Fit a tree that splits the sample roughly evenly into ``2 ** levels`` cells."""
        centre = sample.mean(axis=0)
        centred = sample - centre
        axes = np.linalg.eigh(centred.T @ centred)[1][:, -MAX_AXES:]
        return cls(centre, axes, *_compute_kd_splits(centred @ axes, levels))

    def __len__(self) -> int:
        return len(self.cut_axis)

    @property
    def dimensions(self) -> int:
        return len(self.centre)

    def containing(self, vectors: np.ndarray) -> np.ndarray:
        """Return the id of the cell that contains each vector."""
        points = (vectors - self.centre) @ self.axes
        rows = np.arange(len(vectors))
        nodes = np.ones(len(vectors), np.intp)
        for _ in range(len(self).bit_length() - 1):
            nodes = 2 * nodes + (
                points[rows, self.cut_axis[nodes]] > self.cut_value[nodes]
            )
        return nodes - len(self)

    def column(self, vector_col: str) -> Column:
        """Return a column of cell ids by applying ``containing`` as an Arrow UDF."""

        @F.arrow_udf("long")
        def assign_cell(vectors: pa.Array) -> pa.Array:
            return pa.array(self.containing(to_matrix(vectors, self.dimensions)))

        return assign_cell(vector_col)

    def within(
        self, vectors: np.ndarray, radii: np.ndarray, max_ranges: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sorted (row, first, last) cell ranges covering all cells within each row's radius.

        Each row gets at most ``max_ranges`` ranges. If that limit allows, each range is a single
        cell within the radius; otherwise the row's traversal stops early and returns whole subtrees.
        """
        centred = vectors - self.centre
        points = centred @ self.axes
        # Add a tolerance for rounding error in the projection so that no boundary cell is missed.
        squared_radii = (radii + 1e-9 * (radii + np.abs(centred).sum(axis=1))) ** 2
        rows = np.arange(len(vectors))
        nodes = np.ones(len(vectors), np.intp)
        squared_offsets = np.zeros(points.shape)
        subtree_ranges = []
        for height in range(len(self).bit_length() - 1, 0, -1):
            axis = self.cut_axis[nodes]
            offset = points[rows, axis] - self.cut_value[nodes]
            near_child = 2 * nodes + (offset > 0)
            far_squared_offsets = squared_offsets.copy()
            far_squared_offsets[np.arange(len(rows)), axis] = offset**2
            visit_far = far_squared_offsets.sum(axis=1) <= squared_radii[rows]
            stop_early = (np.bincount(rows, 1 + visit_far) > max_ranges)[rows]
            subtree_ranges.append(
                (
                    rows[stop_early],
                    nodes[stop_early] << height,
                    (nodes[stop_early] + 1 << height) - 1,
                )
            )
            visit_far &= ~stop_early
            rows = np.concatenate([rows[~stop_early], rows[visit_far]])
            nodes = np.concatenate([near_child[~stop_early], near_child[visit_far] ^ 1])
            squared_offsets = np.concatenate(
                [squared_offsets[~stop_early], far_squared_offsets[visit_far]]
            )
        rows, first, last = map(
            np.concatenate, zip(*subtree_ranges, (rows, nodes, nodes))
        )
        order = np.lexsort((first, rows))
        return rows[order], first[order] - len(self), last[order] - len(self)


def fit_kd_tree(
    points_df: DataFrame, num_rows: int, dimensions: int, depth: int
) -> Cells:
    """Fit a tree with ``2 ** depth`` cells to ``num_rows`` rows of ``id`` and ``vector``.

    The axes and top levels are fitted on the driver from a small sample. Deeper levels are fitted
    on the executors, independently for each cell.
    """

    def sample_vectors(levels: int) -> DataFrame:
        fraction = SAMPLE_ROWS_PER_CELL * 2**levels / num_rows
        return points_df.filter(random_uniform(0, "id") < fraction).select("vector")

    ship_package(points_df.sparkSession)
    depth, fitted_depth = min(depth, MAX_DEPTH), min(depth, LEVELS_PER_SAMPLE)
    initial_sample = to_matrix(
        sample_vectors(fitted_depth).toArrow()["vector"], dimensions
    )
    tree = Cells.fit(
        initial_sample if len(initial_sample) else np.zeros((1, dimensions)),
        fitted_depth,
    )
    while fitted_depth < depth:
        levels = min(depth - fitted_depth, LEVELS_PER_SAMPLE)
        fitted_depth += levels
        tree = _extend_tree(tree, sample_vectors(fitted_depth), levels)
    return tree


def _extend_tree(tree: Cells, sample_df: DataFrame, levels: int) -> Cells:
    def fit_subtree(cell_rows: pa.Table) -> pa.Table:
        points = (
            to_matrix(cell_rows["vector"], tree.dimensions) - tree.centre
        ) @ tree.axes
        split_axes, split_values = _compute_kd_splits(points, levels)
        return pa.table(
            {
                "cell": cell_rows["cell"][:1],
                "cut_axis": [split_axes],
                "cut_value": [split_values],
            }
        )

    by_cell = sample_df.withColumn("cell", tree.column("vector")).groupBy("cell")
    schema = "cell BIGINT, cut_axis ARRAY<TINYINT>, cut_value ARRAY<DOUBLE>"
    subtrees = by_cell.applyInArrow(fit_subtree, schema).toArrow()

    def merge_splits(field_name: str) -> np.ndarray:
        """Append the subtree splits in heap order, concatenating each level across all subtrees."""
        tree_splits = getattr(tree, field_name)
        subtree_splits = np.zeros((len(tree), 2**levels), tree_splits.dtype)
        subtree_splits[subtrees["cell"].to_numpy()] = to_matrix(
            subtrees[field_name], 2**levels
        )
        return np.concatenate(
            [
                tree_splits,
                *(subtree_splits[:, 2**n : 2 * 2**n].ravel() for n in range(levels)),
            ]
        )

    return replace(
        tree, cut_axis=merge_splits("cut_axis"), cut_value=merge_splits("cut_value")
    )
