"""Task-local multiplication of sparse term counts by dense vectors.

These products make random accesses into a matrix that is too large for the CPU cache. The matrix
is therefore stored as narrow column panels, which are processed one at a time.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from riskloom.llm.arrays import sizes_to_offsets, run_offsets

_PANEL_COLUMNS = 40
# Terms that occur in more than this fraction of rows use dense matrix multiplication.
_DENSITY_THRESHOLD = 1 / 24
_VECTOR_BATCH_SIZE = 1600


def to_panels(matrix: np.ndarray) -> np.ndarray:
    """Split a matrix into equal-width column panels, zero-padding the last one."""
    num_rows, num_columns = matrix.shape
    num_panels = -(-num_columns // _PANEL_COLUMNS)
    width = -(-num_columns // max(1, num_panels))
    panels = np.zeros((num_panels, num_rows, width), np.float32)
    for i, panel in enumerate(panels):
        block = matrix[:, i * width : (i + 1) * width]
        panel[:, : block.shape[1]] = block
    return panels


def from_panels(panels: np.ndarray, num_columns: int) -> np.ndarray:
    """Reassemble a matrix with ``num_columns`` columns. The inverse of :func:`to_panels`."""
    return panels.transpose(1, 0, 2).reshape(panels.shape[1], -1)[:, :num_columns]


class _IndexLists:
    """Concatenated lists of row indices, bucketed by length so they can be summed in batches."""

    def __init__(self, indices: np.ndarray, sizes: np.ndarray, width: int) -> None:
        order = np.argsort(sizes)
        offsets = sizes_to_offsets(sizes)[order]
        sizes = sizes[order]
        self._places = np.empty_like(order)
        self._places[order] = np.arange(len(order))
        self._sums = np.zeros((len(order), width), np.float32)
        scratch = np.empty((sizes.max(initial=_VECTOR_BATCH_SIZE), width), np.float32)
        self._steps = []
        for low, high in pairwise(run_offsets(sizes).tolist()):
            if size := int(sizes[low]):
                bucket = indices.take(offsets[low:high] + np.arange(size)[:, None])
                ones = np.ones(size, np.float32)
                batch_size = max(1, _VECTOR_BATCH_SIZE // size)
                for start in range(0, high - low, batch_size):
                    rows = bucket[:, start : start + batch_size].ravel()
                    gathered = scratch[: len(rows)]
                    sums = self._sums[low:high][start : start + batch_size]
                    self._steps.append(
                        (rows, gathered, ones, gathered.reshape(size, -1), sums.ravel())
                    )

    def sums(self, panel: np.ndarray) -> np.ndarray:
        """Return the sum of the panel rows indexed by each list."""
        for rows, gathered, ones, gathered_view, sums in self._steps:
            # Indices are always in range; "clip" mode lets NumPy write to ``out`` without buffering.
            panel.take(rows, axis=0, out=gathered, mode="clip")
            ones.dot(gathered_view, out=sums)
        return self._sums.take(self._places, axis=0)


def add_gram_product(
    accumulator: np.ndarray, terms: np.ndarray, weights: np.ndarray, panels: np.ndarray
) -> None:
    """Add ``A.T @ diag(weights) @ A @ matrix`` to ``accumulator`` in place.

    Both ``accumulator`` and the matrix (``panels``) use the panel layout.

    :param terms: the term ids counted by each row of ``A``, padded with the matrix's row count
    """
    (_, num_terms, width), flat_terms = panels.shape, terms.ravel().astype(np.intp)
    counts = np.bincount(flat_terms, minlength=num_terms)[:num_terms]
    is_frequent = counts > _DENSITY_THRESHOLD * len(terms)
    frequent_terms = np.flatnonzero(is_frequent)
    positions = np.flatnonzero(np.append(is_frequent, False).take(flat_terms))
    dense_idx = (
        positions // terms.shape[1] * len(frequent_terms)
        + (is_frequent.cumsum() - 1)[flat_terms[positions]]
    )
    dense = np.zeros((len(terms), len(frequent_terms)), np.float32)
    np.add.at(dense.ravel(), dense_idx, np.float32(1))

    positions = np.flatnonzero(np.append(~is_frequent, False).take(flat_terms))
    row_idx = positions // terms.shape[1]
    by_row = _IndexLists(
        flat_terms[positions], np.bincount(row_idx, minlength=len(terms)), width
    )
    by_term = _IndexLists(
        row_idx[terms.take(positions).argsort(kind="stable")],
        counts * ~is_frequent,
        width,
    )
    for panel, sums in zip(panels, accumulator):
        vectors = dense @ panel[frequent_terms]
        vectors += by_row.sums(panel)
        vectors *= weights[:, None]
        sums += by_term.sums(vectors)
        sums[frequent_terms] += dense.T @ vectors
