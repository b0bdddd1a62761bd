"""Latent semantic analysis using a distributed randomised SVD of hashed TF-IDF rows.

Follows Halko, Martinsson and Tropp (2011). The rows stay partitioned. Each pass computes
``A.T @ A @ basis`` against a broadcast basis, and only that terms-by-rank product is aggregated and
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.panels import add_gram_product, from_panels, to_panels
from riskloom.llm.texts import flatten_bytes

# Number of hash buckets for terms. Limits a rank-256 basis to 17 MB.
NUM_TERMS = 1 << 14
# Sparse row schema: distinct terms and their frequencies, optionally damped by the caller.
TERM_ROW_SCHEMA = "terms ARRAY<SMALLINT>, frequencies ARRAY<FLOAT>"
ROWS_PER_TASK = 4096
# Bags per task for each basis column, so that a task's input outweighs the partial product it emits.
_BAGS_PER_COLUMN = 768
_OVERSAMPLING = 10
_NUM_SLICES = 16


def inverse_frequencies(counts: DataFrame, rows: int | None = None) -> np.ndarray:
    """Compute the smoothed IDF of each term from partial document frequencies (``term``, ``n``).

    If ``rows`` is omitted, the row count is read from the sentinel term ``NUM_TERMS``.
    """
    totals = counts.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    doc_freq = np.zeros(NUM_TERMS + 1)
    doc_freq[totals["term"].to_numpy()] = totals["n"].to_numpy()
    rows = doc_freq[NUM_TERMS] if rows is None else rows
    return np.log1p((rows + 1) / (doc_freq[:NUM_TERMS] + 1)).astype(np.float32)


def count_terms(
    row_idx: np.ndarray, term: np.ndarray, n_rows: int, power: float = 1.0
) -> pa.RecordBatch:
    """Count (row, term) pairs into ``TERM_ROW_SCHEMA`` rows, raising each count to ``power``."""
    keys, counts = np.unique(row_idx * NUM_TERMS + term, return_counts=True)
    offsets = np.searchsorted(keys, np.arange(n_rows + 1) * NUM_TERMS).astype(np.int32)
    values = (keys % NUM_TERMS).astype(np.int16), counts.astype(np.float32) ** power
    columns = [pa.ListArray.from_arrays(offsets, array) for array in values]
    return pa.record_batch(columns, ["terms", "frequencies"])


def sparse_rows(rows: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the terms and frequencies of each ``TERM_ROW_SCHEMA`` row."""
    for terms, frequencies in zip(rows["terms"], rows["frequencies"]):
        yield terms.values.to_numpy(), frequencies.values.to_numpy()


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit L2 norm, leaving zero vectors unchanged."""
    norms = np.sqrt(np.einsum("...i,...i", vectors, vectors))
    return vectors / np.maximum(norms, np.float32(1e-12))[..., None]


class TermBags(NamedTuple):
    """A large set of short bag-of-words rows that share the same ``weight``.

    :param rows: has a ``terms`` column of fixed-length, sorted 16-bit term ids. Rows are padded
        with ``NUM_TERMS`` and contain any other term at most twice.
    """

    rows: DataFrame
    n_rows: int
    weight: float


def _accumulate_row_gram(
    total: np.ndarray, rows: pa.RecordBatch, idf: np.ndarray, basis: np.ndarray
) -> None:
    for (terms, counts), weight in zip(sparse_rows(rows), rows["weight"].to_pylist()):
        row = weight * l2_normalize(counts * idf[terms])
        total[terms] += np.outer(row, row @ basis[terms])


def get_bag_terms(bags: pa.RecordBatch) -> np.ndarray:
    """Return the term ids of a batch as a 2-D array with one row per bag."""
    return flatten_bytes(bags["terms"])[0].view(np.int16).reshape(len(bags), -1)


def _accumulate_bag_gram(
    total: np.ndarray, bags: pa.RecordBatch, idf: np.ndarray, basis: np.ndarray
) -> None:
    """Add the bags' Gram product to ``total``.

    The IDF is only used for the bag norms; the caller applies it to the basis and result panels.
    """
    terms = get_bag_terms(bags)
    squared_idf = np.pad(idf * idf, (0, 1)).take(terms)
    cross_terms = np.einsum(
        "ij,ij->i", squared_idf[:, 1:], terms[:, 1:] == terms[:, :-1]
    )
    weights = 1 / (squared_idf.sum(axis=1) + 2 * cross_terms)
    add_gram_product(total, terms, weights, basis)


def _gram_product(
    rows: DataFrame, idf: np.ndarray, basis: np.ndarray, accumulate: Callable
) -> np.ndarray:
    """Compute ``A.T @ A @ basis`` for the TF-IDF matrix ``A``, calling ``accumulate`` per batch."""
    broadcast_basis = rows.sparkSession.sparkContext.broadcast(basis)

    def multiply_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros_like(broadcast_basis.value)
        for batch in filter(len, batches):
            accumulate(product, batch, idf, broadcast_basis.value)
        for slice_idx, values in enumerate(product.reshape(_NUM_SLICES, -1)):
            yield pa.record_batch({"slab": [slice_idx], "cells": [values.tobytes()]})

    def sum_partials(partials: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(cells.as_buffer(), np.float32) for cells in partials["cells"]
        )
        return pa.table({"slab": partials["slab"][:1], "cells": [total.tobytes()]})

    schema = "slab BIGINT, cells BINARY"
    slices = (
        rows.mapInArrow(multiply_partition, schema)
        .groupBy("slab")
        .applyInArrow(sum_partials, schema)
        .toArrow()
    )
    broadcast_basis.destroy()
    total = np.zeros((_NUM_SLICES, basis.size // _NUM_SLICES), np.float32)
    for slice_idx, cells in zip(slices["slab"].to_pylist(), slices["cells"]):
        total[slice_idx] = np.frombuffer(cells.as_buffer(), np.float32)
    return total.reshape(basis.shape)


def _whitening_matrix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the transform that orthonormalises columns with Gram matrix ``left.T @ right``.

    Components are ordered by descending eigenvalue, and negligible ones are dropped.
    """
    slice_pairs = zip(np.split(left, _NUM_SLICES), np.split(right, _NUM_SLICES))
    gram = sum(
        left_slice.T.astype(np.float64) @ right_slice
        for left_slice, right_slice in slice_pairs
    )
    eigenvalues, eigenvectors = np.linalg.eigh((gram + gram.T) / 2)
    retained_idx = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues.max(initial=0))[::-1]
    return (eigenvectors[:, retained_idx] / np.sqrt(eigenvalues[retained_idx])).astype(
        np.float32
    )


def randomised_svd(
    rows: DataFrame,
    n_rows: int,
    idf: np.ndarray,
    rank: int,
    passes: int = 2,
    seed: int = 0,
    bags: TermBags | None = None,
) -> np.ndarray:
    """Return the top right singular vectors as columns, zero-padded beyond the matrix's rank.

    :param rows: ``TERM_ROW_SCHEMA`` plus ``weight``; scanned once per pass, so materialise it first
    :param passes: number of passes over the data; each one after the first is a power iteration
    :param bags: additional rows of the same matrix, also scanned once per pass
    """
    rows = rows.coalesce(max(2, -(-n_rows // ROWS_PER_TASK)))
    basis = np.random.default_rng(seed).standard_normal(
        (NUM_TERMS, rank + _OVERSAMPLING), np.float32
    )
    for _ in range(passes):
        product = _gram_product(rows, idf, basis, _accumulate_row_gram)
        if bags and bags.n_rows:
            num_partitions = max(
                2, -(-bags.n_rows // (_BAGS_PER_COLUMN * (rank + _OVERSAMPLING)))
            )
            panels = to_panels(idf[:, None] * basis)
            panels = _gram_product(
                bags.rows.coalesce(num_partitions), idf, panels, _accumulate_bag_gram
            )
            panels *= bags.weight**2 * idf[:, None]
            product += from_panels(panels, basis.shape[1])
        # This equals (Q.T @ A).T, where Q is an orthonormal basis of A @ basis.
        basis = product @ _whitening_matrix(basis, product)
        basis = basis @ _whitening_matrix(basis, basis)
    pad_width = max(0, rank - basis.shape[1])
    return np.pad(basis[:, :rank], ((0, 0), (0, pad_width)))
