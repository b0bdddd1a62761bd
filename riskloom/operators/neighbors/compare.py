"""Task-local nearest-neighbour search between one block and the queries routed to it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from riskloom.functions.vectors import to_list_array, to_matrix

# Number of queries and reference rows compared at a time, sized to fit in the CPU cache.
QUERY_BATCH_SIZE = 256
TILE_ROWS = 2048
# If more than this fraction of a tile's pairs pass, bounds are tightened before collecting pairs.
MAX_CANDIDATE_FRACTION = 1 / 32
# Squared norms between this limit and its reciprocal neither overflow nor underflow in float32.
FLOAT32_SAFE_LIMIT = 1e24


def batch_slices(size: int, batch_size: int = QUERY_BATCH_SIZE) -> Iterator[slice]:
    return (slice(start, start + batch_size) for start in range(0, size, batch_size))


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within consecutive runs of the given lengths."""
    return np.arange(lengths.sum()) - np.repeat(lengths.cumsum() - lengths, lengths)


def drop_excess_duplicates(block: pa.Table, dimensions: int, k: int) -> pa.Table:
    """Keep the ``k`` lowest ids per (vector, fold); further duplicates cannot be neighbours."""
    block = block.sort_by("id")
    fold_codes = block["fold"].combine_chunks().dictionary_encode("encode").indices
    dedup_keys = np.column_stack([to_matrix(block["vector"], dimensions), fold_codes])
    group_ids = np.unique(dedup_keys, axis=0, return_inverse=True)[1].ravel()
    return block.take(
        group_ids.argsort(kind="stable")[
            positions_within_runs(np.bincount(group_ids)) < k
        ]
    )


def find_nearest_in_block(
    query_vectors: np.ndarray,
    exclusion_keys: pa.Table,
    bounds: np.ndarray,
    block: pa.Table,
    k: int,
) -> tuple[pa.ListArray, np.ndarray]:
    """Return up to ``k`` nearest rows within each query's distance bound, and the updated bounds.

    :param exclusion_keys: query columns; a row that matches the query on any of them is excluded
    """
    block = block.sort_by("id")
    reference_vectors = to_matrix(block["vector"], query_vectors.shape[1])
    key_pairs = [
        (exclusion_keys[name].to_numpy(), block[name].to_numpy())
        for name in exclusion_keys.column_names
    ]
    query_idx, reference_idx = _find_candidate_pairs(
        query_vectors, bounds, reference_vectors, key_pairs, k
    )
    # Sum one dimension at a time so a pair's distance is identical in every block and ties are exact.
    squared_distances = np.zeros(len(query_idx))
    for query_coords, reference_coords in zip(
        np.ascontiguousarray(query_vectors.T), np.ascontiguousarray(reference_vectors.T)
    ):
        squared_distances += (
            query_coords.take(query_idx) - reference_coords.take(reference_idx)
        ) ** 2
    distances = np.sqrt(squared_distances)

    order = np.lexsort((distances, query_idx))
    ranks = positions_within_runs(np.bincount(query_idx, minlength=len(query_vectors)))
    order = order[(ranks < k) & (distances[order] <= bounds[query_idx[order]])]
    query_idx, reference_idx, distances = (
        query_idx[order],
        reference_idx[order],
        distances[order],
    )
    lengths = np.bincount(query_idx, minlength=len(query_vectors))
    updated_bounds = bounds.copy()
    updated_bounds[lengths == k] = distances[lengths.cumsum()[lengths == k] - 1]
    neighbor_arrays = [
        block[name].combine_chunks().take(reference_idx) for name in ("id", "label")
    ]
    field_names = ["distance", "neighbor_id", "neighbor_label"]
    return (
        to_list_array(
            pa.StructArray.from_arrays([distances, *neighbor_arrays], field_names),
            lengths,
        ),
        updated_bounds,
    )


def merge_neighbor_lists(
    neighbor_lists: pa.ListArray, list_query_idx: np.ndarray, num_queries: int, k: int
) -> pa.ListArray:
    """Merge neighbour lists by query index, keeping up to ``k`` nearest rows for each query."""
    query_idx = np.repeat(list_query_idx, neighbor_lists.value_lengths())
    candidates = pa.Table.from_struct_array(neighbor_lists.flatten()).append_column(
        "row", [query_idx]
    )
    ranked = candidates.sort_by(
        [(key, "ascending") for key in ("row", "distance", "neighbor_id")]
    )
    lengths = np.bincount(query_idx, minlength=num_queries)
    nearest = ranked.drop_columns("row").filter(positions_within_runs(lengths) < k)
    neighbor_arrays = [column.combine_chunks() for column in nearest.columns]
    return to_list_array(
        pa.StructArray.from_arrays(neighbor_arrays, nearest.column_names),
        lengths.clip(max=k),
    )


def _find_candidate_pairs(
    query_vectors: np.ndarray,
    bounds: np.ndarray,
    reference_vectors: np.ndarray,
    key_pairs: list[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted (query, reference) index pairs that may be among the ``k`` nearest.

    A matrix product estimates all distances quickly, and the filter allows for its rounding error.
    Bounds are checked in float32 first, falling back to float64 if too many candidates remain.
    """
    if len(reference_vectors) == 0:
        return np.empty(0, np.intp), np.empty(0, np.intp)
    # With an extra column, the product equals the squared distance minus the query's squared norm.
    left, right = (
        np.pad(vectors - reference_vectors[0], [(0, 0), (0, 1)])
        for vectors in (query_vectors, reference_vectors)
    )
    query_sq_norms, right[:, -1] = (left**2).sum(axis=1), (right**2).sum(axis=1)
    left *= -2
    left[:, -1] = 1
    thresholds = bounds**2 - query_sq_norms
    scales = query_sq_norms + right[:, -1].max()
    precision_levels = [(right, 1e-12)]
    if (
        np.isfinite(bounds).any()
        and 1 / FLOAT32_SAFE_LIMIT < scales.min() <= scales.max() < FLOAT32_SAFE_LIMIT
    ):
        rel_error = 4 * (right.shape[1] + 2) * float(np.finfo(np.float32).eps)
        precision_levels.insert(0, (right.astype(np.float32), rel_error))
    pairs = []
    for batch in batch_slices(len(query_vectors)):
        batch_key_pairs = [
            (query_keys[batch], reference_keys)
            for query_keys, reference_keys in key_pairs
        ]
        for right_matrix, rel_error in precision_levels:
            batch_pairs = _filter_by_estimated_distance(
                left[batch],
                right_matrix,
                thresholds[batch],
                rel_error * scales[batch],
                batch_key_pairs,
                k,
            )
            if batch_pairs is not None:
                break
        pairs.append(batch_pairs + batch.start * len(reference_vectors))
    return np.divmod(np.concatenate(pairs), len(reference_vectors))


def _filter_by_estimated_distance(
    left: np.ndarray,
    right: np.ndarray,
    thresholds: np.ndarray,
    tolerances: np.ndarray,
    key_pairs: list[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> np.ndarray | None:
    """Return the flat indices of the candidate entries in ``left @ right.T``.

    An entry is a candidate if it may be within its row's threshold and among that row's ``k``
    smallest. Returns ``None`` if ``right`` is float32 and that precision leaves too many candidates.
    """
    left = left.astype(right.dtype)
    thresholds = thresholds + tolerances
    is_float32 = right.dtype == np.float32
    max_pairs = 2 * k * len(left)
    tile_results = []
    for tile in batch_slices(len(right), TILE_ROWS):
        estimates = left @ right[tile].T
        is_candidate = estimates <= thresholds.astype(right.dtype)[:, None]
        max_tile_pairs = max(max_pairs, MAX_CANDIDATE_FRACTION * is_candidate.size)
        if np.count_nonzero(is_candidate) > max_tile_pairs:
            for query_keys, reference_keys in key_pairs:
                is_candidate &= query_keys[:, None] != reference_keys[tile]
            kth_estimates = np.partition(
                np.where(is_candidate, estimates, np.inf), k - 1, axis=1
            )[:, k - 1]
            thresholds = np.minimum(thresholds, kth_estimates + tolerances)
            is_candidate &= estimates <= thresholds.astype(right.dtype)[:, None]
            if is_float32 and np.count_nonzero(is_candidate) > max_tile_pairs:
                return None
        rows, columns = np.divmod(np.flatnonzero(is_candidate), is_candidate.shape[1])
        for query_keys, reference_keys in key_pairs:
            keys_differ = query_keys[rows] != reference_keys[tile][columns]
            rows = rows[keys_differ]
            columns = columns[keys_differ]
        tile_results.append((rows, columns + tile.start, estimates[rows, columns]))
    rows, columns, estimates = map(np.concatenate, zip(*tile_results))
    if len(rows) > max_pairs:
        kth_idx = np.lexsort((estimates, rows))[
            positions_within_runs(np.bincount(rows)) == k - 1
        ]
        thresholds[rows[kth_idx]] = estimates[kth_idx] + tolerances[rows[kth_idx]]
    pairs = (rows * len(right) + columns)[estimates <= thresholds[rows]]
    return None if is_float32 and len(pairs) > max_pairs else np.sort(pairs)
