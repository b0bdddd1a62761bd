"""Task-local Hamming distance search among fingerprints that share a bucket key.

Short runs of one key are compared pairwise in a vectorised scan. Long runs avoid the all-pairs
comparison. If their fingerprints collided by chance, they are re-bucketed on more of their bits; if
they really are similar, a breadth-first search is used, which skips fingerprints already visited.
Both are exact: the edges give the same connected components as the full set of near-duplicate
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from riskloom.llm.arrays import run_offsets, segment_ids_and_positions

# Up to about this run length, pairwise comparison is cheaper than sorting the rows again.
SHORT_RUN = 1024


def find_near_duplicate_edges(
    keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield (2, n) edge arrays that connect all near-duplicate rows with the same key.

    :param keys: bucket keys; equal keys must be contiguous
    :param fingerprints: unsigned 64-bit fingerprints
    """
    bounds = run_offsets(keys)
    starts, sizes = bounds[:-1], np.diff(bounds)
    is_short = (sizes > 1) & (sizes <= SHORT_RUN)
    is_long = sizes > SHORT_RUN
    yield from _scan_pairs_by_offset(
        fingerprints, starts[is_short], sizes[is_short], max_distance
    )
    for start, size in zip(starts[is_long], sizes[is_long]):
        run = fingerprints[start : start + size]
        sub_keys, rows = _partition_by_bit_subsets(run, max_distance)
        if 4 * np.square(np.diff(run_offsets(sub_keys))).sum() < size**2:
            yield from (
                start + rows[pairs]
                for pairs in find_near_duplicate_edges(
                    sub_keys, run[rows], max_distance
                )
            )
        else:
            yield start + _build_spanning_forest(run, max_distance)


def _scan_pairs_by_offset(
    fingerprints: np.ndarray, starts: np.ndarray, sizes: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield the near-duplicate pairs of many runs at once, comparing rows at increasing offsets.

    Each run wraps around by repeating its first half, so only offsets up to half its length are
    needed. Runs are pruned as the offset grows past that limit.
    """
    run_ids, positions = segment_ids_and_positions(sizes + sizes // 2)
    rows = starts[run_ids] + positions % sizes[run_ids]
    max_offsets = sizes // 2
    min_offset = 1
    while len(rows):
        values = fingerprints[rows]
        for offset in range(min_offset, min(2 * min_offset, max_offsets.max() + 1)):
            matches = np.flatnonzero(
                np.bitwise_count(values[offset:] ^ values[:-offset]) <= max_distance
            )
            if len(matches := matches[run_ids[matches] == run_ids[matches + offset]]):
                yield np.stack([rows[matches], rows[matches + offset]])
        min_offset *= 2
        is_active = max_offsets[run_ids] >= min_offset
        run_ids = run_ids[is_active]
        rows = rows[is_active]


def _partition_by_bit_subsets(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bucket each row by ``max_distance + 1`` bit subsets, returning the keys and row indices.

    The subsets partition the varying bits, so by the pigeonhole principle two near-duplicates agree
    on every bit of at least one subset.
    """
    varying_mask = int(np.bitwise_or.reduce(fingerprints ^ fingerprints[0]))
    n_subsets = max_distance + 1
    bits = [1 << bit for bit in range(64) if varying_mask >> bit & 1]
    keys = fingerprints & np.array(
        [[sum(bits[i::n_subsets])] for i in range(n_subsets)], np.uint64
    )
    rows = keys.argsort(axis=1)
    return np.take_along_axis(keys, rows, axis=1).ravel(), rows.ravel()


def _build_spanning_forest(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    """Return a breadth-first spanning forest of the near-duplicate graph as (row, parent) edges."""
    rows = np.arange(len(fingerprints))
    parents = rows.copy()
    unvisited = rows
    values = fingerprints
    queue = []
    for head in rows:
        if not len(unvisited):
            break
        if head == len(queue):
            queue.append(unvisited[0])
            unvisited, values = unvisited[1:], values[1:]
        is_near = np.bitwise_count(values ^ fingerprints[queue[head]]) <= max_distance
        if is_near.any():
            parents[unvisited[is_near]] = queue[head]
            queue += unvisited[is_near].tolist()
            unvisited = unvisited[~is_near]
            values = values[~is_near]
    return np.stack([rows, parents])[:, parents != rows]
