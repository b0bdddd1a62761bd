"""Tests for near-duplicate edges between fingerprints sharing a key, against brute force."""

import numpy as np
import pytest

from riskloom.llm import hamming
from riskloom.llm.components import union_edges


def flip_random_bits(
    centres: np.ndarray, max_flips: int, rng: np.random.Generator
) -> np.ndarray:
    """Return each centre with up to ``max_flips`` random bits flipped."""
    bits = np.uint64(1) << rng.integers(0, 64, (max_flips, len(centres)), np.uint64)
    return centres ^ np.bitwise_xor.reduce(bits)


def find_linked_pairs(
    keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    return np.hstack(
        [
            np.empty((2, 0), int),
            *hamming.find_near_duplicate_edges(keys, fingerprints, max_distance),
        ]
    )


@pytest.fixture
def comparisons(monkeypatch) -> list[int]:
    """Record the number of Hamming distances computed by each ``np.bitwise_count`` call."""
    sizes, count_bits = [], np.bitwise_count

    def spy_bitwise_count(values: np.ndarray) -> np.ndarray:
        sizes.append(values.size)
        return count_bits(values)

    monkeypatch.setattr(np, "bitwise_count", spy_bitwise_count)
    return sizes


@pytest.mark.parametrize("short_run", [2, 40, hamming.SHORT_RUN])
@pytest.mark.parametrize("max_distance", [0, 1, 4, 9])
@pytest.mark.parametrize("families", [1, 30, 600])
def test_connected_components_match_brute_force(
    monkeypatch, short_run, max_distance, families
):
    monkeypatch.setattr(hamming, "SHORT_RUN", short_run)
    rng = np.random.default_rng(families)
    keys = np.repeat(np.arange(4), [1, 1200, 2, 90])
    centres = rng.integers(0, 2**64, (4, families), np.uint64)
    fingerprints = flip_random_bits(
        centres[keys, rng.integers(0, families, len(keys))], 3, rng
    )
    fingerprints[2::5] = flip_random_bits(fingerprints[1:-1:5], max_distance, rng)
    is_near = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    expected = union_edges(
        np.arange(len(keys)), *np.nonzero(is_near & (keys[:, None] == keys))
    )
    actual = union_edges(
        np.arange(len(keys)), *find_linked_pairs(keys, fingerprints, max_distance)
    )
    assert actual.tolist() == expected.tolist() and 1 < len(set(actual)) < len(keys)


def test_random_key_collisions_avoid_all_pairs_comparison(comparisons):
    rng = np.random.default_rng(0)
    fingerprints = rng.integers(0, 2**44, 50_000, np.uint64)
    fingerprints[-1] = fingerprints[0] ^ np.uint64(0b1111)
    pairs = find_linked_pairs(np.zeros(len(fingerprints), int), fingerprints, 4)
    assert {0, len(fingerprints) - 1} in map(set, pairs.T.tolist())
    assert sum(comparisons) < len(fingerprints) ** 2 / 2 / 40


def test_dense_cluster_yields_one_edge_per_near_duplicate(comparisons):
    fingerprints = np.unique(
        flip_random_bits(np.zeros(60_000, np.uint64), 3, np.random.default_rng(0))
    )
    assert find_linked_pairs(
        np.zeros(len(fingerprints), int), fingerprints, 4
    ).shape == (2, len(fingerprints) - 1)
    assert sum(comparisons) < 10 * len(fingerprints)


def test_handles_empty_input():
    assert not list(
        hamming.find_near_duplicate_edges(np.empty(0, int), np.empty(0, np.uint64), 4)
    )
