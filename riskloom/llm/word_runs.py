"""An exact-match index of the word n-grams in a collection of items."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from riskloom.llm.arrays import (
    sizes_to_offsets,
    segment_ids_and_positions,
    iter_chunk_ranges,
)

_HIT_BATCH_SIZE = 1 << 20
_SLOTS_PER_NGRAM = 12
# Word hashes are already well mixed, so a polynomial hash is sufficient for short n-grams.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def _hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every sliding window of ``n`` consecutive words."""
    hashes = word_hashes
    for shift in range(1, n):
        hashes = hashes[:-1] * _HASH_BASE + word_hashes[shift:]
    return hashes


@dataclass(frozen=True)
class NGramIndex:
    """Maps each n-gram size to the sorted n-gram hashes and their source item IDs."""

    runs: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(
        cls, word_hashes: np.ndarray, offsets: np.ndarray, ngram_size: int
    ) -> NGramIndex:
        """Index all n-grams of ``ngram_size`` words. Shorter items are indexed as a single n-gram."""
        lengths, ngrams_by_size = np.diff(offsets), {}
        sizes = np.minimum(lengths, ngram_size)
        for n in np.unique(sizes).tolist():
            item_ids, positions = segment_ids_and_positions(
                np.where(sizes == n, lengths - n + 1, 0)
            )
            hashes = _hash_ngrams(word_hashes, n)[offsets[item_ids] + positions]
            order = np.argsort(hashes)
            ngrams_by_size[n] = hashes[order], item_ids[order]
        return cls(ngrams_by_size)

    @cached_property
    def _endings(self) -> np.ndarray:
        """A prefilter on the low bits of the indexed hashes. Misses can skip the binary search."""
        num_ngrams = sum(len(hashes) for hashes, _ in self.runs.values())
        occupied = np.zeros(1 << (_SLOTS_PER_NGRAM * num_ngrams).bit_length(), bool)
        for hashes, _ in self.runs.values():
            occupied[hashes.view(np.int64) & (len(occupied) - 1)] = True
        return occupied

    def hits(self, word_hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of start positions and item IDs for all n-gram matches in ``word_hashes``."""
        for n, (hashes, item_ids) in self.runs.items():
            query_hashes = _hash_ngrams(word_hashes, n)
            slots = query_hashes.view(np.int64) & (len(self._endings) - 1)
            positions = np.flatnonzero(self._endings.take(slots))
            first_match = np.searchsorted(hashes, query_hashes[positions])
            is_match = hashes.take(first_match, mode="clip") == query_hashes[positions]
            positions = positions[is_match]
            first_match = first_match[is_match]
            counts = (
                np.searchsorted(hashes, query_hashes[positions], "right") - first_match
            )
            for start, stop in iter_chunk_ranges(
                sizes_to_offsets(counts), _HIT_BATCH_SIZE
            ):
                hit_idx, match_offset = segment_ids_and_positions(counts[start:stop])
                yield positions[start + hit_idx], item_ids[
                    first_match[start + hit_idx] + match_offset
                ]
