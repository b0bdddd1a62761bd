"""Split texts into overlapping passages of hashed terms and embed them in a latent space."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from riskloom.llm.arrays import sizes_to_offsets, segment_ids_and_positions
from riskloom.llm.latent import NUM_TERMS
from riskloom.llm.texts import Words

# Words per tile. Passages are sliding windows of two tiles with a stride of one tile.
TILE_WORDS = 32
_TILE_BATCH_SIZE = 8


def hashes_to_terms(hashes: np.ndarray) -> np.ndarray:
    """Map each word hash to a term id."""
    return (hashes & np.uint64(NUM_TERMS - 1)).astype(np.int64)


@dataclass(frozen=True)
class Passages:
    """The overlapping passages of a batch of texts."""

    # The distinct terms of each tile, padded with ``NUM_TERMS``. An empty tile follows each text.
    tiles: np.ndarray
    # Per passage: the index of its text, its index within that text, and the index of its first tile.
    text: np.ndarray
    number: np.ndarray
    tile: np.ndarray

    @classmethod
    def of(cls, words: Words) -> Passages:
        lengths = np.diff(words.offsets)
        tile_counts = -(-lengths // TILE_WORDS)
        tile_offsets = sizes_to_offsets(tile_counts + 1)
        tiles = np.full((tile_offsets[-1], TILE_WORDS), NUM_TERMS, np.int32)
        shifts = np.repeat(tile_offsets[:-1] * TILE_WORDS - words.offsets[:-1], lengths)
        tiles.ravel()[np.arange(len(shifts)) + shifts] = hashes_to_terms(words.hashes)
        tiles.sort(axis=1)
        tiles[:, 1:][tiles[:, 1:] == tiles[:, :-1]] = NUM_TERMS
        text_idx, passage_idx = segment_ids_and_positions(
            tile_counts - (tile_counts > 1)
        )
        return cls(tiles, text_idx, passage_idx, tile_offsets[text_idx] + passage_idx)

    def starts(self, words: Words) -> np.ndarray:
        """Return the start offset of each passage in the ``words`` it was built from."""
        return words.offsets[self.text] + TILE_WORDS * self.number

    def terms(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        return np.hstack(
            [self.tiles[self.tile[selection]], self.tiles[self.tile[selection] + 1]]
        )

    def end_to_end(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted terms and tile counts of passages that cover each tile exactly once."""
        is_empty = self.tiles[:, 0] == NUM_TERMS
        tile_idx = np.arange(len(self.tiles))
        tiles_since_empty = tile_idx - np.maximum.accumulate(
            np.where(is_empty, tile_idx, -1)
        )
        first_tiles = np.flatnonzero(tiles_since_empty % 2)
        terms = np.sort(
            np.hstack([self.tiles[first_tiles], self.tiles[first_tiles + 1]])
        )
        return terms, 2 - is_empty[first_tiles + 1]

    def vectors(
        self, term_vectors: np.ndarray, selection: slice = slice(None)
    ) -> np.ndarray:
        """Return latent vectors for a slice of passages. ``term_vectors`` must end in a zero row."""
        first_tiles = self.tile[selection]
        tiles = self.tiles[first_tiles[0] : first_tiles[-1] + 2]
        tiles = np.pad(
            tiles,
            ((0, -len(tiles) % _TILE_BATCH_SIZE), (0, 0)),
            constant_values=NUM_TERMS,
        )
        # Transpose each batch to term-major order so that one dot product sums all of its tiles.
        batches = tiles.reshape(-1, _TILE_BATCH_SIZE, TILE_WORDS).mT.astype(
            np.intp, order="C"
        )
        gathered = np.empty(
            (TILE_WORDS, _TILE_BATCH_SIZE, term_vectors.shape[1]), term_vectors.dtype
        )
        ones = np.ones(TILE_WORDS, gathered.dtype)
        gathered_view = gathered.reshape(TILE_WORDS, -1)
        sums = np.empty((len(tiles), term_vectors.shape[1]), gathered.dtype)
        for terms, batch_sums in zip(batches, sums.reshape(len(batches), -1)):
            term_vectors.take(terms, axis=0, out=gathered, mode="clip")
            ones.dot(gathered_view, out=batch_sums)
        return (sums[:-1] + sums[1:]).take(first_tiles - first_tiles[0], axis=0)
