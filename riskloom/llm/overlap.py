"""Benchmark contamination checks based on longest common subsequence (LCS) and answer matching."""

from __future__ import annotations

import unicodedata
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_
from typing import NamedTuple

import numpy as np

from riskloom.llm.passages import TILE_WORDS


def hash_symbols(text: str) -> int:
    """Hash the Unicode symbols in a text, such as ``+`` and ``$``. Punctuation is excluded."""
    return zlib.crc32(
        "".join(c for c in text if unicodedata.category(c)[0] == "S").encode()
    )


def find_occurrences(pattern: tuple[int, ...], words: Sequence[int]) -> Iterator[int]:
    """Yield each index where ``pattern`` starts in ``words``. An empty pattern never matches."""
    starts = (i for i, word in enumerate(words) if pattern and word == pattern[0])
    return (i for i in starts if tuple(words[i : i + len(pattern)]) == pattern)


class Match(NamedTuple):
    """The fraction of an item's words matched in order, and the word range of the match."""

    lcs_ratio: float
    answer_found: bool
    start: int
    stop: int


@dataclass(frozen=True)
class BenchmarkItem:
    """A benchmark item represented as word hashes."""

    item_id: int | None
    words: tuple[int, ...]
    answer: tuple[int, ...]

    @cached_property
    def places(self) -> dict[int, int]:
        """Map each distinct word to a bitmask of its positions in the item."""
        masks: dict[int, int] = {}
        for position, word in enumerate(self.words):
            masks[word] = masks.get(word, 0) | 1 << position
        return masks

    @cached_property
    def passages(self) -> tuple[BenchmarkItem, ...]:
        """The overlapping passages used to search for the item, or empty if it fits in one."""
        starts = range(0, len(self.words) - TILE_WORDS, TILE_WORDS)
        passages = (
            BenchmarkItem(self.item_id, self.words[i : i + 2 * TILE_WORDS], ())
            for i in starts
        )
        return tuple(passages) if len(starts) > 1 else ()

    def shared_runs(self, words: Sequence[int], ngram_size: int) -> list[list[int]]:
        """Return the merged ranges of ``words`` covered by n-grams that also occur in the item."""
        masks = [self.places.get(word, 0) for word in words]
        streak = 0
        runs: list[list[int]] = []
        for stop, mask in enumerate(masks, 1):
            streak = streak + 1 if mask else 0
            start = stop - ngram_size
            if streak >= ngram_size and reduce(
                and_, (masks[start + i] >> i for i in range(ngram_size))
            ):
                if runs and start <= runs[-1][1]:
                    runs[-1][1] = stop
                else:
                    runs.append([start, stop])
        return runs

    def common_subsequence(self, words: Sequence[int]) -> int:
        """Return the LCS length, using the bit-parallel algorithm of Crochemore et al. (2001)."""
        unmatched = full_mask = (1 << len(self.words)) - 1
        for mask in filter(None, map(self.places.get, words)):
            matches = unmatched & mask
            unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
        return len(self.words) - unmatched.bit_count()

    def is_answered_in(self, words: Sequence[int]) -> bool:
        return next(find_occurrences(self.answer, words), None) is not None


@dataclass(frozen=True)
class OverlapRule:
    """Thresholds for flagging a window of twice an item's length as a leak of that item.

    Excerpts also count as leaks: either a long run of the item's words, or one of its passages
    matched with an LCS ratio of at least ``min_ratio``.

    :param min_ratio: the fraction of the item's words that must appear in order
    :param min_ratio_with_answer: the fraction required when the answer appears verbatim
    :param min_words: overlaps with fewer words are treated as coincidental, so shorter items
        require an exact match, which the caller must check
    :param closing_words: the number of trailing words used as the answer when an item has none
    :param min_run: the number of consecutive words that counts as a leak regardless of item length
    """

    min_ratio: float = 0.6
    min_ratio_with_answer: float = 0.45
    min_words: int = 8
    closing_words: int = 4
    min_run: int = 13

    def least_words(self, item_lengths: np.ndarray) -> np.ndarray:
        """Return the minimum number of shared words each item needs to meet any ratio threshold."""
        full_item_min = min(self.min_ratio, self.min_ratio_with_answer) * item_lengths
        last_passage_length = TILE_WORDS + 1 + (item_lengths - 1) % TILE_WORDS
        return np.maximum(
            self.min_words,
            np.minimum(full_item_min, self.min_ratio * last_passage_length),
        )

    def best_match(self, item: BenchmarkItem, words: Sequence[int]) -> Match | None:
        """Return the best-matching window of ``words``, falling back to the best excerpt."""
        return self._best_window(item, words) or max(
            self._excerpts(item, words), default=None
        )

    def _excerpts(self, item: BenchmarkItem, words: Sequence[int]) -> Iterator[Match]:
        """Yield excerpts that count as leaks on their own, scored against the full item."""
        spans = item.shared_runs(words, max(self.min_run, self.min_words))
        windows = filter(
            None, (self._best_window(passage, words) for passage in item.passages)
        )
        for start, stop in spans + [[window.start, window.stop] for window in windows]:
            ratio = item.common_subsequence(words[start:stop]) / len(item.words)
            has_answer = item.is_answered_in(
                words[start : stop + len(item.words) + len(item.answer)]
            )
            yield Match(ratio, has_answer, start, stop)

    def _best_window(self, item: BenchmarkItem, words: Sequence[int]) -> Match | None:
        """Return the window with the highest LCS ratio among those meeting the threshold, if any."""
        item_length = len(item.words)
        min_lcs_length = max(
            self.min_words,
            min(self.min_ratio, self.min_ratio_with_answer) * item_length,
        )
        if item.common_subsequence(words) < min_lcs_length:
            return None
        best = None
        for start in range(0, len(words), max(1, item_length // 4)):
            window = words[start : start + 2 * item_length]
            lcs_length = item.common_subsequence(window)
            if lcs_length < min_lcs_length:
                continue
            has_answer = item.is_answered_in(
                words[start : start + 2 * item_length + len(item.answer)]
            )
            ratio = lcs_length / item_length
            meets_threshold = ratio >= (
                self.min_ratio_with_answer if has_answer else self.min_ratio
            )
            if meets_threshold and (best is None or (ratio, has_answer) >= best[:2]):
                shared_positions = [
                    i for i, word in enumerate(window, start) if word in item.places
                ]
                best = Match(
                    ratio, has_answer, shared_positions[0], shared_positions[-1] + 1
                )
        return best
