"""Prefix-free parsing (Boucher et al., 2019) and suffix sorting based on it.

A rolling hash marks some windows of the text as triggers. A phrase runs from one trigger through
the next, so no phrase suffix that contains its closing trigger is a prefix of another. Text
suffixes therefore sort first by their phrase suffix (the suffix array of the dictionary), and then
by the text from that trigger onwards (the suffix array of the parse). Duplicate text adds no new
phrases or parse suffixes, only more occurrences of existing ones.

This module operates on arrays within a single task; :mod:`riskloom.llm.suffix_dedup` distributes it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from riskloom.functions.randomness import splitmix64
from riskloom.llm.arrays import (
    run_offsets,
    sliding_uint64_windows,
    segment_ids_and_positions,
)

# The location of an occurrence. Big-endian, so that a bytewise sort gives corpus order.
ORIGIN_DTYPE = np.dtype(
    [("no_id", "u1"), ("id", ">u8"), ("tie", ">u8"), ("block", ">i8"), ("at", ">i4")]
)
# A byte range within a block of documents.
SPAN_DTYPE = np.dtype([("block", "<i8"), ("start", "<i4"), ("stop", "<i4")])
_ROLLING_HASH_BATCH_SIZE = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _as_byte_strings(rows: np.ndarray) -> np.ndarray:
    """View byte matrix rows or record array items as fixed-width strings that sort bytewise."""
    width = rows.itemsize * (rows.shape[1] if rows.ndim == 2 else 1)
    return np.ascontiguousarray(rows).view(f"S{width}").ravel()


def _dense_rank_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct rows of a byte matrix and the dense rank of each input row."""
    distinct, ranks = np.unique(_as_byte_strings(rows), return_inverse=True)
    return distinct.view(np.uint8).reshape(len(distinct), rows.shape[1]), ranks


def hash_ranges(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of the ``length`` bytes at each start offset."""
    words = sliding_uint64_windows(data)
    hashes = np.ones(len(starts), np.uint64)
    for offset in range(0, length, 8):
        excess_bits = np.uint64(8 * max(0, offset + 8 - length))
        hashes = splitmix64(hashes + (words[starts + offset] << excess_bits))
    return hashes


@dataclass(frozen=True)
class PrefixFreeParser:
    """Parses text so every ``depth``-byte substring contains a trigger, and sorts to that depth.

    A window is a trigger if its minimum rolling hash is its first or last (a closed syncmer; Edgar,
    2021). Unlike testing the hash for divisibility, this bounds the phrase length on any input.
    """

    depth: int

    @cached_property
    def rolled_bytes(self) -> int:
        return min(8, max(1, self.depth // 4))

    @cached_property
    def trigger_bytes(self) -> int:
        return (self.depth + self.rolled_bytes + 1) // 2

    @cached_property
    def reach(self) -> int:
        """The maximum distance from the start of a phrase suffix to its closing trigger."""
        return self.depth - self.trigger_bytes

    @cached_property
    def occurrence(self) -> np.dtype:
        """The record dtype for one phrase occurrence and the text after it, up to the sort depth.

        The closing trigger starts at ``context[reach]``, which is byte ``origin["at"]`` of its
        block. The record represents the text suffixes starting at ``context[first]`` through
        ``context[last]``, and unused bytes are zero. Equal suffixes always have equal keys.
        """
        fields = [("key", ">u8"), ("context", "u1", self.reach + self.depth)]
        return np.dtype(
            [*fields, ("first", ">i2"), ("last", ">i2"), ("origin", ORIGIN_DTYPE)]
        )

    def triggers(self, data: np.ndarray) -> np.ndarray:
        """Return the start position of each trigger."""
        hashes_per_window = self.trigger_bytes - self.rolled_bytes + 1
        positions = [np.empty(0, np.int64)]
        for start in range(
            0, len(data) - self.trigger_bytes + 1, _ROLLING_HASH_BATCH_SIZE
        ):
            chunk = data[
                start : start + _ROLLING_HASH_BATCH_SIZE + self.trigger_bytes - 1
            ]
            hashes = sliding_uint64_windows(chunk)[: len(chunk) - self.rolled_bytes + 1]
            hashes = (
                hashes << np.uint64(64 - 8 * self.rolled_bytes)
            ) * _HASH_MULTIPLIER
            minima = hashes = (hashes >> np.uint64(32)).astype(np.uint32)
            width = 1
            while step := min(width, hashes_per_window - width):
                minima = np.minimum(minima[:-step], minima[step:])
                width = width + step
            is_trigger = (minima == hashes[: len(minima)]) | (
                minima == hashes[hashes_per_window - 1 :]
            )
            positions.append(start + np.flatnonzero(is_trigger))
        return np.concatenate(positions)

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Parse concatenated texts into rows of (closing trigger position, text index, first, last).

        Every suffix with at least ``depth`` bytes in its own text is covered exactly once.
        """
        positions = self.triggers(data)
        text_idx = np.searchsorted(offsets, positions, "right") - 1
        first = (
            np.maximum(np.concatenate([[-1], positions])[:-1] + 1, offsets[text_idx])
            - positions
            + self.reach
        )
        last = (
            np.minimum(positions, offsets[text_idx + 1] - self.depth)
            - positions
            + self.reach
        )
        return np.stack([positions, text_idx, first, last], axis=1, dtype=np.int32)[
            first <= last
        ]

    def occurrences(self, data: np.ndarray, phrases: np.ndarray) -> np.ndarray:
        """Build occurrence records for ``phrases``. The caller must set keys, ids and blocks."""
        records = np.zeros(len(phrases), self.occurrence)
        records["origin"]["at"], _, records["first"], records["last"] = phrases.T
        padded = np.pad(data, (self.reach, self.depth))
        records["context"] = sliding_window_view(padded, self.reach + self.depth)[
            phrases[:, 0]
        ]
        return self._blank_unused(records)

    def _blank_unused(self, occurrences: np.ndarray) -> np.ndarray:
        """Zero the context bytes that are not part of any of an occurrence's suffixes."""
        columns = np.arange(self.reach + self.depth, dtype=np.int16)
        first, last = (
            occurrences[field].astype(np.int16)[:, None] for field in ("first", "last")
        )
        occurrences["context"] *= (columns >= first) & (columns < last + self.depth)
        return occurrences

    def one_per_suffix(self, occurrences: np.ndarray) -> np.ndarray:
        """Explode occurrences into one record per suffix, keyed by a hash of its ``depth`` bytes."""
        occurrence_idx, suffix_idx = segment_ids_and_positions(
            occurrences["last"] - occurrences["first"] + 1
        )
        exploded = occurrences[occurrence_idx]
        exploded["first"] = exploded["last"] = exploded["first"] + suffix_idx
        starts = occurrence_idx * (self.reach + self.depth) + exploded["first"]
        exploded["key"] = hash_ranges(
            occurrences["context"].ravel(), starts, self.depth
        )
        return self._blank_unused(exploded)

    def earliest_only(self, occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate occurrences, keeping the earliest of each.

        Returns the retained occurrences sorted by key, and the spans of the removed duplicates.
        """
        sorted_records = np.sort(_as_byte_strings(occurrences)).view(self.occurrence)
        rows = sorted_records.view(np.uint8).reshape(-1, sorted_records.itemsize)
        content = _as_byte_strings(rows[:, : -ORIGIN_DTYPE.itemsize])
        is_duplicate = np.zeros(len(sorted_records), bool)
        is_duplicate[1:] = content[1:] == content[:-1]
        bounds = (
            sorted_records["first"][is_duplicate],
            sorted_records["last"][is_duplicate],
        )
        return sorted_records.compress(~is_duplicate), self._spans(
            sorted_records["origin"][is_duplicate], *bounds
        )

    def corpus_order(
        self, occurrences: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build the suffix array of the text represented by the occurrences.

        Returns each suffix's occurrence index and context offset, and the boundaries of the runs
        of suffixes that share their first ``depth`` bytes.
        """
        occurrence_idx, suffix_idx = segment_ids_and_positions(
            occurrences["last"] - occurrences["first"] + 1
        )
        offset = occurrences["first"][occurrence_idx] + suffix_idx

        dictionary, phrase_ids = _dense_rank_rows(
            occurrences["context"][:, : self.depth]
        )
        is_used = np.zeros((len(dictionary), self.reach + 1), bool)
        is_used[phrase_ids[occurrence_idx], offset] = True
        suffixes = sliding_window_view(
            np.pad(dictionary, ((0, 0), (0, self.reach))), self.depth, 1
        )
        dictionary_ranks = np.zeros(is_used.shape, np.int64)
        dictionary_ranks[is_used] = _dense_rank_rows(suffixes[is_used])[1]

        parse, parse_ranks = _dense_rank_rows(occurrences["context"][:, self.reach :])
        lcp_lengths = np.concatenate([[0], (parse[1:] != parse[:-1]).argmax(axis=1)])
        # A suffix at offset ``o`` includes ``trigger_bytes + o`` bytes of its parse suffix.
        required_lcp = self.trigger_bytes + np.arange(self.reach + 1)
        parse_classes = np.cumsum(
            lcp_lengths < required_lcp[:, None], axis=1, dtype=np.int32
        )

        phrase_key = dictionary_ranks[phrase_ids[occurrence_idx], offset]
        parse_key = parse_ranks[occurrence_idx]
        order = np.argsort(phrase_key * len(parse) + parse_key)
        run_bounds = run_offsets(
            phrase_key[order], parse_classes[offset, parse_key][order]
        )
        return occurrence_idx[order], offset[order], run_bounds

    def repeated_spans(self, occurrences: np.ndarray) -> np.ndarray:
        """Return the byte spans covered by duplicate suffixes (all but the earliest in each run)."""
        occurrence_idx, offset, run_bounds = self.corpus_order(occurrences)
        origin_ranks = np.argsort(np.argsort(_as_byte_strings(occurrences["origin"])))[
            occurrence_idx
        ]
        is_duplicate = origin_ranks > np.repeat(
            np.minimum.reduceat(origin_ranks, run_bounds[:-1]), np.diff(run_bounds)
        )
        # The suffixes of an occurrence all overlap, so its duplicates merge into a single span.
        first = np.full(len(occurrences), self.reach)
        last = np.full(len(occurrences), -1)
        np.minimum.at(first, occurrence_idx[is_duplicate], offset[is_duplicate])
        np.maximum.at(last, occurrence_idx[is_duplicate], offset[is_duplicate])
        return self._spans(occurrences["origin"], first, last)[last >= 0]

    def _spans(
        self, origins: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        spans = np.empty(len(origins), SPAN_DTYPE)
        spans["block"] = origins["block"]
        spans["start"] = origins["at"] - self.reach + first
        spans["stop"] = origins["at"] - self.reach + last + self.depth
        return spans
