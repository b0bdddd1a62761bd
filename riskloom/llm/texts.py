"""Executor-side text utilities that process UTF-8 Arrow arrays in slices of bounded size."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from riskloom.functions.randomness import splitmix64
from riskloom.functions.sql import quoted
from riskloom.llm.arrays import (
    sizes_to_offsets,
    sliding_uint64_windows,
    segment_ids_and_positions,
    iter_chunk_ranges,
)
from riskloom.session import ship_package

# Small enough for a slice and its intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 18
# Kana and CJK ideographs are written without spaces, so each counts as a word.
_CJK_RANGE = range(0x3040, 0xA000)
# Bits to discard from a window of four 16-bit units when a span has 0, 1, 2, 3 or 4+ units left.
_EXCESS_BITS = np.array([64, 48, 32, 16, 0], np.uint64)


def utf8(text: Column | str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(text.cast("binary"), F.lit(b""))


def select_id_and_bytes(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` as bytes, and ship this package to the executors."""
    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), utf8().alias("text"))


def row_struct(docs: DataFrame) -> Column:
    """Pack all columns into a struct named ``row`` to avoid collisions with temporary columns."""
    return F.struct(*map(quoted, docs.columns)).alias("row")


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of about ``target_bytes`` bytes, without splitting any text."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    return (
        slice(start, stop) for start, stop in iter_chunk_ranges(offsets, target_bytes)
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches with a ``text`` column into slices of about ``target_bytes`` bytes."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_text_slices(batch["text"], target_bytes)
    )


def map_texts(
    func: Callable[[pa.Array], Iterable],
    text: Column | str,
    result_type: str,
    target_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of a text column as an Arrow UDF, expecting one value per text."""
    ship_package(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(texts: pa.Array) -> pa.Array:
        results = (func(texts[rows]) for rows in iter_text_slices(texts, target_bytes))
        chunks = [pa.array(result, arrow_type) for result in results]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    # Marked nondeterministic only to stop the optimiser from re-evaluating the UDF at every use.
    return F.arrow_udf(apply, result_type).asNondeterministic()(utf8(text))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated bytes, and their offsets into it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated code points and text offsets, padding each text with a space per side."""
    padded = [f" {text.decode(errors='replace')} " for text in texts.to_pylist()]
    codepoints = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    return codepoints, sizes_to_offsets([len(text) for text in padded])


@cache
def _build_case_folding_table() -> np.ndarray:
    """Map each BMP letter, mark and digit to its lowercase code point, and all others to 0."""
    characters = map(chr, range(1 << 16))
    folded = [
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else 0
        for c in characters
    ]
    return np.array(folded, np.uint16)


def hash_spans(units: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty span of 16-bit ``units``, four units per lane."""
    windows = sliding_uint64_windows(units)
    sizes = ends - starts

    def hash_lane(spans: np.ndarray | slice, lane: np.ndarray | np.int64) -> np.ndarray:
        excess_bits = _EXCESS_BITS.take(sizes[spans] - 4 * lane, mode="clip")
        return splitmix64(windows[starts[spans] + 4 * lane] << excess_bits) * (
            2 * lane + 1
        ).view(np.uint64)

    # Most words fit in two lanes, so only longer ones are expanded to one entry per extra lane.
    hashes = hash_lane(slice(None), np.int64(0))
    long_spans = np.flatnonzero(sizes > 4)
    hashes[long_spans] += hash_lane(long_spans, np.int64(1))
    long_spans = np.flatnonzero(sizes > 8)
    span_ids, lanes = segment_ids_and_positions((sizes[long_spans] - 5) >> 2)
    np.add.at(hashes, long_spans[span_ids], hash_lane(long_spans[span_ids], lanes + 2))
    return splitmix64(hashes)


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized into words: case-insensitive runs of letters and digits."""

    hashes: np.ndarray
    # Start and end character offsets of each word within its text.
    starts: np.ndarray
    ends: np.ndarray
    # Text ``i`` has the words from ``offsets[i]`` up to ``offsets[i + 1]``.
    offsets: np.ndarray
    # The lowercased code points of all texts, and each word's start index in that array.
    folded: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        return cls.among(*code_points(texts))

    @classmethod
    def among(cls, codepoints: np.ndarray, text_offsets: np.ndarray) -> Words:
        folded = _build_case_folding_table().take(codepoints, mode="clip")
        is_word_char = folded != 0
        is_joinable = is_word_char & (
            (folded < _CJK_RANGE.start) | (folded >= _CJK_RANGE.stop)
        )
        is_boundary = ~(is_joinable[1:] & is_joinable[:-1])
        starts = np.flatnonzero(is_word_char[1:] & is_boundary) + 1
        ends = np.flatnonzero(is_word_char[:-1] & is_boundary) + 1
        offsets = np.searchsorted(starts, text_offsets)
        text_starts = np.repeat(text_offsets[:-1] + 1, np.diff(offsets))
        hashes = hash_spans(folded, starts, ends)
        return cls(
            hashes, starts - text_starts, ends - text_starts, offsets, folded, starts
        )

    def stems(self, length: int) -> np.ndarray:
        """Hash each word's first ``length`` characters, distinctly from whole-word hashes."""
        ends = self.places + np.minimum(self.ends - self.starts, length)
        return ~hash_spans(self.folded, self.places, ends)
