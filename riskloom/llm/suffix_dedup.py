"""Exact substring deduplication using a suffix array built from a prefix-free parse.

Suffixes that share their first ``min_bytes`` bytes end their phrase with the same trigger, so the
suffix array is partitioned by trigger into buckets that tasks build independently:

1. Documents are written once, as compressed blocks on shared storage. Full texts are not shuffled.
2. Trigger hashes are counted. A trigger that occurs once cannot be in a repeat and is dropped.
3. The remaining phrases are deduplicated within each block and shuffled to their buckets. The
   phrases of a hot trigger are distributed per suffix to avoid skew.
4. Each bucket combines the suffix arrays of its dictionary and its parse, and shuffles the repeated
   spans back to their blocks, where they are removed.

Hashes are used only for partitioning. Repeats are found by comparing bytes, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from riskloom.llm import files
from riskloom.llm.arrays import groups, sizes_to_offsets, run_offsets, iter_chunk_ranges
from riskloom.llm.prefix_free import SPAN_DTYPE, PrefixFreeParser, hash_ranges
from riskloom.llm.texts import (
    select_id_and_bytes,
    flatten_bytes,
    slice_batches,
    split_bytes,
)
from riskloom.session import get_shuffle_partitions
from riskloom.sources import folders

BLOCK_BYTES = 1 << 23
# Number of trigger hashes to count, or phrase occurrences to sort, that a task holds in memory.
HASHES_PER_BUCKET = 2_000_000
OCCURRENCES_PER_BUCKET = 200_000
# A large corpus has a million buckets, so each task processes up to this many sequentially.
BUCKETS_PER_TASK = 16
# A trigger with at least this many occurrences is a hot key. Counts are packed into the low bits
# of the trigger hash.
HOT_KEY_COUNT = 4095
_COUNT_MASK = np.uint64(4095)
_ALONE, _SHARED, _HOT = range(3)
_BUILD_BATCH_SIZE = 1 << 17
_SORT_BATCH_SIZE = 1 << 12

_PAYLOAD_SCHEMA = "bucket INT, block BIGINT, parcel BINARY"
_RESULT_SCHEMA = "doc_id BIGINT, n_bytes BIGINT, spans ARRAY<STRUCT<start: INT, stop: INT>>, kept BINARY"


def _assign_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Range-partition keys into buckets, so that sorted keys are also sorted by bucket."""
    return ((keys >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)).astype(
        np.int32
    )


def _build_payload_batch(
    bucket_ids: Iterable[int], block: int, payloads: list[bytes]
) -> pa.RecordBatch:
    block_ids = pa.repeat(pa.scalar(block, pa.int64()), len(payloads))
    columns = (
        pa.array(bucket_ids, pa.int32()),
        block_ids,
        pa.array(payloads, pa.binary()),
    )
    return pa.record_batch(list(columns), ["bucket", "block", "parcel"])


def _group_payloads_by_block(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, bytes]]:
    """Yield each block id with its concatenated payloads. The input must be sorted by block."""
    current_block, parts = None, []
    for batch in batches:
        data, offsets = flatten_bytes(batch["parcel"])
        for block, rows in groups(batch["block"].to_numpy()):
            if parts and block != current_block:
                yield current_block, b"".join(parts)
                parts = []
            current_block = block
            parts.append(data[offsets[rows[0]] : offsets[rows[-1] + 1]].tobytes())
    if parts:
        yield current_block, b"".join(parts)


def _map_buckets(
    payloads_df: DataFrame, num_buckets: int, step: Callable, schema: str
) -> DataFrame:
    """Partition payloads by bucket and call ``step`` once per bucket with its batches."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        runs = (
            batch[start:stop]
            for batch in batches
            for start, stop in pairwise(run_offsets(batch["bucket"].to_numpy()))
        )
        for _, bucket_batches in groupby(runs, lambda run: run["bucket"][0].as_py()):
            yield from step(bucket_batches)

    num_tasks = max(
        get_shuffle_partitions(payloads_df.sparkSession),
        -(-num_buckets // BUCKETS_PER_TASK),
    )
    partitioned_df = payloads_df.repartitionById(
        num_tasks, "bucket"
    ).sortWithinPartitions("bucket")
    return partitioned_df.mapInArrow(process_partition, schema)


def _merged(
    spans: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each text; return text indices, starts, stops."""
    spans = spans[np.argsort(spans["start"])]
    starts = spans["start"]
    max_stops = np.maximum.accumulate(spans["stop"])
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    group_ids = np.cumsum(starts > np.concatenate([[-1], max_stops])[:-1])
    runs = run_offsets(text_indices, group_ids)
    return text_indices[runs[:-1]], starts[runs[:-1]], max_stops[runs[1:] - 1]


@dataclass(frozen=True)
class _DedupStages:
    """Executor-side pipeline stages, in the order described in the module docstring."""

    folder: str
    parser: PrefixFreeParser

    def store(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Block ids include the task attempt id, so a retry never overwrites a file that is in use.
        first_block = TaskContext.get().taskAttemptId() << 24
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for block, docs in enumerate(slice_batches(batches, BLOCK_BYTES), first_block):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, docs.schema, options=options) as writer:
                writer.write(docs)
            files.publish(f"{self.folder}/{block}.arrows", sink.getvalue())
            yield pa.record_batch({"block": [block], "size": [docs["text"].nbytes]})

    def _load(self, block: int) -> pa.RecordBatch:
        with files.open_file(f"{self.folder}/{block}.arrows") as file:
            options = pa.ipc.IpcReadOptions(use_threads=False)
            return pa.ipc.open_stream(file, options=options).read_next_batch()

    def _parse(self, docs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(docs["text"])
        phrases = self.parser.phrases(data, offsets)
        return (
            phrases,
            hash_ranges(data, phrases[:, 0], self.parser.trigger_bytes) & ~_COUNT_MASK,
        )

    def send_hashes(
        self, num_buckets: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            block for batch in batches for block in batch["block"].to_pylist()
        ):
            keys, counts = np.unique(
                self._parse(self._load(block))[1], return_counts=True
            )
            packed = keys | np.minimum(counts.astype(np.uint64), _COUNT_MASK)
            by_bucket = {
                b: packed[rows].tobytes()
                for b, rows in groups(_assign_buckets(keys, num_buckets))
            }
            yield _build_payload_batch(
                by_bucket.keys(), block, list(by_bucket.values())
            )

    @staticmethod
    def count_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace each hash with one byte that classifies its trigger as unique, shared or hot."""
        if not (batches := list(batches)):
            return
        combined = pa.concat_batches(batches)
        data, offsets = flatten_bytes(combined["parcel"])
        _, trigger_ids = np.unique(
            data.view(np.uint64) & ~_COUNT_MASK, return_inverse=True
        )
        counts = (data.view(np.uint64) & _COUNT_MASK).view(np.int64)
        totals = np.bincount(trigger_ids, counts)[trigger_ids]
        kinds = np.select(
            [totals >= HOT_KEY_COUNT, totals > 1], [_HOT, _SHARED], _ALONE
        )
        payloads = split_bytes(kinds.astype(np.uint8), offsets // 8).cast(pa.binary())
        shared_counts = np.diff(sizes_to_offsets(counts * (totals > 1))[offsets // 8])
        yield combined.set_column(2, "parcel", payloads).append_column(
            "shared", pa.array(shared_counts)
        )

    def _occurrences(
        self, block: int, answers: bytes
    ) -> Iterator[tuple[int, np.ndarray]]:
        docs = self._load(block)
        phrases, keys = self._parse(docs)
        kinds = np.frombuffer(answers, np.uint8)[
            np.unique(keys, return_inverse=True)[1]
        ]
        data, _ = flatten_bytes(docs["text"])
        ids = docs["doc_id"].fill_null(0).to_numpy().view(np.uint64) ^ np.uint64(
            1 << 63
        )
        is_null_id = docs["doc_id"].is_null().to_numpy(zero_copy_only=False)
        text_hashes = np.fromiter(
            map(xxh3_64_intdigest, docs["text"].to_pylist()), np.uint64
        )
        for kind in _SHARED, _HOT:
            selected = np.flatnonzero(kinds == kind)
            for start in range(0, len(selected), _BUILD_BATCH_SIZE):
                rows = selected[start : start + _BUILD_BATCH_SIZE]
                occurrences = self.parser.occurrences(data, phrases[rows])
                doc_rows = phrases[rows, 1]
                origin = occurrences["origin"]
                origin["no_id"], origin["id"], origin["tie"] = (
                    is_null_id[doc_rows],
                    ids[doc_rows],
                    text_hashes[doc_rows],
                )
                origin["block"], occurrences["key"] = block, keys[rows]
                yield kind, occurrences

    def _reduced(
        self, block: int, answers: bytes
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Deduplicate within a block, yielding occurrences to sort and spans known to repeat."""
        for kind, occurrences in self._occurrences(block, answers):
            earliest, spans = self.parser.earliest_only(occurrences)
            yield earliest if kind == _SHARED else earliest[:0], spans
            for start in range(
                0, len(earliest) if kind == _HOT else 0, _SORT_BATCH_SIZE
            ):
                suffixes = self.parser.one_per_suffix(
                    earliest[start : start + _SORT_BATCH_SIZE]
                )
                yield self.parser.earliest_only(suffixes)

    def send_phrases(
        self, num_buckets: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit occurrence payloads (block -1) and span payloads, which buckets pass through."""
        compress = zstandard.ZstdCompressor(level=1).compress
        for block, trigger_kinds in _group_payloads_by_block(batches):
            for occurrences, spans in self._reduced(block, trigger_kinds):
                by_bucket = dict(
                    groups(_assign_buckets(occurrences["key"], num_buckets))
                )
                payloads = [
                    compress(occurrences.take(rows).tobytes())
                    for rows in by_bucket.values()
                ]
                yield _build_payload_batch(by_bucket.keys(), -1, payloads)
                payloads = [
                    spans[i : i + 1024].tobytes() for i in range(0, len(spans), 1024)
                ]
                yield _build_payload_batch(
                    [xxh3_64_intdigest(p) % num_buckets for p in payloads],
                    block,
                    payloads,
                )

    def sort_suffixes(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        def build_span_batch(spans: np.ndarray) -> pa.RecordBatch:
            by_block = {
                block: spans.take(rows).tobytes()
                for block, rows in groups(spans["block"])
            }
            span_batch = _build_payload_batch(
                [0] * len(by_block), 0, list(by_block.values())
            )
            return span_batch.set_column(
                1, "block", pa.array(by_block.keys(), pa.int64())
            )

        def deduplicate(data: bytearray) -> tuple[np.ndarray, np.ndarray]:
            return self.parser.earliest_only(
                np.frombuffer(data, self.parser.occurrence)
            )

        budget_bytes = OCCURRENCES_PER_BUCKET * self.parser.occurrence.itemsize
        buffer, limit = bytearray(), budget_bytes
        for batch in batches:
            is_passthrough = batch["block"].to_numpy() >= 0
            yield batch.filter(is_passthrough)
            for payload in batch["parcel"].filter(~is_passthrough):
                buffer += zstandard.decompress(payload.as_py())
                # A passage present in every block arrives many times, so deduplicate incrementally.
                if len(buffer) > limit:
                    occurrences, spans = deduplicate(buffer)
                    buffer = bytearray(occurrences.tobytes())
                    limit = occurrences.nbytes + budget_bytes
                    yield build_span_batch(spans)
        occurrences, spans = deduplicate(buffer)
        key_offsets = run_offsets(occurrences["key"])
        chunks = (
            occurrences[key_offsets[a] : key_offsets[b]]
            for a, b in iter_chunk_ranges(key_offsets, _SORT_BATCH_SIZE)
        )
        yield build_span_batch(
            np.concatenate([spans, *map(self.parser.repeated_spans, chunks)])
        )

    def cut(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, payload in _group_payloads_by_block(batches):
            docs = self._load(block)
            data, offsets = flatten_bytes(docs["text"])
            text_indices, starts, stops = _merged(
                np.frombuffer(payload, SPAN_DTYPE), offsets
            )
            boundaries = np.concatenate(
                [[0], np.stack([starts, stops], axis=1).ravel(), [len(data)]]
            )
            keep_mask = np.repeat(
                np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
            )
            span_offsets = np.searchsorted(text_indices, np.arange(len(offsets)))
            kept_bytes = split_bytes(
                data[keep_mask],
                offsets - sizes_to_offsets(stops - starts)[span_offsets],
            )
            relative_bounds = [
                (bound - offsets[text_indices]).astype(np.int32)
                for bound in (starts, stops)
            ]
            spans = pa.StructArray.from_arrays(relative_bounds, ["start", "stop"])
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"],
                    "n_bytes": np.diff(offsets),
                    "spans": pa.ListArray.from_arrays(
                        span_offsets.astype(np.int32), spans
                    ),
                    "kept": kept_bytes.cast(pa.binary()),
                }
            )


def remove_repeated_passages(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same one.
    Substrings are matched against the original input, may overlap, and never cross documents.
    Returns, for each row, ``doc_id``, ``n_bytes``, the maximal removed ``spans`` and the ``kept``
    bytes. ``kept`` is binary because a span boundary may fall inside a multi-byte character.

    Null texts are treated as empty, and texts are never truncated. Null ids sort last. Rows that
    share an id are ordered by text hash, so among duplicate rows one counts as the first occurrence
    and the others as repeats. Empty input gives empty output.
    """
    if not 1 <= min_bytes <= 1000:
        raise ValueError("min_bytes must be between 1 and 1000")
    spark = docs.sparkSession
    stages = _DedupStages(
        folders.create_work_folder(spark, "text-blocks"), PrefixFreeParser(min_bytes)
    )

    def get_partition_count(total: int | None, per_partition: int) -> int:
        return max(get_shuffle_partitions(spark), -(-(total or 0) // per_partition))

    stored_df = select_id_and_bytes(docs).mapInArrow(
        stages.store, "block BIGINT, size BIGINT"
    )
    blocks_df, block_metrics = folders.materialize_with_metrics(
        stored_df, size=F.sum("size")
    )
    num_block_tasks = get_partition_count(block_metrics["rows"], 4)

    num_buckets = get_partition_count(
        block_metrics["size"], HASHES_PER_BUCKET * (stages.parser.reach // 2 + 1)
    )
    hashes_df = blocks_df.mapInArrow(
        partial(stages.send_hashes, num_buckets), _PAYLOAD_SCHEMA
    )
    trigger_kinds_df, trigger_metrics = folders.materialize_with_metrics(
        _map_buckets(
            hashes_df,
            num_buckets,
            stages.count_hashes,
            f"{_PAYLOAD_SCHEMA}, shared BIGINT",
        ),
        shared=F.sum("shared"),
    )

    num_buckets = get_partition_count(trigger_metrics["shared"], OCCURRENCES_PER_BUCKET)
    phrases_df = (
        trigger_kinds_df.repartition(num_block_tasks, "block")
        .sortWithinPartitions("block", "bucket")
        .mapInArrow(partial(stages.send_phrases, num_buckets), _PAYLOAD_SCHEMA)
    )
    spans_df = _map_buckets(
        phrases_df, num_buckets, stages.sort_suffixes, _PAYLOAD_SCHEMA
    )
    return (
        spans_df.select("block", "parcel")
        .union(blocks_df.select("block", F.lit(b"")))
        .repartition(num_block_tasks, "block")
        .sortWithinPartitions("block")
        .mapInArrow(stages.cut, _RESULT_SCHEMA)
    )
