"""Pack tokenised documents into fixed-length training sequences.

A document is split only if it exceeds the sequence length. The pieces are assigned to random
groups, and each group is bin-packed independently using first-fit decreasing. A tournament tree
over the bins' remaining capacity finds the first fit in logarithmic time.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from riskloom.functions.randomness import splitmix64
from riskloom.llm.arrays import sizes_to_offsets, segment_ids_and_positions
from riskloom.llm.texts import select_id_and_bytes, slice_batches, split_bytes
from riskloom.llm.tokens import Encoder
from riskloom.session import ship_package, get_shuffle_partitions

PIECE_SCHEMA = "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, draw BIGINT, ids BINARY"
# sequence_id = group index * GROUP_STRIDE + bin index within the group.
GROUP_STRIDE = 1 << 32
# Maximum groups packed per task: about 350 MB of token ids at the default group size.
GROUPS_PER_TASK = 32


@lru_cache(1)
def _get_encoder(definition: str) -> Encoder:
    """Return one encoder per worker, so that tasks on that worker share its word cache."""
    return Encoder(definition)


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the first bin it fits. Return the bin indices and offsets."""
    num_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    # Node ``i`` has children ``2i`` and ``2i + 1``, and stores the maximum free space in its subtree.
    free_space = [capacity] * (2 * num_leaves)
    bins, offsets = [], []
    for length in lengths:
        if length > capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit a sequence of {capacity}"
            )
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins.append(node - num_leaves)
        offsets.append(capacity - free_space[node])
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets


def _generate_shuffle_keys(
    row_keys: Iterable[tuple], seen_counts: Counter, seed: int
) -> np.ndarray:
    """Return a deterministic pseudo-random shuffle key for each row by hashing its row key.

    Duplicates within a task are salted with the partition id and their occurrence count, so they
    spread across groups and a task retry produces the same assignment.
    """
    shuffle_keys = []
    partition_id = TaskContext.get().partitionId()
    for row_key in row_keys:
        salt = (partition_id, seen_counts[row_key]) if seen_counts[row_key] else ()
        shuffle_keys.append(xxh64_intdigest(repr(row_key + salt).encode(), seed))
        seen_counts[row_key] += 1
    return np.array(shuffle_keys, np.uint64)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    eos_id: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Tokenise each text, append ``eos_id`` and split it into pieces of at most ``capacity`` tokens.

    The result follows ``PIECE_SCHEMA``: ``ids`` holds little-endian 32-bit token ids, and ``draw``
    is a seeded shuffle key. A null or empty text yields only the EOS token, and a long text yields
    full pieces plus a remainder. Rows with a null or duplicate id are processed like any other
    document. Empty input produces empty output.

    :param tokenizer_file: path to a ``tokenizers`` definition, only needed on the driver
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(definition.value)
        seen_counts = Counter()
        for batch in slice_batches(batches, 1 << 20):
            token_ids, offsets = encoder.encode(batch["text"])
            checksums = (
                zlib.crc32(token_ids[start:stop])
                for start, stop in zip(offsets[:-1], offsets[1:])
            )
            shuffle_keys = _generate_shuffle_keys(
                zip(batch["doc_id"].to_pylist(), checksums), seen_counts, seed
            )
            token_ids = np.insert(token_ids, offsets[1:], eos_id).astype(
                "<u4", copy=False
            )
            doc_tokens = np.diff(offsets) + 1
            doc_idx, piece_idx = segment_ids_and_positions(-(-doc_tokens // capacity))
            lengths = np.minimum(doc_tokens[doc_idx] - piece_idx * capacity, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": piece_idx * capacity,
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_idx],
                    "draw": splitmix64(
                        shuffle_keys[doc_idx] + piece_idx.view(np.uint64)
                    ).view(np.int64),
                    "ids": split_bytes(token_ids, 4 * sizes_to_offsets(lengths)).cast(
                        pa.binary()
                    ),
                }
            )

    return select_id_and_bytes(docs).mapInArrow(tokenize_batches, PIECE_SCHEMA)


def estimate_group_count(
    docs: DataFrame, capacity: int = 2048, pieces_per_group: int = 4096
) -> int:
    """Estimate the group count for the target group size, assuming three bytes per token."""
    num_pieces = F.floor(F.length("text") / (3 * capacity)) + 1
    return max(
        1,
        -(
            -(select_id_and_bytes(docs).agg(F.sum(num_pieces)).first()[0] or 0)
            // pieces_per_group
        ),
    )


def pack_pieces(pieces: DataFrame, num_groups: int, capacity: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, and drop ``draw``.

    Only ``length`` and ``draw`` are read. Other columns pass through the shuffle, so drop ``ids``
    first if only the packing plan is needed. Ties in length are broken by ``draw``. A large corpus
    has millions of groups, so each task packs several of them sequentially.
    """
    passthrough_df = pieces.drop("draw", "group", "sequence_id", "offset")
    passthrough_cols = passthrough_df.columns

    def pack_group(group: pa.Table) -> pa.Table:
        lengths = group["length"].to_numpy()
        order = np.lexsort((group["draw"].to_numpy(), -lengths))
        bins, offsets = np.array(first_fit(lengths[order].tolist(), capacity))[
            :, order.argsort()
        ]
        sequence_ids = group["group"][0].as_py() * GROUP_STRIDE + bins
        packed = group.select(passthrough_cols).append_column(
            "sequence_id", [sequence_ids]
        )
        return packed.append_column("offset", [offsets])

    ship_package(pieces.sparkSession)
    num_tasks = max(
        get_shuffle_partitions(pieces.sparkSession), -(-num_groups // GROUPS_PER_TASK)
    )
    template_df = passthrough_df.selectExpr("*", "0L AS sequence_id", "0L AS offset")
    return (
        pieces.select(
            *passthrough_cols,
            "draw",
            F.pmod("draw", F.lit(num_groups)).cast("int").alias("group"),
        )
        .repartitionById(min(num_groups, num_tasks), "group")
        .groupBy("group")
        .applyInArrow(pack_group, template_df.schema)
    )


def assemble_sequences(
    packed_pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``n_tokens``, ``piece_offsets`` and ``ids``.

    Each sequence is padded to ``capacity``, unless its length is a power of two.
    """
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        capacity - F.col("n_tokens")
    )
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length.cast("int"))
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("piece_offsets"),
        F.concat(token_ids, padding).alias("ids"),
    )
