"""Cross-document line deduplication that probes an index instead of joining on lines.

Text is split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z
lowercased, identified by a 128-bit hash. The index covers every distinct key that meets the minimum
length. It is sharded on shared storage, and each shard is a minimal perfect hash into a fingerprint
array and a count array, using about 3.5 bytes per key.

If all shards fit in worker memory, documents probe the index map-side. Otherwise the hashes are
shuffled by shard and only the line numbers to drop are joined back. Both give the same result. To
avoid skew, hot keys are stored in a small dedicated shard that any task can probe.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from riskloom.llm import files
from riskloom.llm.arrays import groups
from riskloom.llm.perfect_hash import PerfectHash
from riskloom.llm.texts import slice_batches, iter_text_slices, utf8, row_struct
from riskloom.operators.joins import join_salted
from riskloom.session import ship_package, task_slots
from riskloom.sources import folders

# Target keys per shard (about 7 MB), and the maximum number of shards a worker caches.
KEYS_PER_SHARD = 2_000_000
RESIDENT_SHARDS = 32
# Keys in more than HOT_DOCS documents are hot; the top MAX_HOT_KEYS go to a dedicated shard.
HOT_DOCS = 500_000
MAX_HOT_KEYS = 100_000
# Counts are capped at this value to fit in one byte.
MAX_COUNT = 255
# Sentinel for a null ``doc_id``; sorts below every other id.
_NULL_ID = -(1 << 63)
_EDITED_SCHEMA = "text BINARY, n_lines BIGINT, n_dropped BIGINT"


@dataclass(frozen=True)
class _LineKeys:
    """Key hashes of the lines that meet the minimum length, with their text and line indices."""

    hashes: np.ndarray
    text_no: np.ndarray
    line_no: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, min_chars: int) -> _LineKeys:
        hashes, positions = [], []
        for text_no, text in enumerate(texts.to_pylist()):
            for line_no, key in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
                if (
                    len(key) >= 4 * min_chars
                    or len(key.decode(errors="replace")) >= min_chars
                ):
                    hashes.append(xxh3_128_digest(key))
                    positions += text_no, line_no
        text_no, line_no = np.array(positions, np.int64).reshape(-1, 2).T
        return cls(
            np.frombuffer(b"".join(hashes), "<u8").reshape(-1, 2), text_no, line_no
        )

    def columns(self) -> dict[str, np.ndarray]:
        high, low = self.hashes.view(np.int64).T
        return {"high": high, "low": low}


def _extract_hashes(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.stack([table["high"].to_numpy(), table["low"].to_numpy()], axis=1).view(
        np.uint64
    )


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    return hashes[:, 1].astype(np.uint16)


def _serialize_shard(keys: pa.Table, min_docs: int) -> bytes:
    """Serialise one shard's arrays. Owner ids are stored only for the slots of common keys."""
    hashes = _extract_hashes(keys)
    perfect_hash = PerfectHash.build(hashes)
    slot_order = np.argsort(perfect_hash.slots(hashes))
    counts = keys["docs"].to_numpy()[slot_order]
    common_slots = np.flatnonzero(counts >= min_docs)
    buffer = io.BytesIO()
    np.savez(
        buffer,
        bits=perfect_hash.bits,
        level_sizes=perfect_hash.level_sizes,
        fingerprints=_fingerprints(hashes)[slot_order],
        counts=np.minimum(counts, MAX_COUNT).astype(np.uint8),
        common=common_slots,
        owners=keys["owner"].to_numpy()[slot_order[common_slots]],
    )
    return buffer.getvalue()


@lru_cache(RESIDENT_SHARDS + 1)
def _load_shard(uri: str) -> tuple[PerfectHash, dict[str, np.ndarray]]:
    with files.open_file(uri) as file:
        arrays = dict(np.load(io.BytesIO(file.read())))
    return PerfectHash(arrays["bits"], arrays["level_sizes"]), arrays


@dataclass(frozen=True)
class LineIndex:
    """Sharded index of each line key's document frequency and, if common, its owner document.

    :param hot: the ``high`` 64 bits of the hashes in the hot-key shard, whose id is ``shards``
    """

    folder: str
    shards: int
    hot: np.ndarray
    empty_shards: frozenset[int]
    min_chars: int
    min_docs: int

    @classmethod
    def build(
        cls, docs: DataFrame, min_chars: int = 40, min_docs: int = 5
    ) -> LineIndex:
        """Index the line keys that have at least ``min_chars`` code points.

        A key is common if it occurs in at least ``min_docs`` rows.
        """
        if not 1 <= min_docs <= MAX_COUNT:
            raise ValueError(f"min_docs must be between 1 and {MAX_COUNT}")
        spark = docs.sparkSession
        folder = folders.create_work_folder(spark, "line-index")

        def extract_distinct_keys(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, 1 << 22):
                keys = _LineKeys.of(batch["text"], min_chars)
                owner = batch["rank"].take(keys.text_no)
                occurrences = pa.table(
                    keys.columns() | {"owner": owner, "text_no": keys.text_no}
                )
                distinct = occurrences.group_by(
                    occurrences.column_names, use_threads=False
                ).aggregate([])
                yield from distinct.drop_columns("text_no").to_batches()

        def write_shard(keys: pa.Table) -> pa.Table:
            files.publish(
                f"{folder}/{keys['shard'][0]}.npz", _serialize_shard(keys, min_docs)
            )
            return keys.select(["shard"])[:1]

        ship_package(spark)
        key_counts_df, metrics = folders.materialize_with_metrics(
            docs.select(_rank(), utf8().alias("text"))
            .mapInArrow(extract_distinct_keys, "high BIGINT, low BIGINT, owner BIGINT")
            .groupBy("high", "low")
            .agg(F.count("*").alias("docs"), F.max("owner").alias("owner")),
            hot=F.count_if(F.col("docs") > HOT_DOCS),
        )
        num_shards = max(
            -(-metrics["rows"] // KEYS_PER_SHARD), min(task_slots(spark), 8)
        )
        hot_keys = np.empty(0, np.int64)
        shard_id = F.pmod("high", F.lit(num_shards))
        if metrics["hot"]:
            hot_keys_df = key_counts_df.filter(F.col("docs") > HOT_DOCS).orderBy(
                F.desc("docs")
            )
            hot_keys = (
                hot_keys_df.select("high")
                .limit(MAX_HOT_KEYS)
                .toArrow()["high"]
                .to_numpy()
            )
            shard_id = F.when(
                F.expr(f"high IN ({', '.join(map(str, hot_keys))})"), num_shards
            ).otherwise(shard_id)
        written_shards_df = (
            key_counts_df.withColumn("shard", shard_id.cast("int"))
            .repartitionById(num_shards + 1, "shard")
            .groupBy("shard")
            .applyInArrow(write_shard, "shard INT")
        )
        empty_shards = frozenset(range(num_shards)).difference(
            written_shards_df.toArrow()["shard"].to_pylist()
        )
        return cls(folder, num_shards, hot_keys, empty_shards, min_chars, min_docs)

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        high = hashes[:, 0].view(np.int64)
        return np.where(np.isin(high, self.hot), self.shards, high % self.shards)

    def is_dropped(self, hashes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the keys that are common and owned by a different document."""
        drop_mask = np.zeros(len(hashes), bool)
        for shard_id, key_idx in groups(self.shard_of(hashes)):
            if shard_id in self.empty_shards:
                continue
            perfect_hash, arrays = _load_shard(f"{self.folder}/{shard_id}.npz")
            slots = perfect_hash.slots(hashes[key_idx])
            is_indexed = (slots >= 0) & (
                arrays["fingerprints"][slots] == _fingerprints(hashes[key_idx])
            )
            is_common = is_indexed & (arrays["counts"][slots] >= self.min_docs)
            owners = arrays["owners"][
                np.searchsorted(arrays["common"], slots[is_common])
            ]
            drop_mask[key_idx[is_common]] = owners != doc_ids[key_idx[is_common]]
        return drop_mask


def _rank() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID)).alias("rank")


def _drop_lines(
    texts: pa.Array, line_numbers: Iterable[list[int] | None]
) -> pa.StructArray:
    cleaned_texts, n_lines, n_dropped = [], [], []
    for text, doc_line_numbers in zip(texts.to_pylist(), line_numbers):
        to_drop = set(doc_line_numbers or ())
        n_lines.append(text.count(b"\n") + 1)
        n_dropped.append(len(to_drop))
        if to_drop:
            text = b"\n".join(
                line for i, line in enumerate(text.split(b"\n")) if i not in to_drop
            )
        cleaned_texts.append(text)
    columns = (
        pa.array(cleaned_texts, pa.binary()),
        pa.array(n_lines, "int64"),
        pa.array(n_dropped, "int64"),
    )
    return pa.StructArray.from_arrays(columns, ["text", "n_lines", "n_dropped"])


def _probe_map_side(rows: DataFrame, index: LineIndex) -> DataFrame:
    def deduplicate_lines(texts: pa.Array, doc_ids: pa.Array) -> pa.Array:
        line_numbers = [[] for _ in range(len(texts))]
        for chunk in iter_text_slices(texts, 1 << 22):
            keys = _LineKeys.of(texts[chunk], index.min_chars)
            drop_mask = index.is_dropped(
                keys.hashes, doc_ids[chunk].to_numpy()[keys.text_no]
            )
            for text_no, line_no in zip(
                keys.text_no[drop_mask], keys.line_no[drop_mask].tolist()
            ):
                line_numbers[chunk.start + text_no].append(line_no)
        return _drop_lines(texts, line_numbers)

    return rows.withColumn(
        "edited", F.arrow_udf(deduplicate_lines, _EDITED_SCHEMA)("text", "rank")
    )


def _probe_with_shuffle(rows: DataFrame, index: LineIndex) -> DataFrame:
    def build_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 1 << 22):
            keys = _LineKeys.of(batch["text"], index.min_chars)
            join_keys = {
                name: batch[name].to_numpy()[keys.text_no]
                for name in ("rank", "text_hash")
            }
            shard_ids = index.shard_of(keys.hashes)
            partition_ids = np.where(
                shard_ids < index.shards,
                shard_ids,
                join_keys["text_hash"] % index.shards,
            )
            routing_cols = {
                "line_no": keys.line_no,
                "task": partition_ids.astype(np.int32),
            }
            yield pa.record_batch(keys.columns() | join_keys | routing_cols)

    def probe_index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                index.is_dropped(_extract_hashes(batch), batch["rank"].to_numpy())
            )

    def drop_lines(texts: pa.Array, line_numbers: pa.Array) -> pa.Array:
        return _drop_lines(texts, line_numbers.to_pylist())

    rows = rows.withColumn("text_hash", F.xxhash64("rank", "text"))
    schema = "high BIGINT, low BIGINT, rank BIGINT, text_hash BIGINT, line_no BIGINT, task INT"
    dropped_lines_df = (
        rows.drop("row")
        .mapInArrow(build_probes, schema)
        .repartitionById(index.shards, "task")
        .mapInArrow(probe_index, schema)
        .groupBy("rank", "text_hash")
        .agg(F.collect_set("line_no").alias("numbers"))
    )
    # ``row`` already contains the text, so drop the top-level copy to avoid shuffling it twice.
    joined_df = join_salted(
        rows.drop("text"), dropped_lines_df, ["rank", "text_hash"], "left"
    )
    return joined_df.withColumn(
        "edited", F.arrow_udf(drop_lines, _EDITED_SCHEMA)(utf8("row.text"), "numbers")
    )


def remove_common_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """Drop each common line from every document containing it except the largest ``doc_id``.

    Returns one row per input row: a ``row`` struct of the original columns with the updated text,
    plus ``n_lines`` and ``n_dropped``. Null text is treated as one empty line, and a document may
    lose all of its lines. Lines are hashed in full regardless of length. Null ids rank below all
    others. Duplicate rows count as separate documents, and all rows with the largest id keep the
    line. Empty input produces empty output.
    """
    rows = docs.select(row_struct(docs), _rank(), utf8().alias("text"))
    probe = _probe_map_side if index.shards <= RESIDENT_SHARDS else _probe_with_shuffle
    updated_row = F.col("row").withField("text", F.col("edited.text").cast("string"))
    return probe(rows, index).select(
        updated_row.alias("row"), "edited.n_lines", "edited.n_dropped"
    )
