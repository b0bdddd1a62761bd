"""Web archives stored as seekable Zstandard bundles of WARC 1.1 records.

An archive is a directory. ``bundles/*.warc.zst`` contain the records, several per frame, and the
Parquet table ``index`` maps each record ID to its bundle, frame and offset within that frame.
Tasks write content-addressed bundle files. Spark commits the index, and readers only access records
through it, so task retries and failures cannot duplicate or drop records.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.llm import files
from riskloom.llm.seekable import SeekableReader, SeekableWriter
from riskloom.llm.texts import iter_text_slices, utf8
from riskloom.operators.joins import join_lookup
from riskloom.session import ship_package, get_shuffle_partitions
from riskloom.sources import folders

INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
# Number of adjacent frames assigned to the same read task.
FRAMES_PER_READ = 8
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass(frozen=True)
class ArchiveLayout:
    """Archive write options. Sizes are in uncompressed bytes."""

    frame_bytes: int = 1 << 17
    bundle_bytes: int = 1 << 27
    level: int = 3
    min_revisit_bytes: int = 1000
    captured_at: str = "1970-01-01T00:00:00Z"


def record_id(page_id: int | None, payload_digest: str) -> str:
    """Return the deterministic WARC record ID for a page."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{payload_digest}').urn}>"


def _format_record(page: dict, captured_at: str) -> tuple[str, bytes]:
    """Return a page's record ID and serialized record. Revisits have HTTP headers but no payload."""
    payload = page["payload"]
    digest = page["digest"]
    original_id = page["original"]
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    block = (
        f"{http_header}{len(payload)}".encode()
        + _BLANK_LINE
        + (payload if original_id is None else b"")
    )
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": record_id(page["page_id"], digest),
        "WARC-Date": captured_at,
        "WARC-Target-URI": quote(page["url"], safe=punctuation) or "about:blank",
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "WARC-Profile": None if original_id is None else _REVISIT_PROFILE,
        "WARC-Refers-To": (
            None if original_id is None else record_id(original_id, digest)
        ),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    warc_header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return fields["WARC-Record-ID"], b"".join(
        [warc_header, _BLANK_LINE, block, _BLANK_LINE]
    )


def _parse_record(record: bytes) -> dict:
    warc_header, _, body = record.partition(_BLANK_LINE)
    version, *lines = warc_header.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("the index does not point at a WARC record")
    fields = dict(line.split(": ", 1) for line in lines)
    _, _, payload = body[: int(fields["Content-Length"])].partition(_BLANK_LINE)
    return {
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "refers_to_record": fields.get("WARC-Refers-To"),
        "payload_digest": base64.b32decode(
            fields["WARC-Payload-Digest"].split(":")[1]
        ).hex(),
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


class _BundleWriter:
    """Buffers the records and index entries of one bundle file until it is published."""

    def __init__(self, layout: ArchiveLayout) -> None:
        self._frame_bytes = layout.frame_bytes
        self._writer = SeekableWriter(layout.level)
        self._frame = bytearray()
        self._entries: list[dict] = []
        self.size = 0

    def add(self, record: bytes, **keys: object) -> None:
        location = {"frame": len(self._writer.frames), "offset": len(self._frame)}
        self._entries.append(keys | location | {"length": len(record)})
        self._frame += record
        self.size += len(record)
        if len(self._frame) >= self._frame_bytes:
            self._end_frame()

    def _end_frame(self) -> None:
        if self._frame:
            self._writer.add_frame(bytes(self._frame))
            self._frame.clear()

    def publish(self, archive_dir: str) -> pa.RecordBatch:
        self._end_frame()
        content = self._writer.finish()
        filename = f"{hashlib.sha256(content).hexdigest()[:32]}.warc.zst"
        files.publish(folders.join(archive_dir, "bundles", filename), content)
        return pa.RecordBatch.from_pylist(
            [e | {"bundle": filename} for e in self._entries], INDEX_SCHEMA
        )


def _with_originals(pages_df: DataFrame, min_bytes: int) -> DataFrame:
    """Add the payload ``digest`` and, for revisits, the page ID of the ``original``."""
    pages_df = pages_df.select(
        F.col("page_id").cast("long"),
        utf8("url").alias("url"),
        utf8("html").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    duplicates_df = (
        pages_df.filter(F.length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("holders"))
        .filter("holders > 1")
        .drop("holders")
    )
    joined_df = join_lookup(
        pages_df, duplicates_df, ["digest"], "left", match_nulls=False
    )
    return joined_df.withColumn("original", F.nullif("original", "page_id"))


def write_archive(
    pages_df: DataFrame, archive_dir: str, layout: ArchiveLayout = ArchiveLayout()
) -> None:
    """Write one record per row (``page_id``, ``url``, ``html``) to a new archive.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the largest ``page_id``
    is written as a response and the others as revisits of it. Rows tied for the largest ID are all
    responses, and duplicate rows produce duplicate records with the same record ID. Null IDs rank
    lowest, null HTML is treated as empty, and a null or empty URL becomes ``about:blank``.
    Characters that are invalid in a header are percent-encoded. Frames grow to fit records of any
    length. Other columns are ignored, and empty input produces an empty archive.

    :param archive_dir: an absolute path or URI on shared storage
    """

    def write_bundles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = _BundleWriter(layout)
        chunks = (
            batch[span]
            for batch in batches
            for span in iter_text_slices(batch["payload"])
        )
        for page in (page for chunk in chunks for page in chunk.to_pylist()):
            warc_id, record = _format_record(page, layout.captured_at)
            writer.add(record, record_id=warc_id, page_id=page["page_id"])
            if writer.size >= layout.bundle_bytes:
                yield writer.publish(archive_dir)
                writer = _BundleWriter(layout)
        if writer.size:
            yield writer.publish(archive_dir)

    ship_package(pages_df.sparkSession)
    records_df = _with_originals(pages_df, layout.min_revisit_bytes)
    index_df = records_df.mapInArrow(write_bundles, from_arrow_schema(INDEX_SCHEMA))
    index_df.write.parquet(folders.join(archive_dir, "index"))


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the index that maps each record to its location in the archive."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
        folders.join(archive_dir, "index")
    )


def _make_frame_reader(archive_dir: str) -> Callable:
    def read_frames(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for bundle, bundle_entries in groupby(entries, itemgetter("bundle")):
            with files.open_file(folders.join(archive_dir, "bundles", bundle)) as file:
                reader = SeekableReader(file)
                for frame_idx, frame_entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    frame = reader.frame(frame_idx)
                    records = (
                        frame[e["offset"] : e["offset"] + e["length"]]
                        for e in frame_entries
                    )
                    yield pa.RecordBatch.from_pylist(
                        list(map(_parse_record, records)), RECORD_SCHEMA
                    )

    return read_frames


def read_archive(
    spark: SparkSession, archive_dir: str, keys_df: DataFrame | None = None
) -> DataFrame:
    """Read an archive's records using ``RECORD_SCHEMA``. Revisits have a null ``payload``.

    :param keys_df: a ``record_id`` or ``page_id`` column to filter on; only matching frames are read
    """
    ship_package(spark)
    index_df = read_index(spark, archive_dir)
    if keys_df is not None:
        index_df = index_df.join(keys_df.distinct(), keys_df.columns, "left_semi")
    return (
        index_df.select("bundle", "frame", "offset", "length")
        .repartition(
            get_shuffle_partitions(spark),
            "bundle",
            F.expr(f"frame DIV {FRAMES_PER_READ}"),
        )
        .sortWithinPartitions("bundle", "frame", "offset")
        .mapInArrow(_make_frame_reader(archive_dir), from_arrow_schema(RECORD_SCHEMA))
    )


def resolve_revisits(records_df: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with narrow ``columns`` from the response each revisit refers to."""
    records_df = folders.materialize(records_df)
    referenced_ids_df = records_df.select(
        F.col("refers_to_record").alias("record_id")
    ).distinct()
    originals_df = (
        join_lookup(
            records_df, referenced_ids_df, ["record_id"], "left_semi", match_nulls=False
        )
        .select(
            F.col("record_id").alias("refers_to_record"),
            F.struct(*columns).alias("original"),
        )
        .distinct()
    )
    return join_lookup(
        records_df, originals_df, ["refers_to_record"], "left", match_nulls=False
    )
