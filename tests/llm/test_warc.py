"""Test WARC archives: lossless round trips, the file format and random access."""

import io
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import zstandard

from riskloom.llm import jobs, jobs_sql, warc
from riskloom.llm.seekable import SeekableReader, SeekableWriter
from riskloom.sources.tables import create_local_df
from tests.llm.corpora import (
    assert_same_rows,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import assert_matches_sql

# Synthetic payload and URL that mimic WARC record syntax to test for header injection.
FORGED_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
FORGED_URL = "http://example.com/ä b\\r\\nWARC-Type: revisit"
ROWS = [
    *((n, generate_prose(n % 40, 200)) for n in range(60)),
    *((n, "é" * 500) for n in (100, 101)),
    *((n, "e" * 999) for n in (102, 103)),
    *[(104, generate_prose(77, 200))] * 2,
    (None, generate_prose(77, 200)),
    (105, FORGED_PAYLOAD),
    *make_edge_case_rows(),
]


def make_pages_df(spark, rows):
    url_expr = f"element_at(array('http://example.com/', NULL, '{FORGED_URL}'), int(doc_id & 1) + 1 + "
    with_url_df = make_documents_df(spark, rows).selectExpr(
        "*", f"{url_expr} int(doc_id = 105)) AS url"
    )
    return with_url_df.withColumnsRenamed({"doc_id": "page_id", "text": "html"})


@pytest.fixture
def archive(spark, tmp_path) -> Path:
    archive_dir = tmp_path / "an archive"
    warc.write_archive(
        make_pages_df(spark, ROWS),
        f"file:{archive_dir}",
        warc.ArchiveLayout(5000, 20_000),
    )
    return archive_dir


def test_job_matches_sql(spark, supplied):
    assert_matches_sql(
        jobs.archive_round_trip(spark, supplied), jobs_sql.ARCHIVED_PAGES, supplied
    )


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
@pytest.mark.usefixtures("as_if_large")
def test_job_matches_sql_on_edge_case_tables(spark, tmp_path, rows):
    make_pages_df(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    actual_df = jobs.archive_round_trip(spark, str(tmp_path))
    assert_matches_sql(actual_df, jobs_sql.ARCHIVED_PAGES, str(tmp_path))


def test_payloads_round_trip_byte_for_byte(spark, archive):
    records = warc.read_archive(spark, str(archive)).collect()
    payloads = {r.record_id: r.payload for r in records if r.record_type == "response"}
    actual = [
        (r.page_id, payloads[r.refers_to_record or r.record_id].decode())
        for r in records
    ]
    assert sorted(actual, key=str) == sorted(
        ((n, html or "") for n, html in ROWS), key=str
    )
    escaped_url = "http://example.com/%C3%A4%20b%0D%0AWARC-Type:%20revisit"
    assert {r.url for r in records} == {
        "http://example.com/",
        "about:blank",
        escaped_url,
    }


def test_bundle_is_standard_zstd_stream_matching_index_and_seek_table(spark, archive):
    index = warc.read_index(spark, str(archive)).toPandas()
    assert (
        index.bundle.nunique() > 3 and index.frame.max() > 1 and index.offset.max() > 0
    )
    for bundle_name, entries in index.groupby("bundle"):
        content = (archive / "bundles" / bundle_name).read_bytes()
        decompressed = (
            zstandard.ZstdDecompressor().stream_reader(io.BytesIO(content)).read()
        )
        num_frames, _, magic = struct.unpack("<IBI", content[-9:])
        frame_sizes = [
            size
            for _, size, _ in struct.iter_unpack(
                "<III", content[-9 - 12 * num_frames : -9]
            )
        ]
        assert (
            magic == 0x8F92EAB1
            and len(decompressed) == sum(frame_sizes) == entries.length.sum()
        )
        for entry in entries.itertuples():
            record = decompressed[sum(frame_sizes[: entry.frame]) + entry.offset :][
                : entry.length
            ]
            assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
            assert f"WARC-Record-ID: {entry.record_id}".encode() in record


def test_lookup_reads_only_the_target_frame(spark, archive):
    entry = (
        warc.read_index(spark, str(archive))
        .filter("frame = 2 AND page_id < 60")
        .first()
    )
    for path in (archive / "bundles").iterdir():
        # Deliberately corrupt the first frame of the target bundle and truncate all other bundles.
        path.write_bytes(
            b"x" * 50 + path.read_bytes()[50:] if path.name == entry.bundle else b""
        )
    record_ids_df = create_local_df(spark, [(entry.record_id,)], "record_id STRING")
    actual_df = warc.read_archive(spark, str(archive), record_ids_df)
    assert_same_rows(actual_df.select("page_id"), [(entry.page_id,)])


def test_rejects_corrupt_files():
    writer = SeekableWriter(level=1)
    writer.add_frame(b"too short to compress")
    content = writer.finish()
    with pytest.raises(ValueError, match="checksum"):
        SeekableReader(pa.BufferReader(content.replace(b"short", b"shirt"))).frame(0)
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(pa.BufferReader(content[:-1]))
