"""Tests for WARC bundles: sequential reads, indexed random access and payload deduplication."""

import hashlib
import io
import re
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import PythonException

from scorebook.llm import queries, warc
from tests.compare import rows
from tests.llm.corpus import generate_words, stored

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)


def build_pages_table(pages):
    table = pa.Table.from_pylist(
        [dict(zip(PAGES_SCHEMA.names, page)) for page in pages], PAGES_SCHEMA
    )
    return table.append_column("digest", pa.nulls(len(table), pa.int32()))


def round_trip(spark, data_dir, pages):
    pq.write_table(build_pages_table(pages), data_dir / "pages.parquet")
    return rows(queries.archive_round_trip(spark, str(data_dir)))


def build_expected_record(page_id, html, original_page_id=None):
    payload = (html or "").encode()
    record_type = "response" if original_page_id is None else "revisit"
    return (
        page_id,
        len(payload),
        hashlib.sha1(payload).hexdigest(),
        record_type,
        original_page_id,
    )


def test_duplicate_payloads_of_1000_bytes_become_revisits_of_max_page_id(
    spark, tmp_path
):
    large_html, small_html = "é" * 500, "x" * 999
    # This payload mimics the boundary between two WARC records.
    fake_boundary = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    duplicates = [
        (page_id, f"http://a.example/{page_id}", large_html) for page_id in range(300)
    ]
    edge_cases = [
        (400, None, small_html),
        (401, "http://a.example/\r\nWARC-Type: é", small_html),
        (402, "", None),
        (403, "http://a.example/", ""),
        *[(404, "http://a.example/", fake_boundary * 30_000)] * 2,
    ]
    expected = [
        *(build_expected_record(page_id, large_html, 299) for page_id in range(299)),
        *(
            build_expected_record(page_id, html)
            for page_id, _, html in [duplicates[-1], *edge_cases]
        ),
        build_expected_record(None, large_html, 299),
    ]
    assert (
        round_trip(
            spark, tmp_path, [*duplicates, *edge_cases, (None, None, large_html)]
        )
        == expected
    )


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert round_trip(spark, tmp_path, []) == []


def test_bundle_is_standard_warc_and_indexed_fetch_reads_one_frame(spark, tmp_path):
    pages = [
        (page_id, f"http://a.example/{page_id}", " ".join(generate_words(page_id, 100)))
        for page_id in range(60)
    ]
    archive_dir = str(tmp_path)
    warc_date = datetime(2026, 1, 2, tzinfo=UTC)
    source_df = spark.createDataFrame(build_pages_table(pages)).coalesce(1)
    warc.write_archive(
        source_df, archive_dir, warc_date, frame_bytes=3000, bundle_bytes=8000
    )

    bundles = sorted(tmp_path.glob("*.warc.zst"))
    decompressor = zstandard.ZstdDecompressor()
    concatenated = io.BytesIO(b"".join(bundle.read_bytes() for bundle in bundles))
    stream = decompressor.stream_reader(concatenated, read_across_frames=True).read()
    record_count = 0
    while stream:
        header, rest = stream.split(b"\r\n\r\n", 1)
        length = int(re.search(rb"\r\nContent-Length: (\d+)", header)[1])
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2026-01-02T00:00:00Z" in header
        )
        assert rest[length : length + 4] == b"\r\n\r\n"
        stream = rest[length + 4 :]
        record_count = record_count + 1
    assert record_count == 60 and len(bundles) > 1

    index_df = warc.read_index(spark, archive_dir)
    entry = index_df.filter("frame = 1 AND offset > 0").first()
    content = bytearray((tmp_path / entry.bundle).read_bytes())
    first_frame_end = warc.frame_offsets(pa.BufferReader(content))[1]
    content[first_frame_end // 2] ^= 1
    (tmp_path / entry.bundle).write_bytes(content)
    fetched_df = warc.read_records(
        index_df.filter(index_df.record_id == entry.record_id), archive_dir
    )
    _, url, html = pages[entry.page_id]
    assert rows(fetched_df, "url", "payload") == [(url, html.encode())]
    with pytest.raises(PythonException, match="ZstdError"):
        warc.read_records(index_df, archive_dir).collect()


def test_pages_round_trip(spark, small_data_dir):
    expected = [
        build_expected_record(row["page_id"], row["html"])
        for row in stored(small_data_dir, "pages")
    ]
    assert rows(queries.archive_round_trip(spark, small_data_dir)) == sorted(expected)
