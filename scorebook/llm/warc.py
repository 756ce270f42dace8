"""Store web pages as WARC 1.1 records in seekable Zstandard bundles.

A bundle is a sequence of independent frames, each containing whole records, followed by a seek
table in Zstandard's seekable format. Decompressing the whole bundle yields a plain WARC file. The
Parquet ``index`` next to the bundles is committed last and maps each record id to a bundle, a frame
and an offset within that frame. Fetching a record reads only the bundle's footer and one frame.
"""

import base64
import hashlib
import math
import struct
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from typing import Any
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from scorebook.llm.batches import Batches, lengths_to_offsets
from scorebook.llm.files import create_file, open_file
from scorebook.llm.skew import salted_join
from scorebook.storage import join_path, materialize, qualify_path, scratch_scope

# The seekable format's skippable frame: its header, an entry per frame, and its footer.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
SEEK_HEADER = "<II"
SEEK_ENTRY = "<II"
SEEK_FOOTER = "<IBI"

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)
BLANK_LINE = b"\r\n\r\n"
URI_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="

BYTES_PER_TASK = 2**25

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

Row = dict[str, Any]


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    *,
    revisit_bytes: int = 1000,
    frame_bytes: int = 2**18,
    bundle_bytes: int = 2**26,
) -> None:
    """Write a record for every row of ``page_id``, ``url`` and ``html``, dated ``captured_at``.

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the page with the largest id
    becomes the response record and the others become revisit records that refer to it. Frames are
    flushed at ``frame_bytes`` uncompressed, and bundles at ``bundle_bytes`` compressed. Fails if
    the folder already has an index.

    A null html becomes an empty payload, and a null url becomes ``about:blank``. Characters that
    are invalid in a URI are percent-encoded. Null ids sort lowest. Duplicate rows are all written
    with the same record id. Empty input produces an empty index.
    """
    folder = qualify_path(pages.sparkSession, folder)
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(write_checksum=True)
        records = ((page, format_record(page, warc_date)) for page in _rows(batches))
        frames = (
            _compress_frame(batch, compressor)
            for batch in _batch_by_size(records, frame_bytes)
        )
        for bundle in _batch_by_size(frames, bundle_bytes):
            yield _write_bundle(folder, bundle)

    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
    ).withColumn("record_id", _record_uuid())
    with scratch_scope():
        revisits = materialize(
            _find_revisits(captures.where(F.length("payload") >= revisit_bytes))
        )
        records = captures.join(revisits, "record_id", "left")
        index = records.mapInArrow(write_partition, from_arrow_schema(INDEX_SCHEMA))
        index.write.parquet(join_path(folder, "index"))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive's index of record locations, with the columns of ``INDEX_SCHEMA``."""
    return spark.read.parquet(join_path(folder, "index"))


def read_records(index_entries: DataFrame, folder: str) -> DataFrame:
    """Read the records for the given index entries, with the columns of ``RECORD_SCHEMA``.

    Only the referenced frames are read, once each. Revisit records have no payload. A corrupt
    frame, a payload digest mismatch or a record id mismatch fails the read.
    """
    folder = qualify_path(index_entries.sparkSession, folder)

    def read_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor()
        for bundle, bundle_entries in groupby(_rows(batches), itemgetter("bundle")):
            with open_file(folder, bundle) as file:
                offsets = frame_offsets(file)
                for frame_index, frame_entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    start, end = offsets[frame_index : frame_index + 2]
                    frame = decompressor.decompress(file.read_at(end - start, start))
                    records = [_extract_record(frame, entry) for entry in frame_entries]
                    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)

    locations = index_entries.select("record_id", "bundle", "frame", "offset", "length")
    # By default, Spark would size partitions by the index rather than by the records it points to.
    (total_bytes,) = locations.agg(F.sum("length")).first()
    n_partitions = math.ceil((total_bytes or 1) / BYTES_PER_TASK)
    partitioned_locations = locations.repartitionByRange(
        n_partitions, "bundle", "frame"
    )
    sorted_locations = partitioned_locations.sortWithinPartitions(
        "bundle", "frame", "offset"
    )
    return sorted_locations.mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))


def frame_offsets(file: pa.NativeFile) -> np.ndarray:
    """Read each frame's start offset and the last frame's end offset from a bundle's seek table."""
    entry_size = struct.calcsize(SEEK_ENTRY)
    footer_size = struct.calcsize(SEEK_FOOTER)
    footer_start = file.size() - footer_size
    n_frames, flags, magic = struct.unpack(
        SEEK_FOOTER, file.read_at(footer_size, footer_start)
    )
    if magic != SEEKABLE_MAGIC or flags:
        raise ValueError("the bundle does not end with a plain seek table")
    seek_table = file.read_at(
        n_frames * entry_size, footer_start - n_frames * entry_size
    )
    return lengths_to_offsets(
        [
            compressed_size
            for compressed_size, _ in struct.iter_unpack(SEEK_ENTRY, seek_table)
        ]
    )


def format_record(page: Row, warc_date: str) -> bytes:
    """Serialize a page as a response record, or as a revisit record if it has an ``original``."""
    original = page["original"]
    block = HTTP_HEADER_TEMPLATE.format(len(page["payload"])).encode() + BLANK_LINE
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"], URI_SAFE_CHARACTERS),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['digest'])).decode()}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = f"<{original['record_id']}>"
        fields["WARC-Refers-To-Target-URI"] = quote(
            original["url"], URI_SAFE_CHARACTERS
        )
        fields["WARC-Refers-To-Date"] = warc_date
    else:
        block += page["payload"]
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_lines = (
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return (
        "\r\n".join(["WARC/1.1", *header_lines]).encode()
        + BLANK_LINE
        + block
        + BLANK_LINE
    )


def parse_record(record: bytes) -> Row:
    """Parse a record produced by ``format_record`` and verify its payload digest."""
    header, _, body = record.partition(BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    payload = None
    if fields["WARC-Type"] == "response":
        _, _, payload = body[: int(fields["Content-Length"])].partition(BLANK_LINE)
        if hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(
                f"the payload of {fields['WARC-Record-ID']} fails its digest"
            )
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "refers_to_record": fields.get("WARC-Refers-To", "").strip("<>") or None,
        "payload_digest": digest,
        "payload": payload,
    }


def _record_uuid() -> Column:
    """Build a name-based UUID, so a page's record id is deterministic across write attempts."""
    name_hash = F.md5(F.to_json(F.struct("page_id", "url", "digest")))
    return F.regexp_replace(
        name_hash, "^(.{8})(.{4}).(.{3}).(.{3})", "urn:uuid:$1-$2-3$3-8$4-"
    )


def _find_revisits(captures: DataFrame) -> DataFrame:
    """Map each revisit record to its ``original`` without shuffling payloads."""
    captures = materialize(captures.drop("payload"))
    originals = captures.groupBy("digest").agg(
        F.max(F.struct("page_id", "record_id", "url")).alias("original"),
        F.count("*").alias("rows"),
    )
    duplicates = salted_join(
        captures, originals.where(F.col("rows") > 1), "digest", "record_id"
    )
    revisits = duplicates.where(F.col("record_id") != F.col("original.record_id"))
    return revisits.select("record_id", "original").distinct()


def _rows(batches: Batches) -> Iterator[Row]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _batch_by_size(
    items: Iterable[tuple[Any, bytes]], target_bytes: int
) -> Iterator[list[tuple[Any, bytes]]]:
    """Batch (metadata, bytes) pairs, flushing each batch once it reaches ``target_bytes``."""
    batch, batch_bytes = [], 0
    for metadata, data in items:
        batch.append((metadata, data))
        batch_bytes += len(data)
        if batch_bytes >= target_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _compress_frame(
    records: list[tuple[Row, bytes]], compressor: zstandard.ZstdCompressor
) -> tuple[list[Row], bytes]:
    entries, offset = [], 0
    for page, record in records:
        location = {"offset": offset, "length": len(record)}
        entries.append(
            {"record_id": page["record_id"], "page_id": page["page_id"], **location}
        )
        offset += len(record)
    return entries, compressor.compress(b"".join(record for _, record in records))


def _write_bundle(folder: str, frames: list[tuple[list[Row], bytes]]) -> pa.RecordBatch:
    """Write frames to a bundle named by their content hash and return their index entries."""
    content_hash = hashlib.sha1()
    seek_table = bytearray()
    for entries, frame in frames:
        content_hash.update(frame)
        seek_table += struct.pack(
            SEEK_ENTRY, len(frame), sum(entry["length"] for entry in entries)
        )
    seek_table += struct.pack(SEEK_FOOTER, len(frames), 0, SEEKABLE_MAGIC)
    filename = f"bundle-{TaskContext.get().partitionId():06d}-{content_hash.hexdigest()[:16]}.warc.zst"
    with create_file(folder, filename) as file:
        file.writelines(frame for _, frame in frames)
        file.write(
            struct.pack(SEEK_HEADER, SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )
    index = [
        entry | {"bundle": filename, "frame": frame_index}
        for frame_index, (entries, _) in enumerate(frames)
        for entry in entries
    ]
    return pa.RecordBatch.from_pylist(index, INDEX_SCHEMA)


def _extract_record(frame: bytes, entry: Row) -> Row:
    record = parse_record(frame[entry["offset"] : entry["offset"] + entry["length"]])
    if record["record_id"] != entry["record_id"]:
        raise ValueError(f"the index is wrong about {entry['record_id']}")
    return record
