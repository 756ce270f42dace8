"""Store a corpus as compressed token id files, sorted by document id.

A folder contains ``*.ids`` files, whose names sort in document order, and a Parquet ``manifest``
that lists them and is committed last. Each file is a sequence of independently readable blocks:

    header       "IDS1", then vocabulary size, document count and encoded byte count
                 (little-endian uint32)
    documents    id (int64), id validity flag (byte) and token count (uint32) per document
    encoded ids  see ``range_coder``
    checksums    CRC-32 of all the above, and CRC-32 of the decoded ids
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scorebook.llm.batches import (
    Batches,
    select_id_and_text,
    lengths_to_offsets,
    split_text_batches,
)
from scorebook.llm.files import create_file, open_file
from scorebook.llm.range_coder import decode_block, encode_block
from scorebook.llm.tokenizing import ID, TextEncoder, WordEncoder
from scorebook.storage import join_path, qualify_path

MAGIC = b"IDS1"
HEADER, CHECKSUMS = "<4sIII", "<II"
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])

# A block's document table entries and their concatenated token ids.
Block = tuple[np.ndarray, np.ndarray]


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str | Path,
    eos_id: int,
    *,
    by_word: bool = False,
    block_ids: int = 2**22,
    file_blocks: int = 128,
) -> None:
    """Tokenize each ``text``, append ``eos_id``, and write the token ids by ascending ``doc_id``.

    ``tokenizer_path`` points to a file saved by the tokenizers library. Set ``by_word`` if the
    tokenizer is compatible with ``WordEncoder``, which is many times faster. Each block contains
    whole documents totalling about ``block_ids`` tokens. Fails if the folder has a manifest.

    A null or empty text produces only ``eos_id``. Duplicate rows are preserved, rows with the same
    id are sorted by text, and null ids sort first. Empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    folder = qualify_path(spark, folder)
    broadcast_tokenizer = spark.sparkContext.broadcast(
        Tokenizer.from_file(str(tokenizer_path))
    )

    def write_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        tokenizer = broadcast_tokenizer.value
        encoder = WordEncoder(tokenizer) if by_word else TextEncoder(tokenizer)
        vocab_size = max(tokenizer.get_vocab_size(), eos_id + 1)
        chunks = split_text_batches(batches, 2**24)
        blocks = _fill_blocks(
            (_tokenize(chunk, encoder, eos_id) for chunk in chunks), block_ids
        )
        for file_index, first_block in enumerate(blocks):
            filename = (
                f"part-{TaskContext.get().partitionId():08d}-{file_index:06d}.ids"
            )
            n_tokens = 0
            with create_file(folder, filename) as file:
                for entries, ids in chain(
                    [first_block], islice(blocks, file_blocks - 1)
                ):
                    file.write(pack_block(entries, ids, vocab_size))
                    n_tokens += len(ids)
            yield pa.record_batch({"file": [filename], "n_tokens": [n_tokens]})

    texts = select_id_and_text(documents)
    partitioned_texts = texts.repartitionByRange(
        max(texts.rdd.getNumPartitions(), 1), "doc_id"
    )
    sorted_texts = partitioned_texts.sortWithinPartitions("doc_id", "text")
    files = sorted_texts.mapInArrow(write_partition, "file string, n_tokens long")
    # This unpartitioned window only processes one small row per file.
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    files.withColumn("start", start_offset).write.parquet(join_path(folder, "manifest"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Token ids are packed as little-endian uint32. A corrupt or truncated file fails the read.
    """
    folder = qualify_path(spark, folder)

    def read_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for manifest_row in chain.from_iterable(batch.to_pylist() for batch in batches):
            start_offset = manifest_row["start"]
            with open_file(folder, manifest_row["file"]) as file:
                while start_offset < manifest_row["start"] + manifest_row["n_tokens"]:
                    entries, ids = read_block(file)
                    offsets = lengths_to_offsets(entries["n_tokens"])
                    columns = {
                        "doc_id": pa.array(
                            entries["doc_id"].copy(), mask=~entries["has_id"]
                        ),
                        "start": start_offset + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": [
                            ids[start:end].tobytes() for start, end in pairwise(offsets)
                        ],
                    }
                    yield pa.record_batch(columns)
                    start_offset += len(ids)

    manifest = spark.read.parquet(join_path(folder, "manifest"))
    files = manifest.repartitionByRange(max(manifest.count(), 1), "file")
    return files.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def pack_block(entries: np.ndarray, ids: np.ndarray, vocab_size: int) -> bytes:
    """Serialize a block with its header and checksums."""
    encoded = encode_block(ids, vocab_size)
    header = struct.pack(HEADER, MAGIC, vocab_size, len(entries), len(encoded))
    body = header + entries.tobytes() + encoded
    return body + struct.pack(CHECKSUMS, zlib.crc32(body), zlib.crc32(ids))


def read_block(file: pa.NativeFile) -> Block:
    """Read and verify the block at a file's current position."""
    header = _read_exactly(file, struct.calcsize(HEADER))
    magic, vocab_size, n_documents, encoded_size = struct.unpack(HEADER, header)
    if magic != MAGIC:
        raise ValueError("not a block of token ids")
    document_table = _read_exactly(file, n_documents * DOCUMENT_DTYPE.itemsize)
    encoded = _read_exactly(file, encoded_size)
    body_crc, ids_crc = struct.unpack(
        CHECKSUMS, _read_exactly(file, struct.calcsize(CHECKSUMS))
    )
    if zlib.crc32(header + document_table + encoded) != body_crc:
        raise ValueError("a block of token ids fails its checksum")
    entries = np.frombuffer(document_table, dtype=DOCUMENT_DTYPE)
    ids = decode_block(encoded, int(entries["n_tokens"].sum()), vocab_size).astype(ID)
    if zlib.crc32(ids) != ids_crc:
        raise ValueError("the decoded token ids fail their checksum")
    return entries, ids


def _tokenize(batch: pa.RecordBatch, encoder: TextEncoder, eos_id: int) -> Block:
    ids, offsets = encoder.encode(batch["text"])
    entries = np.empty(batch.num_rows, dtype=DOCUMENT_DTYPE)
    entries["doc_id"] = batch["doc_id"].fill_null(0)
    entries["has_id"] = batch["doc_id"].is_valid()
    entries["n_tokens"] = np.diff(offsets) + 1
    return entries, np.insert(ids, offsets[1:], eos_id)


def _fill_blocks(chunks: Iterable[Block], block_ids: int) -> Iterator[Block]:
    """Group whole documents into blocks, flushing each once it reaches ``block_ids`` tokens."""
    entries = np.empty(0, DOCUMENT_DTYPE)
    ids = np.empty(0, ID)
    for chunk_entries, chunk_ids in chunks:
        entries = np.concatenate([entries, chunk_entries])
        ids = np.concatenate([ids, chunk_ids])
        while len(ids) >= block_ids:
            offsets = lengths_to_offsets(entries["n_tokens"])
            split_index = np.searchsorted(offsets, block_ids)
            yield entries[:split_index], ids[: offsets[split_index]]
            entries = entries[split_index:]
            ids = ids[offsets[split_index] :]
    if len(entries):
        yield entries, ids


def _read_exactly(file: pa.NativeFile, size: int) -> bytes:
    if file.tell() + size > file.size():
        raise ValueError("a file of token ids ends within a block")
    return file.read(size)
