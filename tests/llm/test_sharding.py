"""Tests for sharding: completeness, contiguous slots, deterministic shuffling and resharding."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from scorebook.llm import queries
from scorebook.llm.sharding import assign_shard, write_shards
from tests.builders import with_shuffle_partitions
from tests.compare import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, stored


def assert_contiguous_slots(shard_slots):
    sizes = sorted(Counter(shard for shard, _ in shard_slots).items())
    assert sorted(shard_slots) == [
        (shard, slot) for shard, size in sizes for slot in range(size)
    ]


def test_buckets_are_shuffled_deterministically_and_written_in_slot_order(
    spark, tmp_path
):
    corpus = [(doc_id, "the same text") for doc_id in range(3000)]

    def write_and_collect(session, name, docs, seed=0):
        path = str(tmp_path / name)
        source_df = documents(session, docs)
        shards_df = write_shards(source_df, path, 2, seed=seed, bucket_bytes=15_000)
        return rows(shards_df, "shard", "slot", "doc_id")

    assignments = write_and_collect(spark, "first", corpus)
    assert_contiguous_slots([assignment[:2] for assignment in assignments])
    assert assignments == write_and_collect(
        with_shuffle_partitions(spark, 5), "again", corpus[::-1]
    )
    assert (
        len(
            set(assignments) & set(write_and_collect(spark, "reseeded", corpus, seed=1))
        )
        < 20
    )

    buckets = [
        pq.ParquetFile(path).read() for path in tmp_path.glob("first/*/*.parquet")
    ]
    assert len(buckets) == 6
    for bucket in buckets:
        assert 400 < len(bucket) < 600 and set(np.diff(bucket["slot"])) == {1}
        assert 0.43 < np.mean(np.diff(bucket["doc_id"]) > 0) < 0.57
        assert abs(np.corrcoef(bucket["doc_id"], bucket["slot"])[0, 1]) < 0.17


def test_adding_shard_rebalances_evenly_and_only_moves_rows_to_new_shard(spark):
    shard_columns = (
        assign_shard(F.col("id"), count).alias(f"of_{count}") for count in (1, 9, 10)
    )
    actual = rows(spark.range(20_000).select(*shard_columns))
    assert all(
        single_shard == 0 and after in (before, 9)
        for single_shard, before, after in actual
    )
    assert all(
        1800 < size < 2200 for size in Counter(after for *_, after in actual).values()
    )


def test_sharding_preserves_edge_case_rows_and_columns(spark, tmp_path):
    corpus = [*enumerate(EDGE_CASE_TEXTS), (99, "twice"), (99, "twice"), (None, None)]
    source_df = documents(
        spark, corpus, "shard", "slot", "bucket", "record", "first_slot", "at"
    )
    source_df = source_df.withColumn(
        "tags", F.create_map(F.lit("kind"), F.lit("unordered"))
    )
    shards_df = write_shards(source_df, str(tmp_path / "odd"), 3)
    assert rows(shards_df, "doc_id", "text", "bucket") == [
        (*row, "clash") for row in corpus
    ]
    assert_contiguous_slots(rows(shards_df, "shard", "slot"))
    assert rows(write_shards(documents(spark, []), str(tmp_path / "none"), 3)) == []


def test_shuffled_shards_assigns_every_document(spark, small_data_dir):
    result = queries.shuffled_shards(spark, small_data_dir).toArrow()
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in stored(small_data_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text))
        for doc_id, text in sorted(texts.items())
    ]
    assert rows(result, "doc_id", "size", "text_crc32") == expected
    assert_contiguous_slots(rows(result, "shard", "slot"))
    assert all(
        new_shard in (shard, 40)
        for shard, new_shard in rows(result, "shard", "grown_shard")
    )
