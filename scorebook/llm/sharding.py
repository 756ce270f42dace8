"""Build shuffled training shards with a two-pass external shuffle using built-in Spark functions.

The first pass partitions the records by seeded hashes into buckets that fit in memory. The second
permutes each bucket with Fisher-Yates and writes it. Because bucket assignment and each bucket's
permutation are uniform, the concatenated buckets form a uniform permutation of their shard.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RECORD_OVERHEAD = 16

# A key jumps about ln(num_shards) times. Fewer than one key in 10 ** 20 reaches this limit.
MAX_JUMPS = 64


def write_shards(
    documents: DataFrame,
    path: str,
    num_shards: int,
    *,
    seed: int = 0,
    bucket_bytes: int = 2**25
) -> DataFrame:
    """Write ``documents`` as Parquet partitioned by ``shard``, sorted by ``slot``; read them back.

    Shard assignment depends only on ``doc_id``, the seed and the shard count, and adding a shard
    moves rows only into the new shard. Duplicate texts are distributed like any others. Slots start
    at 0 in each shard and are deterministic on any cluster for the same rows and arguments. A task
    holds a few copies of a bucket, which has about ``bucket_bytes`` of text. The write fails if
    ``path`` already exists.

    All rows are kept, including those with nulls. Rows with the same id, or a null id, share a
    bucket. Existing ``shard`` and ``slot`` columns are replaced. Empty input yields an empty table.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    documents = documents.drop("shard", "slot")
    (total_bytes,) = documents.agg(F.sum(record_size())).first()
    buckets_per_shard = math.ceil((total_bytes or 1) / num_shards / bucket_bytes)

    local_bucket = F.pmod(
        F.xxhash64(F.lit(seed), F.lit("bucket"), "doc_id"), F.lit(buckets_per_shard)
    )
    bucket = (
        assign_shard(F.col("doc_id"), num_shards, seed) * buckets_per_shard
        + local_bucket
    ).cast("int")
    bucketed = documents.select(bucket.alias("bucket"), F.struct("*").alias("record"))

    shard = F.floor(F.col("bucket") / buckets_per_shard).cast("int")
    running_count = F.sum("count").over(Window.partitionBy(shard).orderBy("bucket"))
    counts = bucketed.groupBy("bucket").count()
    first_slots = counts.select(
        "bucket", (running_count - F.col("count")).alias("first_slot")
    )

    # Union each bucket's first slot with its records as an extra row to avoid a join. Spark's
    # shuffle() is Fisher-Yates seeded by partition index, so each bucket gets its own partition.
    buckets = (
        bucketed.unionByName(first_slots, allowMissingColumns=True)
        .repartitionById(num_shards * buckets_per_shard, "bucket")
        .groupBy("bucket")
        .agg(
            F.max("first_slot").alias("first_slot"),
            F.collect_list("record").alias("records"),
        )
        .withColumn(
            "records",
            F.shuffle(F.array_sort("records", _compare_records), seed * 2**24),
        )
    )
    exploded = buckets.select(
        "bucket", "first_slot", F.posexplode("records").alias("at", "record")
    )
    slot = F.col("first_slot") + F.col("at")
    sharded = exploded.select("record.*", slot.alias("slot"), shard.alias("shard"))
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )
    return documents.sparkSession.read.schema(sharded.schema).parquet(path)


def record_size() -> Column:
    """Return a document's size in bytes: its UTF-8 text length plus a fixed overhead."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + RECORD_OVERHEAD


def assign_shard(key: Column, num_shards: int, seed: int = 0) -> Column:
    """Assign a key to a shard using jump consistent hashing (Lamping and Veach, 2014)."""

    def jump(shard: Column, _: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), key, shard), 11) + 1
        ) / 2.0**53
        target = (shard + 1) / uniform
        return F.when(target < num_shards, target.cast("int")).otherwise(shard)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(min(num_shards, MAX_JUMPS))), F.lit(0), jump
    )


def _compare_records(first: Column, second: Column) -> Column:
    """Compare records by id and text so that the result does not depend on input order."""
    left, right = (
        F.struct(record["doc_id"], record["text"]) for record in (first, second)
    )
    return F.when(left < right, -1).when(left > right, 1).otherwise(0)
