"""Deterministic sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.storage import materialize

_BUCKET_BITS = 12


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, one_in_n: int, seed: int
) -> DataFrame:
    """Sample ``1 / one_in_n`` of each stratum, rounded up, and add the stratum and sample sizes.

    Selects the rows with the lowest hashes of their unique ``key``. Row counts per hash bucket give
    each bucket's offset within its stratum, so only the selected buckets are sorted, each
    independently, rather than the whole stratum.
    """
    hashed = (
        materialize(df)
        .withColumn("_lot", F.xxhash64(F.lit(seed), key))
        .withColumn("_bucket", F.shiftright("_lot", 64 - _BUCKET_BITS))
    )
    bucket_keys = [*strata, "_bucket"]
    stratum_window = Window.partitionBy(*strata)
    selected_buckets = (
        hashed.groupBy(*bucket_keys)
        .count()
        .withColumn(
            "_ahead",
            F.sum("count").over(stratum_window.orderBy("_bucket")) - F.col("count"),
        )
        .withColumn("stratum_size", F.sum("count").over(stratum_window))
        .withColumn("sample_size", F.ceil(F.col("stratum_size") / one_in_n))
        .filter("_ahead < sample_size")
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("_lot", key)
    )
    return (
        hashed.join(selected_buckets, bucket_keys)
        .withColumn("_place", F.col("_ahead") + rank_in_bucket)
        .filter("_place <= sample_size")
        .select(*df.columns, "stratum_size", "sample_size")
    )
