"""Compact the load history by deduplicating reruns of the same execution date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.times import parse_ingestion_time
from scorebook.marts.staging import filter_non_null_ids, get_latest_per_key
from scorebook.operators.groups import broadcast_if_small, join_lookup
from scorebook.schemas import DELIVERY_KEY, RAW_MATCHES_SCHEMA
from scorebook.sources.tables import overwrite_parquet
from scorebook.storage import materialize_with_metrics, require_disjoint_paths

# Each date is hash-partitioned into slices of about this many rows, with one file per slice.
SLICE_ROWS = 100_000
SLICES_PER_TASK = 3


def compact_reruns(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Keep each match's latest row per competition and date, and return counts of removed rows.

    The deduplicated rows overwrite ``output_path``, partitioned by execution date. Staging them
    gives the same result as staging the input, which is not modified.
    """
    require_disjoint_paths(spark, input_path, output_path)
    raw_matches = spark.read.schema(RAW_MATCHES_SCHEMA).parquet(input_path)
    deliveries, metrics = materialize_with_metrics(
        _summarise_deliveries(raw_matches),
        rows=F.zeroifnull(F.sum("rows_before")),
        suspects=F.count_if("may_repeat"),
    )
    deduplicated = _deduplicate_deliveries(raw_matches, deliveries, metrics["rows"])
    compacted = overwrite_parquet(deduplicated, output_path, "execution_date")
    candidate_keys = deliveries.filter("may_repeat").select(*DELIVERY_KEY)
    duplicate_counts = _count_exact_duplicates(
        raw_matches, broadcast_if_small(candidate_keys, metrics["suspects"])
    )
    return _count_removed_rows(
        join_lookup(deliveries, duplicate_counts, DELIVERY_KEY, "left"), compacted
    )


def _summarise_deliveries(raw_matches: DataFrame) -> DataFrame:
    """Return counts per delivery, flagging it as ``may_repeat`` if two of its rows share a hash."""
    row_hash = F.when(F.isnotnull("match_id"), F.xxhash64(*raw_matches.columns))
    hashed = raw_matches.select(
        *DELIVERY_KEY, parse_ingestion_time().alias("run"), row_hash.alias("row_hash")
    )
    # Nearly all hashes are unique, so partial aggregation before the shuffle would waste memory.
    return (
        hashed.repartition(*hashed.columns)
        .groupBy(*hashed.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(*DELIVERY_KEY)
        .agg(
            F.count_distinct("run").alias("runs"),
            F.sum("copies").alias("rows_before"),
            F.expr("sum(if(row_hash IS NULL, copies, 0)) AS null_id_rows"),
            F.expr("bool_or(row_hash IS NOT NULL AND copies > 1) AS may_repeat"),
        )
    )


def _deduplicate_deliveries(
    raw_matches: DataFrame, deliveries: DataFrame, total_rows: int
) -> DataFrame:
    """Deduplicate matches per delivery, reusing the shuffle to cluster the output files by date."""
    parallelism = raw_matches.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, total_rows // (SLICE_ROWS * SLICES_PER_TASK))
    num_slices = F.ceil(F.sum("rows_before") / SLICE_ROWS).alias("slices")
    # With one row per date, this is always small enough to broadcast.
    slices_per_date = F.broadcast(deliveries.groupBy("execution_date").agg(num_slices))
    sliced = join_lookup(raw_matches, slices_per_date, ["execution_date"]).select(
        *raw_matches.columns, F.pmod(F.xxhash64("match_id"), "slices").alias("slice")
    )
    repartitioned = sliced.repartition(num_partitions, "execution_date", "slice")
    return get_latest_per_key(
        repartitioned, ["execution_date", "slice", "competition", "match_id"]
    ).drop("slice")


def _count_exact_duplicates(raw_matches: DataFrame, suspects: DataFrame) -> DataFrame:
    """Count exact duplicates in the flagged deliveries, comparing all columns instead of hashes."""
    return (
        join_lookup(
            filter_non_null_ids(raw_matches), suspects, DELIVERY_KEY, "left_semi"
        )
        .repartition(*DELIVERY_KEY, "match_id")
        .groupBy(*raw_matches.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(*DELIVERY_KEY)
        .agg(F.expr("sum(copies - 1) AS exact_repeats"))
    )


def _count_removed_rows(before: DataFrame, compacted: DataFrame) -> DataFrame:
    after = compacted.groupBy(*DELIVERY_KEY).agg(F.count("*").alias("rows_after"))
    return (
        before.join(after, list(DELIVERY_KEY), "left")
        .fillna(0, ["exact_repeats", "rows_after"])
        .selectExpr(
            *DELIVERY_KEY,
            "runs",
            "rows_before",
            "null_id_rows",
            "exact_repeats",
            "rows_before - null_id_rows - exact_repeats - rows_after AS superseded",
            "rows_after",
        )
    )
