"""Lightweight, single-pass profiling of large tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each HyperLogLog sketch has 2^14 registers: at most 16 kB, with a standard error of 0.8 percent.
SKETCH_BITS = 14

# Per-partition sketches are merged into this many groups before the final single-task merge.
MERGE_GROUPS = 512


def profile_columns(df: DataFrame) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count for each column."""
    # Hashing lets the sketch accept any type, and empty strings, which it would otherwise skip. It
    # is a separate step because Spark generates code for projections, but not for sketch arguments.
    hashed = df.select(
        *(F.when(F.isnotnull(c), F.xxhash64(c)).alias(c) for c in df.columns)
    )
    grouped = hashed.withColumn(
        "_group", F.spark_partition_id() % MERGE_GROUPS
    ).groupBy("_group")
    summary_exprs = (
        F.struct(
            F.count(c).alias("values"), F.hll_sketch_agg(c, SKETCH_BITS).alias("sketch")
        )
        for c in df.columns
    )
    partial_aggs = grouped.agg(F.count("*"), *summary_exprs).toDF(
        "_group", "_rows", *df.columns
    )

    def build_profile(name: str) -> Column:
        distinct_estimate = F.hll_sketch_estimate(
            F.hll_union_agg(F.col(name)["sketch"])
        )
        return F.struct(
            F.lit(name), F.zeroifnull(F.sum(F.col(name)["values"])), distinct_estimate
        )

    profile_fields = F.inline("profiles").alias(
        "column_name", "values", "distinct_estimate"
    )
    profiles = F.array(*map(build_profile, df.columns)).alias("profiles")
    null_count = (F.col("row_count") - F.col("values")).alias("null_count")
    return (
        partial_aggs.agg(F.zeroifnull(F.sum("_rows")).alias("row_count"), profiles)
        .select("row_count", profile_fields)
        .select("column_name", "row_count", null_count, "distinct_estimate")
    )


def daily_summaries(raw_matches: DataFrame) -> DataFrame:
    """Compute the row count and mergeable HLL sketches of match and team ids per execution date."""
    match_sketch, home_sketch, away_sketch = (
        F.hll_sketch_agg(name, SKETCH_BITS)
        for name in ("match_id", "home_team_id", "away_team_id")
    )
    return raw_matches.groupBy("execution_date").agg(
        F.count("*").alias("row_count"),
        match_sketch.alias("matches"),
        F.hll_union(home_sketch, away_sketch).alias("teams"),
    )


def roll_up_summaries(summaries: DataFrame) -> DataFrame:
    """Roll up daily summaries to row and approximate distinct counts by day, month and overall."""
    periods = F.expr(
        "stack(3, 'DAY', execution_date, 'MONTH', left(execution_date, 7), 'ALL', 'ALL')"
        " AS (level, period)"
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"{name}_estimate")
        for name in ("matches", "teams")
    )
    grouped = summaries.select("*", periods).groupBy("level", "period")
    return grouped.agg(F.sum("row_count").alias("row_count"), *estimates)


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_percent: float = 1
) -> DataFrame:
    """Find the values of each string column that occur in at least ``min_percent`` percent of rows.

    Partial aggregation combines frequent values before the shuffle, so the counts can be exact.
    """
    return (
        df.unpivot([], list(columns), "column_name", "key_value")
        .groupBy("column_name", "key_value")
        .agg(F.count("*").alias("rows_estimate"))
        .withColumn("total_rows", df.select(F.count("*")).scalar())
        .filter(F.col("rows_estimate") * 100 >= F.col("total_rows") * min_percent)
    )
