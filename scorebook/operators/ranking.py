"""Ranking and top-N operators that avoid sending a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.operators.groups import join_lookup
from scorebook.storage import materialize


def rank_descending(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str = "position",
) -> DataFrame:
    """Add a bigint SQL ``RANK`` partitioned by ``keys``, in descending order with nulls last.

    A plain window would sort a whole group in one task, or the whole table if ``keys`` is empty.
    Instead, rows are counted per distinct score, the window runs over those counts, and the ranks
    are joined back. For scores such as points and goals, the window input is bounded by the range
    of values rather than the row count.
    """
    materialized = materialize(df)
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(*map(F.desc, order))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = F.zeroifnull(F.sum("_rows").over(preceding)) + 1
    counts = materialized.groupBy(*keys, *order).agg(F.count("*").alias("_rows"))
    return join_lookup(
        materialized,
        counts.select(*keys, *order, rank.alias(output_col)),
        [*keys, *order],
    )


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add 1-based row numbers using a distributed sort. The window reads one row per partition."""
    ordered = materialize(df).orderBy(*order)
    id_columns = {
        "_part": F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    with_ids = materialize(ordered.withColumns(id_columns))
    partition_stats = with_ids.groupBy("_part").agg(
        F.count("*").alias("_rows"), F.max("_id").alias("_last")
    )
    offset = (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_last")).alias(
        "_shift"
    )
    with_offsets = join_lookup(
        with_ids, partition_stats.select("_part", offset), ["_part"]
    )
    return with_offsets.select(
        *df.columns, (F.col("_id") + F.col("_shift")).alias(output_col)
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Spark also applies the limit before the shuffle, so a skewed group shuffles at most ``n`` rows
    per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, with all its columns."""
    return top_n_per_group(df, keys, order, 1, "_place").drop("_place")
