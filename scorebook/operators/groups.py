"""Skew-tolerant group aggregates and lookup joins. Null is treated as a regular key value."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if it has at most ``BROADCAST_ROWS`` rows."""
    return F.broadcast(df) if row_count <= BROADCAST_ROWS else df


def shuffle_if_large(df: DataFrame, row_count: int) -> DataFrame:
    """Hint a sort-merge join for a large table that may look broadcastable by its Parquet size."""
    return df if row_count <= BROADCAST_ROWS else df.hint("merge")


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``lookup`` (one row per key) so that Spark can split skewed partitions of ``rows``.

    Skew join optimisation applies only if both sides come directly from a shuffle, which is not
    the case for an aggregate joined on its grouping keys. Null-safe equality hashes the keys
    differently, which forces that shuffle.
    """
    aliases = {key: f"_fact_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return rows.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], totals: Mapping[str, Column]
) -> DataFrame:
    """Add group-level aggregates to each row, equivalent to an unordered window.

    A window sends a whole group to one task, whereas this aggregates partially before the shuffle
    and joins the result back. ``rows`` is read twice, so it should be materialized or cheap to
    compute.
    """
    agg_exprs = (expr.alias(name) for name, expr in totals.items())
    return join_lookup(rows, rows.groupBy(*keys).agg(*agg_exprs), keys)


def filter_group_max(rows: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return the rows with the maximum ``value`` in each group, including ties.

    Groups are counted first so that, when there are few, a broadcast avoids shuffling wide rows.
    """
    with_value = rows.withColumn("_value", value)
    group_max = with_value.groupBy(*keys).agg(F.max("_value").alias("_value"))
    group_max = broadcast_if_small(group_max, group_max.count())
    return join_lookup(with_value, group_max, [*keys, "_value"], "left_semi").drop(
        "_value"
    )


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose ``keys`` also occur in ``other``, using null-safe equality."""
    return join_lookup(rows, other.select(*keys).distinct(), keys, "left_semi")
