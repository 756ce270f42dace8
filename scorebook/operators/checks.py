"""Generic data quality checks. Each returns its violations, so an empty result means it passed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return each non-null ``value`` that occurs more than once, with its ``occurrences``."""
    return _value_counts(df.filter(F.isnotnull(column)), column).filter(
        "occurrences > 1"
    )


def find_unaccepted_values(
    df: DataFrame, column: str, accepted: Sequence[object]
) -> DataFrame:
    """Return each non-null ``value`` not in ``accepted``, with its ``occurrences``."""
    is_invalid = F.isnotnull(column) & ~F.col(column).isin(list(accepted))
    return _value_counts(df.filter(is_invalid), column)


def find_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null."""
    return df.filter(F.isnull(column))


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(F.col(column).alias("value")).agg(
        F.count("*").alias("occurrences")
    )
