"""Batch and streaming readers for the input tables, and plain Parquet writers."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.schemas import TABLE_SCHEMAS
from scorebook.storage import escape_glob, find_paths, is_folder, join_path


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a Parquet file or a directory of them."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


class FolderTables(Mapping[str, DataFrame]):
    """Lazy mapping of all tables in a data directory by name, with or without a declared schema."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark, self._data_dir = spark, data_dir
        paths = find_paths(spark, data_dir, "*.parquet")
        self._names = [
            path.rpartition("/")[2].removesuffix(".parquet") for path in paths
        ]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name in TABLE_SCHEMAS:
            return read_table(self._spark, self._data_dir, name)
        return self._spark.read.parquet(table_path(self._data_dir, name))

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 256 * 2**30
) -> DataFrame:
    """Read an input table as a file stream, with about ``batch_bytes`` per micro-batch."""
    path = table_path(data_dir, name)
    if not is_folder(spark, path):
        # The file source requires a directory or a glob, so match a single file with a glob.
        path = join_path(escape_glob(str(data_dir)), f"{{{name}.parquet}}")
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(path)


def list_execution_dates(df: DataFrame) -> list[str]:
    """Return the sorted distinct execution dates. Safe to collect, as there is at most one per day."""
    (dates,) = df.agg(F.collect_set("execution_date")).first()
    return sorted(dates)


def get_latest_execution_date(df: DataFrame) -> str:
    """Return the maximum ``execution_date`` of a table."""
    (latest_date,) = df.selectExpr("max(execution_date)").first()
    if latest_date is None:
        raise ValueError("the table has no rows, and so no newest execution date")
    return latest_date


def replace_parquet(df: DataFrame, path: str, *partition_cols: str) -> DataFrame:
    """Overwrite everything at ``path`` with Snappy-compressed Parquet and read it back.

    The rebalance hint avoids small files in each partition while still splitting skewed partitions.
    """
    rebalanced_df = df.hint("rebalance", *partition_cols) if partition_cols else df
    return overwrite_parquet(rebalanced_df, path, *partition_cols)


def overwrite_parquet(df: DataFrame, path: str, *partition_cols: str) -> DataFrame:
    """Like ``replace_parquet`` without the shuffle, for data already clustered by partition."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=list(partition_cols), compression="snappy")
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
