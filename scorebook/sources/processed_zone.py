"""The processed zone: cleaned matches as Parquet, under ``run_date=YYYY-MM-DD/year=/month=``.

The year and month partitions come from the kick-off time. The files keep ``execution_date`` as a
column, so each date partition can be loaded independently.
"""

from collections.abc import Collection
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorebook.schemas import TEXT
from scorebook.sources.tables import replace_parquet
from scorebook.storage import find_paths, is_folder, join_path, read_if_present

MONTH_COLUMNS = ("year", "month")


def date_folder(root: str, execution_date: str) -> str:
    """Return the partition path for an execution date."""
    return join_path(root, f"run_date={date.fromisoformat(execution_date)}")


def write_by_month(matches: DataFrame, path: str) -> DataFrame:
    """Overwrite all of ``path`` so no stale month partitions remain, and return the rows."""
    return replace_parquet(matches, path, *MONTH_COLUMNS)


def publish_date(matches: DataFrame, root: str, execution_date: str) -> DataFrame:
    """Overwrite only the given date's partition with that date's rows, and return them."""
    date_matches = matches.filter(F.col("execution_date") == execution_date)
    return write_by_month(date_matches, date_folder(root, execution_date))


def publish_months(matches: DataFrame, root: str) -> None:
    """Publish all dates in one job, overwriting only the month partitions in ``matches``."""
    # A new zone has nothing to preserve, and a direct write avoids one rename per month partition.
    mode = "overwrite" if is_folder(matches.sparkSession, root) else "errorifexists"
    (
        matches.withColumn("run_date", F.col("execution_date"))
        .hint("rebalance", "run_date", *MONTH_COLUMNS)
        .write.option("partitionOverwriteMode", "dynamic")
        .parquet(root, mode, ["run_date", *MONTH_COLUMNS], "snappy")
    )


def published_dates(spark: SparkSession, root: str) -> set[str]:
    """Return the execution dates that have a partition, including incomplete ones."""
    return {
        folder.rpartition("=")[2] for folder in find_paths(spark, root, "run_date=*")
    }


def read_dates(
    spark: SparkSession, root: str, dates: Collection[str], schema: StructType
) -> DataFrame:
    """Read the rows published for the given execution dates, pruning all other partitions."""
    df = read_if_present(spark, root, StructType(list(schema)).add("run_date", TEXT))
    return df.filter(F.col("run_date").isin(sorted(dates))).select(*schema.names)


def discover_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all ``.parquet`` files under ``folder``, without partition columns.

    Raises ``FileNotFoundError`` if there are none, so missing data isn't taken for an empty load.
    """
    try:
        return spark.read.parquet(
            folder, recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise FileNotFoundError(f"no Parquet file below {folder}") from error
        raise
