"""Hadoop file system utilities, and scratch tables in the cluster's checkpoint directory."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar, copy_context
from itertools import accumulate, permutations
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_scoped_tables: ContextVar[list[tuple[Any, Any]]] = ContextVar("scoped_tables")


def join_path(root: str, *parts: str) -> str:
    """Append ``parts`` to a path or URI."""
    return "/".join([str(root).rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a path."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def find_paths(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """List the paths under ``root`` that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(
        spark, join_path(escape_glob(root), pattern)
    )
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` exists and is a directory."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isDirectory(path)


def stored_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of the files at or under ``location``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def is_input_within_size(rows: DataFrame, size: int) -> bool:
    """Return whether ``rows`` has known input files that total at most ``size`` bytes."""
    spark = rows.sparkSession
    files = rows._jdf.inputFiles()
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    uri = spark._jvm.java.net.URI
    sizes = (
        stored_bytes(spark, hadoop_path(uri(file_uri)).toString()) for file_uri in files
    )
    return len(files) > 0 and all(total <= size for total in accumulate(sizes))


def rename_file(spark: SparkSession, location: str, new_location: str) -> None:
    """Rename a file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.rename(path, _resolve_hadoop_path(spark, new_location)[1]):
        raise OSError(f"cannot rename {location} to {new_location}")


def create_marker(spark: SparkSession, location: str, text: str = "") -> None:
    """Create or overwrite a small marker file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.create(path)) as stream:
        stream.write(text.encode())


def read_markers(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Read the contents of the marker files under ``root`` that match a glob pattern."""
    contents = []
    for location in find_paths(spark, root, pattern):
        file_system, path = _resolve_hadoop_path(spark, location)
        with closing(file_system.open(path)) as stream:
            contents.append(stream.readAllBytes().decode())
    return contents


def list_source_files(source: DataFrame) -> DataFrame:
    """Return the ``file_path`` of each input file, without moving the paths out of the JVM."""
    spark = source.sparkSession
    jvm = source.sparkSession._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        source._jdf.inputFiles()
    )
    string_encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    files_df = DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    )
    return files_df.select(
        F.regexp_replace("value", "^([^:/]+):///", "$1:/").alias("file_path")
    )


def require_disjoint_paths(spark: SparkSession, *locations: str) -> None:
    """Raise ``ValueError`` if any paths overlap, since overwriting one would destroy another."""
    directories = [
        join_path(qualify_path(spark, location), "") for location in locations
    ]
    for parent, child in permutations(directories, 2):
        if child.startswith(parent):
            raise ValueError(f"{child} must lie outside {parent}")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A fresh path in the shared folder that ``spark.checkpoint.dir`` names.

    Only a local session without that setting falls back to a temporary folder, as the executors
    of a cluster could not see it.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="scorebook-"))
        root = sc.getCheckpointDir()
    return join_path(root, f"scorebook-{label}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame, *partitions: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so that it is computed only once.

    This truncates the lineage, survives executor loss, and gives Spark accurate size statistics
    for choosing a join strategy. The table is deleted when the enclosing ``scratch_scope`` exits,
    or when the application ends if there is no scope.
    """
    spark = rows.sparkSession
    table_dir = scratch_folder(spark, "table")
    rows.write.parquet(table_dir, partitionBy=list(partitions))
    file_system, hadoop_path = _resolve_hadoop_path(spark, table_dir)
    file_system.deleteOnExit(hadoop_path)
    _scoped_tables.get([]).append((file_system, hadoop_path))
    return spark.read.schema(rows.schema).parquet(table_dir)


def materialize_with_metrics(
    rows: DataFrame, /, *partitions: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return aggregate metrics observed in the same pass."""
    observation = Observation()
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    return (
        materialize(rows.observe(observation, *metric_cols), *partitions),
        observation.get,
    )


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch tables created inside the block on exit.

    Yields a function that runs ``materialize`` in the outer scope, for results that must outlive
    the block.
    """
    outer_context = copy_context()
    created_tables: list[tuple[Any, Any]] = []
    token = _scoped_tables.set(created_tables)
    try:
        yield lambda result_df: outer_context.run(materialize, result_df)
    finally:
        _scoped_tables.reset(token)
        for file_system, hadoop_path in created_tables:
            file_system.delete(hadoop_path, True)
            file_system.cancelDeleteOnExit(hadoop_path)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def read_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the Parquet table at ``path``, or return an empty DataFrame if it does not exist."""
    if not is_folder(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path)


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
