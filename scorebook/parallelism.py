"""Helpers that increase parallelism for workloads that would underutilise the cluster."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small scan across all cores by its unique ``key`` before expensive row work.

    Compressed documents are small on disk, so Spark would assign too many of them to one task.
    A scan with at least one partition per core is returned unchanged to avoid a large shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= num_cores else df.repartition(num_cores, key)
    )


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps concurrently and return their results in input order.

    The steps inherit the caller's job group and scratch scope. If one fails, the others are
    awaited before its error is raised, so that no write outlives the call.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
