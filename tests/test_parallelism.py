"""Tests for repartitioning small scans and running steps concurrently."""

from pathlib import Path
from threading import Barrier

import pytest

from scorebook.parallelism import run_concurrently, spread
from scorebook.storage import materialize, scratch_scope
from tests.compare import assert_tables_equal


def test_repartitions_only_when_input_has_fewer_partitions_than_cores(spark):
    num_cores = spark.sparkContext.defaultParallelism
    single_partition_df = spark.range(99, numPartitions=1)
    parallel_df = spark.range(99, numPartitions=num_cores)
    assert spread(single_partition_df, "id").rdd.getNumPartitions() == num_cores
    assert_tables_equal(spread(single_partition_df, "id"), single_partition_df)
    assert spread(parallel_df, "id") is parallel_df


def test_steps_run_concurrently_and_preserve_result_order(spark):
    start_barrier = Barrier(2, timeout=30)

    def run_step(result):
        start_barrier.wait()
        return result

    assert run_concurrently(
        spark, [lambda: run_step("first"), lambda: run_step("last")]
    ) == ["first", "last"]


def test_failure_propagates_after_other_steps_finish_and_scratch_files_are_deleted(
    spark,
):
    scratch_files = []

    def fail():
        raise ValueError("the first step fails")

    def write_scratch_files():
        scratch_files.extend(materialize(spark.range(3)).inputFiles())

    with pytest.raises(ValueError, match="first step"), scratch_scope():
        run_concurrently(spark, [fail, write_scratch_files])
    assert scratch_files and not any(
        Path(uri.removeprefix("file://")).exists() for uri in scratch_files
    )
