"""Tests for scratch storage, keyed tables and the warehouse."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from scorebook.schemas import BIGINT, record
from scorebook.session import default_settings
from scorebook.sources import keyed_table
from scorebook.sources.keyed_table import KeyedTable
from scorebook.sources.warehouse import TableName, Warehouse
from scorebook.storage import (
    create_marker,
    materialize,
    require_disjoint_paths,
    scratch_folder,
    scratch_scope,
)
from tests.builders import data_files
from tests.compare import rows
from tests.stops import stop_at_call

NUMBERS_TABLE = TableName("mart", "numbers")


def test_scratch_tables_are_stored_in_checkpoint_dir_until_scope_exits(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    unscoped_df = materialize(spark.range(3))
    with scratch_scope() as retain:
        retained_df = retain(materialize(spark.range(2)))
        (uri,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
        scoped_path = Path(uri.removeprefix("file://"))
        assert scoped_path.exists() and scoped_path.is_relative_to(
            checkpoint_dir.removeprefix("file:")
        )
    assert not scoped_path.exists()
    assert (unscoped_df.count(), retained_df.count()) == (3, 2)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "table")


def test_overlapping_paths_are_rejected(spark, tmp_path):
    require_disjoint_paths(spark, f"{tmp_path}/a", f"{tmp_path}/a_rejected")
    for overlapping_path in ("a/", "a/b", "x/../a", ""):
        with pytest.raises(ValueError):
            require_disjoint_paths(
                spark, f"{tmp_path}/a", f"file:{tmp_path}/{overlapping_path}"
            )


def test_default_settings_apply_only_to_unset_keys_and_revert_on_exit(spark):
    session = spark.newSession()
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.cbo.enabled"
    with default_settings(session, {configured_key: "3", unset_key: "true"}):
        assert (session.conf.get(configured_key), session.conf.get(unset_key)) == (
            "8",
            "true",
        )
    assert session.conf.get(unset_key, None) is None


def _create_changes_df(spark, changes: dict):
    """Build a DataFrame of upserts and deletes. A null value marks its key as deleted."""
    values_sql = ", ".join(
        f"({key}L, bigint({value or 'NULL'}))" for key, value in changes.items()
    )
    return spark.sql(
        f"SELECT *, value IS NULL AS deleted FROM VALUES {values_sql} AS t (key, value)"
    )


@pytest.fixture
def table(spark, tmp_path):
    schema = record(key=BIGINT, value=BIGINT)
    return KeyedTable(spark, str(tmp_path), schema, ["key"], buckets=2)


def test_keyed_table_applies_upserts_and_deletes_with_bounded_storage(
    spark, table, tmp_path
):
    expected = {}
    assert rows(table.read()) == []
    for step in range(1, 10):
        changes, previous = {
            step % 4: step,
            (step + 2) % 4: None,
            100 + step: step,
        }, expected
        expected = {key: value for key, value in (expected | changes).items() if value}
        table.commit(_create_changes_df(spark, changes))
        assert rows(table.read()) == sorted(expected.items())
        assert rows(table.read(before=table.last_version())) == sorted(previous.items())
        assert rows(table.last_upserts()) == [(step % 4, step), (100 + step, step)]
        unchanged = {
            key: value for key, value in previous.items() if key not in changes
        }
        assert rows(table.last_kept()) == sorted(unchanged.items())
    assert len(list(tmp_path.glob("*/run=*"))) <= 3 * table.buckets


def test_small_and_empty_commits_do_not_rewrite_large_run(spark, table, tmp_path):
    table.commit(spark.range(5000).selectExpr("id AS key", "id AS value"))
    large_run_files = set(data_files(tmp_path))
    table.commit(table.read().limit(0))
    assert (
        set(data_files(tmp_path)) == large_run_files and table.last_upserts().isEmpty()
    )
    assert table.last_kept().count() == 5000
    for step in range(1, 41):
        table.commit(_create_changes_df(spark, {0: step, step: None}))
    assert large_run_files < set(data_files(tmp_path))
    assert rows(table.read()) == [(0, 40), *((key, key) for key in range(41, 5000))]


def test_upsert_matches_null_keys(spark, table):
    table.commit(spark.range(5000).selectExpr("nullif(id, 0) AS key", "id AS value"))
    table.commit(spark.sql("SELECT bigint(NULL) AS key, 7L AS value"))
    assert rows(table.read().filter("key IS NULL")) == [(None, 7)]


def test_truncated_commit_marker_is_ignored(spark, table, tmp_path):
    table.commit(_create_changes_df(spark, {1: 1}))
    create_marker(spark, str(tmp_path / "_COMMITTED_0"), "[2, 1, [[")
    assert rows(table.read()) == [(1, 1)]


def test_replayed_version_is_ignored(spark, table):
    table.commit(_create_changes_df(spark, {1: 1}), version=0)
    table.commit(_create_changes_df(spark, {1: 2}), version=0)
    assert rows(table.read()) == [(1, 1)]


@pytest.mark.parametrize("commits", [0, 1, 3])
def test_interrupted_commit_leaves_table_unchanged(spark, table, commits):
    for key in range(commits):
        table.commit(_create_changes_df(spark, {key: 1}))
    committed_rows = rows(table.read())
    with stop_at_call(keyed_table, "create_marker"):
        table.commit(_create_changes_df(spark, {0: 7, 8: 8}))
    assert rows(table.read()) == committed_rows
    table.commit(_create_changes_df(spark, {9: 9}))
    assert rows(table.read()) == [*committed_rows, (9, 9)]


def test_layer_uses_trimmed_schema_override_or_default(spark):
    warehouse = Warehouse(
        spark, "unused", "shared", {"mart": "  published ", "staging": None}
    )
    schemas = [
        warehouse.schema_of(layer) for layer in ("staging", "intermediate", "mart")
    ]
    assert schemas == ["shared", "shared", "published"]


def test_replace_table_is_atomic(spark):
    warehouse = Warehouse.scratch(spark)
    for row_count in (5, 3, 2):
        assert (
            warehouse.replace_table(NUMBERS_TABLE, spark.range(row_count)).count()
            == row_count
        )
    failing_df = spark.range(9).filter(F.isnull(F.assert_true(F.col("id") < 8)))
    with pytest.raises(PySparkException):
        warehouse.replace_table(NUMBERS_TABLE, failing_df)
    assert rows(warehouse.table(NUMBERS_TABLE)) == [(0,), (1,)]

    renamed_df = warehouse.table(NUMBERS_TABLE).selectExpr("string(id) AS text")
    assert rows(warehouse.replace_table(NUMBERS_TABLE, renamed_df), "text") == [
        ("0",),
        ("1",),
    ]


def test_attach_stored_tables_registers_tables_missing_from_catalog(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's here"), "forgetful")
    for row_count in (5, 3):
        warehouse.replace_table(NUMBERS_TABLE, spark.range(row_count))
    spark.sql("DROP TABLE forgetful.numbers")
    assert warehouse.attach_stored_tables().table(NUMBERS_TABLE).count() == 3


def test_bucket_listing_tasks_do_not_exceed_default_parallelism(spark, tmp_path):
    context = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    num_buckets = 40 + context.defaultParallelism
    table = KeyedTable(
        spark, str(tmp_path), record(key=BIGINT), ["key"], buckets=num_buckets
    )
    table.commit(spark.range(5000).toDF("key"))
    context.addJobTag("listing")
    try:
        stored_df = table.read()
    finally:
        context.removeJobTag("listing")
    assert stored_df.count() == 5000
    (job_id,) = context._jsc.sc().statusTracker().getJobIdsForTag("listing")
    (stage_id,) = tracker.getJobInfo(job_id).stageIds
    assert tracker.getStageInfo(stage_id).numTasks <= context.defaultParallelism
