"""Upserts on plain Parquet, for deployments without a transactional table format.

A table is split into buckets. As in an LSM tree, each bucket holds a few runs of rows, and reads
return the latest version of each key. A commit appends one run to each affected bucket and leaves
the others untouched. When the latest runs in an affected bucket reach half the size of the
preceding run, they are compacted with it, so each row is rewritten a logarithmic number of times.
A commit finishes by writing a marker that lists all runs; a failure before that leaves the table
unchanged. Concurrent writers are not supported.
"""

import json
from collections.abc import Collection, Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from scorebook.operators.groups import join_lookup, shuffle_if_large
from scorebook.operators.ranking import first_per_group
from scorebook.schemas import BIGINT, INT, record
from scorebook.session import default_settings
from scorebook.storage import create_marker, empty_table, join_path, read_markers

# Run ids for each bucket, oldest first. The ids of compacted runs are reused.
Runs = list[list[int]]

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Even a small commit can write thousands of files, too many for a single task.
_PARALLEL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}


class _TableState(NamedTuple):
    commits: int
    version: int
    runs: Runs
    previous_runs: Runs

    def changed(self) -> list[int]:
        return [
            bucket
            for bucket, run_ids in enumerate(self.runs)
            if run_ids != self.previous_runs[bucket]
        ]


@dataclass(frozen=True)
class KeyedTable:
    """A persisted table with one row per value of ``keys``, compared using null-safe equality.

    Rows are bucketed by ``partition_by``, which defaults to the keys. Its entries are SQL
    expressions whose values must never change for a given key. The number of ``buckets`` is fixed
    by the first commit and defaults to the number of shuffle partitions.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    partition_by: Sequence[str] = ()
    buckets: int | None = None

    def last_version(self) -> int:
        """Return the latest committed version, or -1 for a new table."""
        return self._state().version

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the previous one if ``before`` is the latest version.

        With ``near``, only the buckets that its rows hash to are listed and read.
        """
        state = self._state()
        runs = (
            state.runs
            if before is None or before > state.version
            else state.previous_runs
        )
        bucket_ids: Iterable[int] = range(len(runs))
        if near is not None and any(runs):
            (bucket_ids,) = near.select(F.collect_set(self._bucket(state))).first()
        return self._rows({bucket: runs[bucket] for bucket in bucket_ids})

    def last_kept(self) -> DataFrame:
        """Return the rows that the last commit left unchanged."""
        state = self._state()
        versioned_rows = self._stamped_rows(dict(enumerate(state.runs)))
        return versioned_rows.filter(F.col("version") < state.version).select(
            *self.schema.names
        )

    def last_upserts(self) -> DataFrame:
        """Return the rows that the last commit inserted or updated."""
        return (
            self._last_changes(self._state())
            .filter("NOT deleted")
            .select(*self.schema.names)
        )

    def last_replaced(self) -> DataFrame:
        """Return the previous versions of the rows that the last commit updated or deleted."""
        state = self._state()
        previous_rows = self._rows(
            {bucket: state.previous_runs[bucket] for bucket in state.changed()}
        )
        return join_lookup(
            previous_rows, self._last_changes(state), self.keys, "left_semi"
        )

    def commit(self, changes: DataFrame, version: int | None = None) -> None:
        """Upsert ``changes`` (one row per key), deleting the keys whose ``deleted`` column is true.

        An already committed ``version`` is ignored, so replays are idempotent.
        """
        state = self._state()
        version = state.version + 1 if version is None else version
        if version <= state.version:
            return
        deleted = F.col("deleted") if "deleted" in changes.columns else F.lit(False)
        metadata_cols = {"deleted": deleted, "version": F.lit(version).cast("long")}
        versioned_rows = changes.withColumns(metadata_cols).select(
            *self.schema.names, *metadata_cols
        )
        runs = self._add_runs(
            versioned_rows.withColumn("bucket", self._bucket(state)), state.runs
        )
        staged_state = _TableState(state.commits + 1, version, runs, state.runs)
        new_state = staged_state._replace(
            runs=self._merge(runs, staged_state.changed(), version)
        )
        marker_path = join_path(self.path, f"_COMMITTED_{new_state.commits % 2}")
        create_marker(self.spark, marker_path, json.dumps(new_state))

    def _add_runs(self, rows: DataFrame, runs: Runs) -> Runs:
        """Write each bucket's rows as a new run, using the bucket's lowest unused run id."""
        new_run_ids = [
            next(run_id for run_id in count() if run_id not in run_ids)
            for run_ids in runs
        ]
        run = F.expr(f"array({', '.join(map(str, new_run_ids))})[bucket]")
        observation = Observation()
        writer = (
            rows.hint("rebalance", "bucket")
            .withColumn("run", run)
            .observe(observation, F.collect_set("bucket").alias("buckets"))
            .write.option("partitionOverwriteMode", "dynamic")
        )
        with default_settings(rows.sparkSession, _PARALLEL_WRITE_CONF):
            writer.parquet(self.path, mode="overwrite", partitionBy=["bucket", "run"])
        written_buckets = set(observation.get["buckets"])
        return [
            [*run_ids, new_run_ids[bucket]] if bucket in written_buckets else run_ids
            for bucket, run_ids in enumerate(runs)
        ]

    def _merge(
        self, runs: Runs, changed_buckets: Collection[int], version: int
    ) -> Runs:
        sizes = self._sizes(
            {
                bucket: runs[bucket]
                for bucket in changed_buckets
                if len(runs[bucket]) > 1
            }
        )
        to_compact = {
            bucket: tail
            for bucket in sizes
            if len(tail := self._mergeable(runs[bucket], sizes[bucket])) > 1
        }
        if not to_compact:
            return runs
        # A tombstone from an earlier commit can be dropped once no older run can contain its key.
        is_full_compaction = F.col("bucket").isin(
            [bucket for bucket in to_compact if to_compact[bucket] == runs[bucket]]
        )
        is_obsolete_tombstone = (
            is_full_compaction & F.col("deleted") & (F.col("version") < version)
        )
        runs = self._add_runs(
            self._newest(self._scan(to_compact)).filter(~is_obsolete_tombstone), runs
        )
        return [
            [run for run in run_ids if run not in to_compact.get(bucket, ())]
            for bucket, run_ids in enumerate(runs)
        ]

    def _sizes(self, runs: Mapping[int, Sequence[int]]) -> dict[int, list[int]]:
        """Return each bucket's run sizes in bytes from one listing, without opening any files."""
        if not runs:
            return {}
        files = self._load(self.spark.read.format("binaryFile"), runs)
        totals = files.groupBy("bucket", "run").sum("length").collect()
        sizes = {(bucket, run): size for bucket, run, size in totals}
        return {bucket: [sizes[bucket, run] for run in runs[bucket]] for bucket in runs}

    @staticmethod
    def _mergeable(runs: list[int], sizes: Sequence[int]) -> list[int]:
        start = len(runs) - 1
        while start and 2 * sum(sizes[start:]) >= sizes[start - 1]:
            start -= 1
        return runs[start:]

    def _state(self) -> _TableState:
        """Load state from the newer of two alternating commit markers, ignoring partial writes."""
        states = []
        for marker in read_markers(self.spark, self.path, "_COMMITTED_?"):
            with suppress(json.JSONDecodeError):
                states.append(_TableState(*json.loads(marker)))
        num_buckets = self.buckets or int(
            self.spark.conf.get("spark.sql.shuffle.partitions")
        )
        return max(
            states, default=_TableState(0, -1, [[]] * num_buckets, [[]] * num_buckets)
        )

    def _bucket(self, state: _TableState) -> Column:
        partition_cols = (
            map(F.expr, self.partition_by) if self.partition_by else self.keys
        )
        return F.pmod(F.xxhash64(*partition_cols), F.lit(len(state.runs))).cast("int")

    def _rows(self, runs: Mapping[int, Sequence[int]]) -> DataFrame:
        return self._stamped_rows(runs).select(*self.schema.names)

    def _stamped_rows(self, runs: Mapping[int, Sequence[int]]) -> DataFrame:
        """Merge on read: apply each bucket's delta runs to its much larger base run."""
        rows = self._scan({bucket: run_ids[:1] for bucket, run_ids in runs.items()})
        if delta_runs := {
            bucket: run_ids[1:] for bucket, run_ids in runs.items() if run_ids[1:]
        }:
            changes = self._scan(delta_runs)
            changed_keys = shuffle_if_large(changes.select(*self.keys), changes.count())
            unchanged = join_lookup(rows, changed_keys, self.keys, "left_anti")
            rows = unchanged.unionByName(self._newest(changes))
        return rows.filter("NOT deleted")

    def _last_changes(self, state: _TableState) -> DataFrame:
        latest_runs = self._scan(
            {bucket: state.runs[bucket][-1:] for bucket in state.changed()}
        )
        return latest_runs.filter(F.col("version") == state.version)

    def _newest(self, rows: DataFrame) -> DataFrame:
        return first_per_group(rows, self.keys, [F.desc("version")])

    def _scan(self, runs: Mapping[int, Sequence[int]]) -> DataFrame:
        metadata_fields = record(
            deleted=BooleanType(), version=BIGINT, bucket=INT, run=INT
        )
        schema = StructType([*self.schema, *metadata_fields])
        if not any(runs.values()):
            return empty_table(self.spark, schema)
        df = self._load(self.spark.read.format("parquet").schema(schema), runs)
        return df.filter(
            f"bucket IN ({', '.join(str(bucket) for bucket in runs if runs[bucket])})"
        )

    def _load(
        self, reader: DataFrameReader, runs: Mapping[int, Sequence[int]]
    ) -> DataFrame:
        """Load the runs with one listing task per core, not Spark's default of one per folder."""
        folders = [self._folder(bucket, run) for bucket in runs for run in runs[bucket]]
        parallelism = self.spark.sparkContext.defaultParallelism
        with default_settings(self.spark, {_LISTING_PARALLELISM_KEY: str(parallelism)}):
            return reader.load(folders, basePath=self.path)

    def _folder(self, bucket: int, run: int) -> str:
        return join_path(self.path, f"bucket={bucket}", f"run={run}")
