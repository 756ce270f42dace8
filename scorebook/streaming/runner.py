"""Helpers for running a job's streaming queries, with checkpoints stored next to its output."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from scorebook.session import DOCUMENT_READ_CONF, default_settings
from scorebook.sources.keyed_table import KeyedTable
from scorebook.storage import find_paths, join_path, scratch_scope

# State never expires, so keep it on disk in RocksDB and checkpoint only each batch's changelog.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamingJob:
    """A job's running ``queries`` and a function to ``read`` their current output."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Await termination and return the job's output. If one query fails, all are stopped."""
        try:
            active_queries = list(self.queries)
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the job; it can be resumed later."""
        for query in self.queries:
            query.stop()


@dataclass(frozen=True)
class StreamTarget:
    """Output and checkpoint location of a job. Restarting with the same ``root`` resumes it.

    With a trigger ``interval`` such as ``"1 minute"``, the job runs until it is stopped. Without
    one, it processes all available data and terminates.
    """

    root: str
    interval: str | None = None

    def path(self, name: str) -> str:
        """Return the directory of the output table ``name``."""
        return join_path(self.root, name)

    def append(self, name: str, df: DataFrame, *partition_cols: str) -> StreamingQuery:
        """Append a stream to the Parquet table ``name`` with exactly-once semantics.

        Each micro-batch is repartitioned by ``partition_cols`` to avoid small files. To mitigate
        skew, a salt on the first column spreads each partition over up to an eighth of the tasks.
        """
        if partition_cols:
            shuffle_partitions = int(
                df.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            salt = F.pmod(
                F.xxhash64(df.columns[0]), F.lit(math.ceil(shuffle_partitions / 8))
            )
            df = df.repartition(*partition_cols, salt)
        writer = df.writeStream.format("parquet").option("path", self.path(name))
        return self._start(name, df, writer.partitionBy(*partition_cols))

    def append_batch(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch to the Parquet table ``name``, unless it is already committed."""
        batch_dir = join_path(self.path(name), f"batch_id={batch_id}")
        if not find_paths(df.sparkSession, batch_dir, "_SUCCESS"):
            df.write.mode("overwrite").parquet(batch_dir)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key_cols: Sequence[str],
        partition_cols: Sequence[str],
        then: Callable[[DataFrame, int], None] | None = None,
    ) -> StreamingJob:
        """Upsert the output of a streaming aggregation into the keyed table ``name``.

        The ``then`` callback receives each micro-batch's upserted rows and id, including on replay.
        """
        table = KeyedTable(
            df.sparkSession, self.path(name), df.schema, key_cols, partition_cols
        )

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id > table.last_version():
                table.commit(batch_df, batch_id)
            else:
                # The batch is already committed, but must be recomputed to update the state store.
                batch_df.write.format("noop").mode("overwrite").save()
            if then is not None:
                then(table.last_upserts(), batch_id)

        return StreamingJob([self.each_batch(name, df, commit_batch)], table.read)

    def each_batch(
        self, name: str, df: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Pass each micro-batch's new or updated rows to ``handler``, which must be idempotent."""

        def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                handler(batch_df, batch_id)

        writer = df.writeStream.outputMode("update").foreachBatch(
            process_batch_with_cleanup
        )
        return self._start(name, df, writer)

    def _start(
        self, name: str, df: DataFrame, writer: DataStreamWriter
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_dir = join_path(self.root, "checkpoints", name)
        with default_settings(
            df.sparkSession, _ROCKSDB_STATE_STORE_CONF | DOCUMENT_READ_CONF
        ):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", checkpoint_dir)
                .start()
            )
