"""Helpers for passing text to Python tasks in bounded batches and summing per-partition arrays."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Batches = Iterable[pa.RecordBatch]

VALUES_PER_CHUNK = 8192
TASKS_PER_PARTIAL_SUM = 1024


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD so Python can read the text."""
    return F.make_valid_utf8(F.coalesce(text, F.lit(""))).alias("text")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to prune other columns and avoid name collisions."""
    return documents.select(F.col("doc_id").cast("long"), sanitize_text())


def split_text_batches(
    batches: Batches, max_bytes: int = 2**19, rows: int = 8192
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most ``rows`` rows and ``max_bytes`` of text; oversized texts get their own."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < batch.num_rows:
            rows_within_limit = (
                np.searchsorted(offsets, offsets[start] + max_bytes, side="right")
                - 1
                - start
            )
            slice_length = int(np.clip(rows_within_limit, 1, rows))
            yield batch.slice(start, slice_length)
            start += slice_length


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    is_boundary = np.ones(len(columns[0]) + 1, dtype=bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def sum_over_partitions(
    df: DataFrame,
    aggregate_partition: Callable[[Batches], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``aggregate_partition`` to each partition and sum the resulting arrays of ``shape``.

    The arrays are chunked and summed in a two-level tree aggregation, so each task holds at most
    about a thousand small chunks and only the total is collected to the driver.
    """

    def emit_chunks(batches: Batches) -> Iterator[pa.RecordBatch]:
        values = aggregate_partition(batches).astype(np.float64).ravel()
        task_group = TaskContext.get().partitionId() // TASKS_PER_PARTIAL_SUM
        starts = range(0, len(values), VALUES_PER_CHUNK)
        chunks = [
            values[start : start + VALUES_PER_CHUNK].tobytes() for start in starts
        ]
        yield pa.record_batch(
            {"start": starts, "team": [task_group] * len(chunks), "piece": chunks}
        )

    def sum_chunks(group: pa.Table) -> pa.Table:
        chunk_sum = sum(np.frombuffer(chunk.as_buffer()) for chunk in group["piece"])
        return group.slice(0, 1).set_column(2, "piece", pa.array([chunk_sum.tobytes()]))

    schema = "start long, team long, piece binary"
    partial_sums = (
        df.mapInArrow(emit_chunks, schema)
        .groupBy("start", "team")
        .applyInArrow(sum_chunks, schema)
    )
    total = np.zeros(shape)
    for start, _, chunk in (
        partial_sums.groupBy("start").applyInArrow(sum_chunks, schema).collect()
    ):
        total.ravel()[start : start + VALUES_PER_CHUNK] = np.frombuffer(chunk)
    return total
