"""Joins and within-group comparisons that stay balanced under heavy data skew."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.llm.batches import Batches, run_offsets
from scorebook.operators import groups

NUM_SALTS = 256

# Row indices of a tile's left and right sides. A row may appear on both.
Tile = tuple[np.ndarray, np.ndarray]


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    salt_column: str,
    how: str = "inner",
    fact_rows: int | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup`` (one row per key), salting the join key by ``salt_column``.

    A lookup row is replicated only to the salts present for its key, so rare keys cost nothing
    extra. ``df`` is read twice and should be materialized or cheap to compute. If ``fact_rows``,
    the row count of ``lookup``, is given and small enough, a broadcast join is used instead.
    """
    if fact_rows is not None and fact_rows <= groups.BROADCAST_ROWS:
        return df.join(F.broadcast(lookup), join_key, how)
    salted = df.withColumn("_salt", _salt(salt_column))
    salted_lookup = salted.select(join_key, "_salt").distinct().join(lookup, join_key)
    return salted.join(salted_lookup, [join_key, "_salt"], how).drop("_salt")


def with_group_min(
    df: DataFrame, keys: Sequence[str], column: str, output_column: str
) -> DataFrame:
    """Add the group minimum of ``column`` as ``output_column``; null where any key is null.

    Rows are pre-aggregated by salt, so the window sees at most ``NUM_SALTS`` rows per group.
    """
    salted = df.withColumn("_salt", _salt(column))
    min_by_salt = salted.groupBy(*keys, "_salt").agg(F.min(column).alias(output_column))
    group_min = min_by_salt.withColumn(
        output_column, F.min(output_column).over(Window.partitionBy(*keys))
    )
    return salted.join(group_min, [*keys, "_salt"], "left").drop("_salt")


def replicate_to_tiles(members: DataFrame, id_column: str, tile_rows: int) -> DataFrame:
    """Replicate rows to tiles so that each leader is paired once with every member of its group.

    ``members`` has a long ``group`` column, a ``leads`` flag, and the per-group counts ``leaders``
    and ``members``. A tile has about ``tile_rows`` leaders on its left and as many members on its
    right, so a small group fits in one tile and needs no replication.
    """
    left_blocks, right_blocks = (
        F.ceil(F.col(count) / tile_rows) for count in ("leaders", "members")
    )
    member_hash = F.xxhash64(id_column)
    row = F.pmod(member_hash, left_blocks)
    column = F.pmod(member_hash, right_blocks)
    row_tiles = F.sequence(row * right_blocks, (row + 1) * right_blocks - 1)
    column_tiles = F.sequence(column, left_blocks * right_blocks - 1, right_blocks)
    tiles = F.when(F.col("leads"), F.array_union(row_tiles, column_tiles))
    side_flags = {
        "on_left": F.col("leads") & (F.floor(F.col("tile") / right_blocks) == row),
        "on_right": F.col("tile") % right_blocks == column,
    }
    replicated = members.withColumn("tile", F.explode(tiles.otherwise(column_tiles)))
    return replicated.withColumns(side_flags).drop("leads", "leaders", "members")


def map_tiles(
    tiled: DataFrame, compare: Callable[[pa.Table, list[Tile]], Batches], schema: str
) -> DataFrame:
    """Apply ``compare`` to tables of complete tiles, batched because most tiles are tiny."""

    def compare_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for table in _iter_complete_tiles(batches):
            left, right = (table[side].to_numpy() for side in ("on_left", "on_right"))
            offsets = _tile_offsets(table)
            yield from compare(
                table,
                list(
                    zip(
                        _split_side_by_tile(left, offsets),
                        _split_side_by_tile(right, offsets),
                    )
                ),
            )

    partitioned = tiled.repartition("group", "tile").sortWithinPartitions(
        "group", "tile"
    )
    return partitioned.mapInArrow(compare_partition, schema)


def _salt(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(NUM_SALTS))


def _tile_offsets(table: pa.Table) -> np.ndarray:
    return run_offsets(table["group"].to_numpy(), table["tile"].to_numpy())


def _split_side_by_tile(side_mask: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    indices = np.flatnonzero(side_mask)
    return [
        indices[start:end]
        for start, end in pairwise(np.searchsorted(indices, offsets).tolist())
    ]


def _iter_complete_tiles(batches: Batches) -> Iterator[pa.Table]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        last_start = _tile_offsets(table)[-2]
        pending = table.slice(last_start).to_batches()
        if last_start:
            yield table.slice(0, last_start)
    if pending:
        yield pa.Table.from_batches(pending)
