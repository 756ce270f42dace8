"""Find near-duplicate embeddings with lattice hashing and verify them by cosine similarity.

Exact duplicates are hashed once. Two vectors are a candidate pair if, in any hash table, one hashes
to a cell that the other hashes to or probes. Candidates are compared by matrix multiplication in
tiles of bounded size. Each tile emits link counts and local components rather than pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.llm.batches import Batches, list_array_to_matrix
from scorebook.llm.components import find_connected_components, find_local_components
from scorebook.llm.lattice import LatticeHasher
from scorebook.llm.skew import (
    NUM_SALTS,
    Tile,
    replicate_to_tiles,
    map_tiles,
    salted_join,
    with_group_min,
)
from scorebook.operators.groups import BROADCAST_ROWS
from scorebook.storage import materialize, materialize_with_metrics, scratch_scope

HASH_BATCH_SIZE = 64

# Sample one in SAMPLE_RATE vectors to detect skew. A cell with at least HOT_SAMPLES samples is hot.
SAMPLE_RATE, HOT_SAMPLES = 128, 4


def find_embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    *,
    tables: int = 16,
    blocks: int = 3,
    probes: int = 3,
    tile_rows: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Link vectors with the same ``label`` and a double-precision cosine of at least ``min_cosine``.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the connected component)
    and ``kept`` (whether that is the row's own id) for each row. There are no false positives. With
    the defaults, recall is about 99% at the threshold and higher for more similar pairs. Increasing
    ``blocks`` by one cuts cell occupancy about 70-fold and requires twice as many ``tables``; do so
    at 100 million vectors per label.

    A row has no links if its id or label is null, or its ``embedding`` is null, zero, or contains a
    null or non-finite value. Vectors of different dimensions are never linked. Repeated rows count
    as ordinary duplicates, and rows with the same id share their links. Other columns are ignored.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    rows = embeddings.select(F.col("vec_id").cast("long"), "label", "embedding")
    by_embedding = rows.filter(_is_valid_embedding()).groupBy("label", "embedding")
    with scratch_scope() as persist_result:
        distinct, metrics = materialize_with_metrics(
            by_embedding.agg(
                F.min("vec_id").alias("node"), F.count("*").alias("copies")
            ),
            dimensions=F.max(F.size("embedding")),
        )
        dimensions = metrics["dimensions"] or 1
        padding = F.array_repeat(
            F.lit(0).cast("float"), dimensions - F.size("embedding")
        )
        vectors = distinct.select(
            "node",
            "copies",
            F.xxhash64("label", F.size("embedding")).alias("scope"),
            F.concat("embedding", padding).alias("vector"),
        )
        hasher = LatticeHasher(dimensions, min_cosine, tables, blocks, probes, seed)
        tiled = replicate_to_tiles(
            _find_candidate_cells(vectors, hasher).join(vectors, "node"),
            "node",
            tile_rows,
        )
        linked = materialize(
            map_tiles(
                tiled,
                lambda table, tiles: _link_similar_vectors(
                    table, tiles, hasher, min_cosine
                ),
                "node long, n_links long, leader long",
            )
        )
        link_stats = materialize(_outcomes(distinct, linked))
        members = rows.select(
            "vec_id", F.when(_is_valid_embedding(), _fingerprint()).alias("fingerprint")
        )
        component_id = F.coalesce("component_id", "vec_id")
        return persist_result(
            salted_join(members, link_stats, "fingerprint", "vec_id", "left").select(
                "vec_id",
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
            )
        )


def _is_valid_embedding() -> Column:
    max_value = F.array_max("embedding")
    min_value = F.array_min("embedding")
    # Spark orders NaN above infinity, so checking the min and max catches all non-finite values.
    is_finite = (max_value < float("inf")) & (min_value > float("-inf"))
    has_no_nulls = F.size(F.array_compact("embedding")) == F.size("embedding")
    has_keys = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    return has_keys & has_no_nulls & is_finite & ((max_value != 0) | (min_value != 0))


def _fingerprint() -> Column:
    return F.array(
        *(F.xxhash64(F.lit(seed), "label", "embedding") for seed in range(2))
    )


def _find_candidate_cells(vectors: DataFrame, hasher: LatticeHasher) -> DataFrame:
    """Return the members of cells that contain a vector and have another member to compare it with.

    A window function counts members in one shuffle. Hot cells, detected by sampling, are salted for
    that shuffle and tiled by estimated size. This only affects load balancing, never the links.
    """
    sample = _assign_cell_members(
        vectors.filter(F.xxhash64("node") % SAMPLE_RATE == 0), hasher
    )
    estimates = sample.groupBy("group").agg(
        F.greatest(F.count_if("leads") * SAMPLE_RATE, F.lit(1)).alias("leaders"),
        (F.count("*") * SAMPLE_RATE).alias("members"),
    )
    large_cells = estimates.filter(F.col("members") >= HOT_SAMPLES * SAMPLE_RATE)
    hot_cells = materialize(
        large_cells.orderBy(F.desc("members")).limit(BROADCAST_ROWS)
    )

    salt = F.when(F.isnotnull("members"), F.xxhash64("node") % NUM_SALTS)
    members = _assign_cell_members(vectors, hasher).join(
        F.broadcast(hot_cells), "group", "left"
    )
    cell_window = Window.partitionBy("group", "salt")
    size_columns = {
        "leaders": F.coalesce("leaders", F.count_if("leads").over(cell_window)),
        "members": F.coalesce("members", F.count("*").over(cell_window)),
    }
    with_sizes = members.withColumn("salt", salt).withColumns(size_columns).drop("salt")
    return with_sizes.filter((F.col("leaders") > 0) & (F.col("members") > 1))


def _assign_cell_members(vectors: DataFrame, hasher: LatticeHasher) -> DataFrame:
    """Return one row per cell that a vector hashes to (``leads`` is true) or probes."""

    def hash_vectors(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = _hash_to_cells(batch, hasher)
            row, table, probe = np.indices(cells.shape, dtype=np.int32).reshape(3, -1)
            columns = [batch["node"].take(row), table, cells.ravel(), probe == 0]
            yield pa.record_batch(columns, ["node", "table", "group", "leads"])

    return vectors.mapInArrow(
        hash_vectors, "node long, table int, group long, leads boolean"
    )


def _hash_to_cells(
    rows: pa.Table | pa.RecordBatch, hasher: LatticeHasher
) -> np.ndarray:
    vectors = list_array_to_matrix(rows["vector"])
    scopes = rows["scope"].to_numpy()
    chunks = (
        slice(start, start + HASH_BATCH_SIZE)
        for start in range(0, len(rows), HASH_BATCH_SIZE)
    )
    return np.vstack(
        [
            hasher.cells(vectors[chunk].astype(np.float64), scopes[chunk])
            for chunk in chunks
        ]
    )


def _link_similar_vectors(
    table: pa.Table, tiles: list[Tile], hasher: LatticeHasher, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Yield each linked node's partial link count and the smallest node in its local component."""
    unit_vectors = list_array_to_matrix(table["vector"]).astype(np.float64)
    unit_vectors /= np.abs(unit_vectors).max(axis=1, keepdims=True)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    pairs = []
    for left, right in tiles:
        left_idx, right_idx = np.nonzero(
            unit_vectors[left] @ unit_vectors[right].T >= min_cosine
        )
        pairs.append((left[left_idx], right[right_idx]))
    targets, queries = map(np.concatenate, zip(*pairs))
    nodes, copy_counts, scopes = (
        table[name].to_numpy() for name in ("node", "copies", "scope")
    )
    is_valid = (nodes[targets] != nodes[queries]) & (scopes[targets] == scopes[queries])
    if not is_valid.any():
        return
    targets, queries = _keep_first_collisions(
        table, targets[is_valid], queries[is_valid], hasher
    )

    linked_nodes, roots = find_local_components(nodes[targets], nodes[queries])
    link_counts = np.zeros(len(linked_nodes), dtype=np.int64)
    for src, dst in ((targets, queries), (queries, targets)):
        np.add.at(
            link_counts, np.searchsorted(linked_nodes, nodes[src]), copy_counts[dst]
        )
    yield pa.record_batch(
        {"node": linked_nodes, "n_links": link_counts, "leader": roots}
    )


def _keep_first_collisions(
    table: pa.Table, targets: np.ndarray, queries: np.ndarray, hasher: LatticeHasher
) -> tuple[np.ndarray, np.ndarray]:
    """Keep row pairs that do not collide in an earlier hash table, so each link is counted once.

    Rehashing the linked rows is cheaper than shuffling all their keys to every tile.
    """
    is_linked = np.zeros(len(table), dtype=bool)
    is_linked[targets] = is_linked[queries] = True
    cells = _hash_to_cells(table.filter(is_linked), hasher)
    linked_idx = np.cumsum(is_linked) - 1
    nodes = table["node"].to_numpy()
    table_ids = table["table"].to_numpy()

    def probes_cell(
        queries: np.ndarray, targets: np.ndarray, table_id: np.ndarray | int
    ) -> np.ndarray:
        return (
            cells[linked_idx[queries], table_id]
            == cells[linked_idx[targets], table_id, :1]
        ).any(axis=1)

    for earlier_table in range(table_ids.max()):
        is_new = (table_ids[targets] <= earlier_table) | ~(
            probes_cell(queries, targets, earlier_table)
            | probes_cell(targets, queries, earlier_table)
        )
        targets, queries = targets[is_new], queries[is_new]
    is_canonical = (nodes[targets] < nodes[queries]) | ~probes_cell(
        targets, queries, table_ids[targets]
    )
    return targets[is_canonical], queries[is_canonical]


def _outcomes(distinct: DataFrame, linked: DataFrame) -> DataFrame:
    """Return ``n_links`` and ``component_id`` by fingerprint for vectors with at least one link."""
    edges = linked.select(F.col("node").alias("a"), F.col("leader").alias("b"))
    roots = find_connected_components(edges.filter(F.col("a") != F.col("b")).distinct())
    components = with_group_min(roots, ["leader"], "node", "component_id")
    link_counts = linked.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    fingerprints = distinct.select(
        "node", "copies", _fingerprint().alias("fingerprint")
    )
    link_stats = fingerprints.join(
        link_counts.join(components, "node"), "node", "left"
    ).select(
        "fingerprint",
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "node").alias("component_id"),
    )
    return link_stats.filter(F.col("n_links") > 0)
