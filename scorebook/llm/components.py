"""Cluster near-duplicates using connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm.batches import Batches
from scorebook.operators.components import contract_edges, resolve_leaders
from scorebook.storage import materialize_with_metrics, scratch_scope


def find_connected_components(
    input_edges: DataFrame, max_local_edges: int = 500_000
) -> DataFrame:
    """Map each ``node`` of the long-typed edges (``a``, ``b``) to its component's ``leader``.

    Distributed contraction shrinks the graph to at most ``max_local_edges`` edges. A single task
    then finishes in memory, avoiding about a dozen more rounds too small to be worth distributing.
    """

    def resolve_locally(batches: Batches) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            table = pa.Table.from_batches(batches)
            nodes, leaders = find_local_components(
                table["a"].to_numpy(), table["b"].to_numpy()
            )
            yield pa.record_batch({"node": nodes, "leader": leaders})

    with scratch_scope() as materialize_result:
        edges, metrics = materialize_with_metrics(
            input_edges.select("a", "b"), edges=F.count("*")
        )
        edge_count, leader_mappings = metrics["edges"], []
        while edge_count > max_local_edges:
            leaders, edges, edge_count = contract_edges(
                edges, seed=len(leader_mappings)
            )
            leader_mappings.append(leaders)
        leader_mappings.append(
            edges.coalesce(1).mapInArrow(resolve_locally, "node long, leader long")
        )
        return materialize_result(resolve_leaders(leader_mappings))


def find_local_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parents]
