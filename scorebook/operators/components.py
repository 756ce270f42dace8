"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.operators.groups import with_group_aggregates
from scorebook.storage import materialize, materialize_with_metrics


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (the minimum node id) and component ``size``.

    ``pairs`` has two columns of node ids. Direction and duplicates are ignored, and a pair with a
    null endpoint adds no edge. Each iteration merges every node into its leader: the node with the
    lowest hash among itself and its neighbours. The graph shrinks by a constant factor each time,
    so even a long chain takes O(log n) iterations, and adjacency lists are never collected.
    """
    is_edge = F.col("a") != F.col("b")
    pairs, metrics = materialize_with_metrics(
        _to_undirected_edges(pairs), edges=F.count_if(is_edge)
    )
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).dropna().distinct()
    edges = pairs.filter(is_edge)
    leader_mappings = [nodes.withColumn("leader", F.col("node"))]
    edge_count = metrics["edges"]
    while edge_count:
        leaders, edges, edge_count = contract_edges(edges, seed=len(leader_mappings))
        leader_mappings.append(leaders)

    labels = materialize(resolve_leaders(leader_mappings))
    aggregates = {"component": F.min("node"), "size": F.count("*")}
    return with_group_aggregates(labels, ["leader"], aggregates).drop("leader")


def contract_edges(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame, int]:
    """Contract edges ``(a, b)`` once and return the leaders, remaining edges and edge count."""
    leaders = materialize(_choose_leaders(edges, seed))
    contracted = _replace_with_leaders(
        _replace_with_leaders(edges, "a", leaders), "b", leaders
    ).filter(F.col("a") != F.col("b"))
    edges, metrics = materialize_with_metrics(
        _to_undirected_edges(contracted), edges=F.count("*")
    )
    return leaders, edges, metrics["edges"]


def resolve_leaders(leader_mappings: Sequence[DataFrame]) -> DataFrame:
    """Compose the mappings to get the final ``leader`` of each ``node`` in the first mapping."""
    # Composing in reverse order keeps each join as small as that iteration's graph.
    labels = leader_mappings[-1]
    for leaders in reversed(leader_mappings[:-1]):
        labels = _replace_with_leaders(leaders, "leader", labels)
    return labels


def _to_undirected_edges(pairs: DataFrame) -> DataFrame:
    endpoints = pairs.columns
    return pairs.select(
        F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b")
    ).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column)

    min_hash_node = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    return (
        edges.select(
            min_hash_node.alias("leader"), F.explode(F.array("a", "b")).alias("node")
        )
        .groupBy("node")
        .agg(F.min_by("leader", hash_node("leader")).alias("leader"))
    )


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their leaders, leaving unmapped nodes unchanged."""
    mapping = leaders.select(
        F.col("node").alias(column), F.col("leader").alias("_next")
    )
    relabelled = df.join(mapping, column, "left").withColumn(
        column, F.coalesce("_next", column)
    )
    return relabelled.drop("_next")
