"""Weighted PageRank by power iteration, lumping dangling nodes (Ipsen and Selee, SIMAX 2007)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.operators.groups import join_lookup
from scorebook.storage import materialize, materialize_with_metrics

_CHECKPOINT_INTERVAL = 5
_POOL_PARTS = 256


def compute_pagerank(edges: DataFrame, damping: float, iterations: int) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``. Scores start at 1 and always average 1.

    A node distributes its score to each ``target`` in proportion to the edge ``weight``, and a
    dangling node distributes it uniformly. Ids must not be null; ``edges`` is read more than once.

    The total score of the dangling nodes is held by one virtual node, the pool. No iteration
    therefore waits for a global sum, and several iterations form one plan that shuffles the edges
    only once. The pool links to every node, so its edges are salted and its score is replicated to
    each salt bucket.
    """
    endpoints = edges.selectExpr(
        "stack(2, node, double(weight), target, 0D) AS (node, weight)"
    )
    nodes, metrics = materialize_with_metrics(
        endpoints.groupBy("node").agg(F.sum("weight").alias("total")),
        nodes=F.count("*"),
        dead_ends=F.count_if(F.col("total") == 0),
    )
    num_salts = F.when(F.isnull("node"), _POOL_PARTS).otherwise(1).cast("long")
    transitions = _build_transition_weights(edges, nodes, metrics["nodes"])
    transitions = materialize(
        transitions.withColumn("part", F.pmod(F.xxhash64("target"), num_salts))
    )
    salts = F.explode(F.sequence(F.lit(0), num_salts - 1))

    multiplicity = (
        F.when(F.isnull("node"), metrics["dead_ends"]).otherwise(1).cast("double")
    )
    scores = transitions.select("node").distinct().withColumn("score", multiplicity)
    for iteration in range(1, iterations + 1):
        score = (1 - damping) * multiplicity + damping * F.col("received")
        scores = (
            join_lookup(transitions, scores.withColumn("part", salts), ["node", "part"])
            .groupBy(F.col("target").alias("node"))
            .agg(F.sum(F.col("share") * F.col("score")).alias("received"))
            .select("node", score.alias("score"))
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
    return scores.filter(F.isnotnull("node"))


def _build_transition_weights(
    edges: DataFrame, nodes: DataFrame, node_count: int
) -> DataFrame:
    """Compute the ``share`` of each node's score sent to each target. The pool has a null id.

    The pool links to every node, and also receives a copy of each contribution to a dangling node.
    """
    outgoing = edges.filter("weight > 0").join(nodes, "node")
    from_pool = nodes.select(
        F.col("node").alias("target"), F.lit(1 / max(node_count, 1)).alias("share")
    )
    transitions = outgoing.selectExpr(
        "node", "target", "weight / total AS share"
    ).unionByName(from_pool, allowMissingColumns=True)
    dangling_nodes = nodes.filter("total = 0").selectExpr("node AS target")
    # Add a zero-weight edge from every node to the pool so that all nodes and the pool keep a score.
    to_pool = (
        transitions.join(dangling_nodes, "target", "left_semi")
        .unionByName(nodes.selectExpr("node", "0D AS share"), allowMissingColumns=True)
        .groupBy("node")
        .agg(F.sum("share").alias("share"))
    )
    return transitions.unionByName(to_pool, allowMissingColumns=True)
