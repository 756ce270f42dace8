"""Ridge regression on observed differences, solved by distributed conjugate gradients."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.operators.groups import with_group_aggregates
from scorebook.storage import materialize_with_metrics, scratch_scope

# Target number of edges per task, and per salt bucket (slice) of a single node.
TASK_EDGES, SLICE_EDGES = 1_000_000, 100_000


def fit_differences(
    observations: DataFrame,
    scope: Sequence[str],
    ridge: float,
    tolerance: float,
    max_steps: int = 500,
) -> DataFrame:
    """Fit a ``value`` for each ``node`` per scope to the observed pairwise differences.

    Each observation states that ``node`` exceeds ``other`` by ``difference``. The fit minimises
    the squared error plus an L2 penalty weighted by ``ridge``. The ``observations`` output column
    holds each node's observation count.

    The normal equations are diagonally dominant by ``ridge``, so each value's error is bounded by
    the maximum residual divided by ``ridge``. Iteration stops once that bound is within
    ``tolerance``. In the Chronopoulos-Gear form used here, a step is one join and one aggregation,
    with dot products computed in the same pass. The partitioned edges are cached across steps.
    """
    with scratch_scope() as keep:
        edges = _build_partitioned_edges(observations, scope).persist()
        try:
            return keep(_solve(edges, scope, ridge, tolerance, max_steps))
        finally:
            edges.unpersist()


def _build_partitioned_edges(
    observations: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Aggregate each node pair in both directions, partitioned and sorted for the solver's join.

    Edges of high-degree nodes are salted with ``slice``. The aggregates are materialized first, so
    a lost partition is recomputed from them rather than from the observations.
    """
    both_directions = "stack(2, node, other, difference, other, node, -difference) AS (node, other, lead)"
    node_key = [*scope, "node"]
    edges, metrics = materialize_with_metrics(
        observations.selectExpr(*scope, both_directions)
        .groupBy(*node_key, "other")
        .agg(F.count("*").alias("weight"), F.sum("lead").alias("lead")),
        edges=F.count("*"),
    )
    with_counts = with_group_aggregates(
        edges, node_key, {"observations": F.sum("weight")}
    )
    salted = with_counts.select(
        *edges.columns, F.pmod(F.xxhash64("other"), _slice_count()).alias("slice")
    )
    num_partitions = max(math.ceil(metrics["edges"] / TASK_EDGES), 2)
    return salted.repartition(num_partitions, *node_key, "slice").sortWithinPartitions(
        *node_key, "slice"
    )


def _slice_count() -> Column:
    return F.ceil(F.col("observations") / SLICE_EDGES)


def _solve(
    edges: DataFrame,
    scope: Sequence[str],
    ridge: float,
    tolerance: float,
    max_steps: int,
) -> DataFrame:
    state = (
        edges.groupBy(*scope, "node")
        .agg(
            F.sum("weight").alias("observations"),
            F.sum("lead").cast("double").alias("residual"),
        )
        .withColumns(
            dict.fromkeys(("value", "direction", "direction_image"), F.lit(0.0))
        )
    )
    # Jacobi preconditioning keeps nodes with many observations from slowing convergence.
    scaled = F.col("residual") / (F.col("observations") + ridge)
    gamma = alpha = None
    for _ in range(max_steps):
        state, metrics = materialize_with_metrics(
            _with_image(state, edges, scope, scaled),
            energy=F.sum(F.col("residual") * scaled),
            curvature=F.sum(F.col("image") * scaled),
            worst=F.zeroifnull(F.max(F.abs("residual"))),
        )
        if metrics["worst"] <= ridge * tolerance:
            return state.select(*scope, "node", "observations", "value")
        beta = metrics["energy"] / gamma if gamma else 0.0
        gamma = metrics["energy"]
        alpha = gamma / (
            metrics["curvature"] - (beta * gamma / alpha if alpha else 0.0)
        )
        direction = scaled + beta * F.col("direction")
        direction_image = F.col("image") + beta * F.col("direction_image")
        state = state.withColumns(
            {
                "residual": F.col("residual") - alpha * direction_image,
                "value": F.col("value") + alpha * direction,
                "direction": direction,
                "direction_image": direction_image,
            }
        )
    raise ArithmeticError(f"no convergence to {tolerance} within {max_steps} steps")


def _with_image(
    state: DataFrame, edges: DataFrame, scope: Sequence[str], scaled: Column
) -> DataFrame:
    """Set ``image`` to the product of the system matrix and the preconditioned residual.

    Diagonal and off-diagonal terms are summed in one aggregation to avoid a second join.
    """
    node_key = [*scope, "node"]
    salted_state = state.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), _slice_count() - 1))
    )
    off_diagonal = edges.join(salted_state, [*node_key, "slice"]).select(
        *scope, F.col("other").alias("node"), (-F.col("weight") * scaled).alias("image")
    )
    diagonal = state.withColumn("image", F.col("residual"))
    terms = diagonal.unionByName(off_diagonal, allowMissingColumns=True)
    agg_exprs = (
        F.sum(name).alias(name) for name in terms.columns if name not in node_key
    )
    return terms.groupBy(*node_key).agg(*agg_exprs)
