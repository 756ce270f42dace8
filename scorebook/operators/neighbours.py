"""Exact k-nearest neighbours in low dimensions, using grid joins with an expanding radius."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.operators.ranking import top_n_per_group
from scorebook.storage import materialize, materialize_with_metrics

_WIDTHS_PER_PASS = 8


def nearest_neighbours(
    df: DataFrame, keys: Sequence[str], owner_col: str, features: Sequence[str], k: int
) -> DataFrame:
    """Find up to ``k`` nearest neighbours of each row among rows with a different owner.

    Returns the key structs ``point`` and ``other``, a 1-based ``neighbour_no`` and the Euclidean
    ``distance``. The features must be finite.

    A row is resolved once it has enough neighbours within the radius; the rest are retried at
    twice the radius. The initial radius leaves few candidates per cell and only rows in sparse
    regions are retried, so the comparisons per pass scale linearly with the number of rows.
    """
    axes = [f"x{i}" for i in range(len(features))]
    coordinates = (
        F.col(name).cast("double").alias(axis) for name, axis in zip(features, axes)
    )
    points, extent = materialize_with_metrics(
        df.select(
            F.struct(*keys).alias("point"),
            F.col(owner_col).alias("owner"),
            *coordinates,
        ),
        **{axis: F.zeroifnull(F.max(axis) - F.min(axis)) for axis in axes},
    )
    diameter = math.hypot(*extent.values())
    candidates = materialize(_drop_excess_duplicates(points, axes, k))
    radius = _estimate_initial_radius(candidates, axes, diameter, crowd=8 * k)

    resolved, pending = [], points
    while True:
        neighbours, metrics = materialize_with_metrics(
            _search_within_radius(pending, candidates, axes, radius, k),
            waiting=F.count_if(F.isnull("other")),
        )
        is_last_pass = not metrics["waiting"] or radius > diameter
        resolved.append(
            neighbours.filter(F.isnotnull("other") if is_last_pass else "complete")
        )
        if is_last_pass:
            combined = reduce(DataFrame.unionByName, resolved)
            return combined.select("point", "neighbour_no", "other", "distance")
        pending = neighbours.filter(F.isnull("other")).select(*points.columns)
        radius = 2 * radius


def _drop_excess_duplicates(points: DataFrame, axes: list[str], k: int) -> DataFrame:
    """Limit the rows with identical coordinates, which are interchangeable as neighbours.

    Keeping ``2 * k`` of them, at most ``k`` per owner, still gives every owner a complete result.
    """
    per_owner = top_n_per_group(points, [*axes, "owner"], ["point"], k).drop("place")
    return top_n_per_group(per_owner, axes, ["point"], 2 * k).drop("place")


def _estimate_initial_radius(
    candidates: DataFrame, axes: list[str], diameter: float, crowd: int
) -> float:
    """Return half the largest cell width with mean occupancy per candidate at most ``crowd``."""
    width = 2.0 ** math.ceil(math.log2(diameter or 1))
    while True:
        widths = [width / 2**i for i in range(_WIDTHS_PER_PASS)]
        (max_width,) = (
            candidates.withColumn("width", F.explode(F.lit(widths)))
            .groupBy("width", *(F.floor(F.col(axis) / F.col("width")) for axis in axes))
            .count()
            .groupBy("width")
            .agg(F.expr("sum(pow(count, 2)) / sum(count) AS fellows"))
            .select(F.min(F.when(F.col("fellows") > crowd, F.col("width") / 2)))
            .first()
        )
        if max_width is None or max_width in widths:
            return (max_width or width) / 2
        width = max_width


def _search_within_radius(
    query_points: DataFrame,
    candidates: DataFrame,
    axes: list[str],
    radius: float,
    k: int,
) -> DataFrame:
    """Find the ``k`` nearest within ``radius``. Points with fewer also get a null ``other`` row."""
    width = 2 * radius
    # The search diameter equals the cell width, so two cells are probed along each axis.
    probes = query_points
    for axis in axes:
        lower_cell = F.floor(F.col(axis) / width - 0.5)
        probes = probes.withColumn(
            f"cell_{axis}", F.explode(F.array(lower_cell, lower_cell + 1))
        )
    cells = candidates.select(
        F.col("point").alias("other"),
        *(F.col(name).alias(f"other_{name}") for name in ("owner", *axes)),
        *(F.floor(F.col(axis) / width).alias(f"cell_{axis}") for axis in axes),
    )
    deltas = (F.col(axis) - F.col(f"other_{axis}") for axis in axes)
    # Spark's size estimate ignores the explode, so without the hint it broadcasts the probes.
    pairs = (
        probes.join(cells.hint("merge"), [f"cell_{axis}" for axis in axes])
        .filter("owner != other_owner")
        .select(
            "point",
            "other",
            F.sqrt(sum(delta * delta for delta in deltas)).alias("distance"),
        )
        .filter(F.col("distance") < radius)
    )
    padded = pairs.unionByName(query_points, allowMissingColumns=True)
    order = [F.asc_nulls_last("distance"), "other"]
    neighbour_count = F.count("other").over(Window.partitionBy("point"))
    nearest = top_n_per_group(padded, ["point"], order, k, "neighbour_no")
    return nearest.withColumn("complete", neighbour_count == k)
