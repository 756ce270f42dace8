"""Similarity search and clustering of team seasons by scoring, conceding, win and draw rates."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.analytics.appearances import LEAGUE_TEAM_KEY, played_sides
from scorebook.functions.conditions import has_score
from scorebook.operators.neighbours import nearest_neighbours
from scorebook.parallelism import run_concurrently
from scorebook.sources.tables import replace_parquet
from scorebook.storage import materialize_with_metrics

FEATURES = ("scored_rate", "conceded_rate", "win_share", "draw_share")

MAX_ITERATIONS = 500


def build_season_profiles(matches: DataFrame, min_matches: int = 5) -> DataFrame:
    """Compute ``FEATURES`` per team and league season with at least ``min_matches`` results."""
    feature_sql = (
        "goals_for",
        "goals_against",
        "int(result = 'WIN')",
        "int(result = 'DRAW')",
    )
    mean_exprs = (
        F.avg(F.expr(sql)).alias(name) for name, sql in zip(FEATURES, feature_sql)
    )
    return (
        played_sides(matches.filter(has_score()))
        .groupBy(*LEAGUE_TEAM_KEY)
        .agg(F.count("*").alias("matches"), *mean_exprs)
        .filter(F.col("matches") >= min_matches)
        .drop("matches")
    )


def find_similar_seasons(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Find each profile's exact ``k`` nearest neighbours among the profiles of other teams."""
    neighbour_cols = (f"other.{name} AS other_{name}" for name in LEAGUE_TEAM_KEY)
    neighbours = nearest_neighbours(profiles, LEAGUE_TEAM_KEY, "team_id", FEATURES, k)
    return neighbours.selectExpr("point.*", "neighbour_no", *neighbour_cols, "distance")


def cluster_styles(
    profiles: DataFrame,
    centroids_path: str,
    num_clusters: int = 5,
    num_restarts: int = 8,
) -> DataFrame:
    """Assign a ``cluster_id`` using k-means on the standardised features, and save the centroids.

    The centroids are saved in the original feature units, with the profile count of each cluster.
    """
    profiles, feature_stats = materialize_with_metrics(
        profiles,
        **{f"mean_{name}": F.avg(name) for name in FEATURES},
        **{f"spread_{name}": F.stddev_pop(name) for name in FEATURES},
    )
    points, metrics = materialize_with_metrics(
        profiles.groupBy(*FEATURES).count(), points=F.count("*")
    )
    if metrics["points"] <= num_clusters:
        sorted_points = points.select(
            F.sort_array(F.collect_list(F.array(*FEATURES)))
        ).scalar()
        point_idx = F.array_position(sorted_points, F.array(*FEATURES)) - 1
        labelled = profiles.withColumn("cluster_id", point_idx.cast("int"))
    else:
        centred = {
            name: F.col(name) - feature_stats[f"mean_{name}"] for name in FEATURES
        }
        standardised = (
            value / (feature_stats[f"spread_{name}"] or 1.0)
            for name, value in centred.items()
        )
        feature_vector = array_to_vector(F.array(*standardised))
        model = _fit_best_kmeans(
            points.withColumn("features", feature_vector), num_clusters, num_restarts
        )
        labelled = model.transform(
            profiles.withColumn("features", feature_vector)
        ).drop("features")
    centroids = labelled.groupBy("cluster_id").agg(
        F.count("*").alias("profiles"), *(F.avg(name).alias(name) for name in FEATURES)
    )
    replace_parquet(centroids, centroids_path)
    return labelled


def _fit_best_kmeans(
    points: DataFrame, num_clusters: int, num_restarts: int
) -> KMeansModel:
    """Fit k-means concurrently with several seeds, since one run can end in a poor local optimum.

    Return the model with the fewest empty clusters, breaking ties by lowest training cost. A run
    converges when no centroid moves by more than 0.01 standard deviations.
    """

    def fit(seed: int) -> tuple[int, float, KMeansModel]:
        # One initialisation step per cluster finds enough centroids even when outliers dominate.
        estimator = KMeans(
            k=num_clusters,
            initSteps=num_clusters,
            seed=seed,
            weightCol="count",
            tol=0.01,
        )
        model = (
            estimator.setPredictionCol("cluster_id")
            .setMaxIter(MAX_ITERATIONS)
            .fit(points)
        )
        if model.summary.numIter >= MAX_ITERATIONS:
            raise ArithmeticError(
                f"k-means did not settle within {MAX_ITERATIONS} iterations"
            )
        num_empty = num_clusters - sum(size > 0 for size in model.summary.clusterSizes)
        return num_empty, model.summary.trainingCost, model

    runs = run_concurrently(
        points.sparkSession, [partial(fit, seed) for seed in range(num_restarts)]
    )
    _, _, best_model = min(runs, key=lambda run: run[:2])
    return best_model
