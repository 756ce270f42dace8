"""Connected components and PageRank on the graph of matches between teams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.analytics.appearances import played_sides
from scorebook.functions.conditions import has_result, has_two_teams, is_finished
from scorebook.functions.results import result_to_rating_score
from scorebook.operators.components import connected_components
from scorebook.operators.pagerank import compute_pagerank
from scorebook.storage import materialize


def team_groups(matches: DataFrame) -> DataFrame:
    """Return the connected components of teams linked by finished matches.

    Ratings are comparable only within a component.
    """
    edges = matches.filter(is_finished()).select("home_team_id", "away_team_id")
    return connected_components(edges).toDF("team_id", "group_id", "group_size")


def pagerank(
    matches: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute PageRank with edges from each team to the opponents that took points from it.

    Scores average 1. A loss has weight 1 and a draw 0.5. A team that has won every match is a
    dangling node, and its score is distributed across all teams.
    """
    edges = materialize(
        played_sides(matches.filter(has_two_teams() & has_result()))
        .groupBy(F.col("team_id").alias("node"), F.col("opponent_id").alias("target"))
        .agg(
            F.count("*").alias("matches"),
            F.sum(1 - result_to_rating_score(F.col("result"))).alias("weight"),
        )
    )
    match_counts = edges.groupBy("node").agg(F.sum("matches").alias("matches"))
    scores = match_counts.join(compute_pagerank(edges, damping, iterations), "node")
    return scores.withColumnRenamed("node", "team_id")
