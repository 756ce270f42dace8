"""Team ratings from a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from scorebook.marts.queries import current_matches
from scorebook.ratings import elo, margins, network


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's monthly Elo ratings."""
    return elo.monthly_elo(current_matches(spark, data_dir))


def goal_margin_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's goal margin rating per season, adjusted for opponent strength."""
    return margins.margin_ratings(current_matches(spark, data_dir))


def team_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's PageRank score based on match results."""
    return network.pagerank(current_matches(spark, data_dir))


def connected_team_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of teams linked by finished matches."""
    return network.team_groups(current_matches(spark, data_dir))
