"""Queries for each step from raw matches to the team dimension, run on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from scorebook.functions.conditions import is_finished
from scorebook.functions.times import parse_ingestion_time
from scorebook.marts import staging, teams
from scorebook.marts.results import match_results
from scorebook.schemas import LEAGUE
from scorebook.sources.tables import read_table


def ingested_at_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's ingestion time as both a string and a timestamp."""
    raw_matches = read_table(spark, data_dir, "raw_matches")
    return raw_matches.select(
        "match_id", "ingested_at", parse_ingestion_time().alias("ingested_time")
    )


def filter_null_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with a non-null match id."""
    return staging.filter_non_null_ids(read_table(spark, data_dir, "raw_matches"))


def staging_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all raw rows to the staging schema."""
    return staging.cast_staged(read_table(spark, data_dir, "raw_matches"))


def current_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw row for each match, with all its columns."""
    return staging.deduplicate_matches(read_table(spark, data_dir, "raw_matches"))


def filter_finished(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged matches that are finished."""
    return staging.cast_staged(current_matches(spark, data_dir)).filter(is_finished())


def home_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home team's points for each finished match."""
    return _load_match_results(spark, data_dir).select(
        "match_id", "home_result", "home_points"
    )


def away_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the away team's points for each finished match."""
    return _load_match_results(spark, data_dir).select(
        "match_id", "home_result", "away_points"
    )


def home_goal_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home team's goal difference for each finished match."""
    results = _load_match_results(spark, data_dir)
    return results.select("match_id", "home_score", "away_score", "home_goal_diff")


def home_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each team's home totals."""
    return teams.aggregate_side_totals(_load_match_results(spark, data_dir), "home")


def away_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each team's away totals."""
    return teams.aggregate_side_totals(_load_match_results(spark, data_dir), "away")


def home_away_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each team's home and away totals."""
    return teams.join_home_away_totals(_load_match_results(spark, data_dir))


def team_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each team's home and away totals."""
    return teams.sum_home_away_totals(_load_match_results(spark, data_dir))


def league_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all teams by their totals as a single league."""
    return teams.rank_teams(_load_match_results(spark, data_dir))


def standings_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standings for each competition and season, sorted by league position."""
    return teams.sort_standings(
        teams.rank_teams(_load_match_results(spark, data_dir), LEAGUE), LEAGUE
    )


def _load_match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_results(current_matches(spark, data_dir))
