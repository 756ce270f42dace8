"""Analytics queries that compute standings and statistics from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from scorebook.analytics import cups, leagues, outlook, scoring, teams
from scorebook.marts.queries import current_matches
from scorebook.sources.tables import replace_parquet
from scorebook.storage import scratch_folder


def league_tables(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Compute standings per competition and season, and overwrite the Parquet table at ``path``."""
    standings = leagues.league_tables(current_matches(spark, data_dir))
    return replace_parquet(standings, path or scratch_folder(spark, "league-tables"))


def division_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standings per division, with each team's points gap to the leader."""
    return leagues.division_tables(current_matches(spark, data_dir))


def cup_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's furthest round and outcome in each cup."""
    return cups.cup_runs(current_matches(spark, data_dir))


def home_away_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return separate home and away standings."""
    return leagues.venue_tables(current_matches(spark, data_dir))


def standings_by_matchday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's cumulative points and position after each matchday."""
    return leagues.matchday_tables(current_matches(spark, data_dir))


def head_to_head_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return league standings with ties broken by head-to-head results."""
    return leagues.head_to_head_tables(current_matches(spark, data_dir))


def season_over_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's league season with its previous one."""
    return leagues.season_comparisons(current_matches(spark, data_dir))


def title_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each team has clinched first place, is eliminated or is still in contention."""
    return outlook.position_bounds(current_matches(spark, data_dir))


def remaining_schedule_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's remaining strength of schedule."""
    return outlook.schedule_strength(current_matches(spark, data_dir))


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's last five results as of each match."""
    return teams.recent_form(current_matches(spark, data_dir))


def team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's longest and current winning, unbeaten, losing and winless streaks."""
    return teams.streaks(current_matches(spark, data_dir))


def fixture_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's rest time and recent match count before each match."""
    return teams.congestion(current_matches(spark, data_dir))


def head_to_head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head record for each pair of teams that have played each other."""
    return teams.pair_records(current_matches(spark, data_dir))


def half_time_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return comebacks and lost half-time leads per team and league season."""
    return scoring.half_time_swings(current_matches(spark, data_dir))


def scoreline_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each final score per league season."""
    return scoring.scorelines(current_matches(spark, data_dir))


def goals_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return goals and home advantage per competition, year and month, with subtotals."""
    return scoring.calendar_rollup(current_matches(spark, data_dir))


def biggest_wins(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` wins by margin per league season."""
    return scoring.widest_margins(current_matches(spark, data_dir), count)
