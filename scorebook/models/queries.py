"""Queries that train and apply the models on a directory of input tables.

Model artifacts are saved to ``path``, which defaults to a new scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from scorebook.marts.queries import current_matches
from scorebook.models import calibration, forecast, goals, odds, outcomes, styles
from scorebook.storage import scratch_folder

TRAINING_CUTOFF = "2025-07-01"


def match_outcome_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = TRAINING_CUTOFF,
    path: str | None = None,
) -> DataFrame:
    """Predict pre-match outcome probabilities for the held-out matches."""
    path = path or scratch_folder(spark, "outcome-model")
    return outcomes.backtest_before_kickoff(
        current_matches(spark, data_dir), cutoff, path
    )


def outcome_calibration(
    spark: SparkSession, data_dir: str, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Compare the pre-match model's predicted probabilities with observed outcome frequencies."""
    return calibration.reliability_table(match_outcome_model(spark, data_dir, cutoff))


def half_time_outcome_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = TRAINING_CUTOFF,
    path: str | None = None,
) -> DataFrame:
    """Predict outcome probabilities at half time for the held-out matches."""
    path = path or scratch_folder(spark, "half-time-model")
    return outcomes.backtest_at_half_time(
        current_matches(spark, data_dir), cutoff, path
    )


def goal_rate_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = TRAINING_CUTOFF,
    path: str | None = None,
) -> DataFrame:
    """Return expected home and away goals for all fixtures on or after ``cutoff``."""
    path = path or scratch_folder(spark, "goal-model")
    return goals.forecast_goals(current_matches(spark, data_dir), cutoff, path)


def season_points_forecast(
    spark: SparkSession, data_dir: str, season: int = 2024, cutoff: str = "2025-01-01"
) -> DataFrame:
    """Compare each team's mid-season forecast with its actual final points."""
    return forecast.backtest_final_points(
        current_matches(spark, data_dir), season, cutoff
    )


def season_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project final points for every team that still has open fixtures."""
    return forecast.project_final_points(current_matches(spark, data_dir))


def final_position_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each team's final position probabilities in divisions with open matches."""
    return odds.simulate_position_odds(current_matches(spark, data_dir))


def similar_team_seasons(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the ``k`` most similar seasons of other teams for each team season."""
    return styles.find_similar_seasons(
        styles.build_season_profiles(current_matches(spark, data_dir)), k
    )


def team_style_clusters(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Group team seasons into five clusters by performance profile."""
    profiles = styles.build_season_profiles(current_matches(spark, data_dir))
    return styles.cluster_styles(
        profiles, path or scratch_folder(spark, "style-centres")
    )
