"""Forecast final points from a partially played season.

A team's forecast is its current points plus the expected points from each remaining fixture.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.analytics.appearances import LEAGUE_TEAM_KEY, explode_team_appearances
from scorebook.functions.conditions import (
    has_two_teams,
    is_dated_result,
    is_finished,
    is_open,
)
from scorebook.functions.results import POINTS_BY_RESULT
from scorebook.models.outcomes import (
    PRE_MATCH_MODEL,
    kicked_off_before,
    with_strength_gap,
)


def project_final_points(matches: DataFrame) -> DataFrame:
    """Project end-of-season points for every team with open fixtures.

    ``points_spread`` is the standard deviation of the points from those fixtures. It ignores
    uncertainty in team strengths, so real seasons vary slightly more.
    """
    fixtures = with_strength_gap(
        matches.filter(has_two_teams() & (is_finished() | is_open()))
    )
    model = PRE_MATCH_MODEL.train(fixtures.filter(is_dated_result()))
    earned_points = F.when(is_finished(), F.col("points"))
    expected_points = _expected_points()
    variance = _expected_points(power=2) - expected_points**2
    return (
        explode_team_appearances(PRE_MATCH_MODEL.predict(model, fixtures))
        .groupBy(*LEAGUE_TEAM_KEY)
        .agg(
            F.count(earned_points).alias("played"),
            F.sum(earned_points.otherwise(0)).alias("points"),
            F.count_if(is_open()).alias("remaining"),
            F.sum(earned_points.otherwise(expected_points)).alias("projected_points"),
            F.sqrt(F.sum(F.when(is_open(), variance))).alias("points_spread"),
        )
        .filter("remaining > 0")
    )


def backtest_final_points(matches: DataFrame, season: int, cutoff: str) -> DataFrame:
    """Compare each team's forecast as of ``cutoff`` with its actual final points.

    Both the outcome model and the team strengths use only matches before the cutoff.
    """
    before_cutoff = kicked_off_before(cutoff)
    relevant_matches = matches.filter(
        is_dated_result() & (before_cutoff | (F.col("season") == season))
    )
    results = with_strength_gap(relevant_matches, known_until=cutoff)
    model = PRE_MATCH_MODEL.train(results.filter(before_cutoff))
    earned_points = F.when(before_cutoff, F.col("points"))
    return (
        explode_team_appearances(
            PRE_MATCH_MODEL.predict(model, results.filter(F.col("season") == season))
        )
        .groupBy("competition", "team_id")
        .agg(
            F.count(earned_points).alias("played"),
            F.sum(earned_points).alias("points"),
            F.count_if(~before_cutoff).alias("remaining"),
            F.sum("points").alias("final_points"),
            F.sum(earned_points.otherwise(_expected_points())).alias("forecast_points"),
        )
        .filter("played > 0 AND remaining > 0")
    )


def _expected_points(power: int = 1) -> Column:
    """Return the expected value of ``points ** power`` for a team in one match."""
    p_win = F.when(F.col("at_home"), F.col("p_home")).otherwise(F.col("p_away"))
    return POINTS_BY_RESULT["WIN"] ** power * p_win + POINTS_BY_RESULT[
        "DRAW"
    ] ** power * F.col("p_draw")
