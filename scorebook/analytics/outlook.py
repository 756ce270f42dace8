"""Final position bounds and strength of schedule, based on a season's remaining fixtures."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.analytics.appearances import (
    LEAGUE_TEAM_KEY,
    explode_team_appearances,
    sum_exprs,
)
from scorebook.functions.conditions import has_two_teams, is_finished, is_open
from scorebook.functions.results import POINTS_BY_RESULT
from scorebook.operators.groups import join_lookup
from scorebook.schemas import LEAGUE
from scorebook.storage import materialize


def position_bounds(matches: DataFrame) -> DataFrame:
    """Compute each team's best and worst possible position, ignoring fixture pairings.

    To avoid a pairwise self-join, build a cumulative histogram of current and maximum points,
    then join each team to it on both values.
    """
    teams = materialize(
        explode_team_appearances(matches.filter(is_finished() | is_open()))
        .groupBy(*LEAGUE_TEAM_KEY)
        .agg(
            F.sum(F.when(is_finished(), F.col("points")).otherwise(0)).alias("points"),
            F.count_if(is_open()).alias("remaining"),
        )
        .withColumn(
            "max_points", F.col("points") + POINTS_BY_RESULT["WIN"] * F.col("remaining")
        )
    )
    points_window = Window.partitionBy(*LEAGUE).orderBy(F.desc("level"))
    histogram = (
        teams.selectExpr(
            *LEAGUE, "stack(2, points, 1, 0, max_points, 0, 1) AS (level, has, may)"
        )
        .groupBy(*LEAGUE, "level")
        .agg(*sum_exprs("has", "may"))
        .withColumn(
            "best_position", 1 + F.sum("has").over(points_window) - F.col("has")
        )
        .withColumn("worst_position", F.sum("may").over(points_window))
    )
    best_positions = histogram.selectExpr(
        *LEAGUE, "level AS max_points", "best_position"
    )
    worst_positions = histogram.selectExpr(*LEAGUE, "level AS points", "worst_position")
    outlook = (
        F.when(F.col("worst_position") == 1, "CLINCHED")
        .when(F.col("best_position") > 1, "OUT")
        .otherwise("OPEN")
    )
    return (
        teams.join(best_positions, [*LEAGUE, "max_points"])
        .join(worst_positions, [*LEAGUE, "points"])
        .select(
            *teams.columns, "best_position", "worst_position", outlook.alias("outlook")
        )
    )


def schedule_strength(matches: DataFrame) -> DataFrame:
    """Return each team's remaining fixture count, next match and opponents' mean points per match."""
    appearances = explode_team_appearances(
        matches.filter(has_two_teams() & (is_finished() | is_open()))
    )
    fixture_columns = (
        "opponent_id",
        "at_home",
        "status",
        "points",
        "match_id",
        "match_timestamp",
    )
    fixtures = materialize(appearances.select(*LEAGUE_TEAM_KEY, *fixture_columns))
    opponent_rates = (
        fixtures.filter(is_finished())
        .groupBy(*LEAGUE, F.col("team_id").alias("opponent_id"))
        .agg(F.avg("points").alias("rate"))
    )
    next_match = F.min(
        F.struct(F.isnull("match_timestamp"), "match_timestamp", "match_id")
    )
    return (
        join_lookup(
            fixtures.filter(is_open()), opponent_rates, [*LEAGUE, "opponent_id"], "left"
        )
        .groupBy(*LEAGUE_TEAM_KEY)
        .agg(
            F.count("*").alias("remaining"),
            F.count_if("at_home").alias("remaining_home"),
            F.avg("rate").alias("opponent_rate"),
            next_match["match_id"].alias("next_match_id"),
        )
    )
