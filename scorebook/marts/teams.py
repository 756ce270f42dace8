"""The team dimension: a ranked table built from home totals and away totals.

Source data quality issues are deliberately preserved so that the data tests report them: a renamed
team has one row per combination of home name and away name, and unknown results can leave its
points null. Teams that have not yet played both at home and away are excluded. For a table with
exactly one row per team, see ``scorebook.analytics.leagues.league_tables``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.operators.ranking import rank_descending

_OTHER_SIDE = {"home": "away", "away": "home"}
_MEASURES = ("matches", "points", "goals_scored", "goals_conceded")


def aggregate_side_totals(
    results: DataFrame, side: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``home`` or ``away`` matches, points and goals by team id and exact name."""
    agg_exprs = (
        F.count("*"),
        F.sum(f"{side}_points"),
        F.sum(f"{side}_score"),
        F.sum(f"{_OTHER_SIDE[side]}_score"),
    )
    team_keys = (
        F.col(f"{side}_{column}").alias(column) for column in ("team_id", "team_name")
    )
    return results.groupBy(*scope, *team_keys).agg(
        *(
            expr.alias(f"{side}_{measure}")
            for measure, expr in zip(_MEASURES, agg_exprs)
        )
    )


def join_home_away_totals(results: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Inner join home and away totals on ``scope`` and team id, keeping the home team name."""
    away_totals = aggregate_side_totals(results, "away", scope).drop("team_name")
    return aggregate_side_totals(results, "home", scope).join(
        away_totals, [*scope, "team_id"]
    )


def sum_home_away_totals(results: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Sum home and away totals. A total is null if either side is null."""
    totals = (
        (F.col(f"home_{m}") + F.col(f"away_{m}")).alias(f"total_{m}") for m in _MEASURES
    )
    return (
        join_home_away_totals(results, scope)
        .select(*scope, "team_id", "team_name", "home_matches", "away_matches", *totals)
        .withColumn(
            "goal_difference",
            F.col("total_goals_scored") - F.col("total_goals_conceded"),
        )
    )


def rank_teams(results: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Rank teams by points, then goal difference. Without a scope, all teams form one league."""
    order_by = ["total_points", "goal_difference"]
    return rank_descending(
        sum_home_away_totals(results, scope), scope, order_by, "league_position"
    )


def sort_standings(teams: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Sort ranked teams by ``scope``, league position and team id."""
    return teams.orderBy(*scope, "league_position", "team_id")
