"""Per-team match appearances, plus the aggregation and ranking helpers shared by all standings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.conditions import is_finished
from scorebook.functions.results import invert_result, points_for_result
from scorebook.operators.ranking import rank_descending
from scorebook.schemas import LEAGUE

LEAGUE_TEAM_KEY = (*LEAGUE, "team_id")
TOTAL_COLUMNS = ("played", "points", "goal_difference")

# Maps each appearance column to its (home, away) source expressions.
_SIDE_COLUMNS = {
    "team_id": ("home_team_id", "away_team_id"),
    "team_name": ("home_team_name", "away_team_name"),
    "opponent_id": ("away_team_id", "home_team_id"),
    "goals_for": ("nvl(home_score, 0)", "nvl(away_score, 0)"),
    "goals_against": ("nvl(away_score, 0)", "nvl(home_score, 0)"),
}


def explode_team_appearances(
    matches: DataFrame, keep_unknown_teams: bool = False
) -> DataFrame:
    """Explode matches into home and away rows in a single pass, dropping null team ids by default.

    A null score counts as zero goals and an unknown result as zero points.
    """
    side_exprs = (
        f"if(at_home, {home}, {away}) AS {name}"
        for name, (home, away) in _SIDE_COLUMNS.items()
    )
    home_result = F.col("home_result")
    result = F.when(F.col("at_home"), home_result).otherwise(invert_result(home_result))
    appearances = (
        matches.selectExpr("*", "explode(array(true, false)) AS at_home")
        .selectExpr("*", *side_exprs, "1L AS played")
        .withColumn("result", result)
        .withColumns(
            {
                "points": F.zeroifnull(points_for_result(F.col("result"))),
                "goal_difference": F.col("goals_for") - F.col("goals_against"),
            }
        )
    )
    return (
        appearances
        if keep_unknown_teams
        else appearances.filter(F.isnotnull("team_id"))
    )


def played_sides(matches: DataFrame) -> DataFrame:
    """Return team appearances for finished matches."""
    return explode_team_appearances(matches.filter(is_finished()))


def naming() -> Column:
    """Build a sortable struct whose minimum holds the latest non-null ``team_name`` by kick-off."""
    newest_first = (F.isnull("match_timestamp"), -F.unix_micros("match_timestamp"))
    return F.when(F.isnotnull("team_name"), F.struct(*newest_first, "team_name"))


def sum_exprs(*columns: str) -> list[Column]:
    """Build a sum expression for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in columns]


def sum_by_keys(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str] = TOTAL_COLUMNS
) -> DataFrame:
    """Group by ``keys`` and sum ``columns``."""
    return df.groupBy(*keys).agg(*sum_exprs(*columns))


def rank_league(totals: DataFrame, scope: Sequence[str] = LEAGUE) -> DataFrame:
    """Add ``position``, ranked by points then goal difference, with gaps after tied ranks."""
    return rank_descending(totals, scope, ["points", "goal_difference"])
