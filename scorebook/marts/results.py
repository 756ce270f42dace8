"""Compute points for finished matches and build the fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.conditions import is_finished
from scorebook.functions.results import invert_result, points_for_result

FACT_COLUMNS = (
    "match_id",
    "match_timestamp",
    "matchday",
    "status",
    "home_team_id",
    "home_team_name",
    "away_team_id",
    "away_team_name",
    "home_score",
    "away_score",
    "home_score_ht",
    "away_score_ht",
    "total_goals",
    "home_goal_diff",
    "winner",
    "home_result",
    "home_points",
    "away_points",
)


def match_results(staged_matches: DataFrame) -> DataFrame:
    """Return finished matches with each team's points and the home team's goal difference.

    The input must be deduplicated to the latest row per match, so that results which were later
    withdrawn are not counted. Matches with an unknown result are kept, with null points.
    """
    home_result = F.col("home_result")
    return staged_matches.filter(is_finished()).withColumns(
        {
            "home_points": points_for_result(home_result),
            "away_points": points_for_result(invert_result(home_result)),
            "home_goal_diff": F.col("home_score") - F.col("away_score"),
        }
    )


def match_facts(results: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Select the ``scope`` columns and the published fact table columns."""
    return results.select(*scope, *FACT_COLUMNS)
