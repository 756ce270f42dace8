"""Column expressions for match results and league points.

Match results are derived from the provider's ``winner`` field rather than the scores, because the
two can disagree for shoot-outs and awarded matches.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps the provider's winner codes to the home team's result.
HOME_RESULT_BY_WINNER = {"HOME_TEAM": "WIN", "AWAY_TEAM": "LOSS", "DRAW": "DRAW"}

# League points for each known result.
POINTS_BY_RESULT = {"WIN": 3, "DRAW": 1, "LOSS": 0}

RESULTS = tuple(POINTS_BY_RESULT)


def home_result(winner: Column) -> Column:
    """Return WIN, LOSS or DRAW for the home team, or UNKNOWN for a null or unrecognized code."""
    return _map_values(winner, HOME_RESULT_BY_WINNER).otherwise("UNKNOWN")


def invert_result(result: Column) -> Column:
    """Return the opponent's result by swapping WIN and LOSS."""
    return _map_values(result, {"WIN": "LOSS", "LOSS": "WIN"}).otherwise(result)


def points_for_result(result: Column) -> Column:
    """Return the league points for a result, or null if the result is unknown."""
    return _map_values(result, POINTS_BY_RESULT).cast("long")


def result_to_rating_score(result: Column) -> Column:
    """Map a result to a rating score: 1 for a win, 0.5 for a draw, 0 for a loss, otherwise null."""
    return _map_values(result, {"WIN": 1.0, "DRAW": 0.5, "LOSS": 0.0})


def result_from_score(goals_for: Column, goals_against: Column) -> Column:
    """Derive the result from the score, or return null if either goal count is null."""
    return (
        F.when(goals_for > goals_against, "WIN")
        .when(goals_for < goals_against, "LOSS")
        .when(goals_for == goals_against, "DRAW")
    )


def _map_values(column: Column, mapping: Mapping[str, object]) -> Column:
    (first_key, first_value), *remaining_items = mapping.items()
    case_expr = F.when(column == first_key, first_value)
    for key, value in remaining_items:
        case_expr = case_expr.when(column == key, value)
    return case_expr
