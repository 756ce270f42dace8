"""Team ratings measured in goals, based on goal margins adjusted for opponent strength."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.conditions import has_valid_score, has_two_teams, is_finished
from scorebook.operators.least_squares import fit_differences

AVERAGE_RATING = 100


def margin_ratings(
    matches: DataFrame,
    home_advantage: float = 0.3,
    ridge: float = 5,
    tolerance: float = 0.0005,
) -> DataFrame:
    """Fit per-season ratings whose differences best explain goal margins across all competitions.

    ``ridge`` is the regularisation strength. It shrinks each rating towards the average, and is
    equivalent to adding that many draws against an average team.
    """
    margins = matches.filter(
        is_finished() & has_two_teams() & has_valid_score()
    ).select(
        "season",
        F.col("home_team_id").alias("node"),
        F.col("away_team_id").alias("other"),
        (F.col("home_score") - F.col("away_score") - home_advantage).alias(
            "difference"
        ),
    )
    return fit_differences(margins, ["season"], ridge, tolerance).select(
        "season",
        F.col("node").alias("team_id"),
        F.col("observations").alias("matches"),
        (AVERAGE_RATING + F.col("value")).alias("rating"),
    )
