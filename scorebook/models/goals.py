"""Expected goals model based on each team's attack and defence strength.

A team's goals are modelled as Poisson with rate: home or away average * its ``attack`` * the
opponent's ``defence``. Both factors are 1 for an average team; a good defence is below 1.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.analytics.appearances import explode_team_appearances
from scorebook.functions.conditions import (
    has_kickoff,
    has_valid_score,
    has_two_teams,
    is_finished,
)
from scorebook.models.outcomes import MODEL_INPUT_COLUMNS, kicked_off_before
from scorebook.operators.groups import join_lookup
from scorebook.sources.tables import replace_parquet
from scorebook.storage import (
    join_path,
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

# Pseudo-count added to each team's observed and expected goals to shrink its factors towards 1.
PRIOR_GOALS = 20


def train_goal_rates(
    matches: DataFrame, model_path: str, tolerance: float = 1e-3, max_sweeps: int = 200
) -> None:
    """Fit attack and defence factors on valid final scores and save them with the goal averages.

    Updates alternate until the largest relative change in defence is at most ``tolerance``.
    """
    training_matches = matches.filter(
        is_finished() & has_two_teams() & has_valid_score()
    )
    # Add-one smoothing keeps the averages above 0.
    rate_exprs = (
        ((F.zeroifnull(F.sum(f"{side}_score")) + 1) / (F.count("*") + 1)).alias(side)
        for side in ("home", "away")
    )
    averages = replace_parquet(
        training_matches.agg(*rate_exprs), join_path(model_path, "averages")
    ).first()
    appearances = explode_team_appearances(training_matches).select(
        F.col("team_id").alias("attack_id"),
        F.col("opponent_id").alias("defence_id"),
        "goals_for",
        F.when(F.col("at_home"), averages.home).otherwise(averages.away).alias("usual"),
    )

    def estimate_factor(fixed_factor: str) -> Column:
        observed = F.sum("goals_for")
        expected = F.sum(F.col("usual") * F.col(fixed_factor))
        return (observed + PRIOR_GOALS) / (expected + PRIOR_GOALS)

    def estimate_attack(with_defence: DataFrame) -> DataFrame:
        return with_defence.groupBy("attack_id").agg(
            estimate_factor("defence").alias("attack")
        )

    with_defence = appearances.withColumn("defence", F.lit(1.0))
    with scratch_scope():
        for _ in range(max_sweeps):
            defence, metrics = materialize_with_metrics(
                join_lookup(with_defence, estimate_attack(with_defence), ["attack_id"])
                .groupBy("defence_id")
                .agg(
                    estimate_factor("attack").alias("defence"),
                    F.max("defence").alias("before"),
                ),
                change=F.zeroifnull(
                    F.max(F.abs(F.col("defence") / F.col("before") - 1))
                ),
            )
            with_defence = appearances.join(defence.drop("before"), "defence_id")
            if metrics["change"] <= tolerance:
                break
        else:
            raise ArithmeticError(
                f"no convergence to {tolerance} within {max_sweeps} sweeps"
            )
        attack = estimate_attack(with_defence).toDF("team_id", "attack")
        strengths = attack.join(
            defence.selectExpr("defence_id AS team_id", "defence"), "team_id"
        )
        replace_parquet(strengths, join_path(model_path, "strengths"))


def expected_goals(fixtures: DataFrame, model_path: str) -> DataFrame:
    """Predict home and away goals with a saved model, treating unknown teams as average."""
    spark = fixtures.sparkSession
    averages = spark.read.parquet(join_path(model_path, "averages")).first()
    strengths = spark.read.parquet(join_path(model_path, "strengths"))
    for side in ("home", "away"):
        side_strengths = strengths.toDF(
            *(f"{side}_{name}" for name in strengths.columns)
        )
        fixtures = fixtures.join(side_strengths, f"{side}_team_id", "left")

    def predict_goals(side: str, opponent: str) -> Column:
        attack = F.coalesce(f"{side}_attack", F.lit(1))
        defence = F.coalesce(f"{opponent}_defence", F.lit(1))
        return (averages[side] * attack * defence).alias(f"expected_{side}_goals")

    id_cols = ("match_id", "home_team_id", "away_team_id")
    return fixtures.select(
        *id_cols, predict_goals("home", "away"), predict_goals("away", "home")
    )


def forecast_goals(matches: DataFrame, cutoff: str, model_path: str) -> DataFrame:
    """Train on matches before ``cutoff`` and predict goals for matches on or after it."""
    fixtures = materialize(
        matches.filter(has_two_teams() & has_kickoff()).select(*MODEL_INPUT_COLUMNS)
    )
    train_goal_rates(fixtures.filter(kicked_off_before(cutoff)), model_path)
    return expected_goals(fixtures.filter(~kicked_off_before(cutoff)), model_path)
