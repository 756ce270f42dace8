"""Final position probabilities from a Monte Carlo simulation of the open matches."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from scorebook.analytics.appearances import TOTAL_COLUMNS, explode_team_appearances
from scorebook.functions.conditions import (
    has_two_teams,
    is_finished,
    is_league_stage,
    is_open,
)
from scorebook.operators.groups import join_lookup
from scorebook.schemas import DIVISION_KEY
from scorebook.storage import materialize

DRAW_PROBABILITY = 0.25

# A division's simulations are sharded so that each task simulates about this many matches.
MATCHES_PER_TASK = 10_000_000


def simulate_position_odds(
    matches: DataFrame, num_simulations: int = 20_000, seed: int = 0
) -> DataFrame:
    """Estimate each team's ``chance`` of each final ``position`` in divisions with open matches.

    A team's strength is (points + 1) / (played + 1). An open match is a draw with probability
    ``DRAW_PROBABILITY``; otherwise the winner is sampled in proportion to strength. Teams are
    ranked by final points, then current goal difference, and ties share a position. With the
    default ``num_simulations``, each probability has a standard error below 0.004. The output is
    deterministic for the same matches and seed.
    """
    league_matches = materialize(matches.filter(has_two_teams() & is_league_stage()))
    total_exprs = (
        F.zeroifnull(F.sum(F.when(is_finished(), F.col(c)))).alias(c)
        for c in TOTAL_COLUMNS
    )
    teams = (
        explode_team_appearances(league_matches)
        .groupBy(*DIVISION_KEY, "team_id")
        .agg(*total_exprs)
    )
    fixtures = league_matches.filter(is_open()).select(
        *DIVISION_KEY, "home_team_id", "away_team_id"
    )
    num_shards = F.least(
        F.ceil(F.count("*") * num_simulations / MATCHES_PER_TASK),
        F.lit(num_simulations),
    )
    shard_counts = materialize(
        fixtures.groupBy(*DIVISION_KEY).agg(num_shards.alias("shares"))
    )

    def group_by_shard(df: DataFrame) -> GroupedData:
        shard_id = F.explode(F.sequence(F.lit(1), "shares"))
        replicated = join_lookup(df, shard_counts, DIVISION_KEY).withColumn(
            "share", shard_id
        )
        return replicated.toDF(*replicated.columns).groupBy(*DIVISION_KEY, "share")

    def simulate_shard(teams: pa.Table, fixtures: pa.Table) -> pa.Table:
        teams = teams.sort_by("team_id")
        team_ids, played, points, goal_diff = (
            teams[name].to_numpy() for name in ("team_id", *TOTAL_COLUMNS)
        )
        first_row = teams.slice(0, 1).to_pylist()[0]
        rng = np.random.default_rng([first_row["seed"] % 2**64, first_row["share"]])
        num_runs = math.ceil(num_simulations / first_row["shares"])
        strength = (points + 1) / (played + 1)

        final_points = np.repeat(points[:, None], num_runs, axis=1)
        side_indices = (
            np.searchsorted(team_ids, fixtures[f"{side}_team_id"])
            for side in ("home", "away")
        )
        for home, away in sorted(zip(*side_indices)):
            samples = rng.random(num_runs)
            is_draw = samples >= 1 - DRAW_PROBABILITY
            is_home_win = samples < (1 - DRAW_PROBABILITY) * strength[home] / (
                strength[home] + strength[away]
            )
            final_points[home] += 3 * is_home_win + is_draw
            final_points[away] += 3 * ~is_home_win - 2 * is_draw

        # Encode run, points and goal difference in one sort key, so a single sort ranks all runs.
        rank_scores = (
            final_points * len(team_ids)
            + np.unique(goal_diff, return_inverse=True)[1][:, None]
        )
        sort_keys = np.arange(num_runs) * (rank_scores.max() + 1) - rank_scores
        ranks = np.searchsorted(np.sort(sort_keys, axis=None), sort_keys) % len(
            team_ids
        )
        bin_indices = ranks + np.arange(len(team_ids))[:, None] * len(team_ids)
        team_idx, position_idx = np.divmod(np.arange(len(team_ids) ** 2), len(team_ids))
        output = teams.select([*DIVISION_KEY, "team_id", "played", "points"]).take(
            team_idx
        )
        probs = np.bincount(bin_indices.ravel(), minlength=len(team_idx)) / (
            num_runs * first_row["shares"]
        )
        return output.append_column("position", [position_idx + 1]).append_column(
            "chance", [probs]
        )

    seeded_teams = teams.withColumn("seed", F.xxhash64(F.lit(seed), *DIVISION_KEY))
    schema = (
        "competition string, season int, stage string, team_id long, played long, points long,"
        "position long, chance double"
    )
    shard_results = (
        group_by_shard(seeded_teams)
        .cogroup(group_by_shard(fixtures))
        .applyInArrow(simulate_shard, schema)
    )
    grouped = shard_results.groupBy(
        *DIVISION_KEY, "team_id", "position", "played", "points"
    )
    # Round to remove floating-point differences caused by the order in which shards are summed.
    return grouped.agg(F.round(F.sum("chance"), 12).alias("chance"))
