"""Reconciliation of the provider's standings with totals computed from match results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.analytics.appearances import LEAGUE_TEAM_KEY, played_sides
from scorebook.functions.conditions import has_kickoff
from scorebook.functions.times import parse_ingestion_time
from scorebook.ingest.standings import LINE_KEY, flatten_standings
from scorebook.operators.sequences import lay_out


def reconcile_standings(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Compare each overall standings row with totals from matches that kicked off before ingestion.

    Standings rows and matches are unioned into one timeline per team, and each standings row takes
    the running totals as of its timestamp. This avoids joining it to all of its team's matches.
    """
    standings = (
        flatten_standings(documents, keep=["ingested_at"])
        .filter("table_type = 'TOTAL' AND team_id IS NOT NULL AND season IS NOT NULL")
        .select(
            *LINE_KEY,
            *LEAGUE_TEAM_KEY,
            "played",
            "points",
            parse_ingestion_time().alias("at"),
        )
        .withColumns({"own_played": F.lit(0), "own_points": F.lit(0)})
    )
    results = played_sides(matches.filter(has_kickoff())).selectExpr(
        *LEAGUE_TEAM_KEY,
        "match_timestamp AS at",
        "match_id",
        "at_home",
        "played AS own_played",
        "points AS own_points",
    )
    # Standings rows have a null match id, so they sort before matches with the same timestamp.
    events, timeline = lay_out(
        standings.unionByName(results, allowMissingColumns=True),
        LEAGUE_TEAM_KEY,
        ["at", "match_id", "at_home", *LINE_KEY],
    )
    running_totals = timeline.accumulate(
        events,
        own_played=(F.sum, F.col("own_played")),
        own_points=(F.sum, F.col("own_points")),
    )
    verdict = (
        F.when(F.isnull("played") | F.isnull("points"), "INCOMPLETE")
        .when(F.col("played") != F.col("own_played"), "PLAYED_DIFFERS")
        .when(F.col("points") != F.col("own_points"), "POINTS_DIFFER")
        .otherwise("AGREES")
        .alias("verdict")
    )
    return running_totals.filter(F.isnull("match_id")).select(
        *LINE_KEY, "team_id", "played", "points", "own_played", "own_points", verdict
    )
