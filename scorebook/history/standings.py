"""As-of join of matches to the provider's standings at kick-off."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.analytics.appearances import LEAGUE_TEAM_KEY, explode_team_appearances
from scorebook.functions.conditions import is_finished
from scorebook.functions.times import parse_ingestion_time
from scorebook.ingest.standings import LINE_KEY, flatten_standings
from scorebook.operators.sequences import lay_out
from scorebook.schemas import LEAGUE


def get_positions_at_kickoff(
    matches_df: DataFrame, documents_df: DataFrame
) -> DataFrame:
    """Return finished matches with both teams' latest pre-match positions and an upset flag.

    To avoid a range join, matches and standings are unioned into one timeline per team and the
    latest standings row is forward-filled. A row ingested exactly at kick-off sorts after the match.
    """
    standings_df = (
        flatten_standings(
            documents_df.withColumn("at", parse_ingestion_time()), keep=["at"]
        )
        .filter("table_type = 'TOTAL'")
        .dropna(subset=["team_id", "season", "position", "at"])
        .groupBy(*LEAGUE_TEAM_KEY, "at")
        .agg(
            F.min_by(F.struct("at", "position", "points"), F.struct(*LINE_KEY)).alias(
                "line"
            )
        )
    )
    appearances_df = explode_team_appearances(
        matches_df.filter(is_finished()), keep_unknown_teams=True
    ).selectExpr(
        *LEAGUE_TEAM_KEY, "match_timestamp AS at", "match_id", "at_home", "home_result"
    )
    events_df = appearances_df.unionByName(standings_df, allowMissingColumns=True)
    events_df = events_df.withColumn("is_line", F.isnotnull("line"))
    events_df, timeline = lay_out(
        events_df, LEAGUE_TEAM_KEY, ["at", "is_line", "match_id", "at_home"]
    )
    filled_df = timeline.accumulate(events_df, known=(F.max, F.col("line"))).filter(
        "NOT is_line"
    )

    match_standings_df = filled_df.groupBy("match_id", *LEAGUE, "home_result").agg(
        F.expr("max(if(at_home, known, NULL)) AS home"),
        F.expr("max(if(at_home, NULL, known)) AS away"),
    )
    aliases = {"position": "position", "points": "table_points", "at": "standings_at"}
    standings_exprs = (
        f"{side}.{field} AS {side}_{aliases[field]}"
        for side in ("home", "away")
        for field in aliases
    )
    result_sign_expr = (
        "CASE home_result WHEN 'WIN' THEN 1 WHEN 'LOSS' THEN -1 ELSE 0 END"
    )
    upset_expr = (
        f"{result_sign_expr} * sign(double(home.position) - away.position) > 0 AS upset"
    )
    return match_standings_df.selectExpr(
        "match_id", *LEAGUE, "home_result", *standings_exprs, upset_expr
    )
