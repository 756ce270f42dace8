"""Team progress in knockout cups, which league standings do not capture."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.analytics.appearances import LEAGUE_TEAM_KEY, explode_team_appearances
from scorebook.functions.conditions import is_league_stage, is_open
from scorebook.operators.groups import join_lookup
from scorebook.schemas import LEAGUE
from scorebook.storage import materialize

# Teams per round. LAST_<n> sizes are parsed from the name; any other stage counts as an earlier round.
ROUND_SIZES = {"FINAL": 2, "SEMI_FINALS": 4, "QUARTER_FINALS": 8}
EARLY_ROUND_SIZE = 2**31 - 1


def cup_runs(matches: DataFrame) -> DataFrame:
    """Return each team's furthest round, last opponent and outcome in each cup.

    Round order is derived from the stage name, since kick-offs can change or be null. An awarded
    match counts as played, and a finished match won with equal scores counts as a shoot-out win.

    A team is ELIMINATED if it lost its last match, another team won the cup, or a later round is
    fully drawn without it. Otherwise it is ALIVE if it won that match or has yet to finish it. If
    the match was cancelled or has no winner, the team is UNDECIDED until a later round is drawn.
    """
    status = F.upper(F.trim("status"))
    appearances = materialize(
        explode_team_appearances(matches.filter(~is_league_stage())).select(
            *LEAGUE_TEAM_KEY,
            _round_size().alias("size"),
            status.isin("FINISHED", "AWARDED").eqNullSafe(True).alias("over"),
            is_open().eqNullSafe(True).alias("open"),
            (
                (status == "FINISHED") & (F.col("home_score") == F.col("away_score"))
            ).alias("level"),
            *("match_timestamp", "match_id", "result", "stage", "opponent_id"),
        )
    )
    match_columns = (
        "over",
        "open",
        "match_timestamp",
        "match_id",
        "result",
        "stage",
        "opponent_id",
        "size",
    )
    runs = appearances.groupBy(*LEAGUE_TEAM_KEY).agg(
        F.expr("count_if(over) AS played"),
        F.expr("count_if(over AND result = 'WIN') AS won"),
        F.expr("count_if(level AND result = 'WIN') AS shootout_wins"),
        F.max(F.struct(-F.col("size"), *match_columns)).alias("last"),
    )

    won, lost = (
        F.col("last.over") & (F.col("last.result") == result)
        for result in ("WIN", "LOSS")
    )
    last_round_size = F.col("last.size")
    outcome = (
        F.when(won & (last_round_size == ROUND_SIZES["FINAL"]), "WINNER")
        .when(
            lost | F.col("has_winner") | (F.col("last_full_round") < last_round_size),
            "ELIMINATED",
        )
        .when(won | F.col("last.open"), "ALIVE")
        .when(F.col("last_drawn_round") < last_round_size, "ELIMINATED")
        .otherwise("UNDECIDED")
    )
    return join_lookup(runs, _summarize_cup_progress(appearances), LEAGUE).select(
        *LEAGUE_TEAM_KEY,
        "played",
        "won",
        "shootout_wins",
        F.col("last.stage").alias("last_stage"),
        F.col("last.opponent_id").alias("last_opponent_id"),
        outcome.alias("outcome"),
    )


def _round_size() -> Column:
    mapped_sizes = (
        F.when(F.col("stage") == stage, size) for stage, size in ROUND_SIZES.items()
    )
    parsed_size = F.regexp_extract("stage", r"^LAST_(\d+)\z", 1).try_cast("int")
    return F.coalesce(*mapped_sizes, parsed_size, F.lit(EARLY_ROUND_SIZE))


def _summarize_cup_progress(appearances: DataFrame) -> DataFrame:
    """Return each cup's winner flag and the sizes of its latest drawn and fully drawn rounds."""
    wins_final = F.expr(f"over AND result <=> 'WIN' AND size = {ROUND_SIZES['FINAL']}")
    rounds = appearances.groupBy(*LEAGUE, "size").agg(
        F.count_distinct("team_id").alias("teams"),
        F.bool_or(wins_final).alias("has_winner"),
    )
    return rounds.groupBy(*LEAGUE).agg(
        F.bool_or("has_winner").alias("has_winner"),
        F.min("size").alias("last_drawn_round"),
        F.expr("min(if(teams >= size, size, NULL)) AS last_full_round"),
    )
