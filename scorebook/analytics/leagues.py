"""League standings per competition and season.

Team counts can be heavily skewed toward one competition, so no window spans a league's teams.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.analytics.appearances import (
    LEAGUE_TEAM_KEY,
    TOTAL_COLUMNS,
    sum_by_keys,
    naming,
    played_sides,
    rank_league,
    explode_team_appearances,
    sum_exprs,
)
from scorebook.functions.conditions import is_finished, is_league_stage
from scorebook.operators.groups import join_lookup, with_group_aggregates
from scorebook.operators.ranking import first_per_group, rank_descending
from scorebook.schemas import DIVISION_KEY, LEAGUE
from scorebook.storage import materialize

_TEAMS_PER_BLOCK = 256


def league_tables(matches: DataFrame) -> DataFrame:
    """Compute full standings for each league, with one row per team under its latest name."""
    totals = (
        played_sides(matches)
        .groupBy(*LEAGUE_TEAM_KEY)
        .agg(
            F.min(naming())["team_name"].alias("team_name"),
            *sum_exprs("played"),
            F.expr("count_if(result = 'WIN') AS won"),
            F.expr("count_if(result = 'DRAW') AS drawn"),
            F.expr("count_if(result = 'LOSS') AS lost"),
            *sum_exprs("points", "goals_for", "goals_against", "goal_difference"),
        )
    )
    return rank_league(totals)


def division_tables(matches: DataFrame) -> DataFrame:
    """Compute standings per division (teams that play each other), with the gap to the leader."""
    totals = sum_by_keys(
        played_sides(matches.filter(is_league_stage())), [*DIVISION_KEY, "team_id"]
    )
    ranked = materialize(rank_league(totals, DIVISION_KEY))
    division_aggs = {"teams": F.count("*"), "top_points": F.max("points")}
    points_behind = F.col("top_points") - F.col("points")
    standings = with_group_aggregates(ranked, DIVISION_KEY, division_aggs)
    return standings.withColumn("points_behind", points_behind).drop("top_points")


def venue_tables(matches: DataFrame) -> DataFrame:
    """Compute separate home and away standings for each league."""
    venue_key = [*LEAGUE, "venue"]
    by_venue = played_sides(matches).withColumn(
        "venue", F.expr("if(at_home, 'HOME', 'AWAY')")
    )
    totals = sum_by_keys(
        by_venue,
        [*venue_key, "team_id"],
        [*TOTAL_COLUMNS, "goals_for", "goals_against"],
    )
    with_avg_points = totals.withColumn(
        "points_per_match", F.col("points") / F.col("played")
    )
    return rank_league(with_avg_points, venue_key).drop("goal_difference")


def matchday_tables(matches: DataFrame) -> DataFrame:
    """Compute cumulative standings after each matchday, with each team's change in position.

    A team is included from its first match onward, even on matchdays when it did not play.
    """
    matchday_key = [*LEAGUE, "matchday"]
    team_matchday_key = [*matchday_key, "team_id"]
    finished = matches.filter(is_finished() & F.isnotnull("matchday"))
    totals = materialize(
        sum_by_keys(
            explode_team_appearances(finished, keep_unknown_teams=True),
            team_matchday_key,
        )
    )
    matchdays = totals.select(*matchday_key).distinct()
    team_totals = totals.dropna(subset="team_id")
    first_matchdays = team_totals.groupBy(*LEAGUE_TEAM_KEY).agg(
        F.min("matchday").alias("debut")
    )
    spine = (
        _join_teams_to_matchdays(first_matchdays, matchdays)
        .filter("matchday >= debut")
        .drop("debut")
    )

    season_window = Window.partitionBy(*LEAGUE_TEAM_KEY).orderBy("matchday")
    padded = team_totals.unionByName(spine, allowMissingColumns=True).repartition(
        *LEAGUE_TEAM_KEY
    )
    cumulative = sum_by_keys(padded, team_matchday_key).withColumns(
        {name: F.sum(name).over(season_window) for name in TOTAL_COLUMNS}
    )
    places_gained = F.lag("position").over(season_window) - F.col("position")
    return rank_league(cumulative, matchday_key).withColumn(
        "places_gained", places_gained
    )


def _join_teams_to_matchdays(teams: DataFrame, matchdays: DataFrame) -> DataFrame:
    """Join teams to their league's matchdays, salting the key to split large leagues across tasks."""
    salt_counts = teams.groupBy(*LEAGUE).agg(
        F.ceil(F.count("*") / _TEAMS_PER_BLOCK).alias("blocks")
    )
    team_salt = F.expr("pmod(xxhash64(team_id), blocks)")
    all_salts = F.expr("explode(sequence(0, blocks - 1))")
    salted_teams = join_lookup(teams, salt_counts, LEAGUE).withColumn(
        "block", team_salt
    )
    replicated_matchdays = join_lookup(matchdays, salt_counts, LEAGUE).withColumn(
        "block", all_salts
    )
    return salted_teams.join(replicated_matchdays, [*LEAGUE, "blocks", "block"]).drop(
        "blocks", "block"
    )


def head_to_head_tables(matches: DataFrame) -> DataFrame:
    """Compute standings, breaking ties on points and goal difference by head-to-head results."""
    rank_columns = ["points", "goal_difference"]
    tie_key = [*LEAGUE, *rank_columns]
    appearances = materialize(
        played_sides(matches).select(*LEAGUE_TEAM_KEY, "opponent_id", *rank_columns)
    )
    totals = materialize(sum_by_keys(appearances, LEAGUE_TEAM_KEY, rank_columns))
    teams = with_group_aggregates(totals, tie_key, {"tied_teams": F.count("*")})

    tiebreakers = [f"mini_{name}" for name in rank_columns]
    tied_teams = teams.filter("tied_teams > 1").drop("tied_teams")
    tied_opponents = tied_teams.withColumnRenamed("team_id", "opponent_id")
    head_to_head = (
        appearances.withColumnsRenamed(dict(zip(rank_columns, tiebreakers)))
        .filter("team_id != opponent_id")
        .join(tied_teams, list(LEAGUE_TEAM_KEY))
        .join(tied_opponents, [*tie_key, "opponent_id"], "left_semi")
    )
    standings = teams.join(
        sum_by_keys(head_to_head, LEAGUE_TEAM_KEY, tiebreakers),
        list(LEAGUE_TEAM_KEY),
        "left",
    )
    standings = standings.fillna(0, tiebreakers).select(
        *LEAGUE_TEAM_KEY, *rank_columns, "tied_teams", *tiebreakers
    )
    return rank_descending(standings, LEAGUE, [*rank_columns, *tiebreakers])


def season_comparisons(matches: DataFrame) -> DataFrame:
    """Compare each team's most-played division and points per match with the previous season."""
    division_totals = sum_by_keys(
        played_sides(matches.filter(is_league_stage())),
        ["team_id", "season", "competition", "stage"],
        ["played", "points"],
    )
    most_played_first = [F.desc("played"), "competition", "stage"]
    seasons = (
        first_per_group(division_totals, ["team_id", "season"], most_played_first)
        .withColumn("points_per_match", F.col("points") / F.col("played"))
        .drop("points")
    )
    compare_columns = ("competition", "stage", "points_per_match")
    previous_season_window = (
        Window.partitionBy("team_id").orderBy("season").rangeBetween(-1, -1)
    )
    same_division = F.expr(
        "competition = previous_competition AND stage = previous_stage"
    )
    movement = (
        F.when(F.isnull("previous_stage"), "NEW")
        .when(same_division, "STAYED")
        .otherwise("MOVED")
    )
    previous_exprs = {
        f"previous_{name}": F.first(name).over(previous_season_window)
        for name in compare_columns
    }
    return seasons.withColumns(previous_exprs).withColumn("movement", movement)
