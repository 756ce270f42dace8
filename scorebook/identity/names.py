"""Team name history and name-based entity resolution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.analytics.appearances import (
    TOTAL_COLUMNS,
    naming,
    played_sides,
    rank_league,
    explode_team_appearances,
    sum_exprs,
)
from scorebook.functions.times import parse_ingestion_time
from scorebook.marts.staging import deduplicate_matches
from scorebook.operators.components import connected_components
from scorebook.operators.groups import with_group_aggregates
from scorebook.storage import materialize


def normalize_name(name: Column | str) -> Column:
    """Uppercase a name independently of the system locale, then collapse and trim spaces."""
    upper_name = F.collate(F.upper(F.collate(name, "UNICODE")), "UTF8_BINARY")
    return F.trim(F.regexp_replace(upper_name, " +", " "))


def build_name_history(raw_matches_df: DataFrame) -> DataFrame:
    """Return each team id's exact names, with first and last seen times and a current-name flag."""
    names_df = materialize(
        explode_team_appearances(
            raw_matches_df.withColumn("seen_at", parse_ingestion_time())
        )
        .filter(F.isnotnull("team_name"))
        .groupBy("team_id", "team_name")
        .agg(
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
            F.count_distinct("match_id").alias("matches"),
        )
    )
    sort_key = F.expr(
        "struct(isnull(last_seen), -unix_micros(last_seen), -matches, team_name)"
    )
    team_aggs = {"names": F.count("*"), "current_name": F.min(sort_key)["team_name"]}
    return (
        with_group_aggregates(names_df, ["team_id"], team_aggs)
        .withColumn("is_current", F.col("team_name") == F.col("current_name"))
        .drop("current_name")
    )


def resolve_clubs(raw_matches_df: DataFrame) -> DataFrame:
    """Transitively group team ids that ever shared a normalized name within a competition.

    Each id is linked to the smallest id with the same name. This yields the same connected
    components as linking all pairs, with only one edge per id and name.
    """
    team_names_df = materialize(
        explode_team_appearances(raw_matches_df)
        .select("competition", "team_id", "team_name")
        .distinct()
        .select("competition", "team_id", normalize_name("team_name").alias("name"))
    )
    min_id_agg = {"first_id": F.min(F.when(F.col("name") != "", F.col("team_id")))}
    edges_df = with_group_aggregates(team_names_df, ["competition", "name"], min_id_agg)
    clubs_df = connected_components(edges_df.select("team_id", "first_id"))
    return clubs_df.toDF("team_id", "club_id", "club_ids")


def club_table(raw_matches_df: DataFrame) -> DataFrame:
    """Rank clubs in a single table over all finished matches, using each club's latest name.

    Unlike the team table, this keeps a club's record together across name and id changes.
    """
    team_totals_df = (
        played_sides(deduplicate_matches(raw_matches_df))
        .groupBy("team_id")
        .agg(F.min(naming()).alias("naming"), *sum_exprs(*TOTAL_COLUMNS))
    )
    club_totals_df = (
        team_totals_df.join(resolve_clubs(raw_matches_df), "team_id")
        .groupBy("club_id")
        .agg(
            F.min("naming")["team_name"].alias("club_name"),
            F.count("*").alias("team_ids"),
            *sum_exprs(*TOTAL_COLUMNS),
        )
    )
    return rank_league(club_totals_df, scope=())
