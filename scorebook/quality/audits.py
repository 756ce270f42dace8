"""Audits of current matches: inconsistent scores, missing or duplicate fixtures, and sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.conditions import (
    has_result,
    has_score,
    has_two_teams,
    is_finished,
    is_league_stage,
)
from scorebook.functions.results import result_from_score
from scorebook.functions.times import MICROS_PER_HOUR, seconds_between, time_bucket
from scorebook.operators.groups import with_group_aggregates
from scorebook.operators.sampling import stratified_sample
from scorebook.schemas import DIVISION_KEY, LEAGUE
from scorebook.storage import materialize

PAIRING_KEY = ("home_team_id", "away_team_id")

_HOSTS_PER_BLOCK = 64


def score_contradictions(matches: DataFrame) -> DataFrame:
    """Return one row per finished match and violated consistency rule."""
    expected_result = result_from_score(F.col("home_score"), F.col("away_score"))
    rules = {
        "MISSING_SCORE": ~has_score(),
        "NEGATIVE_SCORE": F.least(
            "home_score", "away_score", "home_score_ht", "away_score_ht"
        )
        < 0,
        "UNKNOWN_RESULT": ~has_result().eqNullSafe(True),
        "RESULT_MISMATCH": has_result() & (expected_result != F.col("home_result")),
        "HALF_TIME_ABOVE_FULL": F.expr(
            "home_score_ht > home_score OR away_score_ht > away_score"
        ),
        "SELF_MATCH": ~has_two_teams(),
    }
    violation = F.explode(
        F.array(*(F.when(condition, rule) for rule, condition in rules.items()))
    )
    finished = matches.filter(is_finished())
    return finished.select("match_id", violation.alias("rule"), *LEAGUE).filter(
        F.isnotnull("rule")
    )


def incomplete_fixtures(matches: DataFrame) -> DataFrame:
    """Return the home/away pairings that do not appear exactly once in their division."""
    pairing_counts = materialize(
        matches.filter(has_two_teams() & is_league_stage())
        .groupBy(*DIVISION_KEY, *PAIRING_KEY)
        .agg(F.count("*").alias("listed"))
    )
    missing = _find_missing_pairings(pairing_counts).withColumn("listed", F.lit(0))
    problem = F.when(F.col("listed") == 0, "MISSING").otherwise("REPEATED")
    return (
        pairing_counts.filter("listed > 1")
        .unionByName(missing)
        .withColumn("problem", problem)
    )


def _find_missing_pairings(pairings: DataFrame) -> DataFrame:
    """Pair teams missing a home match with teams missing an away match, excluding known pairings.

    Teams with a complete schedule are filtered out by count before the join, so every candidate
    is either an input row or an output row. Home teams in large divisions are split into blocks.
    """
    sides = F.expr("stack(2, home_team_id, 1, away_team_id, 0) AS (team_id, at_home)")
    opponent_counts = materialize(
        pairings.select(*DIVISION_KEY, sides)
        .groupBy(*DIVISION_KEY, "team_id")
        .agg(
            F.sum("at_home").alias("guests"), F.sum(1 - F.col("at_home")).alias("hosts")
        )
    )
    division_aggs = {
        "rivals": F.count("*") - 1,
        "blocks": F.ceil(F.count("*") / _HOSTS_PER_BLOCK),
    }
    teams = with_group_aggregates(opponent_counts, DIVISION_KEY, division_aggs)
    home_teams = teams.filter("guests < rivals").selectExpr(
        *DIVISION_KEY,
        "team_id AS home_team_id",
        "pmod(xxhash64(team_id), blocks) AS block",
    )
    away_teams = teams.filter("hosts < rivals").selectExpr(
        *DIVISION_KEY,
        "team_id AS away_team_id",
        "explode(sequence(0, blocks - 1)) AS block",
    )
    candidates = (
        home_teams.join(away_teams, [*DIVISION_KEY, "block"])
        .filter(has_two_teams())
        .drop("block")
    )
    return candidates.join(pairings, [*DIVISION_KEY, *PAIRING_KEY], "left_anti")


def doubled_fixtures(matches: DataFrame, hours: int = 72) -> DataFrame:
    """Find match pairs with the same competition and home/away teams at most ``hours`` apart.

    Kick-offs are grouped into time buckets of that length, and each match is joined only to its
    own bucket and the next. The cost therefore scales with the number of pairs found rather than
    the number of times two teams have met.
    """
    fixture_key = ["competition", *PAIRING_KEY]
    bucket_micros = hours * MICROS_PER_HOUR
    match_struct = F.struct(
        "match_timestamp", "match_id", is_finished().alias("finished")
    )
    bucketed = materialize(
        matches.dropna(subset=[*PAIRING_KEY, "match_timestamp"]).select(
            *fixture_key,
            time_bucket("match_timestamp", bucket_micros).alias("span"),
            match_struct.alias("later"),
        )
    )
    exploded = bucketed.selectExpr(
        *fixture_key, "explode(array(span, span + 1)) AS span", "later AS earlier"
    )
    kickoff_cols = ("earlier.match_timestamp", "later.match_timestamp")
    is_within_window = (
        F.unix_micros(kickoff_cols[1]) - F.unix_micros(kickoff_cols[0]) <= bucket_micros
    )
    return (
        exploded.join(bucketed, [*fixture_key, "span"])
        .filter((F.col("earlier") < F.col("later")) & is_within_window)
        .select(
            F.least("earlier.match_id", "later.match_id").alias("match_id"),
            F.greatest("earlier.match_id", "later.match_id").alias("other_match_id"),
            *fixture_key,
            seconds_between(*kickoff_cols).alias("seconds_apart"),
            F.expr("(earlier.finished AND later.finished) IS TRUE").alias(
                "counted_twice"
            ),
        )
    )


def sample_results_for_audit(
    matches: DataFrame, one_in: int = 20, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of results to audit, stratified by league season."""
    results = matches.filter(is_finished()).select(
        "match_id", *LEAGUE, "home_score", "away_score"
    )
    return stratified_sample(results, LEAGUE, "match_id", one_in, seed)
