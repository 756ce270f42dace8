"""Reusable predicates for match rows and provider responses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorebook.functions.results import RESULTS
from scorebook.schemas import OPEN_STATUSES


def is_finished() -> Column:
    """Check that the status is exactly FINISHED (case- and whitespace-sensitive)."""
    return F.col("status") == "FINISHED"


def is_open() -> Column:
    """Check that the match has an open status, meaning its points are still undecided."""
    return F.col("status").isin(*OPEN_STATUSES)


def is_league_stage() -> Column:
    """Check that the match belongs to a league or one of its divisions rather than a cup."""
    return (F.col("stage") == "LEAGUE") | F.col("stage").startswith("DIVISION_")


def has_two_teams() -> Column:
    """Check that both team ids are non-null and distinct."""
    return F.col("home_team_id") != F.col("away_team_id")


def has_kickoff() -> Column:
    """Check that the kick-off timestamp is non-null."""
    return F.col("match_timestamp").isNotNull()


def has_result() -> Column:
    """Check that the provider reported a winner or a draw."""
    return F.col("home_result").isin(*RESULTS)


def has_score() -> Column:
    """Check that both full-time scores are non-null."""
    return F.col("home_score").isNotNull() & F.col("away_score").isNotNull()


def has_valid_score() -> Column:
    """Check that both full-time scores are non-null and non-negative."""
    return (F.col("home_score") >= 0) & (F.col("away_score") >= 0)


def has_half_time_score() -> Column:
    """Check that both half-time scores are non-null."""
    return F.col("home_score_ht").isNotNull() & F.col("away_score_ht").isNotNull()


def is_dated_result() -> Column:
    """Check that the match is finished and has two distinct teams, a result and a kick-off time."""
    return is_finished() & has_two_teams() & has_result() & has_kickoff()


def is_success() -> Column:
    """Check that the HTTP status is 200. Null-safe, so a timeout counts as a failure."""
    return F.col("http_status").eqNullSafe(200)
