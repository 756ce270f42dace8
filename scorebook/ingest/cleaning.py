"""Flatten envelopes into match rows and add derived columns."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.results import home_result
from scorebook.functions.times import parse_iso, utc_date
from scorebook.schemas import CLEANED_MATCHES_SCHEMA, RAW_MATCHES_SCHEMA

# Maps each output column to its nested field path in a provider match entry.
ENTRY_FIELDS = {
    "match_id": "id",
    "match_date": "utcDate",
    "status": "status",
    "matchday": "matchday",
    "stage": "stage",
    "home_team_id": "homeTeam.id",
    "home_team_name": "homeTeam.name",
    "home_team_short": "homeTeam.shortName",
    "away_team_id": "awayTeam.id",
    "away_team_name": "awayTeam.name",
    "away_team_short": "awayTeam.shortName",
    "home_score": "score.fullTime.home",
    "away_score": "score.fullTime.away",
    "home_score_ht": "score.halfTime.home",
    "away_score_ht": "score.halfTime.away",
    "winner": "score.winner",
}

# Composite key for an entry in a delivered envelope.
ENTRY_KEY = ("envelope_id", "entry_index")


def explode_entries(envelopes: DataFrame) -> DataFrame:
    """Explode envelopes to one row per ``entry``, with a 0-based ``entry_index`` and the header."""
    entries = F.posexplode("data.matches").alias("entry_index", "entry")
    return envelopes.select("*", entries).drop("data")


def flatten_entries(envelopes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten each entry into a row of ``keep`` columns, ingestion metadata and entry fields."""
    fields = (f"entry.{path} AS {column}" for column, path in ENTRY_FIELDS.items())
    return explode_entries(envelopes).selectExpr(
        *keep, "ingested_at", "execution_date", *fields
    )


def clean_entries(envelopes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten entries and add the kick-off timestamp, total goals and home team result."""
    return flatten_entries(envelopes, keep).withColumns(
        {
            "match_timestamp": parse_iso(F.col("match_date")),
            "total_goals": F.try_add("home_score", "away_score"),
            "home_result": home_result(F.col("winner")),
        }
    )


def with_match_month(matches: DataFrame) -> DataFrame:
    """Add the kick-off's UTC ``year`` and ``month``; both are null if it is unknown."""
    kickoff_date = utc_date("match_timestamp")
    return matches.withColumns(
        {"year": F.year(kickoff_date), "month": F.month(kickoff_date)}
    )


def with_season(matches: DataFrame, first_month: int = 7) -> DataFrame:
    """Add ``season`` (its start year), preserving any value already set from the request.

    The season is derived from the kick-off date, falling back to the execution date.
    """
    reference_date = F.coalesce(
        utc_date("match_timestamp"), F.col("execution_date").try_cast("date")
    )
    existing_season = F.col("season") if "season" in matches.columns else F.lit(None)
    derived_season = F.year(F.add_months(reference_date, 1 - first_month))
    return matches.withColumn("season", F.coalesce(existing_season, derived_season))


def to_load_rows(cleaned: DataFrame) -> DataFrame:
    """Conform cleaned matches to the load table schema that downstream models depend on."""
    if "competition" not in cleaned.columns:
        cleaned = cleaned.withColumn("competition", F.lit(None).cast("string"))
    return with_season(cleaned).to(RAW_MATCHES_SCHEMA)


def to_processed_rows(envelopes: DataFrame) -> DataFrame:
    """Convert valid envelopes to processed-zone rows, retaining ``competition``."""
    cleaned = clean_entries(envelopes, keep=["competition"])
    return with_match_month(
        cleaned.select(*CLEANED_MATCHES_SCHEMA.names, "competition")
    )


def select_matches(
    envelopes: DataFrame,
    competition: str,
    date_from: str | None = None,
    date_to: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return a competition's cleaned entries that kick off within an inclusive UTC date range.

    Both bounds are optional. If either is set, entries without a valid kick-off are excluded.
    """
    matches = clean_entries(envelopes.filter(F.col("competition") == competition), keep)
    return matches.filter(kicks_off_between(date_from, date_to))


def kicks_off_between(
    date_from: str | None, date_to: str | None, kickoff_col: str = "match_timestamp"
) -> Column:
    """Check if the kick-off is in the UTC date range; null if it is unknown and a bound is set."""
    if date_from is None and date_to is None:
        return F.lit(True)
    start_date = date.fromisoformat(date_from) if date_from else date.min
    end_date = date.fromisoformat(date_to) if date_to else date.max
    bounds = (F.lit(day.isoformat()).cast("date") for day in (start_date, end_date))
    return utc_date(kickoff_col).between(*bounds)
