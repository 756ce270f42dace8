"""Queries that run individual ingest steps against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.ingest import cleaning, fetches, standings, validation
from scorebook.ingest.cleaning import ENTRY_KEY
from scorebook.schemas import ENVELOPE_SCHEMA, HEADER_FIELDS
from scorebook.sources.tables import read_table


def match_source(
    spark: SparkSession, data_dir: str, competition: str = "PL"
) -> DataFrame:
    """Return all delivered entries for a competition, with no date filter."""
    return cleaning.select_matches(
        _read_envelopes(spark, data_dir), competition, keep=ENTRY_KEY
    )


def match_date_window(
    spark: SparkSession,
    data_dir: str,
    competition: str = "PL",
    date_from: str | None = "2026-03-07",
    date_to: str | None = "2026-03-22",
) -> DataFrame:
    """Return a competition's delivered entries that kick off within a date range."""
    envelopes = _read_envelopes(spark, data_dir)
    return cleaning.select_matches(
        envelopes, competition, date_from, date_to, ENTRY_KEY
    ).select(
        *ENTRY_KEY,
        "match_id",
        "match_timestamp",
        "status",
        "home_team_id",
        "away_team_id"
    )


def standings_source(
    spark: SparkSession, data_dir: str, competition: str | None = None
) -> DataFrame:
    """Return each standings document's season and leader, or its error message."""
    fields = {
        "season": ("$.season", "int"),
        "leader_id": ("$.standings[0].table[0].team.id", "bigint"),
        "message": ("$.message", "string"),
    }
    documents = read_table(spark, data_dir, "standings_docs")
    return standings.extract_standings_fields(documents, fields, competition)


def standings_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the provider's standings into typed rows."""
    return standings.flatten_standings(read_table(spark, data_dir, "standings_docs"))


def wrap_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the envelope header and entry count for every page of each day's latest fetch."""
    responses = fetches.get_latest_fetches(read_table(spark, data_dir, "api_responses"))
    wrapped = fetches.wrap_responses(responses).dropna(subset="envelope")
    parsed = wrapped.select(
        "response_id", F.inline(F.array(F.from_json("envelope", ENVELOPE_SCHEMA)))
    )
    return parsed.select(
        "response_id", *HEADER_FIELDS, validation.match_count().alias("match_count")
    )


def payload_match_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries in each envelope."""
    count = validation.match_count().alias("match_count")
    return _read_envelopes(spark, data_dir).select("envelope_id", count)


def batch_validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each envelope's validation status, including any rejection reason."""
    return validation.summarize_envelope_validation(_read_envelopes(spark, data_dir))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total rows and rows with a null match id in the load table."""
    summary = validation.validate_batch(read_table(spark, data_dir, "raw_matches"))
    return summary.select("row_count", "null_key_rows")


def gate_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the batch of all delivered entries is non-empty."""
    return validation.validate_batch(_read_cleaned_entries(spark, data_dir)).select(
        "row_count", "has_rows"
    )


def gate_key_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the batch of all delivered entries has no null match ids."""
    return validation.validate_batch(_read_cleaned_entries(spark, data_dir)).select(
        "null_key_rows", "has_all_keys"
    )


def explode_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per delivered entry, with its ingestion time and execution date."""
    return cleaning.explode_entries(_read_envelopes(spark, data_dir)).selectExpr(
        *ENTRY_KEY, "ingested_at", "execution_date", "entry.id AS match_id"
    )


def flatten_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each delivered entry's nested fields into columns."""
    return cleaning.flatten_entries(_read_envelopes(spark, data_dir))


def match_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's raw kick-off string and parsed timestamp."""
    return _read_cleaned_entries(spark, data_dir).select(
        *ENTRY_KEY, "match_date", "match_timestamp"
    )


def match_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's year and month partition values."""
    return cleaning.with_match_month(_read_cleaned_entries(spark, data_dir)).select(
        *ENTRY_KEY, "year", "month"
    )


def total_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's full-time scores and total goals."""
    return _read_cleaned_entries(spark, data_dir).select(
        *ENTRY_KEY, "home_score", "away_score", "total_goals"
    )


def home_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's winner code and home team result."""
    return _read_cleaned_entries(spark, data_dir).select(
        *ENTRY_KEY, "winner", "home_result"
    )


def _read_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "match_envelopes")


def _read_cleaned_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_entries(_read_envelopes(spark, data_dir), ENTRY_KEY)
