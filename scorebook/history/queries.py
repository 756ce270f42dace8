"""Change history queries over a directory of input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scorebook.history import snapshots, standings, versions
from scorebook.marts.queries import current_matches
from scorebook.sources.tables import read_table, replace_parquet
from scorebook.storage import scratch_folder

MID_SEASON_DAYS = ("2024-02-01", "2025-02-01", "2026-02-01")


def match_history(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of each match and overwrite the table at ``path``."""
    periods_df = versions.build_state_periods(
        read_table(spark, data_dir, "raw_matches")
    )
    return replace_parquet(periods_df, path or scratch_folder(spark, "match-history"))


def result_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find finished results that a later snapshot corrected or withdrew."""
    return versions.result_corrections(read_table(spark, data_dir, "raw_matches"))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count match status transitions per competition."""
    return versions.status_transitions(read_table(spark, data_dir, "raw_matches"))


def fixture_reschedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches whose kick-off time changed between snapshots."""
    return versions.find_rescheduled_matches(read_table(spark, data_dir, "raw_matches"))


def snapshot_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches added, changed or removed in each snapshot."""
    return snapshots.build_change_feed(read_table(spark, data_dir, "raw_matches"))


def vanished_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches that remain in staging but are missing from the provider's latest snapshot."""
    return snapshots.vanished_matches(read_table(spark, data_dir, "raw_matches"))


def league_table_as_of(
    spark: SparkSession, data_dir: str, days: Sequence[str] = MID_SEASON_DAYS
) -> DataFrame:
    """Build point-in-time league tables as of the start of each given day."""
    return snapshots.league_tables_as_of(
        read_table(spark, data_dir, "raw_matches"), days
    )


def standings_at_kickoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finished matches with both teams' positions in the provider's pre-match standings."""
    documents_df = read_table(spark, data_dir, "standings_docs")
    return standings.get_positions_at_kickoff(
        current_matches(spark, data_dir), documents_df
    )
