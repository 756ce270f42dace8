"""Club entity resolution queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from scorebook.identity import names, succession
from scorebook.marts.queries import current_matches
from scorebook.sources.tables import read_table


def team_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every name used by each team id, flagging the current one."""
    return names.build_name_history(read_table(spark, data_dir, "raw_matches"))


def team_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve team ids to clubs based on shared names."""
    return names.resolve_clubs(read_table(spark, data_dir, "raw_matches"))


def club_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the all-time table with one row per club, aggregated across its ids and names."""
    return names.club_table(read_table(spark, data_dir, "raw_matches"))


def club_succession_linking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link clubs that returned the next season under a new id and a new name."""
    return succession.link_successors(current_matches(spark, data_dir))
