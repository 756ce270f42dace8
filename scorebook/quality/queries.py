"""Data quality checks and audits on a folder of input tables."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from scorebook.marts.queries import current_matches
from scorebook.operators import checks
from scorebook.quality import audits
from scorebook.quality.data_tests import find_violations, build_test_report
from scorebook.quality.declarations import FEED_TESTS_PATH, read_tests
from scorebook.quality.reconciliation import reconcile_standings
from scorebook.schemas import STATUSES
from scorebook.sources.tables import FolderTables, read_table


def check_unique(
    spark: SparkSession, data_dir: str, column: str = "match_id"
) -> DataFrame:
    """Return the duplicate values in a column of ``raw_matches``."""
    return checks.find_duplicate_values(
        read_table(spark, data_dir, "raw_matches"), column
    )


def check_not_null(
    spark: SparkSession, data_dir: str, column: str = "home_team_id"
) -> DataFrame:
    """Return the rows of ``raw_matches`` where ``column`` is null."""
    return checks.find_null_rows(read_table(spark, data_dir, "raw_matches"), column)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statuses in ``raw_matches`` that the provider does not document."""
    return checks.find_unaccepted_values(
        read_table(spark, data_dir, "raw_matches"), "status", STATUSES
    )


def declared_data_tests(
    spark: SparkSession, data_dir: str, tests_path: str | Path = FEED_TESTS_PATH
) -> DataFrame:
    """Run the data tests declared in a file against the input tables and return the report."""
    tables = FolderTables(spark, data_dir)
    tests = read_tests(tests_path, tables)
    report = build_test_report(find_violations(tables, tests), tests)
    return report.withColumnsRenamed(
        {"model": "table_name", "column_name": "column_names"}
    )


def score_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finished matches with inconsistent scores, results or teams."""
    return audits.score_contradictions(current_matches(spark, data_dir))


def fixture_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return league pairings that are missing or duplicated."""
    return audits.incomplete_fixtures(current_matches(spark, data_dir))


def duplicate_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fixtures that appear under two match ids."""
    return audits.doubled_fixtures(current_matches(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Return a reproducible 5% sample of results, stratified by league season."""
    return audits.sample_results_for_audit(current_matches(spark, data_dir), seed=seed)


def standings_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the provider's standings with totals computed from match results."""
    documents = read_table(spark, data_dir, "standings_docs")
    return reconcile_standings(documents, current_matches(spark, data_dir))
