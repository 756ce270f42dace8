"""Queries that build monitoring reports from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from scorebook.monitoring import accounting, anomalies, drift, feed, profiles, refetch
from scorebook.sources.tables import read_table, replace_parquet, table_path
from scorebook.storage import scratch_folder


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fetch failures and the age of the last successful fetch per competition."""
    return feed.compute_freshness(read_table(spark, data_dir, "api_responses"))


def daily_run_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges that need a backfill, per competition."""
    return feed.find_run_gaps(read_table(spark, data_dir, "api_responses"))


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the requests needed to fetch all overdue results within the provider's rate limit."""
    return refetch.plan_refetches(read_table(spark, data_dir, "raw_matches"))


def ingest_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses by ingestion outcome, per competition and date."""
    return accounting.summarise_response_outcomes(
        read_table(spark, data_dir, "api_responses")
    )


def approx_result_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latency from kick-off to result ingestion, per competition."""
    return feed.compute_result_delays(read_table(spark, data_dir, "raw_matches"))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row, null and approximate distinct counts for each column of the load table."""
    return profiles.profile_columns(read_table(spark, data_dir, "raw_matches"))


def approx_distinct_rollup(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Estimate distinct matches and teams by day, month and overall; save sketches to ``path``."""
    summaries = profiles.daily_summaries(read_table(spark, data_dir, "raw_matches"))
    saved_summaries = replace_parquet(
        summaries, path or scratch_folder(spark, "daily-summaries")
    )
    return profiles.roll_up_summaries(saved_summaries)


def heavy_load_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find competitions, dates and runs that account for at least 1 percent of the load table."""
    raw_matches = read_table(spark, data_dir, "raw_matches")
    return profiles.find_heavy_hitters(
        raw_matches, ["competition", "execution_date", "ingested_at"]
    )


def feed_anomaly_scores(
    spark: SparkSession, data_dir: str, threshold: float = 3.5
) -> DataFrame:
    """Score snapshots against their competition's baseline and give each anomaly's main reason."""
    return anomalies.score_snapshots(
        read_table(spark, data_dir, "raw_matches"), threshold
    )
