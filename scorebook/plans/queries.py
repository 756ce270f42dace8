"""Trial runs of the batch jobs on a directory of input tables.

Each function runs a job end to end in a new scratch location and returns its output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.marts.staging import deduplicate_matches, stage_matches
from scorebook.operators.groups import broadcast_if_small, join_lookup
from scorebook.plans import build_models as models
from scorebook.plans.audited_marts import AuditedMarts
from scorebook.plans.backfill import backfill, describe_partitions
from scorebook.plans.clean_files import clean_files, quarantine_files
from scorebook.plans.compaction import compact_reruns
from scorebook.plans.daily_ingest import ingest_date, land_responses
from scorebook.plans.league_refresh import LeagueStore, diff_standings
from scorebook.plans.reingest import reingest_window
from scorebook.plans.reports import publish_reports
from scorebook.plans.upsert import current_matches_table, match_table, merge_envelopes
from scorebook.schemas import LEAGUE, RAW_MATCHES_SCHEMA
from scorebook.sources.queries import loaded_warehouse
from scorebook.sources.tables import get_latest_execution_date, read_table, table_path
from scorebook.sources.warehouse import Warehouse
from scorebook.storage import materialize_with_metrics, scratch_folder, scratch_scope


def daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the latest execution date and return the load table without the derived season."""
    responses = read_table(spark, data_dir, "api_responses")
    zone_paths = (
        scratch_folder(spark, zone) for zone in ("raw", "processed", "rejected")
    )
    raw_matches = ingest_date(
        responses,
        get_latest_execution_date(responses),
        *zone_paths,
        Warehouse.scratch(spark)
    )
    return raw_matches.drop("season")


def clean_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the matches from all valid landed files to Parquet and return them."""
    archive_path = table_path(data_dir, "match_files")
    return clean_files(
        spark, archive_path, scratch_folder(spark, "cleaned"), layout="archive"
    )


def processed_zone_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every execution date and return the processed zone's partition statistics."""
    envelopes = read_table(spark, data_dir, "match_envelopes")
    return describe_partitions(backfill(envelopes, scratch_folder(spark, "processed")))


def rerun_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the load table and return counts of removed rows per competition and date."""
    input_path = table_path(data_dir, "raw_matches")
    return compact_reruns(spark, input_path, scratch_folder(spark, "compacted"))


def match_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered envelopes into the staged matches and return the result."""
    table = current_matches_table(spark, scratch_folder(spark, "matches"))
    table.commit(stage_matches(read_table(spark, data_dir, "raw_matches")))
    return merge_envelopes(table, read_table(spark, data_dir, "match_envelopes"))


def incremental_league_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest date to standings built from all earlier dates and return the changes."""
    raw_matches = read_table(spark, data_dir, "raw_matches")
    is_latest = F.col("execution_date") == get_latest_execution_date(raw_matches)
    store = LeagueStore(spark, scratch_folder(spark, "leagues"))
    store.apply(raw_matches.filter(~is_latest))
    before = store.tables.read()
    store.apply(raw_matches.filter(is_latest))
    return diff_standings(before, store.tables.read())


def window_reingest(
    spark: SparkSession,
    data_dir: str,
    competition: str | None = None,
    date_from: str | None = "2026-03-08",
    date_to: str | None = "2026-03-21",
) -> DataFrame:
    """Re-ingest a window of kick-off dates and return the action taken on each match in it."""
    matches = match_table(spark, scratch_folder(spark, "matches"), RAW_MATCHES_SCHEMA)
    matches.commit(deduplicate_matches(read_table(spark, data_dir, "raw_matches")))
    zone_paths = (scratch_folder(spark, zone) for zone in ("raw", "rejected"))
    responses = read_table(spark, data_dir, "api_responses")
    return reingest_window(
        responses, matches, *zone_paths, competition, date_from, date_to
    )


def audited_mart_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build marts from earlier dates, then report which leagues the latest load may publish."""
    raw_matches = read_table(spark, data_dir, "raw_matches")
    is_latest = F.col("execution_date") == get_latest_execution_date(raw_matches)
    marts = AuditedMarts(spark, scratch_folder(spark, "audited"))
    marts.publish(raw_matches.filter(~is_latest), hold_back=False)
    leagues, metrics = materialize_with_metrics(
        raw_matches.filter(is_latest).select(*LEAGUE).distinct(), rows=F.count("*")
    )
    affected_rows = join_lookup(
        raw_matches, broadcast_if_small(leagues, metrics["rows"]), LEAGUE, "left_semi"
    )
    return marts.describe(raw_matches, marts.publish(affected_rows))


def stg_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view: the latest row per match, cast to the staging types."""
    return models.build_staging(loaded_warehouse(spark, data_dir))


def int_match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the intermediate table: finished matches with points and goal difference."""
    return _warehouse_with_results(spark, data_dir).table(models.RESULTS)


def fct_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table: one row per finished match."""
    return models.build_facts(_warehouse_with_results(spark, data_dir))


def dim_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the team table, ranking teams across all finished matches as a single league."""
    return models.build_teams(_warehouse_with_results(spark, data_dir))


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all four models and return their control totals."""
    return models.build_and_describe(loaded_warehouse(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models and return the result of each of the ten data tests."""
    warehouse = loaded_warehouse(spark, data_dir)
    with scratch_scope():
        return models.check_models(warehouse, models.build_models(warehouse))


def quality_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values and rows that fail the data tests."""
    warehouse = loaded_warehouse(spark, data_dir)
    with scratch_scope():
        return models.store_test_failures(warehouse, models.build_models(warehouse))


def envelopes_to_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from envelopes to tested marts and return each competition's standings."""
    envelopes = read_table(spark, data_dir, "match_envelopes")
    zone_paths = (scratch_folder(spark, zone) for zone in ("processed", "rejected"))
    return models.build_from_envelopes(envelopes, *zone_paths, Warehouse.scratch(spark))


def published_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all reports from a single pass over the load table and return their row counts."""
    return publish_reports(loaded_warehouse(spark, data_dir))


def _warehouse_with_results(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = loaded_warehouse(spark, data_dir)
    models.build_results(warehouse, models.build_staging(warehouse))
    return warehouse
