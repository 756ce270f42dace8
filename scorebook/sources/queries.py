"""Queries for each sink type: read input tables, write to scratch storage and read the result."""

from pyspark.sql import DataFrame, SparkSession

from scorebook.ingest.cleaning import (
    clean_entries,
    to_load_rows,
    to_processed_rows,
    with_match_month,
)
from scorebook.ingest.fetches import get_latest_fetches, wrap_responses
from scorebook.ingest.validation import accepted, match_count
from scorebook.marts.results import match_facts, match_results
from scorebook.marts.staging import stage_matches, staging_view_sql
from scorebook.schemas import HEADER_FIELDS, LEAGUE, RAW_MATCHES_SCHEMA
from scorebook.sources import processed_zone
from scorebook.sources.tables import (
    list_execution_dates,
    get_latest_execution_date,
    read_table,
    table_path,
)
from scorebook.sources.warehouse import LOAD_TABLE, TableName, Warehouse
from scorebook.storage import scratch_folder


def parquet_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all accepted entries as Parquet, partitioned by match year and month."""
    cleaned_df = clean_entries(accepted(read_table(spark, data_dir, "match_envelopes")))
    return processed_zone.write_by_month(
        with_match_month(cleaned_df), scratch_folder(spark, "months")
    )


def processed_publish(
    spark: SparkSession, data_dir: str, date: str | None = None
) -> DataFrame:
    """Publish one execution date to the processed zone, defaulting to the latest."""
    envelopes_df = read_table(spark, data_dir, "match_envelopes")
    processed_df = to_processed_rows(accepted(envelopes_df))
    root = scratch_folder(spark, "processed")
    return processed_zone.publish_date(
        processed_df, root, date or get_latest_execution_date(envelopes_df)
    )


def table_truncate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the load table with the accepted entries and return it."""
    processed_df = to_processed_rows(
        accepted(read_table(spark, data_dir, "match_envelopes"))
    )
    warehouse = loaded_warehouse(spark, data_dir)
    return warehouse.replace_table(LOAD_TABLE, to_load_rows(processed_df))


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the load table by its catalog name."""
    return loaded_warehouse(spark, data_dir).table(LOAD_TABLE)


def materialize_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a staging view in the catalog that includes each match's competition and season."""
    warehouse = loaded_warehouse(spark, data_dir)
    query = staging_view_sql(
        warehouse.name_of(LOAD_TABLE), RAW_MATCHES_SCHEMA.names, LEAGUE
    )
    return warehouse.replace_view(TableName("staging", "stg_league_matches"), query)


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a fact table that includes each match's competition and season."""
    results_df = match_results(
        stage_matches(read_table(spark, data_dir, "raw_matches"), LEAGUE)
    )
    facts_df = match_facts(results_df, LEAGUE)
    return Warehouse.scratch(spark).replace_table(
        TableName("mart", "fct_league_matches"), facts_df
    )


def loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse with the input ``raw_matches`` as its external load table."""
    warehouse = Warehouse.scratch(spark)
    warehouse.attach_table(
        LOAD_TABLE, table_path(data_dir, "raw_matches"), RAW_MATCHES_SCHEMA
    )
    return warehouse
