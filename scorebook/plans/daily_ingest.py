"""Daily ingestion of fetched payloads through the raw and processed zones into the load table.

Every step overwrites its own output for the date, so an interrupted run can safely be rerun.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.ingest.cleaning import to_load_rows, to_processed_rows
from scorebook.ingest.fetches import DEFAULT_SOURCE, get_latest_fetches, wrap_responses
from scorebook.ingest.validation import parse_and_validate_texts, pass_gate
from scorebook.operators.json_documents import NOT_JSON
from scorebook.schemas import DELIVERY_KEY
from scorebook.session import DOCUMENT_READ_CONF, default_settings
from scorebook.sources import processed_zone, raw_zone
from scorebook.sources.tables import list_execution_dates
from scorebook.sources.warehouse import LOAD_TABLE, Warehouse
from scorebook.storage import materialize, require_disjoint_paths, scratch_scope

logger = logging.getLogger(__name__)


def ingest_date(
    responses: DataFrame,
    execution_date: str,
    raw_root: str,
    processed_root: str,
    rejected_root: str,
    warehouse: Warehouse,
    source: str = DEFAULT_SOURCE,
) -> DataFrame:
    """Ingest one date's responses through both zones into the load table, and return that table."""
    spark = responses.sparkSession
    require_disjoint_paths(spark, raw_root, processed_root, rejected_root)
    malformed_pages = land_responses(responses, raw_root, source, [execution_date])

    landed = parse_and_validate_texts(
        raw_zone.read_date_texts(spark, raw_root, [execution_date])
    )
    validated = landed.drop("content").unionByName(
        malformed_pages, allowMissingColumns=True
    )
    rejected_path = processed_zone.date_folder(rejected_root, execution_date)
    with default_settings(spark, DOCUMENT_READ_CONF), scratch_scope():
        valid_envelopes = pass_gate(materialize(validated), rejected_path)
        processed_zone.publish_date(
            to_processed_rows(valid_envelopes), processed_root, execution_date
        )
    return load_date(warehouse, processed_root, execution_date)


def land_responses(
    responses: DataFrame,
    raw_root: str,
    source: str = DEFAULT_SOURCE,
    dates: Sequence[str] | None = None,
) -> DataFrame:
    """Land the latest fetches for ``dates`` (by default, all) and return any non-JSON pages."""
    dates = list_execution_dates(responses) if dates is None else dates
    latest_fetches = get_latest_fetches(
        responses.filter(F.col("execution_date").isin(list(dates)))
    )
    deliveries = wrap_responses(latest_fetches, source)
    with default_settings(responses.sparkSession, DOCUMENT_READ_CONF):
        raw_zone.land(deliveries, raw_root, dates)
    malformed_pages = deliveries.filter(F.isnull("envelope")).drop("envelope")
    return malformed_pages.withColumn("reason", F.lit(NOT_JSON))


def load_date(
    warehouse: Warehouse, processed_root: str, execution_date: str
) -> DataFrame:
    """Replace the load table with one published date. Load an earlier date to roll back."""
    return load_folder(
        warehouse, processed_zone.date_folder(processed_root, execution_date)
    )


def load_folder(warehouse: Warehouse, folder: str) -> DataFrame:
    """Replace the load table with the Parquet files under ``folder``; fail if there are none."""
    processed_rows = processed_zone.discover_parquet(warehouse.spark, folder)
    table = warehouse.replace_table(LOAD_TABLE, to_load_rows(processed_rows))
    logger.info("loaded %d rows into %s", table.count(), warehouse.name_of(LOAD_TABLE))
    return table


def describe_load(raw_matches: DataFrame) -> DataFrame:
    """Count the rows, distinct matches and runs in a load table per competition and date."""
    return raw_matches.groupBy(*DELIVERY_KEY).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("match_id").alias("matches"),
        F.count_distinct("ingested_at").alias("runs"),
    )
