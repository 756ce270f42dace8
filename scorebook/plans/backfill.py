"""Incrementally backfill the processed zone, writing only missing or stale execution dates."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.times import parse_ingestion_time
from scorebook.ingest.cleaning import to_processed_rows
from scorebook.ingest.validation import accepted
from scorebook.operators.groups import filter_group_max
from scorebook.schemas import DELIVERY_KEY
from scorebook.session import DOCUMENT_READ_CONF, default_settings
from scorebook.sources import processed_zone
from scorebook.storage import materialize_with_metrics

_PARTITION_COLUMNS = ["execution_date", *processed_zone.MONTH_COLUMNS]

logger = logging.getLogger(__name__)


def backfill(envelopes: DataFrame, root: str, dates_per_write: int = 128) -> DataFrame:
    """Publish the accepted matches from each date's latest runs and return those dates' rows.

    No separate checkpoint is needed: a date is skipped if its month partitions already have the
    expected row counts and checksums, so an interrupted backfill resumes where it stopped. Dates
    with no accepted rows are left unchanged.
    """
    spark = envelopes.sparkSession
    latest_runs = accepted(
        filter_group_max(envelopes, DELIVERY_KEY, parse_ingestion_time())
    )
    with default_settings(spark, DOCUMENT_READ_CONF):
        expected, metrics = materialize_with_metrics(
            to_processed_rows(latest_runs.drop("envelope_id").distinct()),
            dates=F.collect_set("execution_date"),
        )
    dates = set(metrics["dates"])
    existing_dates = dates & processed_zone.published_dates(spark, root)
    stale_dates = (
        _find_stale_dates(expected, root, existing_dates) if existing_dates else {}
    )
    pending_dates = (dates - existing_dates) | stale_dates.keys()
    logger.info("publishing %d of %d dates", len(pending_dates), len(dates))

    # Dates can be batched, but dropping a month partition requires overwriting the whole date.
    overwrite_dates = {
        day for day, has_obsolete_month in stale_dates.items() if has_obsolete_month
    }
    batchable_dates = sorted(pending_dates - overwrite_dates)
    for start in range(0, len(batchable_dates), dates_per_write):
        batch = batchable_dates[start : start + dates_per_write]
        processed_zone.publish_months(
            expected.filter(F.col("execution_date").isin(batch)), root
        )
    for day in sorted(overwrite_dates):
        processed_zone.publish_date(expected, root, day)
    return processed_zone.read_dates(spark, root, dates, expected.schema)


def describe_partitions(published: DataFrame) -> DataFrame:
    """Return the row count, distinct match count and total goals per date and month partition."""
    return published.groupBy(*_PARTITION_COLUMNS).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("match_id").alias("matches"),
        F.sum("total_goals").alias("total_goals"),
    )


def _find_stale_dates(
    expected: DataFrame, root: str, dates: set[str]
) -> dict[str, bool]:
    """Map each date that differs from ``expected`` to whether it has a month partition to drop."""
    published = processed_zone.read_dates(
        expected.sparkSession, root, dates, expected.schema
    )
    signed = (
        expected.filter(F.col("execution_date").isin(dates))
        .withColumn("sign", F.lit(1))
        .unionByName(published.withColumn("sign", F.lit(-1)))
    )
    checksum = F.xxhash64(F.to_json(F.struct(*expected.columns))).cast("decimal(20, 0)")
    months = signed.groupBy(*_PARTITION_COLUMNS).agg(
        ((F.sum("sign") != 0) | (F.sum(checksum * F.col("sign")) != 0)).alias(
            "differs"
        ),
        (F.max("sign") < 0).alias("stale"),
    )
    return dict(
        months.filter("differs").groupBy("execution_date").agg(F.max("stale")).collect()
    )
