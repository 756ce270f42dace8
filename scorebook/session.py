"""SparkSession setup for the CLI and a context manager for temporary config defaults."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# One row can hold a whole season's document, so Spark's default 4096-row batch would use gigabytes.
DOCUMENT_READ_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "256"}

RECOMMENDED_CONF = {
    **DOCUMENT_READ_CONF,
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if this adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def get_session(app_name: str = "scorebook") -> SparkSession:
    """Get or create a session, applying any recommended settings the deployment has not set."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    for key, value in _get_missing_settings(spark, RECOMMENDED_CONF).items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    applied = _get_missing_settings(spark, settings)
    for key, value in applied.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in applied:
            spark.conf.unset(key)


def _get_missing_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
