"""Queries that run each streaming job over all currently available input data.

Passing the ``root`` of an earlier run resumes from its checkpoints and reads only new files.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from scorebook.sources.tables import stream_table
from scorebook.storage import scratch_folder
from scorebook.streaming import envelopes, loads, responses
from scorebook.streaming.runner import StreamingJob, StreamTarget


def stream_clean_matches(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the cleaned entries of all accepted envelopes."""
    return _run_stream_to_completion(
        envelopes.start_cleaning, spark, data_dir, "match_envelopes", root
    )


def stream_current_matches(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the latest state of each ingested match."""
    return _run_stream_to_completion(
        envelopes.start_current_matches, spark, data_dir, "match_envelopes", root
    )


def stream_result_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return one row per distinct final result of each match, including corrections."""
    return _run_stream_to_completion(
        envelopes.start_result_alerts, spark, data_dir, "match_envelopes", root
    )


def stream_ingest_volume(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return envelope, entry and invalid envelope counts per competition and day."""
    return _run_stream_to_completion(
        envelopes.start_volume_monitor, spark, data_dir, "match_envelopes", root
    )


def stream_league_table(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the incrementally updated league tables."""
    return _run_stream_to_completion(
        loads.start_league_tables, spark, data_dir, "raw_matches", root
    )


def stream_dedup_loads(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the loaded rows, deduplicated."""
    return _run_stream_to_completion(
        loads.start_deduplication, spark, data_dir, "raw_matches", root
    )


def stream_fetch_outages(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return failed requests sessionized into outages."""
    return _run_stream_to_completion(
        responses.start_outage_tracking, spark, data_dir, "api_responses", root
    )


def stream_retry_recovery(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return each failed request with its successful retry, if any."""
    return _run_stream_to_completion(
        responses.start_recovery_tracking, spark, data_dir, "api_responses", root
    )


def _run_stream_to_completion(
    start: Callable[[DataFrame, StreamTarget], StreamingJob],
    spark: SparkSession,
    data_dir: str,
    table: str,
    root: str | None,
) -> DataFrame:
    target = StreamTarget(root or scratch_folder(spark, "stream"))
    return start(stream_table(spark, data_dir, table), target).finish()
