"""Streaming jobs that consume match envelopes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.functions.conditions import has_score, is_finished
from scorebook.functions.times import parse_ingestion_time
from scorebook.ingest.cleaning import (
    ENTRY_KEY,
    clean_entries,
    flatten_entries,
    with_match_month,
)
from scorebook.ingest.validation import (
    accepted,
    validate_envelopes,
    match_count,
    null_id_count,
    rejected,
)
from scorebook.marts.staging import cast_staged, filter_non_null_ids, recency_key
from scorebook.plans.upsert import MATCH_ID_PARTITIONING
from scorebook.sources.processed_zone import MONTH_COLUMNS
from scorebook.storage import read_if_present
from scorebook.streaming.runner import StreamingJob, StreamTarget

RESULT_KEY = ["match_id", "home_score", "away_score"]


def start_cleaning(envelopes: DataFrame, target: StreamTarget) -> StreamingJob:
    """Append accepted entries to ``matches`` by month, and invalid envelopes to ``rejected``."""
    matches_df = with_match_month(
        clean_entries(accepted(envelopes), [*ENTRY_KEY, "competition"])
    )
    queries = [
        target.append("matches", matches_df, *MONTH_COLUMNS),
        target.append("rejected", rejected(validate_envelopes(envelopes))),
    ]
    spark = envelopes.sparkSession
    path = target.path("matches")
    return StreamingJob(
        queries, lambda: read_if_present(spark, path, matches_df.schema)
    )


def start_current_matches(envelopes: DataFrame, target: StreamTarget) -> StreamingJob:
    """Upsert the latest entry for each match into ``matches``, regardless of arrival order.

    The state store holds each match's latest entry so far, so a micro-batch looks up and writes
    only the matches it contains.
    """
    entries_df = clean_entries(accepted(envelopes))
    latest_df = entries_df.groupBy("match_id").agg(
        F.min(recency_key(entries_df.columns)).alias("newest")
    )
    staged_df = cast_staged(latest_df.select("newest.*"))
    return target.upsert("matches", staged_df, ["match_id"], MATCH_ID_PARTITIONING)


def start_result_alerts(envelopes: DataFrame, target: StreamTarget) -> StreamingJob:
    """Append each distinct result to ``alerts`` once, when it first arrives.

    Alerts cannot be retracted, but a late envelope can carry an earlier ingestion time for the same
    result. The ``results`` table therefore tracks the earliest ingestion time, which is used to
    number each match's results on read.

    ``dropDuplicates`` would shuffle every duplicate of a result to one task, whereas an aggregation
    combines them map-side first. A result is new if all its occurrences share one batch timestamp.
    """
    finished_df = filter_non_null_ids(flatten_entries(envelopes)).filter(
        is_finished() & has_score()
    )
    results_df = (
        finished_df.withColumn("batch_time", F.current_timestamp())
        .groupBy(*RESULT_KEY)
        .agg(
            F.min(parse_ingestion_time()).alias("first_seen_at"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )

    def append_alerts(updated_df: DataFrame, batch_id: int) -> None:
        target.append_batch(
            "alerts", updated_df.filter("is_new").drop("is_new"), batch_id
        )

    results_job = target.upsert(
        "results", results_df, RESULT_KEY, MATCH_ID_PARTITIONING, then=append_alerts
    )

    def read_numbered_results() -> DataFrame:
        window = Window.partitionBy("match_id").orderBy(
            "first_seen_at", "home_score", "away_score"
        )
        return (
            results_job.read()
            .drop("is_new")
            .withColumn("result_no", F.row_number().over(window))
        )

    return StreamingJob(results_job.queries, read_numbered_results)


def start_volume_monitor(envelopes: DataFrame, target: StreamTarget) -> StreamingJob:
    """Upsert daily envelope, entry and invalid envelope counts per competition into ``volume``."""
    finished_count = F.expr(
        "nvl(array_size(filter(data.matches.status, s -> s = 'FINISHED')), 0)"
    )
    volume_df = (
        envelopes.withColumn("seen_at", parse_ingestion_time())
        .groupBy("competition", F.window("seen_at", "1 day"))
        .agg(
            F.count("*").alias("envelopes"),
            F.sum(match_count()).alias("match_entries"),
            F.count_if(match_count() == 0).alias("empty_envelopes"),
            F.count_if(null_id_count() > 0).alias("null_id_envelopes"),
            F.sum(finished_count).alias("finished_entries"),
        )
        .selectExpr(
            "competition",
            "window.start AS window_start",
            "* EXCEPT (competition, window)",
        )
    )
    return target.upsert(
        "volume", volume_df, ["competition", "window_start"], ["window_start"]
    )
