"""Reliability, freshness and latency metrics for the provider's feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.functions.conditions import has_kickoff, is_finished, is_success
from scorebook.functions.times import hours_between, parse_ingestion_time
from scorebook.marts.staging import filter_non_null_ids
from scorebook.operators.groups import join_lookup
from scorebook.operators.ranking import first_per_group
from scorebook.storage import materialize

DELAY_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def compute_freshness(responses: DataFrame, max_age_hours: float = 24) -> DataFrame:
    """Compute failure counts and the age of the last successful fetch per competition.

    Age is measured as of the latest request across the whole feed.
    """
    is_failure = ~is_success()
    totals = materialize(
        responses.groupBy("competition").agg(
            F.count("*").alias("responses"),
            F.count_if(is_failure).alias("failures"),
            F.count_if(F.col("attempt") > 1).alias("retries"),
            F.max(F.when(is_success(), F.col("fetched_at"))).alias("last_success_at"),
            F.max("fetched_at").alias("last_request_at"),
        )
    )
    failures_since_success = (
        join_lookup(responses.filter(is_failure), totals, ["competition"])
        .filter("last_success_at IS NULL OR fetched_at > last_success_at")
        .groupBy("competition")
        .agg(F.count("*").alias("failures_since"))
    )
    as_of = totals.select(F.max("last_request_at")).scalar()
    return (
        totals.withColumn("age_hours", hours_between("last_success_at", as_of))
        .drop("last_request_at")
        .join(failures_since_success, "competition", "left")
        .fillna({"failures_since": 0})
        .withColumn(
            "is_stale", F.coalesce(F.col("age_hours") > max_age_hours, F.lit(True))
        )
    )


def find_run_gaps(responses: DataFrame) -> DataFrame:
    """Find the ranges of execution dates on which a competition has no successful response.

    A gap is closed by the next covered day, so each competition gets a sentinel row one day after
    the last execution date. The window runs over one row per day.
    """
    daily_runs = materialize(
        responses.groupBy("competition", F.to_date("execution_date").alias("day")).agg(
            F.bool_or(is_success()).alias("covered"), F.count("*").alias("responses")
        )
    )
    first_day, last_day = (
        daily_runs.select(agg_fn("day")).scalar() for agg_fn in (F.min, F.max)
    )
    competitions = daily_runs.select("competition").distinct()
    sentinels = competitions.withColumns(
        {"day": F.date_add(last_day, 1), "covered": F.lit(True)}
    )
    days = daily_runs.unionByName(sentinels, allowMissingColumns=True)
    preceding_days = (
        Window.partitionBy("competition")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_covered_day = F.max(F.when(F.col("covered"), F.col("day"))).over(
        preceding_days
    )
    return (
        days.withColumn(
            "gap_start", F.coalesce(F.date_add(last_covered_day, 1), first_day)
        )
        .groupBy("competition", "gap_start")
        .agg(
            F.date_sub(F.max("day"), 1).alias("gap_end"),
            F.datediff(F.max("day"), "gap_start").cast("long").alias("days"),
            F.expr("sum(if(covered, 0, responses)) AS failed_responses"),
        )
        .filter("days > 0")
    )


def compute_result_delays(raw_matches: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Summarise the hours from kick-off to a result's first ingestion, per competition.

    The quantiles are approximate, with a relative rank error of at most ``1 / accuracy``.
    """
    results = filter_non_null_ids(raw_matches).filter(is_finished() & has_kickoff())
    timestamped = results.withColumn("seen_at", parse_ingestion_time())
    first_ingested = first_per_group(
        timestamped, ["match_id"], ["seen_at", "match_timestamp", "competition"]
    )
    delay_hours = hours_between("match_timestamp", "seen_at")
    quantiles = F.percentile_approx(
        delay_hours, list(DELAY_QUANTILES.values()), accuracy
    )
    return first_ingested.groupBy("competition").agg(
        F.count("*").alias("matches"),
        *(quantiles[i].alias(name) for i, name in enumerate(DELAY_QUANTILES)),
        F.max(delay_hours).alias("max_hours"),
    )
