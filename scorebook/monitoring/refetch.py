"""Plan the API requests needed to refetch overdue and incomplete results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.conditions import has_score, is_finished, is_open
from scorebook.functions.times import MICROS_PER_HOUR, parse_ingestion_time, utc_date
from scorebook.marts.staging import deduplicate_matches
from scorebook.operators.ranking import number_rows

_REQUESTS_SCHEMA = "array<struct<date_from: date, date_to: date, matches: bigint>>"


def plan_refetches(
    raw_matches: DataFrame,
    days_per_request: int = 7,
    requests_per_minute: int = 10,
    grace_hours: int = 24,
) -> DataFrame:
    """Return the fewest requests that cover all due matches, numbered by descending match count.

    A match is due if it has no complete result and kicked off more than ``grace_hours`` before the
    latest ingestion. Greedily starting each request on the first uncovered day is optimal.
    """
    as_of = raw_matches.select(F.max(parse_ingestion_time())).scalar()
    incomplete = ~has_score() | (F.col("home_result") == "UNKNOWN")
    overdue = (
        F.unix_micros(as_of) - F.unix_micros("match_timestamp")
        > grace_hours * MICROS_PER_HOUR
    )
    due_matches = deduplicate_matches(raw_matches).filter(
        (is_open() | is_finished() & incomplete) & overdue
    )

    def merge_day(acc: Column, day_count: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        day = day_count["day"]
        matches = day_count["count"]
        extended = F.array(F.struct(last["date_from"], day, last["matches"] + matches))
        earlier = F.slice(acc, 1, F.size(acc) - 1)
        in_range = F.datediff(day, last["date_from"]) < days_per_request
        appended = F.concat(
            acc, F.array(F.struct(day, day, matches)).cast(_REQUESTS_SCHEMA)
        )
        return F.when(
            in_range, F.concat(earlier, extended.cast(_REQUESTS_SCHEMA))
        ).otherwise(appended)

    # The collected list has at most one entry per day, regardless of the number of matches.
    daily_counts = due_matches.groupBy(
        "competition", utc_date("match_timestamp").alias("day")
    ).count()
    sorted_days = F.sort_array(F.collect_list(F.struct("day", "count"))).alias("days")
    date_ranges = F.aggregate("days", F.array().cast(_REQUESTS_SCHEMA), merge_day)
    requests = (
        daily_counts.groupBy("competition")
        .agg(sorted_days)
        .select("competition", F.inline(date_ranges))
    )
    numbered = number_rows(
        requests, [F.desc("matches"), "competition", "date_from"], "request_no"
    )
    return numbered.withColumn(
        "send_minute", F.expr(f"(request_no - 1) DIV {requests_per_minute}")
    )
