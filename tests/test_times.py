from datetime import datetime, timezone

from pyspark.sql import functions as F

from scorebook.functions.times import (
    parse_ingestion_time,
    format_iso,
    parse_iso,
    seconds_between,
    utc_date,
)
from tests.compare import rows

REFERENCE_TIMESTAMP = datetime(2025, 8, 16, 14)
TIMESTAMP_PARSING_CASES = {
    "2025-08-16T14:00:00Z": REFERENCE_TIMESTAMP,
    "2025-08-16T23:00:00+09:00": REFERENCE_TIMESTAMP,
    "2025-08-16T23:00:00+0900": REFERENCE_TIMESTAMP,
    "2025-08-16T09:00-05": REFERENCE_TIMESTAMP,
    "2025-08-16T14:00Z": REFERENCE_TIMESTAMP,
    "2025-08-16T14:00:00": REFERENCE_TIMESTAMP,
    "2025-08-16 14:00": REFERENCE_TIMESTAMP,
    "20250816T140000Z": REFERENCE_TIMESTAMP,
    "2025-08-16T14:00:00.25": REFERENCE_TIMESTAMP.replace(microsecond=250_000),
    "2025-08-16": datetime(2025, 8, 16),
    "2025-02-30T15:00:00Z": None,
    "2025-08-16T25:00:00Z": None,
    "2025-08-16 junk": None,
    "31/01/2026 15:00": None,
    "2025-8-6": None,
    "2025": None,
    "15:00": None,
    "TBD": None,
    "": None,
    None: None,
}


def test_parse_iso_accepts_only_valid_iso_strings(spark):
    input_df = spark.createDataFrame(
        [(text,) for text in TIMESTAMP_PARSING_CASES], "text string"
    )
    assert (
        dict(rows(input_df.withColumn("at", parse_iso(F.col("text")))))
        == TIMESTAMP_PARSING_CASES
    )


def test_timestamps_round_trip_through_iso_strings(spark):
    # The second timestamp does not exist as a local time in the test session's time zone (DST gap).
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2025, 9, 28, 2, 30),
        datetime(2025, 12, 31, 20, 0, 0, 500_000),
    ]
    input_df = spark.createDataFrame(
        [(ts.replace(tzinfo=timezone.utc),) for ts in timestamps], ["at"]
    )
    round_trip_df = input_df.withColumn("ingested_at", format_iso("at")).select(
        parse_ingestion_time().alias("back"), "ingested_at", utc_date("at").alias("day")
    )
    assert rows(round_trip_df) == [(ts, ts.isoformat(), ts.date()) for ts in timestamps]


def test_seconds_between_truncates_towards_zero(spark):
    start = F.timestamp_micros(F.lit(900_000))
    end = F.timestamp_micros(F.lit(2_400_000))
    durations_df = spark.range(1).select(
        seconds_between(start, end), seconds_between(end, start)
    )
    assert tuple(durations_df.first()) == (1, -1)
