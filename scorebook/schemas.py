"""Explicit schemas and accepted values for the feed and the warehouse.

Schemas are never inferred: inference costs a pass over the data and changes a column's type
whenever a batch contains only nulls or empty arrays.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE, TIMESTAMP = DateType(), TimestampType()

# Every match status that the provider documents.
STATUSES = (
    "FINISHED",
    "SCHEDULED",
    "TIMED",
    "POSTPONED",
    "CANCELLED",
    "IN_PLAY",
    "PAUSED",
    "SUSPENDED",
)

# Statuses of matches whose points have yet to be awarded.
OPEN_STATUSES = ("SCHEDULED", "TIMED", "POSTPONED", "IN_PLAY", "PAUSED", "SUSPENDED")

# The columns that identify one league table.
LEAGUE = ("competition", "season")

# Key of a division: the teams in a league that play each other. Most leagues have only one.
DIVISION_KEY = (*LEAGUE, "stage")

# The columns that identify one day's fetch; a rerun overwrites the rows with the same key.
DELIVERY_KEY = ("competition", "execution_date")


def record(**fields: DataType) -> StructType:
    """Build a struct type of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


TEAM_SCHEMA = record(id=BIGINT, name=TEXT, shortName=TEXT)
GOALS_SCHEMA = record(home=BIGINT, away=BIGINT)
MATCH_ENTRY_SCHEMA = record(
    id=BIGINT,
    utcDate=TEXT,
    status=TEXT,
    matchday=BIGINT,
    stage=TEXT,
    homeTeam=TEAM_SCHEMA,
    awayTeam=TEAM_SCHEMA,
    score=record(winner=TEXT, fullTime=GOALS_SCHEMA, halfTime=GOALS_SCHEMA),
)
PAYLOAD_SCHEMA = record(matches=ArrayType(MATCH_ENTRY_SCHEMA))

HEADER_FIELDS = {
    "ingested_at": TEXT,
    "execution_date": TEXT,
    "source": TEXT,
    "competition": TEXT,
}
ENVELOPE_SCHEMA = record(**HEADER_FIELDS, data=PAYLOAD_SCHEMA)

CLEANED_MATCHES_SCHEMA = record(
    ingested_at=TEXT,
    execution_date=TEXT,
    match_id=BIGINT,
    match_date=TEXT,
    status=TEXT,
    matchday=BIGINT,
    stage=TEXT,
    home_team_id=BIGINT,
    home_team_name=TEXT,
    home_team_short=TEXT,
    away_team_id=BIGINT,
    away_team_name=TEXT,
    away_team_short=TEXT,
    home_score=BIGINT,
    away_score=BIGINT,
    home_score_ht=BIGINT,
    away_score_ht=BIGINT,
    winner=TEXT,
    match_timestamp=TIMESTAMP,
    total_goals=BIGINT,
    home_result=TEXT,
)
RAW_MATCHES_SCHEMA = StructType(
    [*CLEANED_MATCHES_SCHEMA, *record(competition=TEXT, season=INT)]
)

TABLE_SCHEMAS = {
    "raw_matches": RAW_MATCHES_SCHEMA,
    "match_envelopes": record(envelope_id=BIGINT, **HEADER_FIELDS, data=PAYLOAD_SCHEMA),
    "match_files": record(file_path=TEXT, content=TEXT),
    "api_responses": record(
        response_id=BIGINT,
        competition=TEXT,
        execution_date=TEXT,
        date_from=TEXT,
        date_to=TEXT,
        attempt=INT,
        fetched_at=TIMESTAMP,
        http_status=INT,
        body=TEXT,
    ),
    "standings_docs": record(standings_id=BIGINT, **HEADER_FIELDS, payload=TEXT),
}
