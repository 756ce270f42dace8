"""Re-ingest a window of kick-off dates, replacing its matches with the provider's responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.times import parse_ingestion_time, utc_date
from scorebook.ingest.cleaning import clean_entries, kicks_off_between, to_load_rows
from scorebook.ingest.fetches import (
    DEFAULT_SOURCE,
    REQUEST_DATE_FIELDS,
    extract_request_params,
)
from scorebook.ingest.validation import parse_and_validate_texts, write_rejected
from scorebook.marts.staging import deduplicate_matches
from scorebook.operators.groups import join_lookup
from scorebook.plans.daily_ingest import land_responses
from scorebook.session import DOCUMENT_READ_CONF, default_settings
from scorebook.sources.keyed_table import KeyedTable
from scorebook.sources.raw_zone import read_date_texts
from scorebook.sources.tables import list_execution_dates
from scorebook.storage import materialize, require_disjoint_paths, scratch_scope

_REPORTED_COLUMNS = (
    "status",
    "match_timestamp",
    "home_team_id",
    "away_team_id",
    "home_score",
    "away_score",
    "home_result",
)


def reingest_window(
    responses: DataFrame,
    matches: KeyedTable,
    raw_root: str,
    rejected_path: str,
    competition: str | None = None,
    date_from: str | None = None,
    date_to: str | None = None,
    source: str = DEFAULT_SOURCE,
) -> DataFrame:
    """Re-ingest the ``matches`` in a date window and return the ``action`` taken on each.

    A match is in scope if its stored or incoming kick-off falls in the window. An incoming row
    replaces the stored row even if it is older. A match with no incoming row is deleted only if
    the request behind a valid response covered its date. All changes are applied in a single
    commit, and the operation is idempotent.
    """
    require_disjoint_paths(matches.spark, raw_root, rejected_path, matches.path)

    def in_competition(column: str = "competition") -> Column:
        return F.lit(True) if competition is None else F.col(column) == competition

    def in_window(struct_name: str) -> Column:
        in_range = kicks_off_between(
            date_from, date_to, f"{struct_name}.match_timestamp"
        )
        return (
            F.isnotnull(struct_name)
            & in_competition(f"{struct_name}.competition")
            & in_range
        )

    with scratch_scope() as materialize_result:
        valid_envelopes = _land_and_validate(
            responses, in_competition(), raw_root, rejected_path, source
        )
        incoming = to_load_rows(
            deduplicate_matches(clean_entries(valid_envelopes, keep=["competition"]))
        )
        joined = _pack_rows(matches.read(), "stored").join(
            _pack_rows(incoming, "fresh"), "match_id", "full"
        )
        window_rows = materialize(
            joined.filter(in_window("stored") | in_window("fresh"))
        )
        action = (
            F.when(F.isnull("stored"), "ADDED")
            .when(F.isnotnull("fresh"), "REPLACED")
            .when(F.col("was_requested"), "REMOVED")
            .otherwise("KEPT")
        )
        classified = materialize_result(
            _mark_requested(window_rows, valid_envelopes).withColumn("action", action)
        )

    changes = classified.filter(
        "action != 'KEPT' AND stored IS DISTINCT FROM fresh"
    ).selectExpr("nvl(fresh, stored) AS row", "action = 'REMOVED' AS deleted")
    matches.commit(changes.select("row.*", "deleted"))
    return classified.selectExpr(
        "*", "if(action = 'KEPT', stored, fresh) AS now"
    ).select(
        "match_id",
        "action",
        F.col("stored.status").alias("old_status"),
        *(f"now.{name}" for name in _REPORTED_COLUMNS),
        parse_ingestion_time("now.ingested_at").alias("ingested_at"),
    )


def _land_and_validate(
    responses: DataFrame,
    competition_filter: Column,
    raw_root: str,
    rejected_path: str,
    source: str,
) -> DataFrame:
    """Land the responses matching ``competition_filter`` and read back their valid envelopes."""
    responses = responses.filter(competition_filter)
    spark = responses.sparkSession
    dates = list_execution_dates(responses)
    malformed_pages = land_responses(responses, raw_root, source, dates)
    texts = read_date_texts(spark, raw_root, dates).select(
        "*", extract_request_params("content")
    )
    landed = parse_and_validate_texts(
        texts.filter(competition_filter).drop("competition")
    ).drop("content")
    with default_settings(spark, DOCUMENT_READ_CONF):
        validated = materialize(
            landed.unionByName(malformed_pages, allowMissingColumns=True)
        )
    write_rejected(validated, rejected_path)
    return validated.filter(F.isnull("reason"))


def _mark_requested(window_rows: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Flag rows whose stored kick-off is covered by a request, range-joining only distinct days."""
    join_keys = ["competition", "day"]
    day = utc_date("stored.match_timestamp").alias("day")
    with_day = window_rows.select("*", "stored.competition", day)
    requests = envelopes.selectExpr(
        "competition AS requested", *REQUEST_DATE_FIELDS
    ).distinct()
    join_condition = F.expr(
        "requested = competition AND (date_from IS NULL OR day >= try_cast(date_from AS DATE))"
        " AND (date_to IS NULL OR day <= try_cast(date_to AS DATE))"
    )
    covered_days = (
        with_day.select(*join_keys)
        .distinct()
        .join(requests, join_condition, "left_semi")
    )
    return join_lookup(
        with_day,
        covered_days.withColumn("was_requested", F.lit(True)),
        join_keys,
        "left",
    )


def _pack_rows(df: DataFrame, struct_name: str) -> DataFrame:
    return df.select("match_id", F.struct(*df.columns).alias(struct_name))
