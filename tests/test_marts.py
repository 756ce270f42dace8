"""Tests for the mart models and their data tests, using a league small enough to verify by hand."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scorebook.marts.results import match_facts, match_results
from scorebook.marts.staging import (
    cast_staged,
    deduplicate_matches,
    recency_key,
    stage_matches,
)
from scorebook.marts.teams import sort_standings, rank_teams
from scorebook.plans import build_models
from scorebook.quality.data_tests import (
    DataTest,
    DataTestsFailed,
    failing_records,
    find_violations,
    build_test_report,
    require_passed,
    summarise_failures,
)
from scorebook.sources.warehouse import LOAD_TABLE, Warehouse
from scorebook.storage import materialize
from tests.builders import EARLIER, LATER, frame, match, small_league
from tests.compare import assert_tables_equal, rows
from tests.stops import stop_at_call

EXPECTED_STANDINGS = [
    (1, "Alder FC", 1, 1, 2, 4, 3, 1, 2, 1),
    (3, "Cedar FC", 1, 1, 2, 4, 5, 3, 2, 1),
    (4, "Dune FC", 1, 2, 3, 4, 4, 5, -1, 3),
    (2, "Birch FC", 1, 1, 2, 1, 1, 3, -2, 4),
]


def build_models_with_match_changes(spark, match_id=None, **overrides):
    """Build the models for the small league, optionally overriding columns of one match."""
    matches = [
        row | overrides if row["match_id"] == match_id else row
        for row in small_league()
    ]
    staged_df = materialize(stage_matches(frame(spark, matches)))
    results_df = match_results(staged_df)
    return {
        "stg_matches": staged_df,
        "fct_matches": match_facts(results_df),
        "dim_teams": sort_standings(rank_teams(results_df)),
    }


def test_small_league_produces_expected_models_and_passes_data_tests(spark):
    models = build_models_with_match_changes(spark)
    assert [tuple(row) for row in models["dim_teams"].collect()] == EXPECTED_STANDINGS
    assert (models["stg_matches"].count(), models["fct_matches"].count()) == (7, 5)
    report_df = summarise_failures(failing_records(models))
    assert rows(report_df, "failures", "passed") == [(0, True)] * 10
    require_passed(report_df)


def test_points_derive_from_result_and_goals_from_score(spark):
    facts_df = build_models_with_match_changes(spark, 101, home_result="LOSS")[
        "fct_matches"
    ].filter("match_id = 101")
    assert rows(facts_df, "home_points", "away_points", "home_goal_diff") == [(0, 3, 2)]


def test_unknown_result_yields_null_points_and_fails_not_null_check(spark):
    models = build_models_with_match_changes(spark, 101, home_result="UNKNOWN")
    actual = rows(models["dim_teams"], "league_position", "team_id", "total_points")
    assert actual == [(1, 3, 4), (2, 4, 4), (3, 1, None), (4, 2, None)]
    with pytest.raises(DataTestsFailed, match="^dim_teams.total_points not_null: 2$"):
        require_passed(summarise_failures(failing_records(models)))


@pytest.mark.parametrize(
    "match_id, changes, failures",
    [
        (105, {"away_team_name": "Dune City"}, [("team_id", "unique", None, "4", 2)]),
        (106, {"status": "TIMED "}, [("status", "accepted_values", None, "TIMED ", 1)]),
        (106, {"status": None}, []),
        (106, {"home_team_id": None}, [("home_team_id", "not_null", 106, None, 1)]),
    ],
)
def test_data_tests_report_violation_details(spark, match_id, changes, failures):
    assert (
        rows(
            failing_records(
                build_models_with_match_changes(spark, match_id, **changes)
            ).drop("model")
        )
        == failures
    )


def test_data_tests_work_on_any_table(spark):
    colours_df = spark.createDataFrame(
        [("red",), ("red",), ("pink",), (None,), (None,)], ["colour"]
    )
    tests = [
        DataTest("kits", "colour", check, accepted=["red"])
        for check in ("unique", "not_null", "accepted_values")
    ]
    report_df = summarise_failures(failing_records({"kits": colours_df}, tests), tests)
    expected = [("accepted_values", 1), ("not_null", 2), ("unique", 1)]
    assert rows(report_df, "check_name", "failures") == expected


def test_composite_key_and_relationship_checks_ignore_nulls(spark):
    pairs = [
        ("a,b", "c"),
        ("a", "b,c"),
        ("a", "b,c"),
        ("c", None),
        ("c", None),
        (None, "x"),
    ]
    tests = [
        DataTest("pairs", "one,two", "unique"),
        DataTest("pairs", "two", "relationships", refers_to=("pairs", "one")),
        DataTest("many", "nothing", "not_null"),
    ]
    nulls_df = spark.range(25_000).selectExpr("string(NULL) AS nothing")
    tables = {"pairs": spark.createDataFrame(pairs, ["one", "two"]), "many": nulls_df}
    expected = [("not_null", 25_000, 25_000), ("relationships", 2, 3), ("unique", 1, 2)]
    for violations_df in (
        find_violations(tables, tests),
        failing_records(tables, tests),
    ):
        assert (
            rows(
                build_test_report(violations_df, tests),
                "check_name",
                "failures",
                "failing_rows",
            )
            == expected
        )
    assert failing_records(tables, tests).count() == 25_003


def test_ranking_can_be_partitioned_by_competition(spark):
    cup_matches = [
        match(1, 8, 9, competition="CUP"),
        match(2, 9, 8, (0, 1), competition="CUP"),
    ]
    results_df = match_results(
        stage_matches(frame(spark, small_league() + cup_matches), ["competition"])
    )
    assert rows(rank_teams(results_df).filter("league_position = 1"), "team_id") == [
        (8,)
    ]
    leaders_df = rank_teams(results_df, ["competition"]).filter("league_position = 1")
    assert rows(leaders_df, "competition", "team_id") == [
        ("CUP", 8),
        ("PL", 1),
        ("PL", 3),
    ]


MATCH_VERSION_STRATEGY = st.builds(
    match,
    st.none() | st.integers(1, 3),
    score=st.none() | st.tuples(st.integers(0, 1), st.integers(0, 1)),
    matchday=st.none() | st.integers(1, 2),
    ingested_at=st.sampled_from([EARLIER, EARLIER + ".000000", LATER]),
)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(MATCH_VERSION_STRATEGY, min_size=5, max_size=25), st.randoms())
def test_staging_ignores_order_and_duplicates_and_is_idempotent(spark, versions, rng):
    raw_df = frame(spark, versions)
    shuffled_df = frame(spark, rng.sample(versions * 2, len(versions) * 2)).repartition(
        5
    )
    deduplicated_df = deduplicate_matches(shuffled_df.select(*reversed(raw_df.columns)))
    assert_tables_equal(stage_matches(deduplicated_df), stage_matches(raw_df))


def test_unparseable_ingestion_timestamp_is_treated_as_oldest(spark):
    matches = [
        match(1, ingested_at="yesterday"),
        match(1, score=(3, 0)),
        match(2, ingested_at="?"),
    ]
    staged_df = stage_matches(frame(spark, matches)).selectExpr(
        "*", "isnull(ingested_at) AS undated"
    )
    assert rows(staged_df, "match_id", "home_score", "undated") == [
        (1, 3, False),
        (2, 1, True),
    ]


def test_batch_and_streaming_agree_on_unparseable_ingestion_timestamps(spark):
    invalid_timestamps = [
        "2027",
        "2026-01-06",
        "2026-01-06T09:00:00Z",
        "2026-01-06T09:00:00+05:00",
    ]
    valid_matches = [match(key, score=(3, 0)) for key in range(len(invalid_timestamps))]
    raw_df = frame(
        spark,
        valid_matches
        + [match(key, ingested_at=ts) for key, ts in enumerate(invalid_timestamps)],
    )
    latest_df = raw_df.groupBy("match_id").agg(
        F.min(recency_key(raw_df.columns)).alias("newest")
    )
    assert_tables_equal(
        stage_matches(raw_df), stage_matches(frame(spark, valid_matches))
    )
    assert_tables_equal(
        cast_staged(latest_df.select("newest.*")), stage_matches(raw_df)
    )


def test_build_recovers_from_failure_and_staging_view_reflects_reloads(spark):
    warehouse = Warehouse.scratch(spark)
    warehouse.replace_table(LOAD_TABLE, frame(spark, small_league()))
    with stop_at_call(build_models, "build_facts"):
        build_models.build_models(warehouse)
    teams_df = build_models.build_models(warehouse)[build_models.TEAMS]
    assert [tuple(row) for row in teams_df.collect()] == EXPECTED_STANDINGS

    warehouse.replace_table(LOAD_TABLE, frame(spark, [match(1), match(1)]))
    summary_df = build_models.describe_models(
        warehouse, build_models.read_models(warehouse)
    )
    assert rows(summary_df, "model", "stored_as", "row_count") == [
        ("dim_teams", "table", 4),
        ("fct_matches", "table", 5),
        ("int_match_results", "table", 5),
        ("stg_matches", "view", 1),
    ]
