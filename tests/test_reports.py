"""Tests for reports on small, hand-computed cases, and for the report publishing job."""

from datetime import datetime

import pytest

from scorebook.analytics.cups import cup_runs
from scorebook.analytics.leagues import division_tables
from scorebook.analytics.scoring import calendar_rollup
from scorebook.history.snapshots import build_change_feed, vanished_matches
from scorebook.identity.names import club_table
from scorebook.ingest.cleaning import with_season
from scorebook.marts.queries import current_matches
from scorebook.monitoring.accounting import summarise_response_outcomes
from scorebook.plans.queries import daily_ingest
from scorebook.plans.reports import REPORTS, publish_reports
from scorebook.sources.queries import loaded_warehouse
from scorebook.sources.tables import get_latest_execution_date, read_table
from scorebook.sources.warehouse import LOAD_TABLE, TableName, Warehouse
from scorebook.specs import spec_sql
from tests.builders import EARLIER, day, frame, match, small_league
from tests.compare import assert_tables_equal, rows, run_sql


def test_cup_runs_identify_winner_and_count_tied_score_wins_as_shootouts(spark):
    matches = [
        match(1, 1, 2, (1, 1), winner="AWAY_TEAM", stage="SEMI_FINALS"),
        match(2, 3, 4, (2, 0), stage="SEMI_FINALS"),
        match(3, 5, 1, (4, 0)),
    ]

    def get_outcomes(*extra_matches):
        runs_df = cup_runs(frame(spark, [*matches, *extra_matches]))
        return rows(runs_df, "team_id", "outcome", "shootout_wins", "last_opponent_id")

    eliminated = [(1, "ELIMINATED", 0, 2), (4, "ELIMINATED", 0, 3)]
    assert get_outcomes() == sorted(
        [*eliminated, (2, "ALIVE", 1, 1), (3, "ALIVE", 0, 4)]
    )
    final = match(4, 2, 3, (1, 0), day(7), stage="FINAL")
    assert get_outcomes(final) == sorted(
        [*eliminated, (2, "WINNER", 1, 3), (3, "ELIMINATED", 0, 2)]
    )


@pytest.mark.parametrize("kickoff", [day(-7), None], ids=["moved", "unknown"])
def test_final_is_last_stage_regardless_of_kickoff(spark, kickoff):
    matches = [
        match(1, 1, 2, stage="SEMI_FINALS"),
        match(2, 3, 4, None, stage="SEMI_FINALS"),
        match(3, 3, 1, kickoff=kickoff, stage="FINAL"),
    ]
    assert rows(
        cup_runs(frame(spark, matches)), "team_id", "last_stage", "outcome"
    ) == [
        (1, "FINAL", "ELIMINATED"),
        (2, "SEMI_FINALS", "ELIMINATED"),
        (3, "FINAL", "WINNER"),
        (4, "SEMI_FINALS", "ELIMINATED"),
    ]


def test_awarded_match_eliminates_loser_and_cancelled_match_is_resolved_by_next_stage(
    spark,
):
    matches = [
        *(match(team, team, None, stage="LAST_16") for team in (1, 2, 3, 4)),
        match(
            5,
            1,
            2,
            (0, 0),
            winner="HOME_TEAM",
            stage="QUARTER_FINALS",
            status="AWARDED",
        ),
        match(6, 3, 4, None, stage="QUARTER_FINALS", status="CANCELLED"),
    ]

    def get_outcomes(*extra_matches):
        actual = rows(
            cup_runs(frame(spark, [*matches, *extra_matches])),
            "team_id",
            "shootout_wins",
            "outcome",
        )
        assert not any(shootouts for _, shootouts, _ in actual)
        return [outcome for *_, outcome in actual]

    assert get_outcomes() == ["ALIVE", "ELIMINATED", "UNDECIDED", "UNDECIDED"]
    semi_final = match(7, 3, None, None, stage="SEMI_FINALS")
    assert get_outcomes(semi_final) == ["ALIVE", "ELIMINATED", "ALIVE", "ELIMINATED"]


def test_completed_cup_has_only_winner_and_eliminated_teams(spark, data_root):
    runs_df = cup_runs(current_matches(spark, str(data_root / "sf0.1")))
    actual = rows(runs_df, "outcome", "competition", "season")
    completed_cups = {tuple(cup) for outcome, *cup in actual if outcome == "WINNER"}
    assert {outcome for outcome, *cup in actual if tuple(cup) in completed_cups} == {
        "WINNER",
        "ELIMINATED",
    }


def test_divisions_within_competition_are_ranked_independently(spark):
    top_division_matches = [
        match(match_id, 1, 2, stage="DIVISION_1") for match_id in (1, 2)
    ]
    other_matches = [match(3, 3, 4, stage="DIVISION_2"), match(4, 4, 1, stage="FINAL")]
    standings_df = division_tables(frame(spark, top_division_matches + other_matches))
    expected = [(1, 1, 0), (2, 2, 6), (3, 1, 0), (4, 2, 3)]
    assert rows(standings_df, "team_id", "position", "points_behind") == expected


def test_calendar_rollup_returns_grand_total_without_finished_matches(spark):
    totals_df = calendar_rollup(frame(spark, [match(1, score=None)]))
    assert rows(totals_df, "level", "matches", "goals", "median_goals") == [
        ("ALL", 0, None, None)
    ]


def test_club_table_aggregates_across_id_and_name_changes(spark):
    records = [
        match(1, 1, 2),
        match(2, 9, 2, kickoff=day(1), home_team_name="ALDER FC"),
        match(3, 9, 2, kickoff=day(2), home_team_name="Alder City"),
    ]
    actual = rows(
        club_table(frame(spark, records)), "club_id", "club_name", "team_ids", "points"
    )
    assert actual == [(1, "Alder City", 2, 9), (2, "Birch FC", 1, 0)]


def test_reappearing_match_is_reported_as_added_and_not_vanished(spark):
    ids_by_day = {1: [1, 2, 3], 2: [1], 3: [1, 2], 4: [None]}
    raw_df = frame(
        spark,
        [
            match(match_id, ingested_at=day(offset).isoformat())
            for offset in ids_by_day
            for match_id in ids_by_day[offset]
        ],
    )
    assert rows(vanished_matches(raw_df)) == [
        (3, "PL", 2025, "FINISHED", day(1), 2, True)
    ]
    changes = rows(build_change_feed(raw_df), "match_id", "snapshot_at", "change_type")
    assert changes == [
        (2, day(2), "REMOVED"),
        (2, day(3), "ADDED"),
        (3, day(2), "REMOVED"),
    ]


def test_accepted_row_counts_reconcile_with_daily_ingest(spark, messy_dir):
    responses_df = read_table(spark, messy_dir, "api_responses")
    latest_df = responses_df.filter(
        responses_df.execution_date == get_latest_execution_date(responses_df)
    )
    summary_df = summarise_response_outcomes(latest_df).filter("passed > 0")
    ingested_counts_df = daily_ingest(spark, messy_dir).groupBy("competition").count()
    assert rows(summary_df, "competition", "accepted_rows") == rows(ingested_counts_df)


def test_missing_season_column_is_derived_with_july_cutoff(spark):
    kickoffs = [
        datetime(2024, 6, 30, 23, 59),
        datetime(2024, 7, 1),
        datetime(2025, 5, 31),
        None,
    ]
    raw_df = frame(
        spark,
        [match(match_id, kickoff=ts, season=1) for match_id, ts in enumerate(kickoffs)],
    )
    derived = rows(with_season(raw_df.drop("season")), "match_id", "season")
    assert derived == [(0, 2023), (1, 2024), (2, 2024), (3, 2025)]
    assert_tables_equal(with_season(raw_df), raw_df)


def test_published_reports_match_sql_specs(spark, messy_dir):
    warehouse = loaded_warehouse(spark, messy_dir)
    publish_reports(warehouse)
    for name in REPORTS:
        assert_tables_equal(
            warehouse.table(TableName("mart", name)), run_sql(messy_dir, spec_sql(name))
        )


def test_republishing_overwrites_only_selected_reports(spark):
    warehouse = Warehouse.scratch(spark)
    warehouse.replace_table(LOAD_TABLE, frame(spark, small_league()))
    counts_df = publish_reports(warehouse, ["league_tables", "biggest_wins"])
    assert rows(counts_df) == [("biggest_wins", 3), ("league_tables", 5)]

    warehouse.replace_table(
        LOAD_TABLE, frame(spark, [match(1), match(1, ingested_at=EARLIER)])
    )
    with pytest.raises(KeyError):
        publish_reports(warehouse, ["biggest_wins", "no_such_report"])
    assert rows(publish_reports(warehouse, ["league_tables"])) == [("league_tables", 2)]
    assert warehouse.table(TableName("mart", "biggest_wins")).count() == 3
