"""Edge case tests for queries, using small inputs and manually computed expected results."""

import json
from datetime import date, datetime, timedelta

import pytest

from scorebook.catalogue import discover_queries
from tests.builders import KICKOFF, day, match, response, write_table
from tests.compare import as_arrow, rows

ONE_MICROSECOND = timedelta(microseconds=1)

FOUR_TEAM_MATCHES = [
    match(1, 1, 2, (2, 0)),
    match(2, 3, 4, (2, 0)),
    match(3, 2, 3, (1, 1), matchday=2),
    match(4, 4, 1, (3, 0), matchday=4),
]


def timestamp_at_hour(hour: int) -> datetime:
    return datetime(2026, 1, 1, hour)


def version(hour: int, *args, match_id=1, **overrides) -> dict:
    return match(
        match_id,
        1,
        2,
        *args,
        ingested_at=timestamp_at_hour(hour).isoformat(),
        **overrides,
    )


MATCH_VERSIONS = [
    version(0, None),
    version(1, None),
    version(1, None) | {"ingested_at": "2026-01-01T01:00:00.000000"},
    version(2, None, None, status=None),
    version(3, None),
    version(4, (1, 0), day(20)),
    version(5, (1, 1), day(20)),
    version(6, (1, 1), day(-1), status="finished"),
]


def standings(
    standings_id: int, ingested_at: datetime, *entries: dict | None, kind="TOTAL"
) -> dict:
    tables = [{"stage": "LEAGUE", "type": kind, "table": entries}]
    payload = json.dumps({"season": 2025, "standings": tables})
    metadata = {
        "standings_id": standings_id,
        "ingested_at": ingested_at.isoformat(),
        "competition": "PL",
    }
    return metadata | {"payload": payload}


def line(team_id: int, position: int | None = 1, played=1, points=3) -> dict:
    return {
        "team": {"id": team_id},
        "position": position,
        "played": played,
        "points": points,
    }


@pytest.fixture
def run(spark, tmp_path_factory):
    """Run a named query on the given ``raw_matches`` rows and any tables passed by keyword."""

    def run_query(name, raw_matches=(), **tables):
        data_dir = tmp_path_factory.mktemp("tables")
        for table_name, records in {"raw_matches": raw_matches, **tables}.items():
            write_table(data_dir, table_name, records)
        return as_arrow(discover_queries()[name](spark, str(data_dir)))

    return run_query


def test_home_and_away_are_ranked_separately_with_gaps_after_ties(run):
    actual = rows(
        run("home_away_splits", FOUR_TEAM_MATCHES),
        "venue",
        "position",
        "team_id",
        "points",
    )
    away = [(1, 3, 1), (2, 2, 0), (2, 4, 0), (4, 1, 0)]
    home = [(1, 4, 3), (2, 1, 3), (2, 3, 3), (4, 2, 1)]
    assert actual == [("AWAY", *row) for row in away] + [("HOME", *row) for row in home]


def test_position_can_change_on_matchdays_team_does_not_play(run):
    result = run("standings_by_matchday", [*FOUR_TEAM_MATCHES, match(5, matchday=None)])
    assert rows(result, "matchday", "team_id", "position", "places_gained") == [
        *[(1, 1, 1, None), (1, 2, 3, None), (1, 3, 1, None), (1, 4, 3, None)],
        *[(2, 1, 2, -1), (2, 2, 3, 0), (2, 3, 1, 0), (2, 4, 4, -1)],
        *[(4, 1, 3, -1), (4, 2, 4, -1), (4, 3, 1, 0), (4, 4, 2, 2)],
    ]


def test_head_to_head_tiebreak_uses_only_matches_between_tied_teams(run):
    matches = [match(1, 1, 2), match(2, 2, 3), match(3, 4, 1), match(4, 5, 6, (0, 0))]
    result = run("head_to_head_table", matches)
    assert rows(result, "position", "team_id", "tied_teams", "mini_points") == [
        *[(1, 4, 1, 0), (2, 1, 2, 3), (3, 2, 2, 0)],
        *[(4, 5, 2, 1), (4, 6, 2, 1), (6, 3, 1, 0)],
    ]


def test_season_over_season_compares_only_consecutive_seasons(run):
    season_results = [
        (2022, "LEAGUE", (1, 0)),
        (2024, "DIVISION_2", (0, 0)),
        (2024, "DIVISION_1", (1, 0)),
        (2025, "DIVISION_1", (0, 1)),
        (2026, "DIVISION_2", (0, 0)),
        *[(2026, "FINAL", (1, 0))] * 2,
    ]
    matches = [
        match(match_id, 1, None, score, season=season, stage=stage)
        for match_id, (season, stage, score) in enumerate(season_results)
    ]
    columns = ("season", "stage", "previous_points_per_match", "movement")
    assert rows(run("season_over_season", matches), *columns) == [
        (2022, "LEAGUE", None, "NEW"),
        (2024, "DIVISION_1", None, "NEW"),
        (2025, "DIVISION_1", 3.0, "STAYED"),
        (2026, "DIVISION_2", 0.0, "MOVED"),
    ]


def test_title_race_is_open_while_rival_can_tie_on_points(run):
    matches = [match(1), match(2), match(3, 2, 3), match(4, 2, 3, None)]
    extra_matches = [
        match(5, 3, 1, None, status="CANCELLED"),
        match(6, 4, 5, competition="DONE"),
    ]
    columns = ("team_id", "max_points", "best_position", "worst_position", "outlook")
    assert rows(run("title_race", matches + extra_matches), *columns) == [
        (1, 6, 1, 2, "OPEN"),
        (2, 6, 1, 3, "OPEN"),
        (3, 3, 2, 3, "OUT"),
        (4, 3, 1, 1, "CLINCHED"),
        (5, 0, 2, 2, "OUT"),
    ]


def test_schedule_strength_counts_opponents_with_results_once_per_remaining_match(run):
    upcoming = [
        match(3, 3, 1, None, kickoff=None),
        match(4, 1, 3, None),
        match(5, 3, 2, None),
    ]
    result = run(
        "remaining_schedule_strength", [match(1), match(2, score=(0, 0)), *upcoming]
    )
    actual = rows(
        result,
        "team_id",
        "remaining",
        "remaining_home",
        "opponent_rate",
        "next_match_id",
    )
    assert actual == [(1, 2, 1, None, 4), (2, 1, 0, None, 5), (3, 3, 2, 1.5, 4)]


def test_team_form_uses_last_five_results(run):
    scores = [(1, 0), (2, 0), (0, 0), (0, 1), (3, 0), (0, 2)]
    matches = [
        match(match_id, 1, 2, score, day(min(match_id, 4)))
        for match_id, score in enumerate(scores)
    ]
    form = run("team_form", [*matches, match(9, kickoff=day(1), winner=None)])
    actual = rows(form, "team_id", "match_id", "form", "form_points", "form_goals_for")
    assert [row[2:] for row in actual[3:6]] == [
        ("WWDL", 7, 3),
        ("WWDLW", 10, 6),
        ("WDLWL", 7, 5),
    ]
    assert actual[-1] == (2, 5, "LDWLW", 7, 3)


def test_streaks_prefer_earliest_on_ties_and_ignore_unknown_results(run):
    scores = [(1, 0), (1, 0), (0, 0), (0, 1), (1, 0), (1, 0)]
    matches = [
        match(match_id, 1, 2, score, day(match_id))
        for match_id, score in enumerate(scores)
    ]
    assert rows(
        run("team_streaks", [*matches, match(9, kickoff=day(0.5), winner=None)])
    )[:4] == [
        (1, "LOSING", 1, day(3), day(3), 0),
        (1, "UNBEATEN", 3, day(0), day(2), 2),
        (1, "WINLESS", 2, day(2), day(3), 0),
        (1, "WINNING", 2, day(0), day(1), 2),
    ]


def test_fixture_congestion_lookback_is_exactly_336_hours(run):
    kickoffs = {
        1: (2, day(0)),
        2: (3, day(14)),
        3: (2, day(14)),
        4: (4, day(14) + ONE_MICROSECOND),
    }
    matches = [
        match(match_id, 1, away, kickoff=kickoff)
        for match_id, (away, kickoff) in kickoffs.items()
    ]
    actual = rows(
        run(
            "fixture_congestion",
            [*matches, match(5, kickoff=day(1), status="POSTPONED")],
        )
    )
    assert [row[1:] for row in actual[:4]] == [
        (1, None, 0, None),
        (2, 1_209_600, 1, None),
        (3, 0, 1, -1_209_600),
        (4, 0, 2, None),
    ]


def test_head_to_head_has_one_record_per_pair_regardless_of_venue(run):
    matches = [
        match(1, 2, 1, (3, 1)),
        match(2, 1, 2, (1, 1), winner="HOME_TEAM"),
        match(3, 1, 2, (0, 0), None, winner=None),
        match(4, 1, 1),
    ]
    assert rows(run("head_to_head_records", matches)) == [(1, 2, 3, 1, 0, 1, 2, 4, 2)]


def test_points_are_recovered_after_trailing_and_dropped_after_leading(run):
    scores = [((0, 1), (2, 1)), ((0, 1), (1, 1)), ((1, 0), (1, 1)), ((1, 0), (2, 0))]
    scores += [((0, 0), (0, 1)), ((None, 1), (2, 1))]
    matches = [
        match(match_id, score=score, home_score_ht=home_ht, away_score_ht=away_ht)
        for match_id, ((home_ht, away_ht), score) in enumerate(scores)
    ]
    actual = [row[2:] for row in rows(run("half_time_swings", matches))]
    assert actual == [(1, 5, 2, 2, 1, 4, 1, 2), (2, 5, 2, 2, 0, 1, 2, 5)]


def test_reversed_scorelines_are_distinct_and_equal_counts_share_rank(run):
    scores = [(2, 1), (2, 1), (1, 2), (1, 2), (9, 0), (-1, 0)]
    actual = rows(
        run("scoreline_distribution", [match(i, score=s) for i, s in enumerate(scores)])
    )
    assert [row[2:] for row in actual] == [
        (1, 2, 2, 0.4, 1),
        (2, 1, 2, 0.4, 1),
        (9, 0, 1, 0.2, 3),
    ]


def test_biggest_wins_returns_top_ten_with_ties_broken_by_goals_then_id(run):
    scores = [(3, 0), (1, 4), (0, 3), (2, 2), (5, -1), *[(1, 0)] * 10]
    wins = run(
        "biggest_wins",
        [match(match_id, score=score) for match_id, score in enumerate(scores)],
    )
    assert rows(wins, "place", "match_id") == list(
        enumerate([1, 0, 2, *range(5, 12)], 1)
    )


def test_match_history_starts_new_period_when_state_recurs(run):
    columns = (
        "period_no",
        "status",
        "valid_from",
        "valid_to",
        "is_current",
        "sightings",
    )
    assert rows(run("match_history", MATCH_VERSIONS), *columns) == [
        (1, "SCHEDULED", timestamp_at_hour(0), timestamp_at_hour(2), False, 2),
        (2, None, timestamp_at_hour(2), timestamp_at_hour(3), False, 1),
        (3, "SCHEDULED", timestamp_at_hour(3), timestamp_at_hour(4), False, 1),
        (4, "FINISHED", timestamp_at_hour(4), timestamp_at_hour(5), False, 1),
        (5, "FINISHED", timestamp_at_hour(5), timestamp_at_hour(6), False, 1),
        (6, "finished", timestamp_at_hour(6), None, True, 1),
    ]


def test_detects_corrected_and_withdrawn_results(run):
    columns = ("changed_at", "kind", "home_points_change", "away_points_change")
    actual = rows(run("result_corrections", MATCH_VERSIONS), *columns)
    assert actual == [
        (timestamp_at_hour(5), "CORRECTED", -2, 1),
        (timestamp_at_hour(6), "WITHDRAWN", -1, -1),
    ]


def test_status_transitions_include_null_status(run):
    assert rows(
        run("status_transitions", MATCH_VERSIONS), "from_status", "to_status", "share"
    ) == [
        ("FINISHED", "finished", 1),
        ("SCHEDULED", "FINISHED", 0.5),
        ("SCHEDULED", None, 0.5),
        (None, "SCHEDULED", 1),
    ]


def test_reschedules_ignore_null_kickoffs_and_detect_month_boundary(run):
    kickoffs = (datetime(2025, 8, 31, 23, 59, 59), datetime(2025, 9, 1))
    boundary_versions = [
        version(hour, None, kickoff, match_id=2)
        for hour, kickoff in enumerate(kickoffs)
    ]
    columns = ("match_id", "moves", "shift_seconds", "last_moved_at", "changed_month")
    actual = rows(
        run("fixture_reschedules", MATCH_VERSIONS + boundary_versions), *columns
    )
    assert actual == [
        (1, 2, -86_400, timestamp_at_hour(6), False),
        (2, 1, 1, timestamp_at_hour(1), True),
    ]


def test_league_table_as_of_uses_inclusive_ingestion_cutoff(run):
    matches = [
        match(1, ingested_at="2024-02-01T00:00:00"),
        match(1, score=(0, 1), ingested_at="2025-02-01T00:00:00.000001"),
    ]
    actual = rows(run("league_table_as_of", matches), "position", "as_of", "team_id")
    assert [(as_of.year, team_id) for _, as_of, team_id in actual[:3]] == [
        (2024, 1),
        (2025, 1),
        (2026, 2),
    ]


def test_score_audit_reports_each_violation_and_ignores_null_comparisons(run):
    matches = [
        match(1, home_score=None, home_score_ht=3),
        match(2, away_score_ht=-1),
        match(3, winner=None),
        match(4, score=(1, 1), winner="HOME_TEAM"),
        match(5, 1, 1, home_score_ht=2),
        match(6, None, None, home_score_ht=1, away_score_ht=None),
        match(7, 1, 1, None),
    ]
    assert rows(run("score_consistency_audit", matches), "match_id", "rule") == [
        (1, "MISSING_SCORE"),
        (2, "NEGATIVE_SCORE"),
        (3, "UNKNOWN_RESULT"),
        (4, "RESULT_MISMATCH"),
        (5, "HALF_TIME_ABOVE_FULL"),
        (5, "SELF_MATCH"),
    ]


def test_fixture_completeness_counts_cancelled_matches_but_not_cup_matches(run):
    pairs = [(1, 2), (1, 2), (2, 1), (3, 1), (2, 3)]
    matches = [match(match_id, *pair) for match_id, pair in enumerate(pairs)]
    extra_matches = [
        match(8, 1, 3, None, status="CANCELLED"),
        match(9, 3, 2, stage="FINAL"),
    ]
    actual = [
        row[3:] for row in rows(run("fixture_completeness", matches + extra_matches))
    ]
    assert actual == [(1, 2, 2, "REPEATED"), (3, 2, 0, "MISSING")]


def test_duplicate_fixture_window_is_exactly_72_hours(run):
    late_match = match(3, score=None, kickoff=day(3) + ONE_MICROSECOND, status=None)
    matches = [
        match(2),
        match(1, kickoff=day(3)),
        late_match,
        match(4, 2, 1),
        match(5, kickoff=None),
    ]
    columns = ("match_id", "other_match_id", "seconds_apart", "counted_twice")
    actual = rows(run("duplicate_fixtures", matches), *columns)
    assert actual == [(1, 2, 259_200, True), (1, 3, 0, False)]


def test_invalid_standings_value_nulls_only_its_own_column(run):
    error_doc = standings(2, KICKOFF) | {"payload": '{"message": "made-up error"}'}
    truncated_doc = standings(3, KICKOFF) | {
        "payload": '{"season": 2025, "standings": ['
    }
    documents = [
        standings(1, KICKOFF, line(7, points="n/a"), None),
        error_doc,
        truncated_doc,
    ]
    entries = run("standings_extract", standings_docs=documents)
    actual = rows(
        entries, "standings_id", "line_index", "season", "team_id", "played", "points"
    )
    assert actual == [(1, 0, 2025, 7, 1, None), (1, 1, 2025, None, None, None)]
    fields = run("standings_source", standings_docs=documents)
    assert rows(fields, "standings_id", "season", "leader_id", "message") == [
        (1, 2025, 7, None),
        (2, None, None, "made-up error"),
        (3, None, None, None),
    ]


def test_standings_reconciliation_uses_strictly_earlier_matches(run):
    entries = (line(1), line(2, points=1), line(3, points=0), line(4, points=None))
    documents = [
        standings(1, day(1), *entries),
        standings(2, day(1), line(1), kind="HOME"),
    ]
    matches = [match(1), match(2, 1, 3, kickoff=day(1)), match(3, kickoff=None)]
    result = run("standings_reconciliation", matches, standings_docs=documents)
    assert rows(result, "team_id", "own_played", "own_points", "verdict") == [
        (1, 1, 3, "AGREES"),
        (2, 1, 0, "POINTS_DIFFER"),
        (3, 0, 0, "PLAYED_DIFFERS"),
        (4, 0, 0, "INCOMPLETE"),
    ]


def test_standings_at_kickoff_uses_strictly_earlier_snapshots(run):
    documents = [
        standings(1, day(-90), line(1, 9), line(2, 4, points=None)),
        standings(3, day(-1), line(1, 2), line(2, None)),
        standings(2, day(-1), line(1, 7), line(1, 8)),
        standings(4, day(0), line(1, 4)),
    ]
    matches = [
        match(1),
        match(2, kickoff=day(1)),
        match(3, 1, None),
        match(4, kickoff=None),
    ]
    result = run("standings_at_kickoff", matches, standings_docs=documents)
    columns = (
        "match_id",
        "home_position",
        "away_position",
        "away_table_points",
        "upset",
    )
    assert rows(result, *columns) == [
        (1, 7, 4, None, True),
        (2, 4, 4, None, False),
        (3, 7, None, None, None),
        (4, None, None, None, None),
    ]


def test_feed_is_stale_only_after_more_than_24_hours(run):
    responses = [
        response(1),
        response(2, http_status=500),
        response(3, minute=1440, http_status=429, attempt=2),
        response(4, minute=-30, competition="OLD"),
        response(5, http_status=None, competition="DOWN"),
    ]
    result = run("feed_freshness", api_responses=responses)
    assert rows(
        result, "competition", "retries", "age_hours", "failures_since", "is_stale"
    ) == [
        ("DOWN", 0, None, 1, True),
        ("OLD", 0, 24.5, 0, True),
        ("PL", 1, 24.0, 1, False),
    ]


def test_daily_run_gaps_include_leading_and_trailing_gaps(run):
    runs = [
        ("PL", 15, 200),
        ("PL", 15, 500),
        ("PL", 16, None),
        ("PL", 18, 200),
        ("CUP", 14, 200),
    ]
    responses = [
        response(
            response_id,
            date=f"2026-03-{day_of_month}",
            competition=competition,
            http_status=status,
        )
        for response_id, (competition, day_of_month, status) in enumerate(runs)
    ]
    gaps = rows(run("daily_run_gaps", api_responses=responses))
    actual = [(name, start.day, end.day, *counts) for name, start, end, *counts in gaps]
    assert actual == [("CUP", 15, 18, 4, 0), ("PL", 14, 14, 1, 0), ("PL", 16, 17, 2, 1)]


def test_refetch_plan_batches_matches_over_24_hours_old_into_seven_day_requests(run):
    kickoffs = [
        day(0),
        day(6),
        day(7),
        day(13),
        day(29) - ONE_MICROSECOND,
        day(29),
        None,
    ]
    matches = [
        *(
            match(match_id, score=None, kickoff=kickoff)
            for match_id, kickoff in enumerate(kickoffs)
        ),
        match(10, kickoff=day(8), winner=None),
        match(11, kickoff=day(1)),
        *(
            match(match_id, competition=f"C{match_id}", away_score=None)
            for match_id in range(20, 28)
        ),
    ]
    latest_ingestion = {"ingested_at": day(30).isoformat()}
    columns = (
        "request_no",
        "send_minute",
        "competition",
        "date_from",
        "date_to",
        "matches",
    )
    plan = rows(
        run("refetch_plan", [row | latest_ingestion for row in matches]), *columns
    )
    assert plan[:3] + plan[9:] == [
        (1, 0, "PL", date(2025, 8, 23), date(2025, 8, 29), 3),
        (2, 0, "PL", date(2025, 8, 16), date(2025, 8, 22), 2),
        (3, 0, "C20", date(2025, 8, 16), date(2025, 8, 16), 1),
        (10, 0, "C27", date(2025, 8, 16), date(2025, 8, 16), 1),
        (11, 1, "PL", date(2025, 9, 14), date(2025, 9, 14), 1),
    ]


def test_value_in_exactly_one_percent_of_rows_is_heavy_hitter(run):
    matches = [
        match(1, competition=name) for name in ["PL"] * 296 + ["EDGE"] * 3 + ["RARE"]
    ]
    heavy_hitters = rows(run("heavy_load_keys", matches))
    assert heavy_hitters[:2] == [
        ("competition", "EDGE", 3, 300),
        ("competition", "PL", 296, 300),
    ]
    assert [column for column, *_ in heavy_hitters[2:]] == [
        "execution_date",
        "ingested_at",
    ]


def test_current_team_name_is_chosen_by_recency_then_frequency(run):
    observations = [
        (0, 1, "Old"),
        (0, 2, "Old"),
        (0, 3, "Old"),
        (0, 4, "new"),
        (1, 5, "new"),
    ]
    observations += [(1, 6, "New"), (1, 6, "New"), (1, None, "New"), (2, 7, None)]
    matches = [
        version(hour, match_id=match_id, home_team_name=name)
        for hour, match_id, name in observations
    ]
    assert rows(run("team_name_history", matches))[:3] == [
        (1, "New", timestamp_at_hour(1), timestamp_at_hour(1), 1, 3, False),
        (1, "Old", timestamp_at_hour(0), timestamp_at_hour(0), 3, 3, False),
        (1, "new", timestamp_at_hour(0), timestamp_at_hour(1), 2, 3, True),
    ]


def test_retry_recovery_requires_strictly_later_success_within_20_minutes(run):
    failures = [response(1, http_status=500), response(2, minute=20, http_status=None)]
    successes = [
        response(4, minute=20),
        response(3, minute=20),
        response(5, minute=40 + 1 / 6e7),
    ]
    other_competition = [response(6, minute=21, competition="CUP")]
    result = run(
        "stream_retry_recovery", api_responses=failures + successes + other_competition
    )
    assert rows(result, "response_id", "recovery_id") == [(1, 3), (2, None)]
