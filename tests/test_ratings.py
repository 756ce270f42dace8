"""Tests for team ratings against reference implementations on the messy dataset."""

from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest

from scorebook.ratings import queries
from scorebook.ratings.elo import monthly_elo
from scorebook.ratings.margins import margin_ratings
from scorebook.ratings.network import pagerank, team_groups
from tests.builders import day, frame, match, write_table
from tests.compare import rows, run_sql
from tests.messy import generate_messy_tables

FINISHED_MATCHES_SQL = (
    "FROM $current_matches WHERE status = 'FINISHED' AND home_team_id <> away_team_id"
)
ACTUAL_SCORE_BY_RESULT = {"WIN": 1, "DRAW": 0.5, "LOSS": 0}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    """Write the messy matches plus a multi-month chain of opponents and clubs that only won or lost."""
    chain = [
        match(1000 + n, 50 + n, 51 + n, (2, n % 3), day(17 * n)) for n in range(16)
    ]
    records = (
        generate_messy_tables(seed=3)["raw_matches"]
        + chain
        + [match(2000, 90, 1), match(2001, 1, 91)]
    )
    return write_table(tmp_path_factory.mktemp("ratings"), "raw_matches", records)


def test_elo_matches_sequential_monthly_updates(spark, tables):
    matches = run_sql(
        tables,
        "SELECT date_trunc('month', match_timestamp)::DATE, home_team_id, away_team_id, "
        f"home_result {FINISHED_MATCHES_SQL} AND match_timestamp IS NOT NULL AND home_result <> 'UNKNOWN'",
    )
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    for month, month_matches in groupby(rows(matches), key=lambda row: row[0]):
        start_ratings, match_counts = ratings.copy(), Counter()
        for _, home, away, result in month_matches:
            expected_score = 1 / (
                1 + 10 ** ((start_ratings[away] - start_ratings[home] - 60) / 400)
            )
            ratings[home] += 20 * (ACTUAL_SCORE_BY_RESULT[result] - expected_score)
            ratings[away] -= 20 * (ACTUAL_SCORE_BY_RESULT[result] - expected_score)
            match_counts.update([home, away])
        expected += [
            (t, month, n, pytest.approx(ratings[t], abs=1e-8))
            for t, n in match_counts.items()
        ]
    assert rows(queries.elo_ratings(spark, tables)) == sorted(expected)


def test_margin_ratings_solve_normal_equations(spark, tables):
    matches = run_sql(
        tables,
        "SELECT season, home_team_id, away_team_id, home_score - away_score "
        f"{FINISHED_MATCHES_SQL} AND home_score >= 0 AND away_score >= 0",
    )
    expected = []
    for season, season_matches in groupby(rows(matches), key=lambda row: row[0]):
        _, home, away, margins = map(np.array, zip(*season_matches))
        teams = np.union1d(home, away)
        design = 1.0 * (home[:, None] == teams) - (away[:, None] == teams)
        normal_matrix = design.T @ design
        exact_ratings = 100 + np.linalg.solve(
            normal_matrix + 5 * np.eye(len(teams)), design.T @ (margins - 0.3)
        )
        for team, match_count, rating in zip(
            teams, normal_matrix.diagonal(), exact_ratings
        ):
            expected.append(
                (season, team, match_count, pytest.approx(rating, abs=0.0005))
            )
    assert rows(queries.goal_margin_ratings(spark, tables)) == expected


def test_pagerank_matches_twenty_power_iterations(spark, tables):
    columns = "home_team_id, away_team_id, home_result"
    matches = rows(
        run_sql(
            tables,
            f"SELECT {columns} {FINISHED_MATCHES_SQL} AND home_result <> 'UNKNOWN'",
        )
    )
    match_counts = Counter(team for row in matches for team in row[:2])
    teams = sorted(match_counts)
    weights = np.zeros((len(teams), len(teams)))
    for home, away, result in matches:
        weights[teams.index(away), teams.index(home)] += ACTUAL_SCORE_BY_RESULT[result]
        weights[teams.index(home), teams.index(away)] += (
            1 - ACTUAL_SCORE_BY_RESULT[result]
        )
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.ones(len(teams))
    for _ in range(20):
        scores = 0.15 + 0.85 * (scores / weights.sum(axis=1)) @ weights
    expected = [
        (t, match_counts[t], pytest.approx(score, abs=1e-10))
        for t, score in zip(teams, scores)
    ]
    assert rows(queries.team_pagerank(spark, tables)) == expected


@pytest.mark.parametrize("rate", [monthly_elo, margin_ratings, pagerank, team_groups])
def test_ratings_are_empty_without_finished_matches(spark, rate):
    assert rate(frame(spark, [match(1, score=None)])).isEmpty()
