"""Tests for model accuracy on held-out matches and for look-ahead leakage."""

from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from scorebook.functions.conditions import is_dated_result
from scorebook.marts.queries import current_matches
from scorebook.models import odds, queries
from scorebook.models.calibration import reliability_table
from scorebook.models.forecast import backtest_final_points, project_final_points
from scorebook.models.goals import PRIOR_GOALS, forecast_goals, train_goal_rates
from scorebook.models.outcomes import (
    HALF_TIME_MODEL,
    PROBABILITY_COLUMNS,
    backtest_before_kickoff,
    kicked_off_before,
)
from scorebook.models.styles import FEATURES, cluster_styles
from tests.builders import day, frame, match
from tests.compare import assert_tables_equal, rows, run_sql

TRAINING_MATCHES_SQL = (
    "FROM $current_matches WHERE status = 'FINISHED' AND match_timestamp < '2025-07-01'"
)


def compute_log_loss_improvement(predictions_df, data_dir) -> float:
    """Return the relative log loss reduction over a baseline of training class frequencies."""
    class_counts_sql = f"SELECT home_result, count(*) {TRAINING_MATCHES_SQL} AND home_result <> 'UNKNOWN' GROUP BY ALL"
    class_counts = dict(rows(run_sql(data_dir, class_counts_sql)))
    model_log_likelihood = baseline_log_likelihood = 0.0
    for result, *probabilities in rows(
        predictions_df, "home_result", *PROBABILITY_COLUMNS
    ):
        assert sum(probabilities) == pytest.approx(1) and 0 < min(probabilities)
        model_log_likelihood += np.log(
            probabilities[["WIN", "DRAW", "LOSS"].index(result)]
        )
        baseline_log_likelihood += np.log(
            class_counts[result] / sum(class_counts.values())
        )
    return 1 - model_log_likelihood / baseline_log_likelihood


def test_pre_match_model_beats_base_rates(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predictions_df = queries.match_outcome_model(spark, data_dir)
    holdout_sql = "SELECT DISTINCT match_id FROM $dated_sides WHERE match_timestamp >= '2025-07-01'"
    assert rows(predictions_df, "match_id") == rows(run_sql(data_dir, holdout_sql))
    assert compute_log_loss_improvement(predictions_df, data_dir) > 0.02


def test_half_time_model_beats_base_rates_and_handles_unseen_scores(
    spark, data_dir, tmp_path
):
    predictions_df = queries.half_time_outcome_model(
        spark, data_dir, path=str(tmp_path / "model")
    )
    assert compute_log_loss_improvement(predictions_df, data_dir) > 0.15
    in_play_df = frame(spark, [match(1, home_score_ht=40), match(2, away_score_ht=40)])
    saved_model = LogisticRegressionModel.load(str(tmp_path / "model"))
    home_leading, home_trailing = rows(
        HALF_TIME_MODEL.predict(saved_model, in_play_df), "match_id", "p_home"
    )
    assert 0 < home_trailing[1] < 0.1 and 0.9 < home_leading[1] < 1


def test_expected_goals_beat_training_mean_baseline(spark, data_dir, tmp_path):
    predictions_df = queries.goal_rate_model(spark, data_dir, path=str(tmp_path))
    rates_by_match = {row[0]: row[3:] for row in rows(predictions_df)}
    holdout_sql = """
        FROM $current_matches WHERE home_team_id <> away_team_id AND match_timestamp >= '2025-07-01'
    """
    assert rows(predictions_df, "match_id") == rows(
        run_sql(data_dir, f"SELECT match_id {holdout_sql}")
    )
    assert np.min(list(rates_by_match.values())) > 0

    valid_score_filter = (
        "AND status = 'FINISHED' AND home_score >= 0 AND away_score >= 0"
    )
    training_means = rows(
        run_sql(
            data_dir,
            f"SELECT avg(home_score), avg(away_score) {TRAINING_MATCHES_SQL} {valid_score_filter}",
        )
    )
    results = rows(
        run_sql(
            data_dir,
            f"SELECT match_id, home_score, away_score {holdout_sql} {valid_score_filter}",
        )
    )
    goals = np.array(results)[:, 1:]
    rates = np.array([rates_by_match[row[0]] for row in results])
    assert np.mean((goals - rates) ** 2) < 0.97 * np.mean((goals - training_means) ** 2)
    assert rates.mean() == pytest.approx(goals.mean(), rel=0.1)
    strengths_df = spark.read.parquet(str(tmp_path / "strengths"))
    assert strengths_df.columns == ["team_id", "attack", "defence"]


def test_points_forecast_beats_linear_extrapolation(spark, data_dir):
    forecasts = rows(queries.season_points_forecast(spark, data_dir))
    expected_sql = """
        SELECT competition, team_id, count(*) FILTER (early) AS played,
            (sum(points) FILTER (early))::BIGINT, count(*) - played AS remaining,
            sum(points)::BIGINT
        FROM (SELECT *, match_timestamp < '2025-01-01' AS early FROM $dated_sides)
        WHERE season = 2024 GROUP BY competition, team_id HAVING played > 0 AND remaining > 0
    """
    assert [row[:-1] for row in forecasts] == rows(run_sql(data_dir, expected_sql))
    played, points, remaining, final_points, forecast = np.array(
        [row[2:] for row in forecasts]
    ).T
    assert np.all((points <= forecast) & (forecast <= points + 3 * remaining))
    baseline = points / played * (played + remaining)
    assert (
        np.abs(forecast - final_points).mean()
        < 0.95 * np.abs(baseline - final_points).mean()
    )


def test_projection_beats_baseline_on_holdout_and_has_calibrated_spread(
    spark, data_dir
):
    results_df = current_matches(spark, data_dir).filter(
        is_dated_result() & (F.col("season") <= 2024)
    )
    masked_status = F.when(kicked_off_before("2025-01-01"), "FINISHED").otherwise(
        "TIMED"
    )
    projections = rows(
        project_final_points(results_df.withColumn("status", masked_status))
    )
    totals_sql = "SELECT competition, season, team_id, sum(points)::INT FROM $dated_sides GROUP BY ALL"
    points_by_team_season = {
        row[:3]: row[3] for row in rows(run_sql(data_dir, totals_sql))
    }

    final_points = np.array([points_by_team_season[row[:3]] for row in projections])
    played, points, remaining, projection, spread = np.array(
        [row[3:] for row in projections]
    ).T
    assert np.all((points < projection) & (projection < points + 3 * remaining))
    baseline = points / np.maximum(played, 1) * (played + remaining)
    assert (
        np.abs(projection - final_points).mean()
        < 0.95 * np.abs(baseline - final_points).mean()
    )
    assert 0.85 < np.mean(np.abs(projection - final_points) < 2 * spread) < 1


def test_projection_covers_every_team_with_remaining_fixtures(spark, messy_dir):
    projections_df = queries.season_projection(spark, messy_dir)
    expected_sql = """
        SELECT competition, season, team_id, count(*) FILTER (status = 'FINISHED') AS played,
            sum(if(status = 'FINISHED', points, 0))::BIGINT AS points,
            count(*) FILTER (status IN ('TIMED', 'POSTPONED', 'IN_PLAY')) AS remaining
        FROM $current_sides WHERE team_id <> opponent_id GROUP BY ALL HAVING remaining > 0
    """
    valid_df = projections_df.filter("projected_points > points AND points_spread > 0")
    assert_tables_equal(
        valid_df.drop("projected_points", "points_spread"),
        run_sql(messy_dir, expected_sql),
    )


def test_reliability_table_detects_miscalibrated_probabilities(spark):
    calibrated = [
        (result, 0.5, 0.25, 0.25) for result in ("WIN", "WIN", "DRAW", "LOSS")
    ]
    overconfident = [(result, 0.8, 0.1, 0.1) for result in ("WIN", "LOSS")] * 50
    certain = [("DRAW", 0.0, 1.0, 0.0)]
    predictions_df = spark.createDataFrame(
        calibrated + overconfident + certain, ["home_result", *PROBABILITY_COLUMNS]
    )
    stats_by_bin = {row[:2]: row[2:] for row in rows(reliability_table(predictions_df))}
    assert stats_by_bin["WIN", 0.5] == pytest.approx((4, 0.5, 0.5, 0))
    assert stats_by_bin["WIN", 0.8] == pytest.approx((100, 0.8, 0.5, -7.5))
    assert stats_by_bin["DRAW", 0.9] == (1, 1, 1, None)
    assert (
        sum(prediction_count for prediction_count, *_ in stats_by_bin.values())
        == 3 * 105
    )


def test_pre_match_model_is_calibrated(spark, data_dir):
    bins_df = queries.outcome_calibration(spark, data_dir).filter("predictions >= 30")
    assert bins_df.count() >= 10 and bins_df.filter("abs(surprise) > 3").isEmpty()


CUTOFF_DATE = day(60).date().isoformat()


def season(spark, perturb_from_day: int):
    """Generate daily matches for six clubs and a newcomer, scored 0-9 from `perturb_from_day` on."""
    rng, matches = Random(11), []
    for day_number in range(100):
        score = (rng.randrange(4), rng.randrange(3))
        team_ids = (77, 1) if day_number == 70 else rng.sample(range(6), 2)
        score = (0, 9) if day_number >= perturb_from_day else score
        matches.append(match(day_number, *team_ids, score, day(day_number)))
    return frame(spark, matches)


def test_outcome_predictions_do_not_leak_current_or_future_results(spark, tmp_path):
    def predict_probabilities(matches_df):
        predictions_df = backtest_before_kickoff(matches_df, CUTOFF_DATE, str(tmp_path))
        return np.array(rows(predictions_df, "match_id", *PROBABILITY_COLUMNS))

    baseline = predict_probabilities(season(spark, 100))
    perturbed = predict_probabilities(season(spark, 80))
    unaffected_mask = baseline[:, 0] <= 80
    assert np.allclose(baseline[unaffected_mask], perturbed[unaffected_mask])
    assert not np.allclose(baseline, perturbed)


def test_goal_and_points_forecasts_ignore_results_after_cutoff(spark, tmp_path):
    def predict_goals_and_points(matches_df):
        goals = rows(forecast_goals(matches_df, CUTOFF_DATE, str(tmp_path)))
        points = rows(
            backtest_final_points(matches_df, 2025, CUTOFF_DATE),
            "team_id",
            "forecast_points",
        )
        assert (len(goals), len(points)) == (40, 6)
        return np.append(goals, points)

    assert np.allclose(
        predict_goals_and_points(season(spark, 100)),
        predict_goals_and_points(season(spark, 60)),
    )


def test_goal_rate_training_converges_or_raises(spark, tmp_path):
    home_wins = [match(key, score=(4, 0)) for key in range(9)]
    matches_df = frame(spark, [*home_wins, match(9, 3, 4, (0, 0))])
    with pytest.raises(ArithmeticError):
        train_goal_rates(matches_df, str(tmp_path), max_sweeps=1)
    train_goal_rates(matches_df, str(tmp_path))
    (_, attack, _), (_, _, defence), *_ = rows(
        spark.read.parquet(str(tmp_path / "strengths"))
    )
    for strength, opponent_strength in ((attack, defence), (defence, attack)):
        expected = (36 + PRIOR_GOALS) / (9 * 37 / 11 * opponent_strength + PRIOR_GOALS)
        assert strength == pytest.approx(expected, rel=1e-3)


@pytest.mark.parametrize("per_task", [odds.MATCHES_PER_TASK, 15_000])
def test_simulated_position_odds_match_exact_enumeration(spark, monkeypatch, per_task):
    monkeypatch.setattr(odds, "MATCHES_PER_TASK", per_task)
    remaining_fixtures = [(2, 1), (3, 4), (1, 3), (1, 3)]
    matches = [
        match(10, 1, 2, (2, 0)),
        match(11, 3, 4, (1, 1)),
        match(12, 5, 1, None, status="CANCELLED"),
        match(13, 8, 9, stage="DIVISION_2"),
        *(match(key, *pair, None) for key, pair in enumerate(remaining_fixtures)),
    ]
    strengths = {1: 2, 2: 0.5, 3: 1, 4: 1}
    goal_diffs = {1: 2, 2: -2, 3: 0, 4: 0, 5: 0}
    exact_probs = Counter()
    for outcomes in product([(3, 0), (1, 1), (0, 3)], repeat=len(remaining_fixtures)):
        prob, points = 1, Counter({1: 3, 3: 1, 4: 1})
        for pair, match_points in zip(remaining_fixtures, outcomes):
            points.update(dict(zip(pair, match_points)))
            win_share = strengths[pair[match_points.index(max(match_points))]] / sum(
                map(strengths.get, pair)
            )
            prob *= 0.25 if match_points == (1, 1) else 0.75 * win_share
        rank_keys = {team: (points[team], goal_diffs[team]) for team in goal_diffs}
        for team, rank_key in rank_keys.items():
            exact_probs[
                team, 1 + sum(other_key > rank_key for other_key in rank_keys.values())
            ] += prob

    actual, actual_from_reversed = (
        rows(
            odds.simulate_position_odds(frame(spark, ordered_matches)),
            "team_id",
            "position",
            "chance",
        )
        for ordered_matches in (matches, matches[::-1])
    )
    assert actual == actual_from_reversed and [row[:2] for row in actual] == list(
        product(goal_diffs, repeat=2)
    )
    assert all(
        abs(prob - exact_probs[team, position]) < 0.015
        for team, position, prob in actual
    )
    assert sum(prob for *_, prob in actual) == pytest.approx(5)


def test_models_predict_uniformly_without_training_data(spark, tmp_path):
    holdout_df = frame(spark, [match(1, kickoff=day(61))])
    predictions_df = backtest_before_kickoff(
        holdout_df, CUTOFF_DATE, str(tmp_path / "outcomes")
    )
    assert rows(predictions_df, *PROBABILITY_COLUMNS) == [pytest.approx([1 / 3] * 3)]
    assert rows(forecast_goals(holdout_df, CUTOFF_DATE, str(tmp_path / "goals"))) == [
        (1, 1, 2, 1.0, 1.0)
    ]


TEAM_PROFILES_SQL = """
    SELECT competition, season, team_id, avg(goals_for), avg(goals_against),
        count(*) FILTER (result = 'W') / count(*), count(*) FILTER (result = 'D') / count(*)
    FROM $played_sides WHERE home_score + away_score IS NOT NULL GROUP BY ALL HAVING count(*) >= 5
"""


def test_similar_seasons_match_brute_force_nearest_neighbours(spark, data_dir):
    profiles = rows(run_sql(data_dir, TEAM_PROFILES_SQL))
    team_ids = np.array([p[2] for p in profiles])
    vectors = np.array([p[3:] for p in profiles])
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    distances[team_ids[:, None] == team_ids] = np.inf
    actual = rows(queries.similar_team_seasons(spark, data_dir))
    assert [row[:4] for row in actual] == [
        (*p[:3], rank) for p in profiles for rank in range(1, 6)
    ]
    assert np.allclose([row[-1] for row in actual], np.sort(distances)[:, :5].ravel())


def compute_cluster_inertia(vectors, labels) -> float:
    return sum(
        vectors[labels == c].var(axis=0).sum() * (labels == c).sum()
        for c in set(labels)
    )


@pytest.mark.parametrize("tables", ["small_data_dir", "data_dir"])
def test_style_cluster_inertia_is_close_to_best_kmeans_restart(
    request, spark, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    actual = rows(queries.team_style_clusters(spark, data_dir, str(tmp_path)))
    vectors, labels = np.array([row[3:-1] for row in actual]), np.array(
        [row[-1] for row in actual]
    )
    assert np.allclose(
        vectors, [row[3:] for row in rows(run_sql(data_dir, TEAM_PROFILES_SQL))]
    )
    saved_centroids = rows(spark.read.parquet(str(tmp_path)), "cluster_id", *FEATURES)
    assert np.allclose(
        saved_centroids, [(c, *vectors[labels == c].mean(axis=0)) for c in range(5)]
    )

    vectors, rng, inertias = (
        (vectors - vectors.mean(0)) / vectors.std(0),
        np.random.default_rng(1),
        [],
    )
    for _ in range(200):
        centroids = rng.choice(vectors, 5, replace=False)
        for _ in range(25):
            assignments = np.linalg.norm(vectors[:, None] - centroids, axis=2).argmin(
                axis=1
            )
            centroids = np.array(
                [vectors[assignments == c].mean(axis=0) for c in set(assignments)]
            )
        inertias.append(compute_cluster_inertia(vectors, assignments))
    assert compute_cluster_inertia(vectors, labels) < 1.15 * min(inertias)


@pytest.mark.parametrize("distinct", [0, 2, 5, 6])
def test_few_distinct_profiles_produce_no_empty_clusters(spark, tmp_path, distinct):
    rates = [1.0, 1.001, 1.002, 3.0, 90.0, 5000.0][:distinct]
    profiles = [(rate, 1.0, 0.5, 0.0) for rate in rates + rates[:1] * 200]
    profiles_df = spark.createDataFrame(
        profiles, ", ".join(f"{name} double" for name in FEATURES)
    )
    assignments = set(
        rows(cluster_styles(profiles_df, str(tmp_path)), "scored_rate", "cluster_id")
    )
    assert len(assignments) == distinct
    assert {cluster_id for _, cluster_id in assignments} == set(range(min(distinct, 5)))
