"""Tests for approximate metrics against exact results, and for detection of injected anomalies."""

from itertools import groupby

import pytest

from scorebook.monitoring import queries
from scorebook.monitoring.anomalies import score_snapshots
from scorebook.monitoring.profiles import (
    profile_columns,
    daily_summaries,
    roll_up_summaries,
)
from scorebook.schemas import RAW_MATCHES_SCHEMA
from tests.builders import day, frame, match
from tests.compare import rows, run_sql

PARAMETRIZE_DATASETS = pytest.mark.parametrize("tables", ["data_dir", "messy_dir"])


def about(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


@PARAMETRIZE_DATASETS
def test_column_profile_approximates_exact_counts(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    exact_sql = " UNION ALL ".join(
        f"SELECT '{name}', count(*), count(*) - count({name}), count(DISTINCT {name}) "
        "FROM raw_matches"
        for name in RAW_MATCHES_SCHEMA.names
    )
    expected = [(*row[:3], about(row[3])) for row in rows(run_sql(data_dir, exact_sql))]
    assert rows(queries.approx_column_profile(spark, data_dir)) == expected


@PARAMETRIZE_DATASETS
def test_rollup_counts_distinct_ids_per_period(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    exact_sql = """
        SELECT level, period, count(*) // 2, count(DISTINCT match_id), count(DISTINCT team_id)
        FROM (SELECT *, unnest([home_team_id, away_team_id]) AS team_id FROM raw_matches), LATERAL (
            VALUES ('DAY', execution_date), ('MONTH', execution_date[:7]), ('ALL', 'ALL')
        ) AS periods (level, period)
        GROUP BY ALL
    """
    expected = [
        (*row[:3], *map(about, row[3:])) for row in rows(run_sql(data_dir, exact_sql))
    ]
    assert rows(queries.approx_distinct_rollup(spark, data_dir)) == expected


def test_distinct_counts_exclude_nulls_and_include_empty_strings(spark):
    raw_df = frame(spark, [match(None, None, None, stage="")] * 2)
    distinct_counts = dict(
        rows(profile_columns(raw_df), "column_name", "distinct_estimate")
    )
    assert (distinct_counts["match_id"], distinct_counts["stage"]) == (0, 1)
    assert {row[2:] for row in rows(roll_up_summaries(daily_summaries(raw_df)))} == {
        (2, 0, 0)
    }


@PARAMETRIZE_DATASETS
def test_delay_quantiles_are_observed_values_within_rank_tolerance(
    request, spark, tables
):
    data_dir = request.getfixturevalue(tables)
    exact_sql = """
        SELECT DISTINCT ON (match_id)
            competition, (epoch_us(seen_at) - epoch_us(match_timestamp)) / 3600000000
        FROM $match_rows WHERE status = 'FINISHED' AND match_timestamp IS NOT NULL
        ORDER BY seen_at, match_timestamp, competition
    """
    grouped = groupby(rows(run_sql(data_dir, exact_sql)), key=lambda row: row[0])
    exact_delays = {
        competition: [delay for _, delay in group] for competition, group in grouped
    }
    actual = rows(queries.approx_result_delay(spark, data_dir))
    assert [row[0] for row in actual] == list(exact_delays)
    for competition, match_count, *quantiles, max_delay in actual:
        delays = exact_delays[competition]
        assert (match_count, max_delay, quantiles) == (
            len(delays),
            delays[-1],
            sorted(quantiles),
        )
        for prob, estimate in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [rank for rank, delay in enumerate(delays, 1) if delay == estimate]
            assert (
                min(abs(rank - prob * match_count) for rank in ranks)
                <= 0.01 * match_count + 1
            )


def build_season_snapshot(
    snapshot_day: int, state_of: int | None = None, **overrides
) -> list[dict]:
    """Build the provider's snapshot of a season with one match per day, as of a given day."""
    common_fields = {"ingested_at": day(snapshot_day).isoformat(), **overrides}
    as_of = snapshot_day if state_of is None else state_of
    return [
        match(n, 1, 2, (1, 0) if n < as_of else None, day(n), **common_fields)
        for n in range(80)
    ]


def test_flags_only_injected_anomalies_with_expected_reasons(spark):
    anomalies = {
        20: ("PARTIAL", build_season_snapshot(20)[40:]),
        28: ("REPEATED", build_season_snapshot(28) * 2),
        40: ("STALE", build_season_snapshot(40, state_of=25)),
        48: (
            "LATE",
            build_season_snapshot(48, execution_date=day(45).date().isoformat()),
        ),
        56: ("MALFORMED", build_season_snapshot(56, home_score=None)),
        64: ("REGRESSED", build_season_snapshot(64, status="CANCELLED")),
    }
    records = []
    for offset in range(0, 80, 4):
        records += (
            anomalies[offset][1]
            if offset in anomalies
            else build_season_snapshot(offset)
        )
        # A competition that always loads two days late matches its own baseline, so is not flagged.
        due_date = day(offset - 2).date().isoformat()
        records += build_season_snapshot(
            offset, competition="SLOW", execution_date=due_date
        )
    scores_df = score_snapshots(
        frame(spark, [*records, match(None, competition="ONCE")])
    )

    assert scores_df.count() == 41
    flagged = rows(
        scores_df.filter("is_anomaly"), "competition", "snapshot_at", "reason"
    )
    assert flagged == [
        ("PL", day(offset), reason) for offset, (reason, _) in anomalies.items()
    ]


def test_staleness_flags_week_without_results_in_large_season_but_not_stuck_fixtures(
    spark,
):
    records = []
    for offset in range(30, 80, 8):
        common_fields = {"ingested_at": day(offset).isoformat()}
        records += build_season_snapshot(
            offset, state_of=offset - 7 if offset == 62 else offset
        )
        records += [match(1000 + i, **common_fields) for i in range(600)]
        records += [match(2000 + i, score=None, **common_fields) for i in range(offset)]
    flagged_df = score_snapshots(frame(spark, records)).filter("is_anomaly")
    assert rows(flagged_df, "snapshot_at", "reason") == [(day(62), "STALE")]
