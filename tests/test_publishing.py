"""Tests for audited publishing and window reingestion: decisions, crash recovery and idempotency."""

import pytest

from scorebook.plans.audited_marts import AuditedMarts
from scorebook.plans.clean_files import clean_files
from scorebook.plans.reingest import reingest_window
from scorebook.plans.upsert import match_table
from scorebook.schemas import RAW_MATCHES_SCHEMA
from scorebook.sources import keyed_table
from tests.builders import EARLIER, day, frame, match, response
from tests.compare import rows
from tests.stops import stop_at_call


def test_league_is_published_atomically_unless_any_data_test_regresses(spark, tmp_path):
    initial_records = [
        match(match_id, *team_ids, competition=competition, ingested_at=EARLIER)
        for competition in ("GOOD", "BAD")
        for match_id, team_ids in enumerate([(1, 2), (2, 1), (3, None), (4, None)])
    ]
    updates = [
        match(1, 2, 1, None, competition="GOOD", status="CANCELLED"),
        *(match(match_id, 3, 4, competition="BAD") for match_id in (2, 3)),
        match(4, competition="BAD", status="AWARDED"),
    ]
    marts = AuditedMarts(spark, str(tmp_path))

    def read_published():
        return rows(marts.facts(), "competition", "match_id"), rows(
            marts.teams(), "competition"
        )

    marts.publish(frame(spark, initial_records), hold_back=False)
    before = read_published()
    with stop_at_call(keyed_table, "create_marker"):
        marts.publish(frame(spark, initial_records + updates))
    assert read_published() == before

    decisions_df = marts.publish(frame(spark, initial_records + updates))
    assert rows(decisions_df) == [
        ("BAD", 2025, "HELD", 2, 1),
        ("GOOD", 2025, "PUBLISHED", 2, 2),
    ]
    assert read_published() == (
        [fact for fact in before[0] if fact != ("GOOD", 1)],
        [("BAD",)] * 2,
    )
    assert set(rows(spark.read.parquet(str(tmp_path / "held")), "competition")) == {
        ("BAD",)
    }
    assert spark.read.parquet(str(tmp_path / "test_results")).count() == 20


@pytest.fixture
def stored(spark, tmp_path):
    table = match_table(spark, str(tmp_path / "matches"), RAW_MATCHES_SCHEMA)
    kickoff_days = {1: 0, 2: 1, 3: 2, 4: 9, 5: 9, 6: 0}
    newer_timestamp = "2027-01-01T00:00:00"
    records = [
        match(match_id, kickoff=day(offset), ingested_at=newer_timestamp)
        for match_id, offset in kickoff_days.items()
    ]
    table.commit(frame(spark, [*records, match(7, competition="CUP")]))
    return table


def test_reingest_replaces_window_with_current_provider_data(spark, stored, tmp_path):
    kickoff_days = {1: 20, 4: 1, 5: 9, 8: 2}
    provider_records = [
        match(match_id, score=(5, 5), kickoff=day(offset))
        for match_id, offset in kickoff_days.items()
    ]
    responses = [
        response(1, [*provider_records, match(6, score=(5, 5))], date_to="2025-08-17"),
        response(2, [match(None)]),
        response(3, [match(9)], competition="CUP"),
    ]
    raw_path = str(tmp_path / "raw")
    rejected_path = str(tmp_path / "rejected")

    def run_reingest():
        responses_df = frame(spark, responses, "api_responses")
        return reingest_window(
            responses_df,
            stored,
            raw_path,
            rejected_path,
            "PL",
            "2025-08-16",
            "2025-08-18",
        )

    with stop_at_call(keyed_table, "create_marker"):
        run_reingest()
    assert rows(run_reingest(), "match_id", "action", "home_score") == [
        (1, "REPLACED", 5),
        (2, "REMOVED", None),
        (3, "KEPT", 1),
        (4, "REPLACED", 5),
        (6, "REPLACED", 5),
        (8, "ADDED", 5),
    ]
    run_reingest()
    assert stored.last_upserts().isEmpty()
    scores = dict(rows(stored.read(), "match_id", "home_score"))
    assert scores == {1: 5, 3: 1, 4: 5, 5: 1, 6: 5, 7: 1, 8: 5}
    assert rows(spark.read.parquet(rejected_path), "reason") == [("NULL_ID",)]
    assert clean_files(spark, raw_path, str(tmp_path / "cleaned")).count() == 5
