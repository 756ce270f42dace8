"""Tests for compaction, upserts and league refreshes: idempotency, recovery and rewrite scope."""

import re

import pytest

from scorebook.analytics.leagues import league_tables
from scorebook.marts.staging import deduplicate_matches, stage_matches
from scorebook.operators import groups
from scorebook.plans import compaction
from scorebook.plans.compaction import compact_reruns
from scorebook.plans.league_refresh import STANDINGS_SCHEMA, LeagueStore
from scorebook.plans.upsert import current_matches_table, merge_envelopes
from scorebook.schemas import RAW_MATCHES_SCHEMA
from scorebook.sources import keyed_table
from scorebook.sources.tables import read_table, table_path
from tests.builders import EARLIER, data_files, envelope, frame, match
from tests.compare import assert_tables_equal, rows
from tests.stops import stop_at_call


def test_compaction_preserves_staging_output_and_is_idempotent(
    spark, messy_dir, tmp_path
):
    first_path = str(tmp_path / "once")
    second_path = str(tmp_path / "twice")
    for _ in range(2):
        compact_reruns(spark, table_path(messy_dir, "raw_matches"), first_path)
    assert (
        compact_reruns(spark, first_path, second_path)
        .filter("rows_after != rows_before")
        .isEmpty()
    )
    compacted_df, recompacted_df = (
        spark.read.schema(RAW_MATCHES_SCHEMA).parquet(path)
        for path in (first_path, second_path)
    )
    assert_tables_equal(recompacted_df, compacted_df)
    original_df = read_table(spark, messy_dir, "raw_matches")
    assert_tables_equal(stage_matches(compacted_df), stage_matches(original_df))


def test_compaction_splits_large_date_partitions_and_handles_hash_collisions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(compaction, "SLICE_ROWS", 2)
    # Spark's hash skips nulls, so these two distinct rows collide.
    colliding_rows = [match(1, home_score_ht=None), match(1, away_score_ht=None)]
    rows_with_duplicates = [
        match(key, competition="CUP") for key in (2, 2, 2, 3, 4, None, None)
    ]
    frame(spark, colliding_rows + rows_with_duplicates).write.parquet(
        input_path := str(tmp_path / "loaded")
    )
    report_df = compact_reruns(spark, input_path, str(tmp_path / "compacted")).drop(
        "execution_date"
    )
    assert rows(report_df) == [("CUP", 1, 7, 2, 2, 0, 3), ("PL", 1, 2, 0, 0, 1, 1)]


@pytest.mark.parametrize("few_rows, broadcasts", [(2, ["LeftAnti"]), (1, [])])
def test_merge_broadcasts_only_changed_keys_within_threshold(
    spark, tmp_path, capsys, monkeypatch, few_rows, broadcasts
):
    monkeypatch.setattr(groups, "BROADCAST_ROWS", few_rows)
    table = current_matches_table(spark, str(tmp_path))
    existing_matches = [
        match(key, ingested_at=EARLIER, stage=str(key**9)) for key in range(1, 1000)
    ]
    table.commit(stage_matches(frame(spark, existing_matches)))
    envelopes_df = frame(spark, [envelope(1, [match(0), match(1)])], "match_envelopes")
    merged_df = merge_envelopes(table, envelopes_df)
    merged_df.explain()
    assert (
        re.findall(r"BroadcastHashJoin.*(Left\w+), Build", capsys.readouterr().out)
        == broadcasts
    )
    unchanged_rows = [(key, "KEPT") for key in range(2, 1000)]
    assert rows(merged_df, "match_id", "action") == [
        (0, "INSERTED"),
        (1, "UPDATED"),
        *unchanged_rows,
    ]


def test_merge_is_atomic_and_idempotent(spark, tmp_path):
    table = current_matches_table(spark, str(tmp_path))
    table.commit(
        stage_matches(frame(spark, [match(1, ingested_at=EARLIER), match(2), match(3)]))
    )
    envelopes = [
        envelope(1, [match(1, score=None), match(2, score=(9, 9)), match(4)]),
        envelope(2, [match(5), None]),
    ]
    envelopes_df = frame(spark, envelopes, "match_envelopes")

    with stop_at_call(keyed_table, "create_marker"):
        merge_envelopes(table, envelopes_df)
    assert rows(table.read(), "match_id", "home_score") == [(1, 1), (2, 1), (3, 1)]

    merged_df = merge_envelopes(table, envelopes_df)
    expected = [
        (1, None, "UPDATED"),
        (2, 1, "KEPT"),
        (3, 1, "KEPT"),
        (4, 1, "INSERTED"),
    ]
    assert rows(merged_df, "match_id", "home_score", "action") == expected
    rerun_df = merge_envelopes(table, envelopes_df)
    assert set(rows(rerun_df, "action")) == {("KEPT",)}
    assert_tables_equal(rerun_df.drop("action"), merged_df.drop("action"))


def test_refresh_rewrites_only_affected_leagues_and_equals_full_rebuild(
    spark, tmp_path
):
    leagues = {
        1: "CORRECTED",
        2: "ANNULLED",
        3: "REPEATED",
        4: "UNMENTIONED",
        5: "LEFT",
    }
    initial_matches = [
        match(key, competition=name, ingested_at=EARLIER)
        for key, name in leagues.items()
    ]
    updates = [
        match(1, score=(0, 2), competition="CORRECTED"),
        match(2, status="CANCELLED", competition="ANNULLED"),
        match(3, competition="REPEATED"),
        match(5, competition="JOINED"),
    ]
    store = LeagueStore(spark, str(tmp_path))
    store.apply(frame(spark, initial_matches))
    store.apply(frame(spark, updates))
    assert set(rows(store.tables.last_upserts(), "competition")) == {
        ("CORRECTED",),
        ("JOINED",),
    }
    rebuilt_df = league_tables(
        deduplicate_matches(frame(spark, initial_matches + updates))
    ).select(*STANDINGS_SCHEMA.names)
    assert_tables_equal(store.tables.read(), rebuilt_df)

    store.apply(frame(spark, updates))
    assert store.tables.last_upserts().isEmpty()
    assert_tables_equal(store.tables.read(), rebuilt_df)


def test_next_refresh_recovers_from_failure_between_commits(spark, tmp_path):
    store = LeagueStore(spark, str(tmp_path))
    for commit_number in (2, 3):
        with stop_at_call(keyed_table, "create_marker", commit_number):
            store.apply(frame(spark, [match(1)]))
    store.apply(frame(spark, [match(2)]))
    assert rows(store.tables.read(), "team_id", "played", "points") == [
        (1, 2, 6),
        (2, 2, 0),
    ]


def test_single_league_refresh_does_not_read_or_write_other_leagues(
    spark, tmp_path, capsys
):
    store = LeagueStore(spark, str(tmp_path))

    def list_league_files():
        return {
            name for name in data_files(tmp_path) if not name.startswith("listings")
        }

    store.apply(
        frame(spark, [match(key, competition=f"C{key % 3}") for key in range(1, 7)])
    )
    initial_files = list_league_files()
    for goals in range(1, 5):
        batch_df = frame(
            spark,
            [match(0, score=(goals, 0), ingested_at=f"2026-02-0{goals}T06:00:00")],
        )
        store.apply(batch_df)
    assert (
        initial_files < list_league_files()
        and len(list_league_files()) <= len(initial_files) + 6
    )

    standings_df = store.tables.read(near=batch_df)
    assert rows(standings_df, "competition", "goal_difference") == [
        ("PL", -4),
        ("PL", 4),
    ]
    assert rows(store.matches.read(near=batch_df), "match_id") == [(0,)]
    standings_df.explain("formatted")
    assert re.search(r"PartitionFilters: \[.*bucket", capsys.readouterr().out)
