"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from scorebook.analytics.queries import biggest_wins
from scorebook.catalogue import discover_queries
from scorebook.history import queries as history
from scorebook.history import versions
from scorebook.ingest.queries import batch_validation_gate, match_date_window
from scorebook.ingest.validation import parse_and_validate_texts, rejected
from scorebook.marts import staging
from scorebook.marts.queries import current_matches, league_rank
from scorebook.monitoring.queries import feed_freshness
from scorebook.operators import groups, least_squares, sequences
from scorebook.operators.groups import (
    semi_join,
    filter_group_max,
    with_group_aggregates,
)
from scorebook.operators.neighbours import nearest_neighbours
from scorebook.operators.ranking import rank_descending
from scorebook.plans.audited_marts import AuditedMarts
from scorebook.quality.data_tests import failing_records
from scorebook.sources.tables import read_table
from scorebook.specs import spec_sql
from scorebook.storage import materialize
from tests.builders import frame, match, small_league, with_shuffle_partitions
from tests.compare import assert_tables_equal, rows, run_sql


@pytest.fixture
def plan_of(spark, small_data_dir, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")

    def explain(query) -> str:
        query(session, small_data_dir).explain()
        return capsys.readouterr().out

    return explain


def test_deduplication_drops_old_versions_before_single_shuffle(plan_of):
    plan = plan_of(current_matches)
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
    assert "PushedFilters: [IsNotNull(match_id)]" in plan


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit \[competition.* 10, Partial", plan_of(biggest_wins)
    )


def test_rank_window_runs_on_preaggregated_counts(plan_of):
    assert re.search(
        r"Window.*\n.*Sort.*\n.*Exchange.*\n.*Aggregate.*count", plan_of(league_rank)
    )


def test_solver_iteration_does_not_shuffle_edges(spark, monkeypatch, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    original_with_image = least_squares._with_image

    def explain_step(*args):
        step_df = original_with_image(*args)
        step_df.explain()
        return step_df

    monkeypatch.setattr(least_squares, "_with_image", explain_step)
    observations_df = session.range(1, 4).selectExpr(
        "0L AS node", "id AS other", "1D AS difference"
    )
    least_squares.fit_differences(observations_df, [], ridge=1, tolerance=1e-3)
    last_plan = capsys.readouterr().out.split("== Physical Plan ==")[-1]
    edge_subplan = re.search(
        r"(?s)SortMergeJoin \[node#\d+L, slice.*?InMemoryTableScan", last_plan
    )
    assert "Exchange" not in edge_subplan.group()


def test_batch_validation_prunes_nested_schema_to_match_ids(plan_of):
    assert "data:struct<matches:array<struct<id:bigint>>>" in plan_of(
        batch_validation_gate
    )


def test_competition_filter_is_pushed_down(plan_of):
    assert "EqualTo(competition,PL)" in plan_of(match_date_window)


def test_feed_monitoring_prunes_body_column(plan_of):
    assert "body" not in plan_of(feed_freshness)


def test_filtering_on_validation_result_does_not_reparse_json(plan_of):
    plan = plan_of(
        lambda *args: rejected(
            parse_and_validate_texts(read_table(*args, "match_files"))
        )
    )
    parse_nodes = [node for node in plan.splitlines() if "from_json" in node]
    (unconditional_parse,) = (
        node for node in parse_nodes if not re.search(r"THEN.*from_json", node)
    )
    assert unconditional_parse.count("from_json") == 1


@pytest.mark.parametrize("name", ["result_corrections", "fixture_reschedules"])
def test_versions_are_shuffled_once_without_hot_keys(plan_of, name):
    assert plan_of(getattr(history, name)).count("Exchange") == 1


def test_state_periods_reuse_version_shuffle(plan_of):
    plan = plan_of(
        lambda *args: versions.build_state_periods(read_table(*args, "raw_matches"))
    )
    assert plan.count("Exchange") == 1


def test_only_hot_keys_are_materialized_and_sliced(spark, monkeypatch):
    sliced_match_ids = []

    def spy_lay_out(hot_df, *args):
        sliced_match_ids.extend(rows(hot_df, "match_id"))
        return sequences.lay_out(hot_df, *args)

    monkeypatch.setattr(sequences, "HOT_KEY_ROWS", 2)
    monkeypatch.setattr(versions, "lay_out", spy_lay_out)
    hot_records = [
        match(1, ingested_at=f"2026-01-0{day}T06:00:00") for day in range(1, 6)
    ]
    skewed_df, baseline_df = (
        versions.with_previous_version(frame(spark, records), ["status"])
        for records in (hot_records + small_league(), small_league())
    )
    assert sliced_match_ids == [(1,)] * 5
    assert_tables_equal(
        skewed_df.filter("match_id != 1").drop("previous"), baseline_df.drop("previous")
    )
    assert skewed_df.columns == baseline_df.columns


@pytest.mark.parametrize("name, scans", [("feed_freshness", 1), ("daily_run_gaps", 0)])
def test_feed_monitoring_reads_bounds_from_materialized_aggregates(
    plan_of, name, scans
):
    assert plan_of(discover_queries()[name]).count("api_responses.parquet") == scans


def test_hll_sketches_are_merged_in_groups_before_single_partition_merge(plan_of):
    plan = plan_of(discover_queries()["approx_column_profile"])
    assert re.search(
        r"(?s)SinglePartition.*partial_hll_union_agg.*hashpartitioning\(_group", plan
    )


def test_data_tests_share_one_scan_per_model_and_one_shuffle(spark, capsys):
    df = materialize(
        frame(spark, []).selectExpr("*", "1L AS team_id", "1L AS total_points")
    )
    failing_records(
        dict.fromkeys(["stg_matches", "fct_matches", "dim_teams"], df)
    ).explain()
    plan = capsys.readouterr().out
    assert (plan.count("FileScan"), plan.count("Exchange")) == (3, 1)


@pytest.fixture
def written(spark, small_data_dir, monkeypatch):
    """Return a function that runs a query and captures the DataFrames it writes to Parquet."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **options):
        written_dfs.append(writer._df)
        original_write(writer, *args, **options)

    def run_query(name):
        monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
        discover_queries()[name](spark, small_data_dir)
        return written_dfs

    return run_query


@pytest.mark.parametrize("name", ["standings_by_matchday", "team_pagerank"])
def test_fan_out_join_is_salted(written, capsys, name):
    written(name)[-1].explain()
    assert re.search(r"Join \[.*\b(block|part)#", capsys.readouterr().out)


def test_compaction_deduplicates_and_writes_with_one_shuffle(written, capsys):
    written("rerun_compaction")[-1].explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert sum("home_team_name" in columns for columns in shuffle_inputs) == 1


SORT_AFTER_REBALANCE_PATTERN = (
    r"Limit.*Partial\n.*Sort.*\n(.*Project.*\n)*.*Exchange.*REBALANCE"
)


def test_league_table_as_of_rebalances_large_input_before_sort(
    written, capsys, monkeypatch
):
    monkeypatch.setattr(staging, "SORTED_AS_READ_BYTES", 0)
    written("league_table_as_of")[0].explain()
    assert re.search(SORT_AFTER_REBALANCE_PATTERN, capsys.readouterr().out)


@pytest.mark.parametrize("name", ["current_matches", "league_table_as_of"])
def test_rebalancing_input_preserves_results(spark, messy_dir, monkeypatch, name):
    monkeypatch.setattr(staging, "SORTED_AS_READ_BYTES", 0)
    assert_tables_equal(
        discover_queries()[name](spark, messy_dir), run_sql(messy_dir, spec_sql(name))
    )


def test_deduplication_splits_skewed_partition_before_sort(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    skewed_df = session.range(0, 60_000, numPartitions=8).selectExpr(
        "1L AS match_id", "'2026-01-05T06:00:00' AS ingested_at", "id AS matchday"
    )
    deduplicated_df = staging.deduplicate_matches(skewed_df)
    assert rows(deduplicated_df, "matchday") == [(0,)]
    deduplicated_df.explain()
    assert re.search(r"AQEShuffleRead.*skewed", capsys.readouterr().out)


def test_candidate_leagues_are_selected_without_shuffle(
    spark, small_data_dir, monkeypatch, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(
        AuditedMarts, "publish", lambda _, raw_df, hold_back=True: raw_df
    )
    monkeypatch.setattr(
        AuditedMarts, "describe", lambda _, leagues, candidates: candidates
    )
    discover_queries()["audited_mart_publish"](session, small_data_dir).explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "name",
    [
        "similar_team_seasons",
        "away_points",
        "away_stats",
        "biggest_wins",
        "build_marts",
        "club_succession_linking",
        "club_table",
        "connected_team_groups",
        "cup_runs",
        "current_matches",
        "dim_teams",
        "division_tables",
        "fct_matches",
        "league_tables",
        "match_upsert",
        "materialize_table",
    ],
)
def test_input_is_rebalanced_before_deduplication(plan_of, capsys, monkeypatch, name):
    original_write = DataFrameWriter.parquet

    def write_until_deduplication(writer, *args, **options):
        writer._df.explain()
        if "_recency" in (plan := capsys.readouterr().out):
            raise InterruptedError(plan)
        original_write(writer, *args, **options)

    monkeypatch.setattr(staging, "SORTED_AS_READ_BYTES", 0)
    monkeypatch.setattr(DataFrameWriter, "parquet", write_until_deduplication)
    try:
        plan = plan_of(discover_queries()[name])
    except InterruptedError as exc:
        plan = str(exc)
    assert re.search(SORT_AFTER_REBALANCE_PATTERN, plan)


def test_neighbour_search_never_broadcasts_probes(spark, capsys, monkeypatch):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **options):
        writer._df.explain()
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    points_df = spark.range(6).selectExpr("id", "id * id AS x", "0 AS y")
    neighbours_df = nearest_neighbours(points_df, ["id"], "id", ["x", "y"], 1)
    plans = capsys.readouterr().out
    assert "Join [cell_" in plans and "Broadcast" not in plans
    pairs = rows(neighbours_df.selectExpr("point.id", "other.id AS other"))
    assert pairs == [(0, 1), (1, 0), (2, 1), (3, 2), (4, 3), (5, 4)]


def test_elo_iteration_materializes_only_teams_that_played(written):
    step_dfs = [df for df in written("elo_ratings") if "gained" in df.columns]
    assert step_dfs[-1].filter("matches = 0").isEmpty()


JOIN_BACK_OPERATORS = {
    "totals": lambda df: with_group_aggregates(df, ["key"], {"size": F.count("*")}),
    "greatest": lambda df: filter_group_max(df, ["key"], F.col("score")),
    "groups": lambda df: semi_join(df, df.filter("id < 9000"), ["key"]),
    "ranks": lambda df: rank_descending(df, ["key"], ["score"]),
}


@pytest.mark.parametrize("operator", JOIN_BACK_OPERATORS)
def test_hot_key_uses_skew_join_when_broadcast_is_disabled(
    spark, capsys, monkeypatch, operator
):
    monkeypatch.setattr(groups, "BROADCAST_ROWS", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    skewed_df = session.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key", "id % 2 AS score"
    )
    result_df = JOIN_BACK_OPERATORS[operator](skewed_df)
    result_df.toArrow()
    result_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize(
    "name",
    [
        "match_history",
        "result_corrections",
        "status_transitions",
        "fixture_reschedules",
        "snapshot_change_feed",
        "vanished_matches",
        "team_form",
        "team_streaks",
        "fixture_congestion",
        "standings_reconciliation",
        "standings_at_kickoff",
        "stream_retry_recovery",
    ],
)
def test_hot_key_slicing_preserves_results(spark, messy_dir, monkeypatch, name):
    monkeypatch.setattr(sequences, "HOT_KEY_ROWS", 2)
    result_df = discover_queries()[name](with_shuffle_partitions(spark, 23), messy_dir)
    assert_tables_equal(result_df, run_sql(messy_dir, spec_sql(name)))
