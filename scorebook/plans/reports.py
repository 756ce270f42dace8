"""Publish multiple reports from a single pass over the load table.

Deduplicating to the latest row per match is far more expensive than any report built on it, so
the result is materialized once and each report reads only the columns it needs.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.analytics import cups, leagues, outlook, scoring, teams
from scorebook.ingest.cleaning import with_season
from scorebook.marts.staging import deduplicate_matches
from scorebook.parallelism import run_concurrently
from scorebook.quality import audits
from scorebook.sources.warehouse import LOAD_TABLE, TableName, Warehouse
from scorebook.storage import materialize, scratch_scope

# Maps each report's mart table name to the function that builds it from the current matches.
REPORTS = {
    "league_tables": leagues.league_tables,
    "division_tables": leagues.division_tables,
    "home_away_splits": leagues.venue_tables,
    "standings_by_matchday": leagues.matchday_tables,
    "head_to_head_table": leagues.head_to_head_tables,
    "season_over_season": leagues.season_comparisons,
    "cup_runs": cups.cup_runs,
    "title_race": outlook.position_bounds,
    "remaining_schedule_strength": outlook.schedule_strength,
    "team_form": teams.recent_form,
    "team_streaks": teams.streaks,
    "fixture_congestion": teams.congestion,
    "head_to_head_records": teams.pair_records,
    "half_time_swings": scoring.half_time_swings,
    "scoreline_distribution": scoring.scorelines,
    "goals_calendar_rollup": scoring.calendar_rollup,
    "biggest_wins": scoring.widest_margins,
    "score_consistency_audit": audits.score_contradictions,
    "fixture_completeness": audits.incomplete_fixtures,
    "duplicate_fixtures": audits.doubled_fixtures,
}


def publish_reports(warehouse: Warehouse, names: Sequence[str] = ()) -> DataFrame:
    """Replace the named reports (by default, all) and return their row counts."""
    builders = {name: REPORTS[name] for name in names or REPORTS}

    def publish(name: str, matches: DataFrame) -> DataFrame:
        report = warehouse.replace_table(
            TableName("mart", name), builders[name](matches)
        )
        return report.select(
            F.lit(name).alias("report"), F.count("*").alias("row_count")
        )

    with scratch_scope():
        current = materialize(
            with_season(deduplicate_matches(warehouse.table(LOAD_TABLE)))
        )
        counts = run_concurrently(
            warehouse.spark, [partial(publish, name, current) for name in builders]
        )
    return reduce(DataFrame.unionByName, counts)
