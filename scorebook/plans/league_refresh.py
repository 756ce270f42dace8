"""Refresh league tables incrementally by applying the deltas from each load."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorebook.analytics.appearances import (
    LEAGUE_TEAM_KEY,
    TOTAL_COLUMNS,
    sum_by_keys,
    played_sides,
    rank_league,
)
from scorebook.marts.staging import filter_non_null_ids, get_superseding_rows
from scorebook.operators.groups import semi_join, join_lookup
from scorebook.plans.upsert import MATCH_ID_PARTITIONING
from scorebook.schemas import BIGINT, INT, LEAGUE, RAW_MATCHES_SCHEMA, TEXT, record
from scorebook.sources.keyed_table import KeyedTable
from scorebook.storage import join_path, materialize, scratch_scope

STANDINGS_SCHEMA = record(
    competition=TEXT,
    season=INT,
    team_id=BIGINT,
    played=BIGINT,
    points=BIGINT,
    goal_difference=BIGINT,
    position=BIGINT,
)
LISTING_SCHEMA = record(match_id=BIGINT, competition=TEXT, season=INT)

# Large enough that leagues rarely share a bucket until there are thousands of them.
LEAGUE_BUCKETS = 4096


class LeagueStore:
    """Stores league ``tables`` and the latest rows of the ``matches`` they are aggregated from.

    When a match's latest row changes, the old row's contribution is subtracted and the new row's
    is added. Only leagues whose totals change are re-ranked and rewritten.

    Both are bucketed by league, so a load touches only the affected leagues' files. A match can
    move between leagues, so ``listings`` indexes every league it has ever appeared in.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        def make_bucketed_table(
            name: str, schema: StructType, keys: Sequence[str]
        ) -> KeyedTable:
            return KeyedTable(
                spark, join_path(root, name), schema, keys, LEAGUE, LEAGUE_BUCKETS
            )

        self.tables = make_bucketed_table("tables", STANDINGS_SCHEMA, LEAGUE_TEAM_KEY)
        self.matches = make_bucketed_table(
            "matches", RAW_MATCHES_SCHEMA, LISTING_SCHEMA.names
        )
        listings_path = join_path(root, "listings")
        self.listings = KeyedTable(
            spark,
            listings_path,
            LISTING_SCHEMA,
            LISTING_SCHEMA.names,
            MATCH_ID_PARTITIONING,
        )

    def apply(self, raw_matches: DataFrame) -> None:
        """Merge load table rows, which may arrive in any order. Reapplying rows is a no-op."""
        with scratch_scope():
            self._count_last_changes()
            incoming_keys = materialize(
                filter_non_null_ids(raw_matches)
                .select(*LISTING_SCHEMA.names)
                .distinct()
            )
            stored_keys = _read_stored_matches(
                self.listings.read(near=incoming_keys), incoming_keys
            )
            current = _read_stored_matches(
                self.matches.read(near=stored_keys), stored_keys
            )
            self.listings.commit(incoming_keys.subtract(stored_keys))

            new_rows = materialize(get_superseding_rows(current, raw_matches))
            superseded = current.join(new_rows, "match_id", "left_semi")
            deletes = join_lookup(
                superseded, new_rows, LISTING_SCHEMA.names, "left_anti"
            )
            upserts = new_rows.withColumn("deleted", F.lit(False))
            self.matches.commit(
                upserts.unionByName(deletes.withColumn("deleted", F.lit(True)))
            )
            self._count_last_changes()

    def _count_last_changes(self) -> None:
        """Sync ``tables`` to the ``matches`` version, even after a crash between their commits."""
        version = self.matches.last_version()
        if self.tables.last_version() == version:
            return
        new_rows = self.matches.last_upserts()
        old_rows = self.matches.last_replaced()
        deltas = materialize(
            _merge_team_totals(
                _compute_standings_deltas(new_rows, 1),
                _compute_standings_deltas(old_rows, -1),
            ).filter("played != 0 OR points != 0 OR goal_difference != 0")
        )
        standings = semi_join(self.tables.read(near=deltas), deltas, LEAGUE).drop(
            "position"
        )
        totals = _merge_team_totals(standings, deltas).withColumn(
            "deleted", F.col("played") == 0
        )
        self.tables.commit(rank_league(totals, [*LEAGUE, "deleted"]), version)


def diff_standings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the teams whose matches played, points or position differ between two snapshots."""
    compared_columns = ("played", "points", "position")
    states = ("before", "after")

    def pack_standings(standings: DataFrame, state: str) -> DataFrame:
        return standings.select(
            *LEAGUE_TEAM_KEY, F.struct(*compared_columns).alias(state)
        )

    exprs = (
        f"{state}.{name} AS {name}_{state}"
        for name in compared_columns
        for state in states
    )
    return (
        pack_standings(before, "before")
        .join(pack_standings(after, "after"), list(LEAGUE_TEAM_KEY), "full")
        .filter(~F.col("before").eqNullSafe(F.col("after")))
        .selectExpr(*LEAGUE_TEAM_KEY, *exprs)
    )


def _read_stored_matches(stored: DataFrame, match_keys: DataFrame) -> DataFrame:
    """Materialize the stored rows for the given match IDs so their buckets are read only once."""
    return materialize(stored.join(match_keys, "match_id", "left_semi"))


def _compute_standings_deltas(matches: DataFrame, sign: int) -> DataFrame:
    signed_totals = ((F.col(name) * sign).alias(name) for name in TOTAL_COLUMNS)
    return played_sides(matches).select(*LEAGUE_TEAM_KEY, *signed_totals)


def _merge_team_totals(left: DataFrame, right: DataFrame) -> DataFrame:
    return sum_by_keys(left.unionByName(right), LEAGUE_TEAM_KEY)
