"""Snapshot diffs and point-in-time league tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from scorebook.analytics.appearances import (
    LEAGUE_TEAM_KEY,
    sum_by_keys,
    played_sides,
    rank_league,
)
from scorebook.functions.conditions import is_finished
from scorebook.functions.times import parse_ingestion_time, utc_midnight
from scorebook.history.versions import STATE_COLUMNS, transform_versions
from scorebook.marts.staging import filter_non_null_ids, deduplicate_matches
from scorebook.operators.sequences import Timeline, lay_out
from scorebook.schemas import LEAGUE
from scorebook.storage import materialize

# The columns that identify one snapshot.
SNAPSHOT_KEY = (*LEAGUE, "seen_at")


def build_change_feed(raw_matches_df: DataFrame) -> DataFrame:
    """Return the matches added, changed or removed in each snapshot relative to the previous one.

    Uses lag/lead over each match's versions instead of a snapshot self-join, which distributes a
    large snapshot across all tasks. A match is added if it is absent from its league's previous
    snapshot, and removed if it is absent from the next.
    """
    versions_df = transform_versions(
        raw_matches_df,
        lambda df, timeline: timeline.look_around(df, 1, _adjacent_version_columns),
        within=LEAGUE,
    )
    snapshots_df, league_timeline = _build_snapshot_timeline(raw_matches_df)
    snapshots_df = materialize(
        league_timeline.look_around(snapshots_df, 1, _adjacent_snapshot_columns)
    )

    def build_change(
        change_type: str, condition: Column, snapshot_col: str, previous_col: str
    ) -> Column:
        changed_fields = (
            F.col("differing")
            if change_type == "CHANGED"
            else F.lit(None).cast("string")
        )
        record = F.struct(
            F.col(snapshot_col).alias("snapshot_at"),
            "match_id",
            F.col(previous_col).alias("previous_at"),
            F.lit(change_type).alias("change_type"),
            changed_fields.alias("changed_fields"),
        )
        return F.when(condition, record)

    in_previous = F.col("listed_before").eqNullSafe(F.col("snapshot_before"))
    in_next = F.col("listed_after").eqNullSafe(F.col("snapshot_after"))
    changes = F.array(
        build_change("ADDED", ~in_previous, "seen_at", "snapshot_before"),
        build_change(
            "CHANGED",
            in_previous & (F.col("differing") != ""),
            "seen_at",
            "snapshot_before",
        ),
        build_change("REMOVED", ~in_next, "snapshot_after", "seen_at"),
    )
    return (
        versions_df.join(snapshots_df, list(SNAPSHOT_KEY))
        .select(*LEAGUE, F.inline(changes))
        .dropna(subset=["snapshot_at", "previous_at"])
    )


def _adjacent_version_columns(window: WindowSpec) -> dict[str, Column]:
    changed_fields = (
        F.when(~F.col(name).eqNullSafe(F.lag(name).over(window)), name)
        for name in sorted(STATE_COLUMNS)
    )
    return {
        "listed_before": F.lag("seen_at").over(window),
        "listed_after": F.lead("seen_at").over(window),
        "differing": F.concat_ws(",", *changed_fields),
    }


def _adjacent_snapshot_columns(window: WindowSpec) -> dict[str, Column]:
    return {
        "snapshot_before": F.lag("seen_at").over(window),
        "snapshot_after": F.lead("seen_at").over(window),
    }


def _build_snapshot_timeline(raw_matches_df: DataFrame) -> tuple[DataFrame, Timeline]:
    snapshot_keys_df = filter_non_null_ids(raw_matches_df).select(
        *LEAGUE, parse_ingestion_time().alias("seen_at")
    )
    return lay_out(snapshot_keys_df.distinct(), LEAGUE, ["seen_at"])


def vanished_matches(raw_matches_df: DataFrame) -> DataFrame:
    """Find matches that are missing from their league's latest snapshot.

    The provider deletes a match by omitting it. Staging cannot detect this and retains the last
    row indefinitely; ``still_counted`` flags rows that still count as results in the league tables.
    A match missing from only one snapshot may have been omitted by accident.
    """
    snapshots_df, timeline = _build_snapshot_timeline(raw_matches_df)
    ranked_df = timeline.reversed().accumulate(snapshots_df, age=(F.sum, F.lit(1)))
    superseded_df = materialize(ranked_df.filter("age > 1"))
    return (
        deduplicate_matches(raw_matches_df)
        .withColumn("seen_at", parse_ingestion_time())
        .join(superseded_df, list(SNAPSHOT_KEY))
        .select(
            "match_id",
            *LEAGUE,
            "status",
            F.col("seen_at").alias("last_seen_at"),
            (F.col("age") - 1).alias("missed_snapshots"),
            is_finished().eqNullSafe(True).alias("still_counted"),
        )
    )


def league_tables_as_of(
    raw_matches_df: DataFrame, as_of_dates: Sequence[str]
) -> DataFrame:
    """Build point-in-time league tables as of 00:00 UTC on each of ``as_of_dates``.

    To avoid replicating every input row for each date, rows are first deduplicated within their
    ingestion interval. The latest version stays valid until one in a later interval supersedes it.
    """
    cutoffs = [utc_midnight(day) for day in sorted(set(as_of_dates))]
    known_from = F.coalesce(
        *(F.when(F.col("seen_at") <= cutoff, cutoff) for cutoff in cutoffs)
    )
    ingested_df = raw_matches_df.withColumn("seen_at", parse_ingestion_time()).filter(
        F.col("seen_at") <= cutoffs[-1]
    )
    latest_df = deduplicate_matches(
        ingested_df.withColumn("known_from", known_from), within=["known_from"]
    )

    replaced_at = F.lead("known_from").over(
        Window.partitionBy("match_id").orderBy("known_from")
    )
    as_of_df = (
        latest_df.withColumn("replaced_at", replaced_at)
        .withColumn("as_of", F.explode(F.array(*cutoffs)))
        .filter("as_of >= known_from AND (replaced_at IS NULL OR as_of < replaced_at)")
    )
    return rank_league(
        sum_by_keys(played_sides(as_of_df), ["as_of", *LEAGUE_TEAM_KEY]),
        ["as_of", *LEAGUE],
    )
