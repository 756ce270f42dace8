"""Match version history and change detection between consecutive versions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from scorebook.functions.conditions import has_kickoff, is_finished
from scorebook.functions.results import invert_result, points_for_result
from scorebook.functions.times import parse_ingestion_time, seconds_between, utc_date
from scorebook.marts.staging import filter_non_null_ids, get_latest_per_key
from scorebook.operators.groups import broadcast_if_small
from scorebook.operators.sequences import Timeline, find_hot_keys, lay_out
from scorebook.schemas import LEAGUE
from scorebook.storage import materialize_with_metrics

# Tracked columns: a change in any of them starts a new match state.
STATE_COLUMNS = (
    "status",
    "match_timestamp",
    "home_team_id",
    "away_team_id",
    "home_score",
    "away_score",
    "winner",
)


def transform_versions(
    raw_matches_df: DataFrame,
    transform: Callable[[DataFrame, Timeline], DataFrame],
    within: Sequence[str] = (),
) -> DataFrame:
    """Apply ``transform`` to the versions (one row per match and ``seen_at``) and their timeline.

    Nearly every input row is a distinct version, so each shuffle moves almost the whole table. The
    transform therefore reuses a single shuffle by match id. Hot keys are handled separately: they
    are deduplicated before the shuffle, and any that remain skewed are split into slices.
    """
    timestamped_df = filter_non_null_ids(raw_matches_df).withColumn(
        "seen_at", parse_ingestion_time()
    )
    partition_cols = ["match_id", *within]
    order_cols = ["seen_at"]

    def deduplicate_versions(df: DataFrame) -> DataFrame:
        latest_df = get_latest_per_key(df, ["match_id", *within, "seen_at"])
        return latest_df.select(
            "match_id", "seen_at", *LEAGUE, *STATE_COLUMNS, "home_result"
        )

    def transform_in_one_shuffle(df: DataFrame) -> DataFrame:
        return transform(
            deduplicate_versions(df.repartition("match_id")),
            Timeline(partition_cols, order_cols),
        )

    hot_keys_df, metrics = materialize_with_metrics(
        find_hot_keys(timestamped_df, ["match_id"]), ids=F.count("*")
    )
    if not metrics["ids"]:
        return transform_in_one_shuffle(timestamped_df)
    hot_keys_df = broadcast_if_small(hot_keys_df, metrics["ids"])
    skewed_layout = lay_out(
        deduplicate_versions(timestamped_df.join(hot_keys_df, "match_id", "left_semi")),
        partition_cols,
        order_cols,
    )
    non_skewed_df = transform_in_one_shuffle(
        timestamped_df.join(hot_keys_df, "match_id", "left_anti")
    )
    return non_skewed_df.unionByName(
        transform(*skewed_layout).select(*non_skewed_df.columns)
    )


def with_previous_version(
    raw_matches_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each version with a ``previous`` struct holding the prior version's ``columns``."""
    return transform_versions(
        raw_matches_df, lambda df, timeline: timeline.with_previous(df, columns)
    )


def build_state_periods(raw_matches_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 validity periods per match; reverting to a past state starts a new period."""
    return transform_versions(raw_matches_df, _aggregate_periods)


def _aggregate_periods(versions: DataFrame, timeline: Timeline) -> DataFrame:
    state = F.struct(*STATE_COLUMNS)

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "is_new": ~F.lag(state).over(window).eqNullSafe(state),
            "next_at": F.lead("seen_at").over(window),
        }

    flagged_df = timeline.look_around(versions, 1, build_window_columns)
    numbered_df = timeline.accumulate(
        flagged_df, period_no=(F.sum, F.col("is_new").cast("long"))
    )
    is_current = F.bool_or(F.isnull("next_at"))
    period_no = F.col("period_no").cast("int").alias("period_no")
    return numbered_df.groupBy("match_id", period_no, *STATE_COLUMNS).agg(
        F.min("seen_at").alias("valid_from"),
        F.when(~is_current, F.max("next_at")).alias("valid_to"),
        is_current.alias("is_current"),
        F.count("*").alias("sightings"),
    )


def result_corrections(raw_matches_df: DataFrame) -> DataFrame:
    """Find versions that corrected or withdrew a finished result, with each team's points delta."""
    outcome_cols = ("status", "home_score", "away_score", "home_result")
    changed_df = with_previous_version(raw_matches_df, outcome_cols).filter(
        (F.col("previous.status") == "FINISHED")
        & (F.col("previous") != F.struct(*outcome_cols))
    )
    new_result = F.when(is_finished(), F.col("home_result"))
    old_result = F.col("previous.home_result")

    def points_delta(current: Column, previous: Column) -> Column:
        return F.zeroifnull(points_for_result(current)) - F.zeroifnull(
            points_for_result(previous)
        )

    return changed_df.select(
        "match_id",
        F.col("seen_at").alias("changed_at"),
        F.when(is_finished(), "CORRECTED").otherwise("WITHDRAWN").alias("kind"),
        F.col("status").alias("new_status"),
        F.col("previous.home_score").alias("old_home_score"),
        F.col("previous.away_score").alias("old_away_score"),
        F.col("home_score").alias("new_home_score"),
        F.col("away_score").alias("new_away_score"),
        points_delta(new_result, old_result).alias("home_points_change"),
        points_delta(invert_result(new_result), invert_result(old_result)).alias(
            "away_points_change"
        ),
    )


def status_transitions(raw_matches_df: DataFrame) -> DataFrame:
    """Count match status transitions per competition, treating null as a distinct status."""
    from_status_window = Window.partitionBy("competition", "from_status")
    return (
        with_previous_version(raw_matches_df, ["status"])
        .filter("previous IS NOT NULL AND previous.status IS DISTINCT FROM status")
        .withColumns(
            {"from_status": F.col("previous.status"), "to_status": F.col("status")}
        )
        .groupBy("competition", "from_status", "to_status")
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("match_id").alias("matches"),
        )
        .withColumn(
            "share",
            F.col("transitions") / F.sum("transitions").over(from_status_window),
        )
    )


def find_rescheduled_matches(raw_matches_df: DataFrame) -> DataFrame:
    """Find matches whose kick-off ever changed, flagging those now in a different month partition."""

    def with_previous_kickoff(versions: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.with_previous(
            versions.filter(has_kickoff()), ["match_timestamp"]
        )

    reschedules_df = transform_versions(raw_matches_df, with_previous_kickoff).filter(
        "previous.match_timestamp != match_timestamp"
    )
    first_col = "first_kickoff"
    last_col = "last_kickoff"
    changed_month = F.trunc(utc_date(first_col), "month") != F.trunc(
        utc_date(last_col), "month"
    )
    return (
        reschedules_df.groupBy("match_id")
        .agg(
            F.count("*").alias("moves"),
            F.min_by("previous.match_timestamp", "seen_at").alias(first_col),
            F.max_by("match_timestamp", "seen_at").alias(last_col),
            F.max("seen_at").alias("last_moved_at"),
        )
        .select(
            "match_id",
            "moves",
            first_col,
            last_col,
            seconds_between(first_col, last_col).alias("shift_seconds"),
            "last_moved_at",
            changed_month.alias("changed_month"),
        )
    )
