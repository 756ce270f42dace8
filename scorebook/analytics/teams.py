"""Statistics over each team's chronological match history, across competitions and seasons."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from scorebook.analytics.appearances import played_sides, explode_team_appearances
from scorebook.functions.conditions import has_kickoff, has_two_teams, is_dated_result
from scorebook.functions.times import MICROS_PER_DAY, seconds_between
from scorebook.operators.sequences import Timeline, lay_out

# The results that extend each kind of streak.
STREAK_KINDS = {
    "WINNING": ("WIN",),
    "UNBEATEN": ("WIN", "DRAW"),
    "LOSING": ("LOSS",),
    "WINLESS": ("DRAW", "LOSS"),
}

# Statuses of matches that started, or will start, at their scheduled time.
CALENDAR_STATUSES = ("FINISHED", "IN_PLAY", "PAUSED", "TIMED", "SCHEDULED")


def build_team_timeline(
    matches: DataFrame, *columns: str
) -> tuple[DataFrame, Timeline]:
    """Return team appearances with ``columns``, and a per-team timeline ordered by kick-off."""
    order_by = ["match_timestamp", "match_id"]
    return lay_out(
        explode_team_appearances(matches).select("team_id", *order_by, *columns),
        ["team_id"],
        order_by,
    )


def recent_form(matches: DataFrame, length: int = 5) -> DataFrame:
    """Compute rolling results (oldest first), points and goals over a team's last ``length`` matches."""
    sum_columns = ("points", "goals_for", "goals_against")

    def build_form_exprs(window: WindowSpec) -> dict[str, Column]:
        rolling_window = window.rowsBetween(1 - length, 0)
        return {
            "form": F.concat_ws(
                "", F.collect_list(F.substring("result", 1, 1)).over(rolling_window)
            ),
            **{
                f"form_{name}": F.sum(name).over(rolling_window) for name in sum_columns
            },
        }

    appearances, timeline = build_team_timeline(
        matches.filter(is_dated_result()), "result", *sum_columns
    )
    return timeline.look_around(appearances, length - 1, build_form_exprs).select(
        "team_id",
        "match_id",
        "match_timestamp",
        "form",
        *(f"form_{name}" for name in sum_columns),
    )


def streaks(matches: DataFrame) -> DataFrame:
    """Return each team's longest and current streak of each kind, preferring the earliest on ties.

    Uses gaps-and-islands grouping: the running count of streak-breaking results is the streak id.
    """
    break_conditions = {
        kind: ~F.col("result").isin(*results) for kind, results in STREAK_KINDS.items()
    }
    appearances, timeline = build_team_timeline(
        matches.filter(is_dated_result()), "result"
    )
    with_streak_ids = timeline.accumulate(
        appearances,
        **{
            kind: (F.sum, is_break.cast("long"))
            for kind, is_break in break_conditions.items()
        },
    )
    streak_structs = (
        F.struct(
            F.lit(kind).alias("kind"),
            F.col(kind).alias("run"),
            F.when(~is_break, F.col("match_timestamp")).alias("kickoff"),
        )
        for kind, is_break in break_conditions.items()
    )
    all_streaks = (
        with_streak_ids.select("team_id", F.inline(F.array(*streak_structs)))
        .groupBy("team_id", "kind", "run")
        .agg(
            F.count("kickoff").alias("longest"),
            F.min("kickoff").alias("started_at"),
            F.max("kickoff").alias("ended_at"),
        )
    )
    longest_and_earliest = F.struct("longest", -F.col("run"))
    longest_streak = F.max_by(
        F.struct("longest", "started_at", "ended_at"), longest_and_earliest
    )
    return (
        all_streaks.groupBy("team_id", "kind")
        .agg(
            longest_streak.alias("best"),
            F.max_by("longest", "run").alias("current_length"),
        )
        .select("team_id", "kind", "best.*", "current_length")
        .filter("longest > 0")
    )


def congestion(matches: DataFrame) -> DataFrame:
    """Compute each team's pre-match rest time, rest advantage and trailing 14-day match count."""
    fixtures = matches.filter(
        F.col("status").isin(*CALENDAR_STATUSES) & has_kickoff() & has_two_teams()
    )
    appearances, timeline = build_team_timeline(fixtures)
    with_rest = timeline.with_previous(appearances, ["match_timestamp"]).withColumn(
        "rest_seconds", seconds_between("previous.match_timestamp", "match_timestamp")
    )
    with_counts = timeline.trailing_count(
        with_rest, "match_timestamp", 14 * MICROS_PER_DAY, "matches_last_14_days"
    )
    match_window = Window.partitionBy("match_id").orderBy("team_id")
    opponent_rest = F.coalesce(
        F.lag("rest_seconds").over(match_window),
        F.lead("rest_seconds").over(match_window),
    )
    return with_counts.select(
        "team_id",
        "match_id",
        "rest_seconds",
        "matches_last_14_days",
        (F.col("rest_seconds") - opponent_rest).alias("rest_advantage_seconds"),
    )


def pair_records(matches: DataFrame) -> DataFrame:
    """Aggregate head-to-head results per pair of teams, where ``team_a`` has the lower id."""
    return (
        played_sides(matches)
        .filter("team_id < opponent_id")
        .groupBy(F.col("team_id").alias("team_a"), F.col("opponent_id").alias("team_b"))
        .agg(
            F.count("*").alias("meetings"),
            F.expr("count_if(result = 'WIN') AS wins_a"),
            F.expr("count_if(result = 'DRAW') AS draws"),
            F.expr("count_if(result = 'LOSS') AS wins_b"),
            F.sum("goals_for").alias("goals_a"),
            F.sum("goals_against").alias("goals_b"),
            F.max(F.struct("match_timestamp", "match_id"))["match_id"].alias(
                "last_match_id"
            ),
        )
    )
