"""Elo ratings with monthly rating periods."""

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.analytics.appearances import sum_exprs
from scorebook.functions.conditions import is_dated_result
from scorebook.functions.results import result_to_rating_score
from scorebook.functions.times import utc_date
from scorebook.schemas import BIGINT, DATE, DOUBLE, record
from scorebook.storage import empty_table, materialize, materialize_with_metrics

# State per team and month: the match count, the month-end rating relative to the initial rating
# (gained), and the next month in which the team plays (resumes).
_RATING_STATE_SCHEMA = record(
    team_id=BIGINT, month_start=DATE, matches=BIGINT, gained=DOUBLE, resumes=DATE
)


def monthly_elo(
    matches: DataFrame,
    start: float = 1500,
    stake: float = 20,
    home_advantage: float = 60,
) -> DataFrame:
    """Compute each team's Elo rating at the end of every month in which it played.

    ``start`` is the initial rating and ``stake`` is the K-factor. All matches in a month use the
    ratings from the start of that month, so there is one parallel iteration per month regardless
    of the match count. Each team's state is passed directly to its next active month, so an
    iteration processes only the teams that play in it.
    """
    month_start = F.trunc(utc_date("match_timestamp"), "month").alias("month_start")
    results, result_metrics = materialize_with_metrics(
        matches.filter(is_dated_result())
        .select(month_start, "home_team_id", "away_team_id", "home_result")
        .hint("rebalance", "month_start"),
        "month_start",
        months=F.collect_set(F.col("month_start").cast("string")),
    )
    rating_diff = (
        F.zeroifnull("away_gained") - F.zeroifnull("home_gained") - home_advantage
    )
    home_delta = stake * (
        result_to_rating_score(F.col("home_result"))
        - 1 / (1 + F.pow(10, rating_diff / 400))
    )

    schedule = materialize(_build_monthly_schedule(results))
    empty_state = empty_table(matches.sparkSession, _RATING_STATE_SCHEMA)
    monthly_states = [empty_state]
    pending_by_month = defaultdict(list)
    for month in sorted(result_metrics["months"]):
        in_month = F.col("month_start") == month
        previous_state = reduce(
            DataFrame.unionByName, pending_by_month.pop(month, []), empty_state
        )
        new_state, state_metrics = materialize_with_metrics(
            _update_monthly_ratings(
                previous_state,
                results.filter(in_month),
                schedule.filter(in_month),
                home_delta,
            ),
            next_months=F.collect_set(F.col("resumes").cast("string")),
        )
        for next_month in state_metrics["next_months"]:
            pending_by_month[next_month].append(
                new_state.filter(F.col("resumes") == next_month)
            )
        monthly_states.append(new_state)
    rating = (start + F.col("gained")).alias("rating")
    history = reduce(DataFrame.unionByName, monthly_states)
    return history.select("team_id", "month_start", "matches", rating)


def _build_monthly_schedule(results: DataFrame) -> DataFrame:
    """Pair each of a team's active months with its next one. Sorting enables data skipping."""
    team_id = F.explode(F.array("home_team_id", "away_team_id")).alias("team_id")
    next_month = F.lead("month_start").over(
        Window.partitionBy("team_id").orderBy("month_start")
    )
    team_months = results.select(team_id, "month_start").distinct()
    return team_months.withColumn("resumes", next_month).sortWithinPartitions(
        "month_start"
    )


def _update_monthly_ratings(
    previous_state: DataFrame,
    results: DataFrame,
    schedule: DataFrame,
    home_delta: Column,
) -> DataFrame:
    """Apply one month's results and return the updated rating state of the teams that played."""
    for side in ("home", "away"):
        side_ratings = previous_state.selectExpr(
            f"team_id AS {side}_team_id", f"gained AS {side}_gained"
        )
        results = results.join(side_ratings, f"{side}_team_id", "left")
    deltas = results.withColumn("gain", home_delta).selectExpr(
        "stack(2, home_team_id, 1L, gain, away_team_id, 1L, -gain) AS (team_id, matches, gained)"
    )
    baseline = previous_state.selectExpr("team_id", "0L AS matches", "gained")
    combined = deltas.unionByName(baseline).unionByName(
        schedule, allowMissingColumns=True
    )
    month_aggs = (F.max(name).alias(name) for name in ("month_start", "resumes"))
    return combined.groupBy("team_id").agg(*sum_exprs("matches", "gained"), *month_aggs)
