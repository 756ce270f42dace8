"""Scoring statistics by scoreline, month and match half."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.analytics.appearances import LEAGUE_TEAM_KEY, played_sides, sum_exprs
from scorebook.functions.conditions import (
    has_half_time_score,
    has_result,
    has_valid_score,
    is_finished,
)
from scorebook.functions.results import POINTS_BY_RESULT
from scorebook.ingest.cleaning import with_match_month
from scorebook.operators.ranking import top_n_per_group
from scorebook.schemas import LEAGUE


def scorelines(matches: DataFrame) -> DataFrame:
    """Count matches per league and final score, with each score's share and frequency rank."""
    league_window = Window.partitionBy(*LEAGUE)
    return (
        matches.filter(is_finished() & has_valid_score())
        .groupBy(*LEAGUE, "home_score", "away_score")
        .agg(F.count("*").alias("matches"))
        .withColumn("share", F.col("matches") / F.sum("matches").over(league_window))
        .withColumn(
            "frequency_rank",
            F.rank().over(league_window.orderBy(F.desc("matches"))).cast("long"),
        )
    )


def calendar_rollup(matches: DataFrame) -> DataFrame:
    """Aggregate results and goals per competition and month, with subtotals and a grand total.

    The rollup runs over a monthly histogram of goals, which gives an exact median.
    """
    rollup_columns = ("competition", "year", "month")
    histogram = (
        with_match_month(matches.filter(is_finished()))
        .groupBy(*rollup_columns, "total_goals")
        .agg(
            F.count("*").alias("matches"),
            F.expr("count_if(home_result = 'WIN') AS home_wins"),
            F.expr("count_if(home_result = 'DRAW') AS draws"),
            F.expr("count_if(home_result = 'LOSS') AS away_wins"),
        )
    )
    goals = F.sum(F.col("total_goals") * F.col("matches"))
    scored_matches = F.sum(F.when(F.isnotnull("total_goals"), F.col("matches")))
    level = F.get(
        F.lit(["MONTH", "YEAR", "COMPETITION", "ALL"]), F.bit_count(F.grouping_id())
    )
    # Spark's rollup returns no rows for empty input, so add a row of zeros to ensure a grand total.
    count_columns = ("matches", "home_wins", "draws", "away_wins")
    zero_row = matches.sparkSession.range(1, numPartitions=1).select(
        *map(F.lit(0).alias, count_columns)
    )
    padded = histogram.unionByName(zero_row, allowMissingColumns=True)
    totals = padded.rollup(*rollup_columns).agg(
        *sum_exprs(*count_columns),
        goals.alias("goals"),
        (goals / scored_matches).alias("mean_goals"),
        F.percentile("total_goals", 0.5, F.col("matches")).alias("median_goals"),
        level.alias("level"),
    )
    return totals.filter("matches > 0 OR level = 'ALL'").select(
        "level", *totals.columns[:-1]
    )


def widest_margins(matches: DataFrame, count: int = 10) -> DataFrame:
    """Return each league's top ``count`` wins by margin, then most goals, then lowest match id."""
    wins = (
        matches.filter(is_finished() & has_valid_score())
        .withColumn("margin", F.expr("abs(home_score - away_score)"))
        .filter("margin > 0")
    )
    order_by = [F.desc("margin"), F.expr("home_score + away_score").desc(), "match_id"]
    output_columns = (
        "match_id",
        "home_team_name",
        "away_team_name",
        "home_score",
        "away_score",
        "margin",
    )
    return top_n_per_group(wins, LEAGUE, order_by, count).select(
        *LEAGUE, "place", *output_columns
    )


def half_time_swings(matches: DataFrame) -> DataFrame:
    """Compute each team's points recovered after trailing and dropped after leading at half time."""
    half_time_lead = F.expr("(home_score_ht - away_score_ht) * if(at_home, 1, -1)")
    led = half_time_lead > 0
    trailed = half_time_lead < 0
    won = F.col("result") == "WIN"
    points_dropped = POINTS_BY_RESULT["WIN"] - F.col("points")
    return (
        played_sides(matches.filter(has_half_time_score() & has_result()))
        .groupBy(*LEAGUE_TEAM_KEY)
        .agg(
            *sum_exprs("played"),
            F.count_if(led).alias("led"),
            F.count_if(trailed).alias("trailed"),
            F.count_if(trailed & won).alias("comeback_wins"),
            F.sum(F.when(trailed, F.col("points")).otherwise(0)).alias(
                "points_recovered"
            ),
            F.count_if(led & ~won).alias("leads_lost"),
            F.sum(F.when(led, points_dropped).otherwise(0)).alias("points_dropped"),
        )
    )
