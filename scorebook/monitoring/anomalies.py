"""Detect anomalous snapshots before they reach the marts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.analytics.appearances import sum_exprs
from scorebook.functions.conditions import has_score, is_finished
from scorebook.functions.times import hours_between, parse_ingestion_time, utc_date
from scorebook.history.snapshots import SNAPSHOT_KEY
from scorebook.operators.groups import with_group_aggregates
from scorebook.operators.sequences import lay_out
from scorebook.schemas import LEAGUE, STATUSES
from scorebook.storage import materialize

# Lower bound on each metric's spread, so that small deviations are not flagged in a competition
# whose snapshots never vary. "late" is in days and the other metrics are ratios.
MIN_SPREAD = {
    "partial": 0.03,
    "repeated": 0.03,
    "stale": 0.05,
    "regressed": 0.01,
    "malformed": 0.02,
    "late": 0.25,
}

# A result is due this many hours after kick-off, and counts as recent for this many days.
RESULT_DUE_HOURS = 24
RECENT_DAYS = 14

# Scales a median absolute deviation (MAD) to a standard deviation for normally distributed data.
_MAD_TO_SIGMA = 1.4826


def score_snapshots(raw_matches: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Return each snapshot's metrics, ``anomaly_score`` and, for anomalies, the main ``reason``.

    Each metric's baseline is its per-competition median and median absolute deviation, both of
    which are robust to outliers. The score is the largest robust z-score across the metrics,
    floored at 0.
    """
    snapshots = materialize(compute_snapshot_metrics(raw_matches))
    with_medians = _with_medians(
        snapshots, "usual", {name: F.col(name) for name in MIN_SPREAD}
    )
    deviations = {name: F.col(name) - F.col(f"usual_{name}") for name in MIN_SPREAD}
    with_mads = _with_medians(
        with_medians, "spread", {name: F.abs(dev) for name, dev in deviations.items()}
    )

    def score_metric(name: str) -> Column:
        # A single bad match is a large fraction of a small cup, but should not be an anomaly.
        one_match_ratio = 1 / F.col("recently_due" if name == "stale" else "expected")
        robust_stddev = _MAD_TO_SIGMA * F.col(f"spread_{name}")
        score = deviations[name] / F.greatest(
            robust_stddev, F.lit(MIN_SPREAD[name]), one_match_ratio
        )
        return F.struct(score.alias("score"), F.lit(name.upper()).alias("reason"))

    scored = with_mads.withColumn("worst", F.greatest(*map(score_metric, MIN_SPREAD)))
    is_anomaly = F.col("worst.score") > threshold
    return scored.select(
        *LEAGUE,
        F.col("seen_at").alias("snapshot_at"),
        "row_count",
        "matches",
        *MIN_SPREAD,
        F.greatest("worst.score", F.lit(0.0)).alias("anomaly_score"),
        is_anomaly.alias("is_anomaly"),
        F.when(is_anomaly, F.col("worst.reason")).alias("reason"),
    )


def compute_snapshot_metrics(raw_matches: DataFrame) -> DataFrame:
    """Compute data quality metrics per snapshot. All are near 0 for a healthy snapshot.

    - partial: fraction of matches missing relative to the season's median snapshot
    - repeated: fraction of rows that duplicate a match
    - stale: fraction of recently due matches that still have no result
    - regressed: drop in finished matches from the earlier peak, as a fraction of expected matches
    - malformed: fraction of rows missing an id, a known status or, if finished, a score
    - late: days between the execution date and ingestion
    """
    snapshots, timeline = lay_out(
        _aggregate_snapshot_counts(raw_matches), LEAGUE, ["seen_at"]
    )
    with_running_max = timeline.accumulate(snapshots, record=(F.max, F.col("finished")))
    baseline_exprs = {
        "expected": F.greatest(F.percentile_approx("matches", 0.5), F.lit(1))
    }
    counts = with_group_aggregates(
        materialize(with_running_max), LEAGUE, baseline_exprs
    )
    return counts.withColumn(
        "missing", F.expr("greatest(0, expected - matches)")
    ).selectExpr(
        *SNAPSHOT_KEY,
        "row_count",
        "matches",
        "expected",
        "recently_due",
        "missing / expected AS partial",
        "repeats / row_count AS repeated",
        "recently_overdue / recently_due AS stale",
        # Results whose matches are missing or overdue are already counted as partial or stale.
        "greatest(0, record - finished - missing - recently_overdue) / expected AS regressed",
        "flawed / row_count AS malformed",
        "late",
    )


def _aggregate_snapshot_counts(raw_matches: DataFrame) -> DataFrame:
    """Aggregate counts per match, then per ``due_day``, then per snapshot."""
    is_pending = F.col("status").isin("SCHEDULED", "TIMED", "IN_PLAY", "PAUSED")
    is_complete = F.isnotnull("match_id") & (has_score() | ~is_finished())
    is_valid = (is_complete & F.col("status").isin(*STATUSES)).eqNullSafe(True)
    is_due = hours_between("match_timestamp", "seen_at") > RESULT_DUE_HOURS
    daily_counts = (
        raw_matches.withColumn("seen_at", parse_ingestion_time())
        .groupBy(*SNAPSHOT_KEY, "match_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(~is_valid).alias("flawed"),
            F.bool_or(is_finished()).alias("finished"),
            F.bool_or(is_pending & is_due).alias("overdue"),
            F.max(F.when(is_due, utc_date("match_timestamp"))).alias("due_day"),
            F.min(F.to_date("execution_date")).alias("run_day"),
        )
        .groupBy(*SNAPSHOT_KEY, "due_day")
        .agg(
            *sum_exprs("row_count", "flawed"),
            F.count("match_id").alias("matches"),
            F.expr("sum(if(match_id IS NULL, 0, row_count - 1)) AS repeats"),
            F.count_if("finished").alias("finished"),
            F.count_if("overdue").alias("overdue"),
            F.min("run_day").alias("run_day"),
        )
    )
    last_due_day = F.max("due_day").over(Window.partitionBy(*SNAPSHOT_KEY))
    return (
        daily_counts.withColumn(
            "recent", F.datediff(last_due_day, "due_day") < RECENT_DAYS
        )
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            *sum_exprs("row_count", "flawed", "matches", "repeats", "finished"),
            F.expr("greatest(1, sum(if(recent, matches, 0))) AS recently_due"),
            F.expr("sum(if(recent, overdue, 0)) AS recently_overdue"),
            F.datediff(utc_date("seen_at"), F.min("run_day"))
            .cast("double")
            .alias("late"),
        )
    )


def _with_medians(df: DataFrame, prefix: str, exprs: dict[str, Column]) -> DataFrame:
    medians = {
        f"{prefix}_{name}": F.percentile_approx(exprs[name], 0.5) for name in exprs
    }
    return with_group_aggregates(df, ["competition"], medians)
