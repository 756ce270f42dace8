"""Streaming jobs that consume the provider's API responses.

Spark's session windows and stream-stream outer joins emit only after the watermark passes, which
would drop late responses and delay the most recent ones. These jobs merge each micro-batch into
their output tables instead.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.functions.conditions import is_success
from scorebook.functions.times import MICROS_PER_MINUTE, time_bucket
from scorebook.operators.groups import semi_join
from scorebook.operators.sequences import lay_out
from scorebook.schemas import BIGINT, DELIVERY_KEY, TEXT, TIMESTAMP, record
from scorebook.sources.keyed_table import KeyedTable
from scorebook.storage import materialize
from scorebook.streaming.runner import StreamingJob, StreamTarget

# One initial request plus three retries.
LAST_ATTEMPT = 4

# Enough buckets that most dates avoid hash collisions over several years of data.
DATE_BUCKETS = 4096

RECOVERIES_SCHEMA = record(
    response_id=BIGINT,
    competition=TEXT,
    execution_date=TEXT,
    failed_at=TIMESTAMP,
    recovery_id=BIGINT,
    recovered_at=TIMESTAMP,
)


def start_outage_tracking(
    responses: DataFrame, target: StreamTarget, minutes: int = 15
) -> StreamingJob:
    """Sessionize each competition's failures less than ``minutes`` apart into ``outages``."""
    failures_df = responses.filter(~is_success()).selectExpr(
        "competition",
        "fetched_at AS started_at",
        "fetched_at AS ended_at",
        "1L AS failures",
        "bigint(http_status IS NULL) AS timeouts",
        "bigint(http_status <=> 429) AS rate_limited",
        f"attempt >= {LAST_ATTEMPT} AS retries_exhausted",
    )
    key_cols = ["competition", "started_at"]
    spark = responses.sparkSession
    table = KeyedTable(
        spark, target.path("outages"), failures_df.schema, key_cols, ["competition"]
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Failures in the same gap-sized time bucket belong to one outage, so pre-aggregate them
        # before the shuffle. The window function then sees at most a few rows per hour.
        bucket = time_bucket("started_at", minutes * MICROS_PER_MINUTE)
        bursts_df = materialize(_aggregate_outages(batch_df.withColumn("part", bucket)))
        existing_df = semi_join(
            table.read(before=batch_id, near=bursts_df), bursts_df, ["competition"]
        )
        merged_df = materialize(
            _sessionize_outages(
                existing_df.unionByName(bursts_df), minutes * MICROS_PER_MINUTE
            )
        )
        deletes_df = existing_df.join(merged_df, key_cols, "left_anti").withColumn(
            "deleted", F.lit(True)
        )
        upserts_df = merged_df.subtract(existing_df).withColumn("deleted", F.lit(False))
        table.commit(upserts_df.unionByName(deletes_df), batch_id)

    return StreamingJob(
        [target.each_batch("outages", failures_df, merge_batch)], table.read
    )


def _sessionize_outages(intervals_df: DataFrame, gap_micros: int) -> DataFrame:
    window = Window.partitionBy("competition").orderBy("started_at", "ended_at")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        F.unix_micros("started_at") - F.unix_micros(prev_max_end) >= gap_micros
    )
    flagged_df = intervals_df.withColumn("apart", is_new_session)
    return _aggregate_outages(
        flagged_df.withColumn("part", F.count_if("apart").over(window))
    )


def _aggregate_outages(intervals_df: DataFrame) -> DataFrame:
    return (
        intervals_df.groupBy("competition", "part")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(
                F.sum(name).alias(name)
                for name in ("failures", "timeouts", "rate_limited")
            ),
            F.bool_or("retries_exhausted").alias("retries_exhausted"),
        )
        .drop("part")
    )


def start_recovery_tracking(
    responses: DataFrame, target: StreamTarget, minutes: int = 20
) -> StreamingJob:
    """Upsert each failure and the next success within ``minutes``, if any, into ``recoveries``.

    All responses are stored in ``attempts`` without their bodies. Each micro-batch recomputes the
    recoveries for its competitions and dates, so late-arriving successes are still matched.
    """
    spark = responses.sparkSession
    succeeded = is_success().alias("succeeded")
    attempts_df = responses.select(
        "response_id", *DELIVERY_KEY, "fetched_at", succeeded
    )
    attempts_table, recoveries_table = (
        KeyedTable(
            spark,
            target.path(name),
            schema,
            ["response_id"],
            ["execution_date"],
            DATE_BUCKETS,
        )
        for name, schema in (
            ("attempts", attempts_df.schema),
            ("recoveries", RECOVERIES_SCHEMA),
        )
    )

    def upsert_recoveries(batch_df: DataFrame, batch_id: int) -> None:
        attempts_table.commit(batch_df, batch_id)
        upserted_df = attempts_table.last_upserts()
        affected_df = semi_join(
            attempts_table.read(near=upserted_df), upserted_df, DELIVERY_KEY
        )
        recoveries_table.commit(
            _find_recoveries(affected_df, minutes * MICROS_PER_MINUTE), batch_id
        )

    query = target.each_batch("recoveries", attempts_df, upsert_recoveries)
    return StreamingJob([query], lambda: recoveries_table.read().drop("execution_date"))


def _find_recoveries(attempts_df: DataFrame, max_delay_micros: int) -> DataFrame:
    """Find each failure's next success with a reverse running minimum, avoiding join fan-out."""
    # On timestamp ties, failures sort after successes, so a recovery must be strictly later.
    order_cols = ["fetched_at", "failed", "response_id"]
    runs_df, timeline = lay_out(
        attempts_df.withColumn("failed", ~F.col("succeeded")), DELIVERY_KEY, order_cols
    )
    success = F.when(F.col("succeeded"), F.struct("fetched_at", "response_id"))
    with_next_success_df = timeline.reversed().accumulate(
        runs_df, next=(F.min, success)
    )

    def null_if_delay_exceeded(column: str) -> Column:
        delay_micros = F.unix_micros("next.fetched_at") - F.unix_micros("fetched_at")
        return F.when(delay_micros <= max_delay_micros, F.col(column))

    return with_next_success_df.filter("failed").select(
        "response_id",
        *DELIVERY_KEY,
        F.col("fetched_at").alias("failed_at"),
        null_if_delay_exceeded("next.response_id").alias("recovery_id"),
        null_if_delay_exceeded("next.fetched_at").alias("recovered_at"),
    )
