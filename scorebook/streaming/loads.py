"""Streaming jobs that consume rows loaded into the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.marts.staging import filter_non_null_ids
from scorebook.plans.league_refresh import LeagueStore
from scorebook.sources.tables import list_execution_dates
from scorebook.storage import is_folder, read_if_present
from scorebook.streaming.runner import StreamingJob, StreamTarget


def start_league_tables(loaded: DataFrame, target: StreamTarget) -> StreamingJob:
    """Update league tables incrementally, retracting points for corrected or withdrawn results."""
    store = LeagueStore(loaded.sparkSession, target.root)
    query = target.each_batch(
        "tables", filter_non_null_ids(loaded), lambda batch_df, _: store.apply(batch_df)
    )
    return StreamingJob([query], store.tables.read)


def start_deduplication(loaded: DataFrame, target: StreamTarget) -> StreamingJob:
    """Deduplicate rows with a non-null match id and append them to the ``rows`` table.

    Duplicates can arrive arbitrarily late, so streaming state would have to retain every row
    forever. Instead, each micro-batch is anti-joined against the rows already stored for its
    execution dates, which also makes replays idempotent.
    """
    spark = loaded.sparkSession
    path = target.path("rows")
    valid_df = filter_non_null_ids(loaded).withColumn(
        "execution_month", F.substring("execution_date", 1, 7)
    )

    def append_new_rows(batch_df: DataFrame, _batch_id: int) -> None:
        new_df = batch_df.distinct()
        if is_folder(spark, path):
            dates = list_execution_dates(batch_df)
            existing_df = read_if_present(spark, path, valid_df.schema).filter(
                F.col("execution_month").isin(sorted({date[:7] for date in dates}))
                & F.col("execution_date").isin(dates)
            )
            join_conditions = [
                new_df[name].eqNullSafe(existing_df[name]) for name in valid_df.columns
            ]
            new_df = new_df.join(existing_df, join_conditions, "left_anti")
        sorted_df = new_df.sortWithinPartitions("execution_month", "execution_date")
        sorted_df.write.parquet(path, mode="append", partitionBy="execution_month")

    def read_output() -> DataFrame:
        return read_if_present(spark, path, valid_df.schema).select(*loaded.columns)

    return StreamingJob(
        [target.each_batch("rows", valid_df, append_new_rows)], read_output
    )
