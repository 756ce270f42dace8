"""Merge newly delivered envelopes into the stored table of current matches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorebook.ingest.cleaning import clean_entries
from scorebook.ingest.validation import accepted
from scorebook.marts.staging import STAGED_MATCHES_SCHEMA, stage_matches
from scorebook.session import DOCUMENT_READ_CONF, default_settings
from scorebook.sources.keyed_table import KeyedTable

MATCH_ID_PARTITIONING = ("match_id DIV 1024",)


def match_table(spark: SparkSession, path: str, schema: StructType) -> KeyedTable:
    """Return a table keyed by match ID. Nearby IDs, such as a season's, share a bucket."""
    return KeyedTable(spark, path, schema, ["match_id"], MATCH_ID_PARTITIONING)


def current_matches_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table at ``path`` that holds one staged row per match."""
    return match_table(spark, path, STAGED_MATCHES_SCHEMA)


def merge_envelopes(table: KeyedTable, envelopes: DataFrame) -> DataFrame:
    """Upsert the accepted envelopes; return all matches with the ``action`` taken on each.

    An entry replaces a stored match only if it was ingested strictly later, so stale and duplicate
    deliveries are ignored. Only affected buckets are read, and only changed matches are written.
    """
    incoming = clean_entries(accepted(envelopes))
    with default_settings(envelopes.sparkSession, DOCUMENT_READ_CONF):
        # Force a sort-merge join: IDs compress so well in Parquet that Spark would otherwise
        # broadcast millions of them.
        stored = table.read(near=incoming).hint("merge")
        stored_times = stored.selectExpr(
            "match_id", "true AS known", "ingested_at AS stored_at"
        )
        is_newer = F.coalesce(
            F.col("ingested_at") > F.col("stored_at"), F.isnotnull("ingested_at")
        )
        joined = stage_matches(incoming).join(stored_times, "match_id", "left")
        table.commit(joined.filter(F.isnull("known") | is_newer))
    action = F.when(F.isnull("known"), "INSERTED").otherwise("UPDATED").alias("action")
    upserted = table.last_upserts().join(stored_times, "match_id", "left")
    unchanged = table.last_kept().withColumn("action", F.lit("KEPT"))
    return unchanged.unionByName(upserted.select(*table.schema.names, action))
