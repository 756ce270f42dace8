"""Staging: deduplicate raw matches to the latest version of each.

Every load contains a full season, so each match has many rows. The latest is chosen by
``ingested_at``, parsed as a timestamp. Ties are broken on all columns, so the result does not
depend on row order, partitioning or task retries. The logic is written in SQL because a persistent
view needs the query text, and the DataFrame functions reuse the same expressions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from scorebook.functions.times import ingestion_time_sql
from scorebook.schemas import RAW_MATCHES_SCHEMA, TIMESTAMP
from scorebook.storage import is_input_within_size

# Loads are highly repetitive, so their rows take about 20x more space in a sort than in Parquet.
# Only inputs up to this total file size are sorted in the scan tasks, without rebalancing first.
SORTED_AS_READ_BYTES = 8 * 2**20

# Keep adjacent ids in the same partition to improve shuffle compression.
_ID_BLOCK = "match_id DIV 1024 AS _block"

STAGED_COLUMNS = (
    "match_id",
    "home_team_id",
    "away_team_id",
    "match_timestamp",
    "matchday",
    "status",
    "stage",
    "home_team_name",
    "home_team_short",
    "away_team_name",
    "away_team_short",
    "home_score",
    "away_score",
    "home_score_ht",
    "away_score_ht",
    "total_goals",
    "winner",
    "home_result",
    "ingested_at",
    "execution_date",
)
STAGED_MATCHES_SCHEMA = StructType(
    [
        (
            StructField(name, TIMESTAMP)
            if name == "ingested_at"
            else RAW_MATCHES_SCHEMA[name]
        )
        for name in STAGED_COLUMNS
    ]
)


def filter_non_null_ids(raw_matches: DataFrame) -> DataFrame:
    """Drop rows with a null match id, since they do not represent a match."""
    return raw_matches.filter("match_id IS NOT NULL")


def deduplicate_matches(
    raw_matches: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return the latest full row for each combination of match id and ``within`` columns.

    Large inputs are first rebalanced by id, so each task sorts a partition of Spark's advisory size
    rather than an entire decompressed file split. Each partition emits one row per match, so a
    heavily duplicated match does not cause task skew.
    """
    if not is_input_within_size(raw_matches, SORTED_AS_READ_BYTES):
        with_block_id = filter_non_null_ids(raw_matches).selectExpr("*", _ID_BLOCK)
        raw_matches = with_block_id.hint("rebalance", "_block").drop("_block")
    return get_latest_per_key(raw_matches, ["match_id", *within])


def get_latest_per_key(raw_matches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest full row per key.

    No shuffle is needed if the input is already partitioned by a subset of ``keys``.
    """
    recency_rank = F.expr(_recency_rank_sql(raw_matches.columns, keys))
    return (
        filter_non_null_ids(raw_matches)
        .withColumn("_recency", recency_rank)
        .filter("_recency = 1")
        .drop("_recency")
    )


def get_superseding_rows(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming rows that become their match's latest when merged with ``current``."""
    existing = current.join(
        incoming.select("match_id").distinct(), "match_id", "left_semi"
    )
    # The flag is the last tiebreaker, so a duplicate of the current row does not supersede it.
    candidates = existing.withColumn("_new", F.lit(False)).unionByName(
        incoming.withColumn("_new", F.lit(True))
    )
    return deduplicate_matches(candidates).filter("_new").drop("_new")


def recency_key(columns: Sequence[str]) -> Column:
    """Build a struct key from ``columns`` that sorts a match's latest row first, for streaming."""
    time_desc = f"nvl(-unix_micros({ingestion_time_sql()}), {2**63 - 1})"
    nulls_last = (
        f"{column} IS NULL, {column}" for column in _tiebreaker_columns(columns)
    )
    return F.expr(f"struct({time_desc}, {', '.join(nulls_last)})")


def cast_staged(rows: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Select the ``scope`` columns and cast the staged columns to the staging schema."""
    return rows.selectExpr(*_staging_select_exprs(scope))


def stage_matches(raw_matches: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Deduplicate to the latest row per match and cast to the staging schema."""
    return cast_staged(deduplicate_matches(raw_matches), scope)


def staging_view_sql(
    table: str, columns: Sequence[str], scope: Sequence[str] = ()
) -> str:
    """Build the SQL equivalent of ``stage_matches`` for a catalog table with the given columns.

    The query always rebalances, since the table may be reloaded at any size.
    """
    rebalanced_sql = f"SELECT /*+ REBALANCE(_block) */ *, {_ID_BLOCK} FROM {table}"
    filtered_sql = f"{rebalanced_sql} WHERE match_id IS NOT NULL"
    ranked_sql = (
        f"SELECT *, {_recency_rank_sql(columns)} AS _recency FROM ({filtered_sql})"
    )
    return f"SELECT {', '.join(_staging_select_exprs(scope))} FROM ({ranked_sql}) WHERE _recency = 1"


def _recency_rank_sql(
    columns: Sequence[str], partition_by: Sequence[str] = ("match_id",)
) -> str:
    keys = [f"`{name}`" for name in partition_by]
    order_by = [f"{ingestion_time_sql()} DESC"]
    order_by += [
        f"{column} NULLS LAST"
        for column in _tiebreaker_columns(columns)
        if column not in keys
    ]
    return f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"


def _tiebreaker_columns(columns: Sequence[str]) -> list[str]:
    """Return the quoted column names in raw schema order, followed by any extra columns."""
    ordered_names = dict.fromkeys([*RAW_MATCHES_SCHEMA.names, *columns])
    return [f"`{name}`" for name in ordered_names if name in columns]


def _staging_select_exprs(scope: Sequence[str]) -> list[str]:
    casts = {
        f.name: f"CAST({f.name} AS {f.dataType.simpleString()})"
        for f in STAGED_MATCHES_SCHEMA
    }
    casts["ingested_at"] = ingestion_time_sql()
    return [
        *(f"`{name}`" for name in scope),
        *(f"{sql} AS {name}" for name, sql in casts.items()),
    ]
