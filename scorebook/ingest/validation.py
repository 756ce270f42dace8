"""Validation run before every write. Each envelope is a batch that passes or fails as a whole."""

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from scorebook.operators.json_documents import (
    NOT_JSON,
    SCHEMA_MISMATCH,
    parse_with_schema,
)
from scorebook.schemas import ENVELOPE_SCHEMA
from scorebook.sources.tables import replace_parquet

EMPTY = "EMPTY"
NULL_ID = "NULL_ID"
PASSED = "PASSED"

# Rejection reasons in order of precedence. Only the first that applies is reported.
REJECTION_REASONS = (NOT_JSON, SCHEMA_MISMATCH, EMPTY, NULL_ID)

logger = logging.getLogger(__name__)


class NothingAccepted(ValueError):
    """Raised when no document in a run passes validation. Existing output is left unchanged."""


def match_count() -> Column:
    """Count an envelope's entries, returning 0 if the array is missing."""
    return _array_size_or_zero(F.col("data.matches.id"))


def null_id_count() -> Column:
    """Count an envelope's entries that are null or have a null id."""
    return _array_size_or_zero(F.filter("data.matches.id", F.isnull))


def rejection_reason() -> Column:
    """Return a parsed envelope's rejection reason, or null if it is valid."""
    return F.when(match_count() == 0, EMPTY).when(null_id_count() > 0, NULL_ID)


def validate_envelopes(envelopes: DataFrame) -> DataFrame:
    """Add each envelope's rejection ``reason``."""
    return envelopes.withColumn("reason", rejection_reason())


def parse_and_validate_texts(texts: DataFrame) -> DataFrame:
    """Parse ``content`` into envelope columns and add the first applicable rejection ``reason``."""
    parsed = parse_with_schema(texts, "content", ENVELOPE_SCHEMA).select(
        *texts.columns, "document.*", "reason"
    )
    return parsed.withColumn("reason", F.coalesce("reason", rejection_reason()))


def accepted(envelopes: DataFrame) -> DataFrame:
    """Return envelopes with at least one match and no null match ids."""
    return envelopes.filter(rejection_reason().isNull())


def rejected(validated: DataFrame) -> DataFrame:
    """Return envelopes with a rejection ``reason``, dropping their payloads."""
    return validated.filter(F.isnotnull("reason")).drop("data")


def write_rejected(validated: DataFrame, rejected_path: str) -> dict[str, int]:
    """Write the list of rejected envelopes and return envelope counts by validation status."""
    status = F.coalesce("reason", F.lit(PASSED))
    observation = Observation()
    count_exprs = (
        F.count_if(status == name).alias(name) for name in (PASSED, *REJECTION_REASONS)
    )
    replace_parquet(
        rejected(validated.observe(observation, *count_exprs)), rejected_path
    )
    status_counts = {name: count for name, count in observation.get.items() if count}
    if status_counts.keys() - {PASSED}:
        logger.warning(
            "documents by verdict: %s; the rejected are in %s",
            status_counts,
            rejected_path,
        )
    return status_counts


def pass_gate(validated: DataFrame, rejected_path: str) -> DataFrame:
    """Write the list of rejected envelopes and return the valid ones.

    Raises ``NothingAccepted`` if none are valid, before the caller overwrites any output.
    """
    if PASSED not in write_rejected(validated, rejected_path):
        raise NothingAccepted(f"no document passed validation; see {rejected_path}")
    return validated.filter(F.isnull("reason")).drop("reason")


def summarize_envelope_validation(envelopes: DataFrame) -> DataFrame:
    """Return each envelope's entry counts, validation status and number of accepted rows."""
    return envelopes.select(
        "envelope_id",
        "competition",
        "execution_date",
        match_count().alias("match_count"),
        null_id_count().alias("null_id_count"),
        F.coalesce(rejection_reason(), F.lit(PASSED)).alias("verdict"),
    ).withColumn(
        "accepted_rows",
        F.when(F.col("verdict") == PASSED, F.col("match_count")).otherwise(0),
    )


def validate_batch(df: DataFrame, key: str = "match_id") -> DataFrame:
    """Run the non-empty and non-null key checks on flat rows, returning a one-row summary."""
    counts = df.agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull(key)).alias("null_key_rows"),
    )
    return counts.withColumns(
        {
            "has_rows": F.col("row_count") > 0,
            "has_all_keys": F.col("null_key_rows") == 0,
        }
    )


def _array_size_or_zero(array_col: Column) -> Column:
    return F.coalesce(F.array_size(array_col), F.lit(0)).cast("long")
