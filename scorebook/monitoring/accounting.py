"""Reconciliation of API responses by ingestion outcome."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.conditions import is_success
from scorebook.ingest.fetches import get_latest_fetches
from scorebook.ingest.validation import (
    PASSED,
    REJECTION_REASONS,
    match_count,
    rejection_reason,
)
from scorebook.operators.json_documents import parse_with_schema
from scorebook.schemas import DELIVERY_KEY, PAYLOAD_SCHEMA


def summarise_response_outcomes(responses: DataFrame) -> DataFrame:
    """Count responses by outcome, and the rows accepted for loading, per competition and date.

    Each response either failed, was superseded by a later fetch, was rejected by a validation rule,
    or passed. These counts sum to ``responses``, so they explain any day with a low row count.
    """
    outcomes = [*REJECTION_REASONS, PASSED]
    outcome_expr = F.coalesce("reason", rejection_reason(), F.lit(PASSED))
    validation_counts = (
        parse_with_schema(get_latest_fetches(responses), "body", PAYLOAD_SCHEMA)
        .withColumnRenamed("document", "data")
        .select(
            *DELIVERY_KEY, outcome_expr.alias("verdict"), match_count().alias("entries")
        )
        .groupBy(*DELIVERY_KEY)
        .agg(
            F.count("*").alias("judged"),
            *(
                F.count_if(F.col("verdict") == outcome).alias(outcome.lower())
                for outcome in outcomes
            ),
            F.sum(F.when(F.col("verdict") == PASSED, F.col("entries"))).alias(
                "accepted_rows"
            ),
        )
    )
    return (
        responses.groupBy(*DELIVERY_KEY)
        .agg(F.count("*").alias("responses"), F.count_if(~is_success()).alias("failed"))
        .join(validation_counts, list(DELIVERY_KEY), "left")
        .fillna(0)
        .select(
            *DELIVERY_KEY,
            "responses",
            "failed",
            (F.col("responses") - F.col("failed") - F.col("judged")).alias(
                "superseded"
            ),
            *(outcome.lower() for outcome in outcomes),
            "accepted_rows",
        )
    )
