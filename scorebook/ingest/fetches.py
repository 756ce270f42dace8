"""Select the latest successful provider responses and wrap them in envelopes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.conditions import is_success
from scorebook.functions.times import format_iso
from scorebook.operators.groups import filter_group_max
from scorebook.operators.json_documents import evaluate_once, is_single_json_object
from scorebook.schemas import DELIVERY_KEY, HEADER_FIELDS

DEFAULT_SOURCE = "feed.example"

# The requested date range. Envelopes include these fields only if the request set them.
REQUEST_DATE_FIELDS = ("date_from", "date_to")


def get_latest_fetches(responses: DataFrame) -> DataFrame:
    """Return all pages of the latest successful fetch per competition and execution date."""
    return filter_group_max(
        responses.filter(is_success()), DELIVERY_KEY, F.col("fetched_at")
    )


def wrap_responses(responses: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Return each response's header columns and its ``envelope`` as single-line JSON.

    The body is embedded as received, including unknown fields. The envelope is null unless the
    body is a single JSON object. The fetch time is used as the ingestion time, so reruns produce
    identical output.
    """
    header = F.to_json(
        F.struct(*HEADER_FIELDS, *REQUEST_DATE_FIELDS), {"ignoreNullFields": "true"}
    )
    prefix = F.regexp_replace(header, r"\}\z", ',"data":')
    # Valid JSON only has line breaks between tokens, so they are safe to strip.
    single_line_body = F.replace(F.replace("body", F.lit("\r")), F.lit("\n"))
    envelope = F.concat(prefix, single_line_body, F.lit("}"))
    with_header = responses.withColumns(
        {"ingested_at": format_iso("fetched_at"), "source": F.lit(source)}
    )
    validated = evaluate_once(
        with_header, "is_sound", is_single_json_object(F.col("body"))
    )
    valid_envelope = F.when(F.col("is_sound"), envelope).alias("envelope")
    return validated.select("response_id", *HEADER_FIELDS, valid_envelope)


def extract_request_params(envelope_col: str) -> Column:
    """Extract an envelope's competition and ``REQUEST_DATE_FIELDS`` without parsing its payload."""
    header = F.concat(F.substring_index(envelope_col, ',"data":', 1), F.lit("}"))
    fields = ("competition", *REQUEST_DATE_FIELDS)
    return F.json_tuple(header, *fields).alias(*fields)
