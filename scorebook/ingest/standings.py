"""Parse the provider's standings documents, which have no declared schema."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.operators.json_documents import parse_object

# Composite key for a standings row in a delivered document.
LINE_KEY = ("standings_id", "table_index", "line_index")


def extract_standings_fields(
    documents: DataFrame,
    fields: Mapping[str, tuple[str, str]],
    competition: str | None = None,
) -> DataFrame:
    """Return each document's header and payload ``fields``, given as ``name: (JSON path, SQL type)``.

    Fields that are missing or fail to cast are null. All fields of a malformed payload are null.
    """
    if competition is not None:
        documents = documents.filter(F.col("competition") == competition)
    columns = {
        name: F.try_variant_get("document", *field_spec)
        for name, field_spec in fields.items()
    }
    return (
        parse_object(documents, "payload")
        .withColumns(columns)
        .drop("payload", "document")
    )


def flatten_standings(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten all standings tables into typed rows. An invalid value nulls only its own column."""
    tables = parse_object(documents, "payload").select(
        "standings_id",
        "competition",
        *keep,
        _extract_number("document", "$.season", "int").alias("season"),
        _explode_variant_array("document", "$.standings").alias("table_index", "table"),
    )
    table_rows = tables.withColumns(
        {
            "stage": _extract_string("table", "$.stage"),
            "table_type": _extract_string("table", "$.type"),
        }
    ).select(
        "*", _explode_variant_array("table", "$.table").alias("line_index", "line")
    )
    return table_rows.select(
        *LINE_KEY,
        "competition",
        "season",
        "stage",
        "table_type",
        _extract_number("line", "$.position").alias("position"),
        _extract_number("line", "$.team.id").alias("team_id"),
        _extract_string("line", "$.team.name").alias("team_name"),
        _extract_number("line", "$.played").alias("played"),
        _extract_number("line", "$.points").alias("points"),
        _extract_number("line", "$.goalDifference").alias("goal_difference"),
        *keep,
    )


def _explode_variant_array(variant_col: str, path: str) -> Column:
    return F.posexplode(F.try_variant_get(variant_col, path, "array<variant>"))


def _extract_string(variant_col: str, path: str) -> Column:
    return F.try_variant_get(variant_col, path, "string")


def _extract_number(variant_col: str, path: str, data_type: str = "bigint") -> Column:
    # Cast via string so that true and 1.5 are not coerced to 1.
    return _extract_string(variant_col, path).try_cast(data_type)
