"""Strict parsing of JSON documents stored in a string column.

Spark's parsers are lenient in two ways that would let invalid documents through. They ignore
trailing content after the first value, so a checksum (``_seal``) is appended that the parser
reaches only if the text is exactly one value. They also coerce any value to a string where the
schema declares one, so a document with ambiguous strings such as ``5`` or ``true`` is reparsed
using variants, which preserve the original type.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType, VariantType

from scorebook.schemas import TEXT, record
from scorebook.session import default_settings

NOT_JSON = "NOT_JSON"
SCHEMA_MISMATCH = "SCHEMA_MISMATCH"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}

# JSON allows duplicate keys. The last value is used, consistent with from_json.
_ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Matches the start of an object, array, boolean or number coerced to string. Spark quotes infinity.
_COERCED_STRING_PATTERN = r'^(?:[{\["]|true$|false$|-?\d++(?:[.eE]|$))'

# SQL predicate templates for a string field, parsed as a string and as a variant respectively.
_UNAMBIGUOUS_STRING_SQL = f"$field NOT RLIKE r'{_COERCED_STRING_PATTERN}'"
_VARIANT_IS_STRING_SQL = "schema_of_variant($field) IN ('STRING', 'VOID')"


def is_single_json_object(text: Column) -> Column:
    """Check that the text is exactly one valid JSON object, without extracting its fields."""
    parse_results = F.array(_parse_with_checksum(text, record()))
    return F.exists(
        parse_results,
        lambda parsed: _extract_verified_document(parsed, text).isNotNull(),
    )


def parse_object(df: DataFrame, column: str) -> DataFrame:
    """Add ``document``: the text as a variant if it is exactly one JSON object, else null."""
    text = F.col(column)
    with default_settings(df.sparkSession, _ALLOW_DUPLICATE_KEYS_CONF):
        return evaluate_once(
            df, "document", F.when(is_single_json_object(text), F.try_parse_json(text))
        )


def parse_with_schema(df: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Parse ``column`` with ``schema`` into ``document``, with a ``reason`` for rejected rows.

    The reason is NOT_JSON unless the text is exactly one JSON object, and SCHEMA_MISMATCH if a
    declared field has the wrong type. Unknown fields are ignored and missing fields are null.
    Only malformed or ambiguous documents are parsed more than once.
    """
    text = F.col(column)
    parsed = evaluate_once(df, "_parsed", _parse_with_checksum(text, schema))
    lenient = parsed.withColumn(
        "_lenient", _extract_verified_document(F.col("_parsed"), text)
    )

    is_ambiguous = ~F.expr(
        _string_fields_check_sql("_lenient", schema, _UNAMBIGUOUS_STRING_SQL)
    )
    variants = F.from_json(
        text, _strings_to_variants(schema).add("_corrupt", TEXT), _STRICT_JSON_OPTIONS
    )
    reparsed = evaluate_once(lenient, "_again", F.when(is_ambiguous, variants))
    matches_schema = F.isnull("_again._corrupt") & F.expr(
        _string_fields_check_sql("_again", schema, _VARIANT_IS_STRING_SQL)
    )
    document = F.when(matches_schema, F.col("_lenient").dropFields("_seal"))
    validated = evaluate_once(reparsed, "document", document)

    reason = F.when(is_single_json_object(text), SCHEMA_MISMATCH).otherwise(NOT_JSON)
    rejection_reason = F.when(F.isnull("document"), reason).alias("reason")
    return validated.select(*df.columns, "document", rejection_reason)


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters do not re-evaluate its expression.

    Predicate pushdown inlines a projection's expressions into filters, but stops at a generator.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def _parse_with_checksum(text: Column, schema: StructType) -> Column:
    """Parse the text as an array element followed by its checksum, which the text cannot spoof."""
    wrapped = F.concat(
        F.lit('{"values":['), text, F.lit(',{"_seal":"'), _seal(text), F.lit('"}]}')
    )
    # A string _seal accepts any value, in case the document has its own field with that name.
    element_schema = StructType([*schema, *record(_seal=TEXT)])
    return F.from_json(
        wrapped,
        record(values=ArrayType(element_schema), _corrupt=TEXT),
        _STRICT_JSON_OPTIONS,
    )


def _seal(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _extract_verified_document(parsed: Column, text: Column) -> Column:
    document = F.get(parsed["values"], 0)
    trailer = F.get(parsed["values"], 1)
    return F.when(
        parsed["_corrupt"].isNull() & (trailer["_seal"] == _seal(text)), document
    )


def _strings_to_variants(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return record(
            **{field.name: _strings_to_variants(field.dataType) for field in data_type}
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_strings_to_variants(data_type.elementType))
    return VariantType() if isinstance(data_type, StringType) else data_type


def _string_fields_check_sql(path: str, data_type: DataType, predicate: str) -> str:
    """Build SQL checking that non-null string fields at or below ``path`` satisfy ``predicate``."""
    if isinstance(data_type, StructType):
        return " AND ".join(
            _string_fields_check_sql(f"{path}.`{f.name}`", f.dataType, predicate)
            for f in data_type
        )
    if isinstance(data_type, ArrayType):
        element_check = _string_fields_check_sql(
            "item", data_type.elementType, predicate
        )
        return f"({path} IS NULL OR forall({path}, item -> {element_check}))"
    if isinstance(data_type, StringType):
        return f"({path} IS NULL OR {predicate.replace('$field', path)})"
    return "true"
