"""Differential fuzz test of envelope validation against Python's built-in JSON parser."""

import json
import re
from collections import Counter
from random import Random

from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from scorebook.ingest.validation import parse_and_validate_texts
from scorebook.operators.json_documents import parse_object
from scorebook.schemas import ENVELOPE_SCHEMA
from tests.builders import envelope_text, frame, match
from tests.compare import rows

JSON_LITERALS = [
    *(
        "null",
        "true",
        "7",
        "-7",
        "1.5",
        "2e3",
        str(2**63),
        "[]",
        "[1]",
        "{}",
        '{"id": 1}',
    ),
    *('""', '"7"', '"false"', '"{}"', '"\\"Reds\\""', '"1. FC"'),
]
JSON_SCALAR_PATTERN = re.compile(r'(?<=: )("[^"]*"|\d+)')


def generate_corrupt_envelope(rng: Random) -> str:
    """Generate a synthetic envelope, randomly corrupting its values or syntax."""
    matches = rng.choice([[match(1), match(2)]] * 8 + [[], [None]])
    text = envelope_text(matches, extra={"list": [1, {"name": "x"}]})
    for _ in range(rng.randrange(3)):
        start, end = rng.choice(list(JSON_SCALAR_PATTERN.finditer(text))).span()
        text = text[:start] + rng.choice(JSON_LITERALS) + text[end:]
    if rng.random() < 0.5:
        offset = rng.randrange(len(text) + 1)
        text = (
            text[:offset]
            + rng.choice(["", *"{}[],:\"\\0x'"])
            + text[offset + rng.randrange(2) :]
        )
    return text


def conforms_to_type(value: object, data_type: DataType) -> bool:
    if value is None:
        return True
    if isinstance(data_type, StructType):
        return isinstance(value, dict) and all(
            conforms_to_type(value.get(f.name), f.dataType) for f in data_type
        )
    if isinstance(data_type, ArrayType):
        return isinstance(value, list) and all(
            conforms_to_type(item, data_type.elementType) for item in value
        )
    if isinstance(data_type, StringType):
        return isinstance(value, str)
    return type(value) is int and -(2**63) <= value < 2**63


def reason(text: str) -> str | None:
    try:
        document = json.loads(text)
    except ValueError:
        return "NOT_JSON"
    if not conforms_to_type(document, ENVELOPE_SCHEMA):
        return "SCHEMA_MISMATCH"
    matches = (document.get("data") or {}).get("matches")
    if not matches:
        return "EMPTY"
    return (
        "NULL_ID"
        if any((record or {}).get("id") is None for record in matches)
        else None
    )


def test_validation_results_match_reference_parser(spark):
    rng = Random(13)
    expected = {
        text: reason(text)
        for text in (generate_corrupt_envelope(rng) for _ in range(4000))
    }
    reason_counts = Counter(expected.values())
    assert len(reason_counts) == 5 and min(reason_counts.values()) > 50

    files_df = frame(spark, [{"content": text} for text in expected], "match_files")
    actual = dict(rows(parse_and_validate_texts(files_df), "content", "reason"))
    assert [
        (text, actual[text]) for text in expected if actual[text] != expected[text]
    ] == []
    parseable_df = (
        parse_object(files_df, "content")
        .filter("document IS NOT NULL")
        .select("content")
    )
    assert rows(parseable_df) == sorted(
        (text,) for text in expected if expected[text] != "NOT_JSON"
    )
