"""Parse user-defined data tests from a TOML file. See ``feed_tests.toml`` for the format."""

import tomllib
from collections.abc import Mapping
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

from scorebook.quality.data_tests import CHECKS, DataTest

FEED_TESTS_PATH = Path(__file__).with_name("feed_tests.toml")

# Options that each check requires in addition to its table and columns.
_CHECK_OPTIONS = {
    "accepted_values": {"values"},
    "relationships": {"to_table", "to_columns"},
}


class BadDeclaration(ValueError):
    """Raised when a data test file is invalid. None of its tests are run."""


def read_tests(path: str | Path, tables: Mapping[str, DataFrame]) -> list[DataTest]:
    """Read tests from a file, validating that all their checks, tables and columns exist."""
    try:
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    except tomllib.TOMLDecodeError as error:
        raise BadDeclaration(f"{path}: {error}") from error
    tests = []
    for check, entries in config.items():
        if check not in CHECKS or not isinstance(entries, list):
            raise BadDeclaration(
                f"{check} is not a list of tests of one of {', '.join(CHECKS)}"
            )
        tests += [_parse_test(check, entry, tables) for entry in entries]
    if not tests or len(
        {(test.model, test.column, test.check) for test in tests}
    ) < len(tests):
        raise BadDeclaration(f"{path} declares no test, or one of them twice")
    return tests


def _parse_test(
    check: str, entry: dict[str, Any], tables: Mapping[str, DataFrame]
) -> DataTest:
    required_keys = {"table", "columns", *_CHECK_OPTIONS.get(check, ())}
    if not isinstance(entry, dict) or entry.keys() != required_keys:
        raise BadDeclaration(
            f"{check} takes {', '.join(sorted(required_keys))}, not {entry}"
        )
    list_options = [entry[name] for name in required_keys - {"table", "to_table"}]
    if not all(isinstance(option, list) and option for option in list_options):
        raise BadDeclaration(
            f"columns and values must be lists with something in them: {entry}"
        )
    expected_count = (
        1
        if check == "accepted_values"
        else len(entry.get("to_columns", entry["columns"]))
    )
    if len(entry["columns"]) != expected_count:
        raise BadDeclaration(f"{check} needs {expected_count} column(s) here: {entry}")

    def resolve_columns(table: str, columns: list[str]) -> tuple[str, str]:
        if table not in tables:
            raise BadDeclaration(
                f"unknown table {table}; there are {', '.join(sorted(tables))}"
            )
        for column in columns:
            if not _has_field(tables[table].schema, column.split(".")):
                raise BadDeclaration(f"{table} has no column {column}")
        return table, ",".join(columns)

    reference = (
        resolve_columns(entry["to_table"], entry["to_columns"])
        if "to_table" in entry
        else None
    )
    target = resolve_columns(entry["table"], entry["columns"])
    return DataTest(*target, check, entry.get("values", ()), refers_to=reference)


def _has_field(data_type: DataType, path: list[str]) -> bool:
    for name in path:
        if not isinstance(data_type, StructType) or name not in data_type.names:
            return False
        data_type = data_type[name].dataType
    return True
