"""Helpers for comparing Spark results with each other and with DuckDB query results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from scorebook.schemas import TABLE_SCHEMAS
from scorebook.specs import expand_sql_references


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run SQL in DuckDB against the tables in ``data_dir``, expanding ``$name`` references."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(expand_sql_references(statement)))


def as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    """Convert to an Arrow table with nullable columns, plain strings and naive UTC timestamps."""
    table = table.toArrow() if isinstance(table, DataFrame) else table

    def normalise_type(dtype: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(dtype):
            return pa.timestamp("us")
        return pa.string() if dtype in (pa.large_string(), pa.string_view()) else dtype

    return table.cast(
        pa.schema([(field.name, normalise_type(field.type)) for field in table.schema])
    )


def rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted row tuples, with nulls last."""
    table = as_arrow(table)
    records = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(records, key=lambda row: [(value is None, value) for value in row])


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match in any order, comparing floats with a tolerance."""
    actual, expected = as_arrow(actual), as_arrow(expected)
    types, expected_types = (
        {f.name: f.type for f in table.schema} for table in (actual, expected)
    )
    assert types == expected_types, set(types.items()) ^ set(expected_types.items())
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    columns = sorted(types, key=lambda name: pa.types.is_floating(types[name]))
    for row, expected_row in zip(rows(actual, *columns), rows(expected, *columns)):
        assert row == expected_row or all(map(_is_close, row, expected_row)), (
            columns,
            row,
            expected_row,
        )


def _is_close(first: object, second: object) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-12)
    return first == second
