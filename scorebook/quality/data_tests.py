"""Declarative data tests: definitions, failing records and reporting."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.schemas import STATUSES

TEST_KEY = ("model", "column_name", "check_name")
CHECKS = ("unique", "not_null", "accepted_values", "relationships")

_RECORD_BATCH_SIZE = 10_000


class DataTestsFailed(RuntimeError):
    """Raised when at least one data test has failing records."""


@dataclass(frozen=True)
class DataTest:
    """One of the ``CHECKS``, applied to a table column or a comma-separated list of columns.

    ``not_null`` reports rows, identified by the integer column named in ``record_id``. The other
    checks skip rows with a null and report values: duplicates in each ``within`` group, values
    not in ``accepted``, or values missing from the ``refers_to`` table and column.
    """

    model: str
    column: str
    check: str
    accepted: Sequence[object] = ()
    record_id: str | None = None
    within: Sequence[str] = ()
    refers_to: tuple[str, str] | None = None

    def __post_init__(self) -> None:
        if self.check not in CHECKS:
            raise ValueError(f"unknown check {self.check!r}")

    def labels(self) -> list[Column]:
        """Return the literal ``TEST_KEY`` columns that identify this test."""
        values = (self.model, self.column, self.check)
        return [F.lit(value).alias(name) for name, value in zip(TEST_KEY, values)]


def model_tests(scope: Sequence[str] = ()) -> tuple[DataTest, ...]:
    """Return the model tests. Teams must be unique within each league identified by ``scope``."""
    return (
        DataTest("stg_matches", "match_id", "unique"),
        DataTest("stg_matches", "match_id", "not_null", record_id="match_id"),
        DataTest("stg_matches", "home_team_id", "not_null", record_id="match_id"),
        DataTest("stg_matches", "away_team_id", "not_null", record_id="match_id"),
        DataTest("stg_matches", "status", "accepted_values", accepted=STATUSES),
        DataTest("dim_teams", "team_id", "unique", within=scope),
        DataTest("dim_teams", "team_id", "not_null", record_id="team_id"),
        DataTest("dim_teams", "total_points", "not_null", record_id="team_id"),
        DataTest("fct_matches", "match_id", "unique"),
        DataTest("fct_matches", "match_id", "not_null", record_id="match_id"),
    )


MODEL_TESTS = model_tests()


def find_violations(
    tables: Mapping[str, DataFrame],
    tests: Sequence[DataTest],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each test's failing ``bad_value`` or ``record_id`` with its ``occurrences``.

    Each table is scanned once for all its tests and the results are counted in one aggregation,
    so a failing test cannot block another. With ``group_cols``, each group is tested separately.
    """
    table_names = {test.model for test in tests} | {
        test.refers_to[0] for test in tests if test.refers_to
    }
    observations = (
        _build_test_observations(name, tables[name], tests, group_cols)
        for name in sorted(table_names)
    )
    counts = (
        reduce(DataFrame.unionByName, observations)
        .groupBy(*group_cols, "test", "within", "bad_value", "record_id")
        .agg(
            F.count("*").alias("occurrences"),
            F.bool_or("counterpart").alias("has_counterpart"),
        )
        .withColumn("name", _names(tests)[F.col("test")])
    )
    return counts.filter(
        "NOT has_counterpart AND (occurrences > 1 OR name.check_name != 'unique')"
    ).select(*group_cols, "name.*", "record_id", "bad_value", "occurrences")


def failing_records(
    models: Mapping[str, DataFrame], tests: Sequence[DataTest] = MODEL_TESTS
) -> DataFrame:
    """Return ``find_violations`` with ``not_null`` violations expanded to one record per row."""
    batch_start = F.explode(
        F.sequence(F.lit(1), _failure_count(), F.lit(_RECORD_BATCH_SIZE))
    )
    batch_end = F.least(F.col("first") + _RECORD_BATCH_SIZE - 1, _failure_count())
    record_index = F.explode(F.sequence("first", batch_end))
    occurrences = F.when(F.col("check_name") == "not_null", 1).otherwise(
        F.col("occurrences")
    )
    records = (
        find_violations(models, tests)
        .withColumn("first", batch_start)
        .withColumn("each", record_index)
    )
    return records.withColumn("occurrences", occurrences).drop("first", "each")


def count_failures(violations: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count ``failures`` and ``failing_rows`` per test from violations or failing records."""
    return violations.groupBy(*group_cols, *TEST_KEY).agg(
        F.zeroifnull(F.sum(_failure_count())).alias("failures"),
        F.zeroifnull(F.sum("occurrences")).alias("failing_rows"),
    )


def build_test_report(violations: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    """Return failure counts and a ``passed`` flag for every test, including passing tests."""
    all_tests = violations.sparkSession.range(1, numPartitions=1).select(
        F.inline(_names(tests))
    )
    counts = count_failures(violations.unionByName(all_tests, allowMissingColumns=True))
    return counts.withColumn("passed", F.col("failures") == 0)


def summarise_failures(
    failures: DataFrame, tests: Sequence[DataTest] = MODEL_TESTS
) -> DataFrame:
    """Return the number of failing records for every test, including passing tests."""
    return build_test_report(failures, tests).drop("failing_rows")


def require_passed(report: DataFrame) -> None:
    """Raise ``DataTestsFailed`` listing any failed tests, named by the report's leading columns."""
    key_cols = report.columns[: len(TEST_KEY)]
    failed = report.filter("NOT passed").select(*key_cols, "failures").collect()
    if failed:
        raise DataTestsFailed(
            "; ".join("{}.{} {}: {}".format(*row) for row in sorted(failed))
        )


def _failure_count() -> Column:
    """Return a violation's failure count: one per row for ``not_null``, otherwise one per value."""
    return F.expr("if(check_name = 'not_null', occurrences, bigint(occurrences > 0))")


def _names(tests: Sequence[DataTest]) -> Column:
    return F.array(*(F.struct(*test.labels()) for test in tests))


def _build_test_observations(
    table_name: str, df: DataFrame, tests: Sequence[DataTest], group_cols: Sequence[str]
) -> DataFrame:
    """Emit an observation for each test that a row may fail or provides a referenced key for."""
    observations = []
    for test_index, test in enumerate(tests):
        if test.model == table_name:
            may_fail = _may_fail_test(test, df)
            observations.append(
                _observation_struct(
                    test_index, may_fail, test.column, test.within, test.record_id
                )
            )
        if test.refers_to and test.refers_to[0] == table_name:
            column = test.refers_to[1]
            observations.append(
                _observation_struct(
                    test_index, ~_has_null(column), column, counterpart=True
                )
            )
    return df.select(*group_cols, F.inline(F.array(*observations))).filter(
        F.isnotnull("test")
    )


def _may_fail_test(test: DataTest, df: DataFrame) -> Column:
    if test.check == "not_null":
        return _has_null(test.column)
    if test.check != "accepted_values":
        return ~_has_null(test.column)
    data_type = df.select(test.column).schema[0].dataType
    is_accepted = F.col(test.column).isin(
        [F.lit(value).try_cast(data_type) for value in test.accepted]
    )
    return ~_has_null(test.column) & ~is_accepted.eqNullSafe(True)


def _observation_struct(
    test_index: int,
    condition: Column,
    column: str,
    within: Sequence[str] = (),
    record_id: str | None = None,
    counterpart: bool = False,
) -> Column:
    fields = {
        "test": F.lit(test_index),
        "within": _serialise_columns(within),
        "bad_value": _serialise_columns(column.split(",")),
        "record_id": (F.col(record_id) if record_id else F.lit(None)).cast("long"),
        "counterpart": F.lit(counterpart),
    }
    return F.when(
        condition, F.struct(*(value.alias(name) for name, value in fields.items()))
    )


def _has_null(column: str) -> Column:
    return reduce(lambda acc, is_null: acc | is_null, map(F.isnull, column.split(",")))


def _serialise_columns(columns: Sequence[str]) -> Column:
    """Serialise the columns to a single string that is unique to each combination of values."""
    string_cols = [F.col(name).cast("string") for name in columns] or [
        F.lit(None).cast("string")
    ]
    return string_cols[0] if len(string_cols) == 1 else F.to_json(F.array(*string_cols))
