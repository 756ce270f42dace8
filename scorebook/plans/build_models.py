"""Build and test the warehouse models. Each step reads the previous step's stored output."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from scorebook.ingest.cleaning import to_processed_rows
from scorebook.ingest.validation import validate_envelopes, pass_gate
from scorebook.marts.results import match_facts, match_results
from scorebook.marts.staging import staging_view_sql
from scorebook.marts.teams import sort_standings, rank_teams
from scorebook.parallelism import run_concurrently
from scorebook.plans.daily_ingest import load_folder
from scorebook.quality.data_tests import (
    DataTest,
    failing_records,
    model_tests,
    summarise_failures,
)
from scorebook.session import DOCUMENT_READ_CONF, default_settings
from scorebook.sources.processed_zone import write_by_month
from scorebook.sources.warehouse import LOAD_TABLE, TableName, Warehouse
from scorebook.storage import materialize, require_disjoint_paths, scratch_scope

STAGED = TableName("staging", "stg_matches")
RESULTS = TableName("intermediate", "int_match_results")
FACTS = TableName("mart", "fct_matches")
TEAMS = TableName("mart", "dim_teams")
TEST_FAILURES = TableName("mart", "quality_failures")
TEST_REPORT = TableName("mart", "quality_report")

# The DataFrames of the four models. Evaluating the staging view scans the whole load table and is
# by far the most expensive step, so it is evaluated once for all downstream models and tests.
Models = Mapping[TableName, DataFrame]


def build_staging(warehouse: Warehouse, scope: Sequence[str] = ()) -> DataFrame:
    """Create the staging view, which always reflects the current load table."""
    columns = warehouse.table(LOAD_TABLE).columns
    query = staging_view_sql(warehouse.name_of(LOAD_TABLE), columns, scope)
    return warehouse.replace_view(STAGED, query)


def build_results(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Replace the intermediate table with the finished matches from the staging view."""
    return warehouse.replace_table(RESULTS, match_results(staged))


def build_facts(warehouse: Warehouse, scope: Sequence[str] = ()) -> DataFrame:
    """Replace the fact table."""
    return warehouse.replace_table(FACTS, match_facts(warehouse.table(RESULTS), scope))


def build_teams(warehouse: Warehouse, scope: Sequence[str] = ()) -> DataFrame:
    """Replace the team table and return it in standings order."""
    with scratch_scope():
        teams = warehouse.replace_table(
            TEAMS, rank_teams(warehouse.table(RESULTS), scope)
        )
    return sort_standings(teams, scope)


def build_models(warehouse: Warehouse, scope: Sequence[str] = ()) -> Models:
    """Build all models, with one league per value of ``scope``, and return them for testing."""
    staged = materialize(build_staging(warehouse, scope))
    return {STAGED: staged, **_build_tables(warehouse, staged, scope)}


def build_and_describe(warehouse: Warehouse, scope: Sequence[str] = ()) -> DataFrame:
    """Build all models and return control totals, observing the view's totals during the build."""
    obs = Observation()
    # The view has one row per match_id, so a plain count equals the distinct count.
    totals = _control_totals(
        F.count("match_id"), "total_goals", F.lit(None).cast("long")
    )
    tables = _build_tables(
        warehouse, build_staging(warehouse, scope).observe(obs, *totals), scope
    )
    metrics = (F.lit(value).cast("long").alias(name) for name, value in obs.get.items())
    single_row = warehouse.spark.range(1, numPartitions=1)
    staging_totals = single_row.select(
        *_model_metadata_columns(warehouse, STAGED), *metrics
    )
    return staging_totals.unionByName(describe_models(warehouse, tables))


def _build_tables(
    warehouse: Warehouse, staged: DataFrame, scope: Sequence[str]
) -> Models:
    results = build_results(warehouse, staged)
    mart_builders = [
        partial(build, warehouse, scope) for build in (build_facts, build_teams)
    ]
    facts, teams = run_concurrently(warehouse.spark, mart_builders)
    return {RESULTS: results, FACTS: facts, TEAMS: teams}


def read_models(warehouse: Warehouse) -> Models:
    """Read the previously built models, evaluating the staging view on the current load table."""
    staged = (
        warehouse.table(STAGED) if warehouse.holds(STAGED) else build_staging(warehouse)
    )
    tables = {name: warehouse.table(name) for name in (RESULTS, FACTS, TEAMS)}
    return {STAGED: materialize(staged), **tables}


def store_test_failures(
    warehouse: Warehouse, models: Models, tests: Sequence[DataTest] = ()
) -> DataFrame:
    """Run ``tests`` (by default, the model tests) and replace the table of failing records."""
    tables = {model.name: df for model, df in models.items()}
    return warehouse.replace_table(
        TEST_FAILURES, failing_records(tables, tests or _get_default_tests(models))
    )


def check_models(
    warehouse: Warehouse, models: Models, tests: Sequence[DataTest] = ()
) -> DataFrame:
    """Run the data tests, store the failing records and the report, and return the report."""
    failures = store_test_failures(warehouse, models, tests)
    return warehouse.replace_table(
        TEST_REPORT, summarise_failures(failures, tests or _get_default_tests(models))
    )


def _get_default_tests(models: Models) -> Sequence[DataTest]:
    """Return the model tests, inferring the build scope from the team table's leading columns."""
    columns = models[TEAMS].columns
    return model_tests(scope=columns[: columns.index("team_id")])


def build_from_envelopes(
    envelopes: DataFrame, processed_path: str, rejected_path: str, warehouse: Warehouse
) -> DataFrame:
    """Validate, clean, load, build and test end to end; return a league table per competition."""
    require_disjoint_paths(
        warehouse.spark, processed_path, rejected_path, warehouse.root
    )
    valid_envelopes = pass_gate(validate_envelopes(envelopes), rejected_path)
    with default_settings(envelopes.sparkSession, DOCUMENT_READ_CONF):
        write_by_month(to_processed_rows(valid_envelopes), processed_path)
    load_folder(warehouse, processed_path)
    with scratch_scope():
        models = build_models(warehouse, scope=["competition"])
        check_models(warehouse, models)
    return models[TEAMS]


def describe_models(warehouse: Warehouse, models: Models) -> DataFrame:
    """Return each stored model's control totals for reconciliation across layers."""
    match_points = F.col("home_points") + F.col("away_points")
    match_count = F.count_distinct("match_id")
    team_count = F.count_distinct("team_id")
    totals = {
        STAGED: _control_totals(match_count, "total_goals", F.lit(None).cast("long")),
        RESULTS: _control_totals(match_count, "total_goals", match_points),
        FACTS: _control_totals(match_count, "total_goals", match_points),
        TEAMS: _control_totals(team_count, "total_goals_scored", F.col("total_points")),
    }
    summaries = (
        df.select(*_model_metadata_columns(warehouse, model), *totals[model])
        for model, df in models.items()
    )
    return reduce(DataFrame.unionByName, summaries)


def _model_metadata_columns(warehouse: Warehouse, model: TableName) -> list[Column]:
    return [
        F.lit(model.name).alias("model"),
        F.lit(model.layer).alias("layer"),
        F.lit("view" if warehouse.is_view(model) else "table").alias("stored_as"),
    ]


def _control_totals(
    distinct_ids: Column, goals_column: str, points: Column
) -> list[Column]:
    return [
        F.count("*").alias("row_count"),
        distinct_ids.alias("distinct_ids"),
        F.sum(goals_column).alias("goals"),
        F.sum(points).alias("points"),
    ]
