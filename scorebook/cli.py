"""Run the jobs from a shell or a scheduler. A failed gate or data test gives exit status 1."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from scorebook.catalogue import discover_queries
from scorebook.ingest.fetches import DEFAULT_SOURCE
from scorebook.ingest.validation import (
    NothingAccepted,
    validate_envelopes,
    write_rejected,
)
from scorebook.marts.staging import deduplicate_matches, stage_matches
from scorebook.operators.groups import semi_join
from scorebook.plans import build_models, daily_ingest
from scorebook.plans.audited_marts import AuditedMarts
from scorebook.plans.backfill import backfill
from scorebook.plans.clean_files import clean_files, quarantine_files
from scorebook.plans.compaction import compact_reruns
from scorebook.plans.league_refresh import LeagueStore
from scorebook.plans.reingest import reingest_window
from scorebook.plans.reports import REPORTS, publish_reports
from scorebook.plans.upsert import current_matches_table, match_table, merge_envelopes
from scorebook.quality.data_tests import DataTestsFailed, require_passed
from scorebook.quality.declarations import BadDeclaration, read_tests
from scorebook.quality.queries import declared_data_tests
from scorebook.schemas import LEAGUE, RAW_MATCHES_SCHEMA
from scorebook.session import get_session
from scorebook.sources.raw_zone import LAYOUTS, read_file_texts
from scorebook.sources.tables import read_table, replace_parquet, stream_table
from scorebook.sources.warehouse import LAYERS, LOAD_TABLE, Warehouse
from scorebook.storage import materialize, require_disjoint_paths, scratch_scope
from scorebook.streaming.jobs import STREAM_JOBS
from scorebook.streaming.runner import StreamTarget

Arguments = argparse.Namespace

logger = logging.getLogger("scorebook")

# What each option means, for all the commands that take it.
OPTIONS = {
    "data-dir": "folder of the input tables",
    "input-path": "what to read",
    "output-path": "where to write",
    "raw-root": "root of the raw zone",
    "processed-root": "root of the processed zone",
    "rejected-path": "where rejected documents are listed",
    "execution-date": "the run's logical day, YYYY-MM-DD",
    "source": f"the provider's name in landed envelopes (default {DEFAULT_SOURCE})",
    "load-path": "Parquet files to read as the load table, instead of the warehouse's own",
    "interval": "keep running with this trigger, such as '1 minute', instead of catching up once",
    "tests": "TOML file that declares the data tests to run",
    "competition": "the code of the one competition to take",
    "date-from": "first kick-off date to take, YYYY-MM-DD",
    "date-to": "last kick-off date to take, YYYY-MM-DD",
}
DATE_OPTIONS = ("execution-date", "date-from", "date-to")
FILTER_OPTIONS = ("competition", "date-from", "date-to")


class UsageError(ValueError):
    """The options of a command do not fit together."""


def _clean(spark: SparkSession, args: Arguments) -> None:
    """Flatten and validate landed JSON files into Parquet by match month."""
    clean_files(
        spark, args.input_path, args.output_path, args.rejected_path, args.layout
    )


def _quarantine(spark: SparkSession, args: Arguments) -> None:
    """Set aside the landed files that cannot be cleaned."""
    quarantine_files(
        read_file_texts(spark, args.input_path, args.layout), args.output_path
    )


def _land(spark: SparkSession, args: Arguments) -> None:
    """Land the last fetch of every competition and date in the raw zone."""
    responses = read_table(spark, args.data_dir, "api_responses")
    skipped = daily_ingest.land_responses(
        responses, args.raw_root, args.source or DEFAULT_SOURCE
    )
    logger.info("skipped %d responses that are not JSON objects", skipped.count())


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Take one date's fetches through the raw and processed zones into the load table."""
    daily_ingest.ingest_date(
        read_table(spark, args.data_dir, "api_responses"),
        args.execution_date,
        args.raw_root,
        args.processed_root,
        args.rejected_path,
        _get_warehouse(spark, args),
        args.source or DEFAULT_SOURCE,
    )


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Publish every execution date that the processed zone lacks or holds differently."""
    backfill(_load_envelopes(spark, args, args.processed_root), args.processed_root)


def _reload(spark: SparkSession, args: Arguments) -> None:
    """Replace the load table with one published date."""
    daily_ingest.load_date(
        _get_warehouse(spark, args), args.processed_root, args.execution_date
    )


def _build(spark: SparkSession, args: Arguments) -> None:
    """Build the staging view, the results, the fact table and the team table."""
    build_models.build_and_describe(_get_warehouse(spark, args), args.scope).show()


def _test(spark: SparkSession, args: Arguments) -> None:
    """Run the models' own data tests, or declared ones, and fail if any of them does."""
    warehouse = _get_warehouse(spark, args)
    models = {
        LOAD_TABLE: warehouse.table(LOAD_TABLE),
        **build_models.read_models(warehouse),
    }
    named = {model.name: rows for model, rows in models.items()}
    tests = read_tests(args.tests, named) if args.tests else ()
    _show_and_require_passed(build_models.check_models(warehouse, models, tests))


def _check(spark: SparkSession, args: Arguments) -> None:
    """Run declared data tests on the tables of a data folder, and fail if any of them does."""
    _show_and_require_passed(
        materialize(declared_data_tests(spark, args.data_dir, args.tests))
    )


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the leagues that one date's load touches, or all, and publish those no worse."""
    loaded = read_table(spark, args.data_dir, "raw_matches")
    require_disjoint_paths(spark, args.data_dir, args.output_path)
    if args.execution_date:
        of_date = loaded.filter(loaded.execution_date == args.execution_date)
        loaded = semi_join(loaded, of_date, LEAGUE)
    decisions = AuditedMarts(spark, args.output_path).publish(
        loaded, hold_back=not args.force
    )
    decisions.groupBy("decision").count().show()


def _report(spark: SparkSession, args: Arguments) -> None:
    """Publish league tables, statistics and audits from one pass over the load table."""
    publish_reports(_get_warehouse(spark, args), args.only).show(
        len(REPORTS), truncate=False
    )


def _rebuild(spark: SparkSession, args: Arguments) -> None:
    """Go from all envelopes to tested marts with a league table per competition."""
    envelopes = read_table(spark, args.data_dir, "match_envelopes")
    warehouse = _get_warehouse(spark, args)
    require_disjoint_paths(spark, args.data_dir, args.output_path, args.rejected_path)
    build_models.build_from_envelopes(
        envelopes, args.output_path, args.rejected_path, warehouse
    )
    require_passed(warehouse.table(build_models.TEST_REPORT))


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Copy a load history without the rows that same-day reruns superseded."""
    compact_reruns(spark, args.input_path, args.output_path).groupBy().sum().show()


def _upsert(spark: SparkSession, args: Arguments) -> None:
    """Merge the envelopes into the current matches, which start as the staged load table."""
    envelopes = _load_envelopes(spark, args, args.output_path)
    table = current_matches_table(spark, args.output_path)
    if table.last_version() < 0:
        table.commit(stage_matches(read_table(spark, args.data_dir, "raw_matches")))
    merge_envelopes(table, envelopes).groupBy("action").count().show()


def _reingest(spark: SparkSession, args: Arguments) -> None:
    """Replace a window of the stored matches, which start as the load table's newest rows."""
    require_disjoint_paths(
        spark, args.data_dir, args.output_path, args.raw_root, args.rejected_path
    )
    matches = match_table(spark, args.output_path, RAW_MATCHES_SCHEMA)
    if matches.last_version() < 0:
        matches.commit(
            deduplicate_matches(read_table(spark, args.data_dir, "raw_matches"))
        )
    actions = reingest_window(
        read_table(spark, args.data_dir, "api_responses"),
        matches,
        args.raw_root,
        args.rejected_path,
        source=args.source or DEFAULT_SOURCE,
        **_get_filter_options(args),
    )
    actions.groupBy("action").count().show()


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Apply one date's load, or else all loads, to the stored league tables."""
    loaded = read_table(spark, args.data_dir, "raw_matches")
    if args.execution_date:
        loaded = loaded.filter(loaded.execution_date == args.execution_date)
    LeagueStore(spark, args.output_path).apply(loaded)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Start or resume a streaming job."""
    table, start = STREAM_JOBS[args.job]
    target = StreamTarget(args.output_path, args.interval)
    start(stream_table(spark, args.data_dir, table), target).finish()


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query, and store its result or show the first rows."""
    if args.output_path:
        require_disjoint_paths(spark, args.data_dir, args.output_path)
    query = discover_queries()[args.name]
    selection = _get_filter_options(args)
    parameters = inspect.signature(query).parameters
    if refused := selection.keys() - parameters:
        raise UsageError(f"{args.name} takes no {' or '.join(sorted(refused))}")
    # A selection of the user's own replaces the query's usual window, so other bounds are open.
    bounds = {
        name: None
        for name in ("date_from", "date_to")
        if selection and name in parameters
    }
    result = query(spark, args.data_dir, **bounds | selection)
    if args.output_path:
        replace_parquet(result, args.output_path)
    else:
        result.show()


def _get_filter_options(args: Arguments) -> dict[str, str]:
    names = (option.replace("-", "_") for option in FILTER_OPTIONS)
    return {
        name: getattr(args, name) for name in names if getattr(args, name) is not None
    }


def _show_and_require_passed(report: DataFrame) -> None:
    report.orderBy("passed", *report.columns[:3]).show(1000, truncate=False)
    require_passed(report)


def _iso_date(text: str) -> str:
    return date.fromisoformat(text).isoformat()


def _load_envelopes(spark: SparkSession, args: Arguments, output: str) -> DataFrame:
    """The delivered envelopes. Those that the job will skip are listed, if a path is given."""
    envelopes = read_table(spark, args.data_dir, "match_envelopes")
    if args.rejected_path:
        require_disjoint_paths(spark, args.data_dir, output, args.rejected_path)
        write_rejected(validate_envelopes(envelopes), args.rejected_path)
    return envelopes


def _get_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    schemas = {layer: getattr(args, f"{layer}_schema") for layer in LAYERS}
    warehouse = Warehouse(
        spark, args.warehouse, args.schema, schemas
    ).attach_stored_tables()
    if path := getattr(args, "load_path", None):
        warehouse.attach_table(LOAD_TABLE, path, RAW_MATCHES_SCHEMA)
    return warehouse


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(prog="scorebook", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(
        run: Callable[[SparkSession, Arguments], None],
        *required: str,
        optional: Sequence[str] = (),
        warehouse: bool = False,
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        summary = run.__doc__
        sub = commands.add_parser(name, help=summary, description=summary)
        sub.set_defaults(run=run)
        for option in (*required, *optional):
            kind = _iso_date if option in DATE_OPTIONS else str
            needed = option in required
            sub.add_argument(
                f"--{option}", type=kind, required=needed, help=OPTIONS[option]
            )
        if warehouse:
            sub.add_argument(
                "--warehouse", required=True, help="root of the warehouse's tables"
            )
            sub.add_argument(
                "--schema", default="scorebook", help="default schema of the layers"
            )
            for layer in LAYERS:
                sub.add_argument(
                    f"--{layer}-schema", help=f"schema of the {layer} layer"
                )
        return sub

    for sub in (
        command(_clean, "input-path", "output-path", optional=["rejected-path"]),
        command(_quarantine, "input-path", "output-path"),
    ):
        layouts = "; ".join(f"{name}: {meaning}" for name, meaning in LAYOUTS.items())
        sub.add_argument("--layout", choices=LAYOUTS, default="files", help=layouts)
    command(_land, "data-dir", "raw-root", optional=["source"])
    zones = ("raw-root", "processed-root", "rejected-path")
    command(
        _ingest,
        "data-dir",
        "execution-date",
        *zones,
        optional=["source"],
        warehouse=True,
    )
    command(_backfill, "data-dir", "processed-root", optional=["rejected-path"])
    command(_reload, "processed-root", "execution-date", warehouse=True)
    command(_build, optional=["load-path"], warehouse=True).add_argument(
        "--scope",
        nargs="*",
        default=[],
        help="columns that separate leagues, such as competition",
    )
    command(_test, optional=["load-path", "tests"], warehouse=True)
    command(_check, "data-dir", "tests")
    command(
        _publish, "data-dir", "output-path", optional=["execution-date"]
    ).add_argument(
        "--force",
        action="store_true",
        help="publish leagues whose data tests got worse too",
    )
    command(_report, optional=["load-path"], warehouse=True).add_argument(
        "--only",
        nargs="+",
        default=[],
        choices=REPORTS,
        metavar="NAME",
        help="any of %(choices)s",
    )
    command(_rebuild, "data-dir", "output-path", "rejected-path", warehouse=True)
    command(_compact, "input-path", "output-path")
    command(_upsert, "data-dir", "output-path", optional=["rejected-path"])
    paths = ("data-dir", "output-path", "raw-root", "rejected-path")
    command(_reingest, *paths, optional=[*FILTER_OPTIONS, "source"])
    command(_refresh, "data-dir", "output-path", optional=["execution-date"])
    command(_stream, "data-dir", "output-path", optional=["interval"]).add_argument(
        "job", choices=STREAM_JOBS
    )
    command(_query, "data-dir", optional=["output-path", *FILTER_OPTIONS]).add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see the list command"
    )
    commands.add_parser("list", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:<28}{query.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        with scratch_scope():
            args.run(get_session(), args)
    except (NothingAccepted, DataTestsFailed, FileNotFoundError) as error:
        logger.error("%s failed: %s", args.command, error)
        return 1
    except (BadDeclaration, UsageError) as error:
        logger.error("%s was not run: %s", args.command, error)
        return 2
    return 0
