"""End-to-end tests for CLI commands, from argument parsing to exit status."""

import uuid

import pytest

from scorebook.cli import main
from tests.builders import (
    day,
    envelope,
    envelope_text,
    match,
    response,
    small_league,
    write_table,
)
from tests.compare import rows


@pytest.fixture
def run(spark, tmp_path):
    """Run a command, expanding ``~`` to ``tmp_path`` and WAREHOUSE to per-test warehouse options."""
    write_table(tmp_path / "data", "raw_matches", small_league())
    write_table(tmp_path / "data", "api_responses", [response(1, small_league()[3:])])
    write_table(
        tmp_path / "data",
        "match_envelopes",
        [envelope(1, [match(1, status="AWARDED")])],
    )
    warehouse_args = f"--warehouse ~/warehouse --schema cli_{uuid.uuid4().hex}"

    def run_command(command_line: str) -> int:
        args = command_line.replace("WAREHOUSE", warehouse_args).split()
        return main([arg.replace("~", str(tmp_path)) for arg in args])

    return run_command


def test_daily_pipeline_runs_from_ingest_to_report(run, capsys):
    zone_args = (
        "--raw-root ~/raw --processed-root ~/processed --rejected-path ~/rejected"
    )
    assert (
        run(
            f"ingest --data-dir ~/data --execution-date 2026-03-14 {zone_args} WAREHOUSE"
        )
        == 0
    )
    assert (
        run("reload --processed-root ~/processed --execution-date 2026-03-13 WAREHOUSE")
        == 1
    )
    assert run("build WAREHOUSE --scope competition") == 0
    assert run("test WAREHOUSE") == 0
    assert run("report WAREHOUSE --only league_tables") == 0
    assert "|league_tables|5 " in capsys.readouterr().out


def test_failed_data_test_fails_command(run, caplog):
    assert (
        run(
            "rebuild --data-dir ~/data --output-path ~/out --rejected-path ~/bad WAREHOUSE"
        )
        == 1
    )
    assert run("test WAREHOUSE") == 1
    assert "stg_matches.status accepted_values: 1" in caplog.text


def test_clean_requires_both_paths_and_valid_input_file(run, tmp_path):
    with pytest.raises(SystemExit):
        run("clean --input-path ~/one.json")
    (tmp_path / "one.json").write_text(envelope_text([]))
    assert run("clean --input-path ~/one.json --output-path ~/out") == 1
    assert run("quarantine --input-path ~/one.json --output-path ~/held") == 0
    (tmp_path / "one.json").write_text(envelope_text([match(1)]))
    assert run("clean --input-path ~/one.json --output-path ~/out") == 0


def test_clean_runs_standalone_on_raw_zone(spark, run, tmp_path):
    write_table(
        tmp_path / "data", "api_responses", [response(2, [match(1)], competition="CUP")]
    )
    assert run("land --data-dir ~/data --raw-root ~/raw") == 0
    assert run("clean --input-path ~/raw --output-path ~/out") == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == 8


@pytest.mark.parametrize(
    "line",
    [
        "land --data-dir ~/data --raw-root ~/out",
        "backfill --data-dir ~/data --processed-root ~/out",
        "compact --input-path ~/data/raw_matches.parquet --output-path ~/out",
        "upsert --data-dir ~/data --output-path ~/out",
        "refresh --data-dir ~/data --output-path ~/out --execution-date 2026-01-05",
        "publish --data-dir ~/data --output-path ~/out --execution-date 2026-01-05",
        "reingest --data-dir ~/data --output-path ~/out --raw-root ~/raw --rejected-path ~/bad",
        "stream dedup --data-dir ~/data --output-path ~/out",
    ],
    ids=lambda line: line.split()[0],
)
def test_command_writes_to_given_output_path(run, tmp_path, line):
    assert run(line) == 0
    assert list((tmp_path / "out").rglob("part-*"))


@pytest.mark.parametrize(
    "command", ["backfill --processed-root", "upsert --output-path"]
)
def test_skipped_envelopes_are_written_to_rejected_path(spark, run, tmp_path, command):
    write_table(tmp_path / "data", "match_envelopes", [envelope(2, [match(2), None])])
    assert run(f"{command} ~/out --data-dir ~/data --rejected-path ~/bad") == 0
    rejected_df = spark.read.parquet(str(tmp_path / "bad"))
    assert rows(rejected_df, "envelope_id", "reason") == [(2, "NULL_ID")]


def test_listed_query_writes_result_to_parquet(spark, run, tmp_path, capsys):
    assert run("list") == 0
    assert "biggest_wins" in capsys.readouterr().out
    assert run("query biggest_wins --data-dir ~/data --output-path ~/out") == 0
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert rows(output_df, "place", "match_id") == [(1, 103), (2, 101), (3, 105)]


def test_query_filters_by_competition_and_open_ended_date_range(spark, run, tmp_path):
    cup_envelope = envelope(
        2,
        [match(match_id, kickoff=day(match_id)) for match_id in range(4)],
        competition="CUP",
    )
    write_table(tmp_path / "data", "match_envelopes", [cup_envelope])
    filter_args = "--competition CUP --date-to 2025-08-17"
    assert (
        run(
            f"query match_date_window --data-dir ~/data {filter_args} --output-path ~/out"
        )
        == 0
    )
    assert rows(spark.read.parquet(str(tmp_path / "out")), "match_id") == [(0,), (1,)]
    assert run(f"query biggest_wins --data-dir ~/data {filter_args}") == 2


@pytest.mark.parametrize("name, status", [("Alder FC", 0), ("Alder City", 1)])
def test_team_can_span_competitions_but_must_have_one_name(run, tmp_path, name, status):
    league_matches = [match(1), match(2, 2, 1), match(3, home_team_name=name)]
    envelopes = [
        envelope(1, league_matches),
        envelope(2, [match(4), match(5, 2, 1)], competition="CUP"),
    ]
    write_table(tmp_path / "feed", "match_envelopes", envelopes)
    path_args = "--data-dir ~/feed --output-path ~/out --rejected-path ~/bad"
    assert run(f"rebuild {path_args} WAREHOUSE") == run("test WAREHOUSE") == status


def test_configured_data_tests_run_on_models_and_input_tables(run, tmp_path, caplog):
    config_path = tmp_path / "tests.toml"
    assert run("build WAREHOUSE --load-path ~/data/raw_matches.parquet") == 0
    config_path.write_text(
        'unique = [{ table = "stg_matches", columns = ["match_id"] }]'
    )
    assert run("test WAREHOUSE --tests ~/tests.toml") == 0
    config_path.write_text(
        'unique = [{ table = "raw_matches", columns = ["match_id"] }]'
    )
    assert run("test WAREHOUSE --tests ~/tests.toml") == 1
    assert run("check --data-dir ~/data --tests ~/tests.toml") == 1
    assert caplog.text.count("raw_matches.match_id unique: 3") == 2


@pytest.mark.parametrize(
    "declaration",
    [
        "",
        "not TOML",
        'positive = [{ table = "raw_matches", columns = ["match_id"] }]',
        'unique = [{ table = "no_table", columns = ["match_id"] }]',
        'unique = [{ table = "raw_matches", columns = "match_id" }]',
        'not_null = [{ table = "match_envelopes", columns = ["data.nothing"] }]',
        'accepted_values = [{ table = "raw_matches", columns = ["status"] }]',
    ],
)
def test_rejects_invalid_data_test_config(run, tmp_path, declaration):
    (tmp_path / "tests.toml").write_text(declaration)
    assert run("check --data-dir ~/data --tests ~/tests.toml") == 2
