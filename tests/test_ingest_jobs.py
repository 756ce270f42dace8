"""Tests for landing, cleaning, publishing and loading: partition layout, reruns and recovery."""

import json

import pytest

from scorebook import storage
from scorebook.ingest.cleaning import select_matches
from scorebook.ingest.validation import NothingAccepted, validate_batch
from scorebook.plans import daily_ingest
from scorebook.plans.backfill import backfill
from scorebook.plans.build_models import STAGED, build_staging
from scorebook.plans.clean_files import clean_files
from scorebook.plans.daily_ingest import (
    describe_load,
    ingest_date,
    land_responses,
    load_date,
)
from scorebook.plans.league_refresh import LeagueStore
from scorebook.sources import processed_zone
from scorebook.sources.warehouse import LOAD_TABLE, Warehouse
from tests.builders import (
    data_files,
    data_folders,
    day,
    envelope,
    envelope_text,
    frame,
    match,
    response,
    small_league,
)
from tests.compare import rows
from tests.stops import stop_at_call

# Deliberately invalid synthetic files, each with its expected rejection reason.
INVALID_FILE_CASES = {
    "cut.json": (envelope_text([match(1)])[:200], "NOT_JSON"),
    "zero.json": ("", "NOT_JSON"),
    "text.json": (envelope_text([match(1, matchday="n/a")]), "SCHEMA_MISMATCH"),
    "none.json": (envelope_text([]), "EMPTY"),
    "no_id.json": (envelope_text([match(1), match(None)]), "NULL_ID"),
}


@pytest.fixture
def landed(tmp_path):
    landing_dir = tmp_path / "landed files" / "year=2026"
    landing_dir.mkdir(parents=True)
    (landing_dir / "good.json").write_text(envelope_text(small_league()))
    (landing_dir / "notes.txt").write_text("not a landed file")
    for name, (content, _) in INVALID_FILE_CASES.items():
        (landing_dir / name).write_text(content)
    return landing_dir


def collect_by_file_name(df, *columns):
    return {
        path.split("/")[-1]: tuple(values)
        for path, *values in rows(df, "file_path", *columns)
    }


def test_cleaning_partitions_valid_data_by_month_and_reports_rejected_files(
    spark, landed, tmp_path
):
    output_dir = tmp_path / "clean"
    assert clean_files(spark, str(landed.parent), str(output_dir)).count() == 10
    partitions = [
        "year=2025/month=12",
        "year=2025/month=8",
        "year=2026/month=1",
        "year=2026/month=2",
    ]
    assert data_folders(output_dir) == partitions
    assert all(name.endswith(".snappy.parquet") for name in data_files(output_dir))
    rejected_df = spark.read.parquet(f"{output_dir}_rejected")
    assert collect_by_file_name(rejected_df, "reason") == {
        name: case[1:] for name, case in INVALID_FILE_CASES.items()
    }


def test_cleaning_overwrites_all_partitions_unless_no_file_is_valid(
    spark, landed, tmp_path
):
    session = spark.newSession()
    output_dir = tmp_path / "clean"
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    clean_files(session, str(landed), str(output_dir))
    (landed / "good.json").write_text(
        envelope_text([match(1), match(2, match_date="TBD")])
    )
    cleaned_df = clean_files(session, str(landed), str(output_dir))
    assert rows(cleaned_df, "match_id", "year", "month") == [
        (1, 2025, 8),
        (2, None, None),
    ]

    files_before = data_files(output_dir)
    (landed / "good.json").write_text(envelope_text([]))
    with pytest.raises(NothingAccepted):
        clean_files(session, str(landed), str(output_dir))
    assert data_files(output_dir) == files_before


def test_cleaning_never_overwrites_its_input(spark, landed):
    with pytest.raises(ValueError, match="must lie outside"):
        clean_files(spark, str(landed), str(landed.parent))


@pytest.mark.parametrize(
    "loaded, verdict",
    [([], (0, 0, False, True)), ([match(1), match(None)], (2, 1, True, False))],
)
def test_flat_rows_are_validated_as_one_batch(spark, loaded, verdict):
    assert rows(validate_batch(frame(spark, loaded))) == [verdict]


@pytest.mark.parametrize(
    "bounds, expected",
    [
        ((None, None), [1, 2, 3, None]),
        (("2025-08-16", "2025-08-16"), [1]),
        (("2025-08-17", None), [2]),
        ((None, "2025-08-17"), [1, 2]),
    ],
)
def test_either_date_bound_is_optional(spark, bounds, expected):
    matches = [match(1), match(2, kickoff=day(1)), match(3, match_date="TBD"), None]
    envelopes = [envelope(1, matches), envelope(2, [match(4)], competition="pl")]
    selected_df = select_matches(
        frame(spark, envelopes, "match_envelopes"), "PL", *bounds
    )
    assert [match_id for (match_id,) in rows(selected_df, "match_id")] == expected


def test_landing_preserves_response_body(spark, tmp_path):
    body = {"matches": [{"id": "odd"}], "unknown": {"text": 'two\nlines, "é" and  '}}
    api_response = response(
        1, body=json.dumps(body, indent=2, ensure_ascii=False), competition='A"}'
    )
    land_responses(
        frame(spark, [api_response], "api_responses"), str(tmp_path), source="test"
    )
    (file_path,) = data_files(tmp_path)
    assert file_path.startswith("year=2026/month=03/day=14/") and file_path.endswith(
        ".json"
    )
    assert json.loads((tmp_path / file_path).read_bytes()) == {
        "ingested_at": "2026-03-14T06:00:00",
        "execution_date": "2026-03-14",
        "source": "test",
        "competition": 'A"}',
        "data": body,
    }


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def ingest(spark, warehouse, tmp_path):
    responses = [
        response(1, [match(1), match(2, kickoff=day(30))]),
        response(2, [match(9)], competition="CUP"),
        response(
            3, minute=5, competition="CUP", body="<html>made-up error page</html>"
        ),
        response(4, [match(3)], date="2026-03-15"),
        response(5, [match(None)], date="2026-03-16"),
        response(6, date="2026-03-17", http_status=500),
    ]
    zone_roots = [str(tmp_path / zone) for zone in ("raw", "processed", "rejected")]
    responses_df = frame(spark, responses, "api_responses")
    return lambda run_date: ingest_date(responses_df, run_date, *zone_roots, warehouse)


def test_ingest_replaces_table_and_earlier_dates_can_be_reloaded(
    ingest, warehouse, tmp_path
):
    assert rows(ingest("2026-03-14"), "match_id") == [(1,), (2,)]
    assert rows(ingest("2026-03-15"), "match_id") == [(3,)]
    assert data_folders(tmp_path / "processed") == [
        "run_date=2026-03-14/year=2025/month=8",
        "run_date=2026-03-14/year=2025/month=9",
        "run_date=2026-03-15/year=2025/month=8",
    ]
    rejected_df = warehouse.spark.read.parquet(str(tmp_path / "rejected"))
    assert rows(rejected_df, "response_id", "competition", "reason") == [
        (3, "CUP", "NOT_JSON")
    ]

    (tmp_path / "processed/run_date=2026-03-14/notes.txt").write_text("not Parquet")
    reloaded_df = load_date(warehouse, str(tmp_path / "processed"), "2026-03-14")
    assert rows(describe_load(reloaded_df)) == [("PL", "2026-03-14", 2, 2, 1)]


def test_staging_view_and_standings_reflect_ingested_data(
    spark, ingest, warehouse, tmp_path
):
    warehouse.replace_table(LOAD_TABLE, frame(spark, small_league()))
    build_staging(warehouse)
    store = LeagueStore(spark, str(tmp_path / "leagues"))
    store.apply(ingest("2026-03-14"))
    assert rows(warehouse.table(STAGED), "match_id") == [(1,), (2,)]
    store.apply(ingest("2026-03-15"))
    assert rows(store.tables.read(), "season", "team_id", "played") == [
        (2025, 1, 3),
        (2025, 2, 3),
    ]


def test_ingest_creates_and_cleans_up_one_scratch_table(ingest, monkeypatch):
    created_dirs = []
    original_scratch_folder = storage.scratch_folder

    def spy_scratch_folder(*args):
        created_dirs.append(original_scratch_folder(*args))
        return created_dirs[-1]

    monkeypatch.setattr(storage, "scratch_folder", spy_scratch_folder)
    for run_count in (1, 2):
        loaded_df = ingest("2026-03-14")
        assert len(created_dirs) == run_count and not storage.is_folder(
            loaded_df.sparkSession, created_dirs[-1]
        )


def test_date_without_valid_matches_raises_and_preserves_table(
    ingest, warehouse, tmp_path
):
    ingest("2026-03-15")
    for run_date in ("2026-03-16", "2026-03-17"):
        with pytest.raises(NothingAccepted):
            ingest(run_date)
    (tmp_path / "processed/run_date=2026-03-16").mkdir()
    (tmp_path / "processed/run_date=2026-03-16/_SUCCESS").touch()
    for run_date in ("2026-03-16", "2026-03-17"):
        with pytest.raises(FileNotFoundError):
            load_date(warehouse, str(tmp_path / "processed"), run_date)
    assert rows(warehouse.table(LOAD_TABLE), "match_id") == [(3,)]


def test_ingest_recovers_from_failure_at_any_step(ingest, tmp_path):
    steps = [
        (daily_ingest, "pass_gate"),
        (processed_zone, "publish_date"),
        (Warehouse, "attach_table"),
    ]
    for step in steps:
        with stop_at_call(*step):
            ingest("2026-03-14")
    assert rows(ingest("2026-03-14"), "match_id") == [(1,), (2,)]
    assert len(data_files(tmp_path / "raw")) == 1
    assert len(data_files(tmp_path / "processed")) == 2


def create_envelopes_df(spark, **matches_by_date):
    envelopes = [
        envelope(day_number, matches, execution_date=f"2026-01-0{day_number}")
        for day_number, matches in enumerate(matches_by_date.values(), 1)
    ]
    return frame(spark, envelopes, "match_envelopes")


def test_backfill_resumes_without_rewriting_published_partitions(spark, tmp_path):
    envelopes_df = create_envelopes_df(
        spark, one=[match(1)], two=[match(2)], three=[match(3, kickoff=None)]
    )
    zone_root = tmp_path / "zone"
    with stop_at_call(processed_zone, "publish_months", 2):
        backfill(envelopes_df, str(zone_root), dates_per_write=1)
    (published_file,) = data_files(zone_root)

    assert rows(backfill(envelopes_df, str(zone_root)), "match_id") == [
        (1,),
        (2,),
        (3,),
    ]
    all_files = data_files(zone_root)
    assert published_file in all_files and len(all_files) == 3
    backfill(envelopes_df, str(zone_root))
    assert data_files(zone_root) == all_files


def test_republishing_drops_stale_partitions_and_preserves_dates_without_valid_rows(
    spark, tmp_path
):
    two_month_matches = [match(1), match(2, kickoff=day(30))]
    backfill(
        create_envelopes_df(
            spark, moved=two_month_matches, fixed=[match(3)], bad=[match(4)]
        ),
        str(tmp_path),
    )
    one_month_matches = [match(1), match(2)]
    updates_df = create_envelopes_df(
        spark, moved=one_month_matches, fixed=[match(3, score=(4, 0))], bad=[None]
    )
    backfill(updates_df, str(tmp_path))
    processed_df = spark.read.parquet(str(tmp_path))
    expected = [(1, 8, 1), (2, 8, 1), (3, 8, 4), (4, 8, 1)]
    assert rows(processed_df, "match_id", "month", "home_score") == expected
