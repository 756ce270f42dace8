"""Tests for streaming jobs with incremental, out-of-order input, failures and batch replays."""

import pytest
from pyspark.errors import StreamingQueryException

from scorebook.sources.tables import stream_table
from scorebook.specs import spec_sql
from scorebook.streaming import queries
from scorebook.streaming.envelopes import start_volume_monitor
from scorebook.streaming.runner import StreamTarget
from tests.builders import (
    EARLIER,
    data_files,
    day,
    envelope,
    match,
    response,
    write_table,
)
from tests.compare import assert_tables_equal, rows, run_sql
from tests.messy import generate_messy_tables
from tests.stops import SimulatedJobFailure

INPUT_TABLE_BY_JOB = {
    "stream_clean_matches": "match_envelopes",
    "stream_current_matches": "match_envelopes",
    "stream_result_alerts": "match_envelopes",
    "stream_ingest_volume": "match_envelopes",
    "stream_league_table": "raw_matches",
    "stream_dedup_loads": "raw_matches",
    "stream_fetch_outages": "api_responses",
    "stream_retry_recovery": "api_responses",
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends input rows, resumes a job and returns its result."""

    def append_and_run(job_name, input_rows):
        data_dir = write_table(
            tmp_path / "input", INPUT_TABLE_BY_JOB[job_name], input_rows
        )
        return getattr(queries, job_name)(spark, data_dir, str(tmp_path / "job"))

    return append_and_run


def remove_checkpoint_commit(job_dir, batch_id):
    """Delete a batch's checkpoint commits to simulate a failure just after writing its output."""
    commit_files = list(job_dir.glob(f"checkpoints/*/commits/*{batch_id}*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()


@pytest.mark.parametrize("name", INPUT_TABLE_BY_JOB)
def test_incremental_runs_with_replay_match_batch_result(deliver, tmp_path, name):
    input_rows = generate_messy_tables(seed=2)[INPUT_TABLE_BY_JOB[name]]
    deliver(name, input_rows[0::3])
    deliver(name, input_rows[1::3])
    remove_checkpoint_commit(tmp_path / "job", 1)
    result_df = deliver(name, input_rows[2::3])
    assert_tables_equal(result_df, run_sql(str(tmp_path / "input"), spec_sql(name)))


def test_rejected_envelopes_are_recorded_without_failing_job(spark, deliver, tmp_path):
    assert deliver(
        "stream_clean_matches", [envelope(1, []), envelope(2, [None])]
    ).isEmpty()
    assert rows(
        deliver("stream_clean_matches", [envelope(3, [match(7)])]), "match_id"
    ) == [(7,)]
    rejected_df = spark.read.parquet(str(tmp_path / "job/rejected"))
    assert rows(rejected_df, "envelope_id", "reason") == [(1, "EMPTY"), (2, "NULL_ID")]


def test_batch_writes_one_file_per_month_regardless_of_input_partitions(
    deliver, tmp_path
):
    envelopes = [
        envelope(key, [match(1), match(2, kickoff=day(30))]) for key in range(8)
    ]
    for row in envelopes[1:]:
        write_table(tmp_path / "input", "match_envelopes", [row])
    assert deliver("stream_clean_matches", envelopes[:1]).count() == 16
    assert len(data_files(tmp_path / "job/matches")) == 2


def test_result_alerts_once_and_is_renumbered_by_late_envelope(
    spark, deliver, tmp_path
):
    deliver("stream_result_alerts", [envelope(1, [match(1, score=(1, 0))])])
    remove_checkpoint_commit(tmp_path / "job", 0)
    late_batch = [
        envelope(2, [match(1, score=(2, 0))], EARLIER),
        envelope(3, [match(1, score=(1, 0))]),
    ]
    results_df = deliver("stream_result_alerts", late_batch)
    assert rows(results_df, "result_no", "home_score") == [(1, 2), (2, 1)]
    assert rows(spark.read.parquet(str(tmp_path / "job/alerts")), "home_score") == [
        (1,),
        (2,),
    ]


def test_alerts_are_not_lost_on_failure_or_rewritten_on_replay(
    spark, deliver, tmp_path
):
    def simulate_failure(*_):
        raise SimulatedJobFailure

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StreamTarget, "append_batch", simulate_failure)
        deliver("stream_result_alerts", [envelope(1, [match(1), match(1)])])
    deliver("stream_result_alerts", [envelope(2, [match(1), match(2)])])
    alerts_dir = tmp_path / "job/alerts"
    files_before_replay = data_files(alerts_dir)

    remove_checkpoint_commit(tmp_path / "job", 1)
    deliver("stream_result_alerts", [envelope(3, [match(2)], EARLIER)])
    assert set(files_before_replay) <= set(data_files(alerts_dir))
    assert rows(spark.read.parquet(str(alerts_dir)), "match_id", "batch_id") == [
        (1, 0),
        (2, 1),
    ]


def test_late_failure_merges_two_outages(deliver):
    def ingest_failures(*minutes):
        failures = [
            response(minute, minute=minute, http_status=500) for minute in minutes
        ]
        return rows(deliver("stream_fetch_outages", failures), "failures")

    assert ingest_failures(0, 15) == [(1,), (1,)]
    assert ingest_failures(7) == [(3,)]


def test_league_table_drops_team_when_its_only_match_is_cancelled(deliver):
    assert deliver("stream_league_table", [match(1, ingested_at=EARLIER)]).count() == 2
    assert deliver("stream_league_table", [match(1, status="CANCELLED")]).isEmpty()


def test_running_job_picks_up_new_files(spark, tmp_path):
    data_dir = write_table(tmp_path / "input", "match_envelopes", [])
    target = StreamTarget(str(tmp_path / "job"), interval="100 milliseconds")
    job = start_volume_monitor(stream_table(spark, data_dir, "match_envelopes"), target)
    try:
        for envelope_number in (1, 2):
            write_table(
                data_dir, "match_envelopes", [envelope(envelope_number, [match(1)])]
            )
            job.queries[0].processAllAvailable()
            assert rows(job.read(), "envelopes") == [(envelope_number,)]
    finally:
        job.stop()
