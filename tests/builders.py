"""Test data builders. All clubs, matches and documents are synthetic."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from scorebook.schemas import TABLE_SCHEMAS

CLUBS = {1: "Alder", 2: "Birch", 3: "Cedar", 4: "Dune", 5: "Elm"}

EARLIER = "2026-01-05T06:00:00"
LATER = "2026-01-05T07:30:00.123456"
KICKOFF = datetime(2025, 8, 16, 14)


def day(offset_days: float) -> datetime:
    """Return the kick-off time ``offset_days`` after ``KICKOFF``."""
    return KICKOFF + timedelta(days=offset_days)


def match(match_id, home=1, away=2, score=(1, 0), kickoff=KICKOFF, **overrides) -> dict:
    """Build a load table row: finished if it has a score, otherwise scheduled."""
    home_score, away_score = score or (None, None)
    winner = overrides.get("winner", score and _winner(home_score, away_score))
    ingested_at = overrides.get("ingested_at", LATER)
    home_result_by_winner = {"HOME_TEAM": "WIN", "AWAY_TEAM": "LOSS", "DRAW": "DRAW"}
    row = {
        "ingested_at": ingested_at,
        "execution_date": ingested_at[:10],
        "match_id": match_id,
        "match_date": kickoff and kickoff.isoformat() + "Z",
        "status": "FINISHED" if score else "SCHEDULED",
        "matchday": 1,
        "stage": "LEAGUE",
        "home_score": home_score,
        "away_score": away_score,
        "home_score_ht": 0 if score else None,
        "away_score_ht": 0 if score else None,
        "winner": winner,
        "match_timestamp": kickoff,
        "total_goals": sum(score) if score else None,
        "home_result": home_result_by_winner.get(winner, "UNKNOWN"),
        "competition": "PL",
        "season": 2025,
    }
    for side, team_id in (("home", home), ("away", away)):
        short_name = None if team_id is None else CLUBS.get(team_id, f"Club{team_id}")
        row[f"{side}_team_id"], row[f"{side}_team_short"] = team_id, short_name
        row[f"{side}_team_name"] = short_name and f"{short_name} FC"
    return row | overrides


def entry(row: dict | None) -> dict | None:
    """Convert a load table row to a match entry in the provider's API format."""
    if row is None:
        return None

    def build_team(side: str) -> dict:
        fields = {"id": "id", "name": "name", "shortName": "short"}
        return {field: row[f"{side}_team_{suffix}"] for field, suffix in fields.items()}

    return {
        "id": row["match_id"],
        "utcDate": row["match_date"],
        **{name: row[name] for name in ("status", "matchday", "stage")},
        "homeTeam": build_team("home"),
        "awayTeam": build_team("away"),
        "score": {
            "winner": row["winner"],
            "fullTime": {"home": row["home_score"], "away": row["away_score"]},
            "halfTime": {"home": row["home_score_ht"], "away": row["away_score_ht"]},
        },
    }


def payload(matches: Iterable[dict | None]) -> dict:
    return {"matches": [entry(row) for row in matches]}


def envelope(envelope_id, matches, ingested_at=LATER, **overrides) -> dict:
    return {
        "envelope_id": envelope_id,
        "ingested_at": ingested_at,
        "execution_date": ingested_at[:10],
        "source": "test",
        "competition": "PL",
        "data": payload(matches),
    } | overrides


def envelope_text(matches, **overrides) -> str:
    """Build the JSON content of one landed envelope file."""
    return json.dumps(envelope(0, matches, **overrides), indent=2)


def response(
    response_id, matches=(), minute: float = 0, date="2026-03-14", **overrides
) -> dict:
    """Build an API response fetched ``minute`` minutes after 06:00 on ``date``."""
    return {
        "response_id": response_id,
        "competition": "PL",
        "execution_date": date,
        "attempt": 1,
        "fetched_at": datetime.fromisoformat(date) + timedelta(hours=6, minutes=minute),
        "http_status": 200,
        "body": json.dumps(payload(matches)),
    } | overrides


def frame(
    spark: SparkSession, rows: Iterable[dict], table: str = "raw_matches"
) -> DataFrame:
    return spark.createDataFrame(_rows_to_arrow(rows, table))


def with_shuffle_partitions(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Create a session with ``num_partitions`` shuffle partitions and AQE coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def write_table(data_dir: Path, table: str, rows: Iterable[dict]) -> str:
    """Append one Parquet file to a table in ``data_dir`` and return ``data_dir``."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it, so a running stream never sees a partial file.
    final_path = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    temp_path = table_dir / "_writing"
    pq.write_table(_rows_to_arrow(rows, table), temp_path)
    temp_path.rename(final_path)
    return str(data_dir)


def data_files(root: Path) -> list[str]:
    """Return the sorted relative paths of the data files under ``root``."""
    return sorted(str(path.relative_to(root)) for path in Path(root).rglob("part-*"))


def data_folders(root: Path) -> list[str]:
    return sorted({str(Path(file_path).parent) for file_path in data_files(root)})


def small_league() -> list[dict]:
    """Build two snapshots with a correction, a cancellation, tied standings and a home-only team."""
    parse_time = datetime.fromisoformat
    in_play = {"status": "IN_PLAY", "winner": None}
    return [
        match(101, 1, 2, (1, 0), parse_time("2025-08-15T19:00"), ingested_at=EARLIER),
        match(
            102,
            2,
            1,
            (0, 1),
            parse_time("2026-01-05T05:00"),
            ingested_at=EARLIER,
            **in_play,
        ),
        match(107, 1, 3, (5, 0), parse_time("2025-08-23T14:00"), ingested_at=EARLIER),
        match(101, 1, 2, (2, 0), parse_time("2025-08-15T19:00")),
        match(102, 2, 1, (1, 1), parse_time("2026-01-05T05:00")),
        match(103, 3, 4, (3, 1), parse_time("2025-08-16T14:00")),
        match(104, 4, 3, (2, 2), parse_time("2025-12-31T20:00")),
        match(105, 5, 4, (0, 1), parse_time("2026-01-03T15:00")),
        match(106, 2, 3, None, parse_time("2026-02-01T15:00")),
        match(107, 1, 3, None, parse_time("2025-08-23T14:00"), status="CANCELLED"),
    ]


def _winner(home_score: int, away_score: int) -> str:
    if home_score == away_score:
        return "DRAW"
    return "HOME_TEAM" if home_score > away_score else "AWAY_TEAM"


def _rows_to_arrow(rows: Iterable[dict], table: str) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table]))
