"""Synthetic input tables with frequent ties, nulls, duplicates and boundary values.

Values are sampled from short lists so that they collide often. The malformed documents are
intentional.
"""

import json
from datetime import datetime, timedelta
from random import Random

from tests.builders import envelope, envelope_text, match, response

TEAMS = [1, 1, 1, 2, 3, 4, 5, 6, -7, 2**40, None]
NAMES = [
    "Alder FC",
    " alder  fc",
    "ÅLDER",
    "Ａlder",
    "𝔸lder",
    'A "B", C',
    "",
    " ",
    None,
]
STATUSES = ["FINISHED"] * 12 + [
    "TIMED",
    "POSTPONED",
    "IN_PLAY",
    "CANCELLED",
    "finished",
    None,
]
COMPETITIONS = ["PL", "PL", "pl", "A/B=1"]
INGESTION_TIMESTAMPS = [
    "2024-02-01T00:00:00",
    "2024-02-01T00:00:00.000000",
    "2024-02-01T00:00:00.000001",
    "2025-09-28T02:30:00",
    "2025-09-28T03:10:00",
    "2026-02-15T23:59:59.500000",
]
DATES = ["2025-12-31", "2026-01-01", "2026-01-04", "2026-01-05"]
KICKOFF_TIMESTAMPS = [
    "2025-12-31T20:00:00Z",
    "2026-01-01T03:00:00+09:00",
    "2026-03-22T20:00:00-05:00",
    "2026-03-22T23:59:59.999999",
    "2026-03-07",
    "2026-03-08",
    "2026-03-22T01:00:00+02:00",
    "2026-02-30T15:00:00Z",
    "31/01/2026 15:00",
    "2026",
    "",
    None,
]
MALFORMED_JSON = [
    "",
    "null",
    "[]",
    "<html>busy</html>",
    '{"matches": [',
    "{} trailing",
    "{}{}",
    "{'a': 1}",
]
EDGE_CASE_PAYLOADS = [
    {},
    {"matches": None},
    {"matches": []},
    {"matches": [None]},
    {"matches": {"id": 1}},
    {
        "matches": [
            {"id": 1, "homeTeam": None, "extra": [[], {}, [1.5, True, {"a": None}]]}
        ]
    },
    {"matches": [{"id": "1"}]},
    {"matches": [{"id": 1, "status": 5}]},
    {"matches": [{"id": 1, "score": []}]},
    {"matches": [{"id": 1, "homeTeam": {"name": {"en": "Alder"}}}]},
    {"matches": [{"ID": 1}]},
    {"matches": [{"id": 1}], "_seal": {"any": "thing"}, "_corrupt": 1},
    {"matches": [{"id": 1}], "deep": json.loads('{"a": [' * 9 + "1, 1" + "]}" * 9)},
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all five input tables, keyed by table name."""
    rng = Random(seed)
    return {
        "raw_matches": _generate_loaded_rows(rng),
        "match_envelopes": _generate_envelopes(rng),
        "match_files": _generate_files(rng),
        "api_responses": _generate_responses(rng),
        "standings_docs": _generate_standings(rng),
    }


def _generate_match(rng: Random, match_id: int | None) -> dict:
    choice = rng.choice
    kickoff = datetime(2025, 9, 14, 2, 30) + timedelta(
        hours=choice([0, 0, 72, 144, 336, 405, 408, 672, 4320, -9000]),
        microseconds=choice([0, 0, 0, 1]),
    )
    row = match(
        match_id,
        choice(TEAMS),
        choice(TEAMS),
        (choice([0, 1, 1, 2, -1]), choice([0, 0, 1, 3])),
        kickoff,
        **choice([{}] * 6 + [{"winner": "DRAW"}, {"winner": "home_team"}]),
        ingested_at=choice(INGESTION_TIMESTAMPS),
        execution_date=choice(DATES),
        status=choice(STATUSES),
        matchday=choice([1, 2, 3, 40, rng.randrange(99), None]),
        stage=choice(["LEAGUE", "LEAGUE", "DIVISION_1", "DIVISIONS", "FINAL", None]),
        home_score_ht=choice([0, 0, 1, 2, None]),
        competition=choice(COMPETITIONS),
        season=choice([2022, 2024, 2025, 2025]),
    )
    if row["home_team_id"] in (1, 2, 3):
        row["home_team_name"] = choice(NAMES[2 * row["home_team_id"] - 2 :])
    for column in (
        "home_score",
        "away_score",
        "total_goals",
        "match_timestamp",
        "match_date",
    ):
        if rng.random() < 0.07:
            row[column] = None
    return row


def _generate_loaded_rows(rng: Random) -> list[dict]:
    rows = []
    for match_id in [*range(220), 2**62, -1, None, None]:
        row = _generate_match(rng, match_id)
        for _ in range(rng.randint(1, 6)):
            rows.append(row)
            new_values = _generate_match(rng, match_id)
            candidate_columns = [
                "ingested_at",
                "execution_date",
                *rng.sample(sorted(row), 3),
            ]
            row = row | {
                column: new_values[column]
                for column in candidate_columns
                if rng.random() < 0.6
            }
    rows.append(match(None, competition="NO IDS"))
    rows.append(match(999, None, None, matchday=500))
    rng.shuffle(rows)
    return rows


def _entries(rng: Random) -> list[dict | None]:
    rows = [
        _generate_match(rng, rng.randrange(200, 260))
        | {"match_date": rng.choice(KICKOFF_TIMESTAMPS)}
        for _ in range(rng.randrange(12))
    ]
    return rows + rng.choice([[]] * 8 + [[None], [match(None)]])


def _generate_ingestion_metadata(rng: Random) -> dict:
    return {
        "ingested_at": rng.choice(INGESTION_TIMESTAMPS),
        "execution_date": rng.choice(DATES),
        "competition": rng.choice(COMPETITIONS),
    }


def _generate_envelopes(rng: Random) -> list[dict]:
    rows = [
        envelope(0, _entries(rng), **_generate_ingestion_metadata(rng))
        for _ in range(50)
    ]
    incomplete_payloads = [None, {"matches": None}, {"matches": [{"id": 5}]}]
    rows += [
        envelope(0, [], data=data, **_generate_ingestion_metadata(rng))
        for data in incomplete_payloads
    ]
    rows += rng.sample(rows, 15)
    rng.shuffle(rows)
    return [row | {"envelope_id": index} for index, row in enumerate(rows)]


def _generate_files(rng: Random) -> list[dict]:
    texts = [
        envelope_text(_entries(rng), **_generate_ingestion_metadata(rng))
        for _ in range(12)
    ]
    texts += [
        envelope_text([], data=data) for data in [*EDGE_CASE_PAYLOADS, None, "text"]
    ]
    texts += [
        envelope_text([match(1)], source=7),
        '{"data": {"matches": [{"id": 3}]}, "é": 1}',
    ]
    indexed_texts = enumerate(texts + MALFORMED_JSON)
    return [
        {"file_path": f"matches/{index}.json", "content": text}
        for index, text in indexed_texts
    ]


def _generate_responses(rng: Random) -> list[dict]:
    rows = [
        response(
            0,
            _entries(rng),
            minute=rng.choice([0, 5, 15, 20, 30, 40, 55, 75])
            + rng.choice([0, 0, 1 / 6e7]),
            date=rng.choice(DATES),
            competition=rng.choice(COMPETITIONS),
            attempt=rng.randint(1, 4),
            date_from=rng.choice([None, "2026-03-13", *["2026-03-14"] * 4]),
            date_to=rng.choice([None, "2026-03-12", "2026-03-13"]),
            http_status=rng.choice([200, 200, 429, 500, None]),
        )
        for _ in range(110)
    ]
    edge_case_bodies = [
        *(json.dumps(data, indent=1) for data in EDGE_CASE_PAYLOADS),
        *MALFORMED_JSON,
        None,
    ]
    for index, body in enumerate(edge_case_bodies):
        rows.append(response(0, [match(1)], 0, DATES[-1], competition=f"ODD{index}"))
        rows.append(response(0, [], 1, DATES[-1], competition=f"ODD{index}", body=body))
    rows.append(response(0, date=DATES[1], competition="DOWN", http_status=None))
    rng.shuffle(rows)
    return [row | {"response_id": index} for index, row in enumerate(rows)]


def _generate_standings(rng: Random) -> list[dict]:
    def generate_entry() -> dict | None:
        fields = {
            "position": rng.randint(1, 3),
            "team": {"id": rng.choice(TEAMS), "name": rng.choice(NAMES)},
            "played": rng.choice([0, 0, 1, 2, 5]),
            "points": rng.choice([0, 0, 3, "3", "under review", None]),
            "goalDifference": -2,
        }
        sampled_fields = {
            name: value for name, value in fields.items() if rng.random() < 0.9
        }
        return rng.choice([sampled_fields] * 9 + [None])

    def generate_table() -> dict:
        table_type = rng.choice(["TOTAL", "TOTAL", "total", "HOME", None])
        return {
            "stage": "LEAGUE",
            "type": table_type,
            "table": [generate_entry() for _ in range(6)],
        }

    def generate_document() -> str:
        season = rng.choice([2024, 2025, "n/a"])
        return json.dumps(
            {"season": season, "standings": [generate_table(), {}, generate_table()]}
        )

    texts = [generate_document() for _ in range(20)]
    texts += [texts[0] + "}", '{"standings": 1}', *MALFORMED_JSON, None]
    return [
        {
            "standings_id": index,
            "source": "test",
            "payload": text,
            **_generate_ingestion_metadata(rng),
        }
        for index, text in enumerate(texts)
    ]
