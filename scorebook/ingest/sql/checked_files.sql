-- The parsed envelopes of a relation `files`, which the caller defines, and why any is rejected.
WITH declared (pattern, expected) AS (
    VALUES
        ('ingested_at|execution_date|source|competition', 'string'),
        ('data|data.matches\[\](.homeTeam|.awayTeam|.score(.fullTime|.halfTime)?)?', 'object'),
        ('data.matches', 'array'),
        ('data.matches\[\].(utcDate|status|stage|score.winner)', 'string'),
        ('data.matches\[\].(home|away)Team.(name|shortName)', 'string'),
        ('data.matches\[\].(id|matchday|(home|away)Team.id)', 'number'),
        ('data.matches\[\].score.(full|half)Time.(home|away)', 'number')
), mistyped AS (
    SELECT file_path
    FROM (SELECT DISTINCT * FROM $json_values)
    JOIN declared ON regexp_full_match(json_path, pattern) AND json_type NOT IN ('null', expected)
), parsed AS (
    SELECT file_path, content, unnest(try(from_json(content, '{
        "ingested_at": "text", "execution_date": "text", "competition": "text",
        "data": {"matches": [{
            "id": "bigint", "utcDate": "text", "status": "text", "matchday": "bigint",
            "stage": "text",
            "homeTeam": {"id": "bigint", "name": "text", "shortName": "text"},
            "awayTeam": {"id": "bigint", "name": "text", "shortName": "text"},
            "score": {"winner": "text", "fullTime": {"home": "bigint", "away": "bigint"},
                "halfTime": {"home": "bigint", "away": "bigint"}}
        }]}
    }')))
    FROM files
)
SELECT *,
    CASE
        WHEN try(json_type(content)) IS DISTINCT FROM 'OBJECT' THEN 'NOT_JSON'
        WHEN file_path IN (FROM mistyped) THEN 'SCHEMA_MISMATCH'
        WHEN coalesce(len(data.matches), 0) = 0 THEN 'EMPTY'
        WHEN len([entry FOR entry IN data.matches IF entry.id IS NULL]) > 0 THEN 'NULL_ID'
    END AS reason
FROM parsed
