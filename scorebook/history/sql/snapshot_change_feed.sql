WITH listed AS (
    SELECT *, dense_rank() OVER (PARTITION BY competition, season ORDER BY seen_at) AS number
    FROM (
        SELECT DISTINCT ON (competition, season, seen_at, match_id) * FROM $match_rows ORDER BY age
    )
), snapshots AS (
    SELECT competition, season, number, seen_at AS snapshot_at,
        lag(seen_at) OVER (PARTITION BY competition, season ORDER BY number) AS previous_at
    FROM listed
    GROUP BY competition, season, number, seen_at
), compared AS (
    SELECT competition, season, number, match_id,
        CASE
            WHEN older.age IS NULL THEN 'ADDED'
            WHEN newer.age IS NULL THEN 'REMOVED'
            ELSE 'CHANGED'
        END AS change_type,
        concat_ws(
            ',',
            if(newer.away_score IS DISTINCT FROM older.away_score, 'away_score', NULL),
            if(newer.away_team_id IS DISTINCT FROM older.away_team_id, 'away_team_id', NULL),
            if(newer.home_score IS DISTINCT FROM older.home_score, 'home_score', NULL),
            if(newer.home_team_id IS DISTINCT FROM older.home_team_id, 'home_team_id', NULL),
            if(newer.match_timestamp IS DISTINCT FROM older.match_timestamp,
                'match_timestamp', NULL),
            if(newer.status IS DISTINCT FROM older.status, 'status', NULL),
            if(newer.winner IS DISTINCT FROM older.winner, 'winner', NULL)
        ) AS fields
    FROM listed AS newer
    FULL JOIN (SELECT * REPLACE (number + 1 AS number) FROM listed) AS older
        USING (competition, season, number, match_id)
)
SELECT competition, season, snapshot_at, match_id, previous_at, change_type,
    if(change_type = 'CHANGED', fields, NULL) AS changed_fields
FROM compared JOIN snapshots USING (competition, season, number)
WHERE number > 1 AND (change_type <> 'CHANGED' OR fields <> '')
