WITH lines AS (
    SELECT line.*, ingested_at::TIMESTAMP AS known_at
    FROM $standings_extract AS line JOIN standings_docs USING (standings_id)
    WHERE table_type = 'TOTAL' AND team_id IS NOT NULL AND season IS NOT NULL
), compared AS (
    SELECT standings_id, table_index, line_index, lines.team_id, lines.played, lines.points,
        count(own.match_id) AS own_played, coalesce(sum(own.points), 0)::BIGINT AS own_points
    FROM lines LEFT JOIN $played_sides AS own
        ON own.competition = lines.competition AND own.season = lines.season
        AND own.team_id = lines.team_id AND own.match_timestamp < lines.known_at
    GROUP BY ALL
)
SELECT *,
    CASE
        WHEN played IS NULL OR points IS NULL THEN 'INCOMPLETE'
        WHEN played <> own_played THEN 'PLAYED_DIFFERS'
        WHEN points <> own_points THEN 'POINTS_DIFFER'
        ELSE 'AGREES'
    END AS verdict
FROM compared
