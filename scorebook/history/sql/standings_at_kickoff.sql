WITH finished AS (FROM $current_matches WHERE status = 'FINISHED'), places AS (
    SELECT DISTINCT ON (match_id, team_id) match_id, team_id, position, points,
        document.ingested_at::TIMESTAMP AS known_at
    FROM $standings_extract AS line
    JOIN standings_docs AS document USING (standings_id, competition)
    JOIN finished USING (competition, season)
    WHERE table_type = 'TOTAL' AND position IS NOT NULL AND known_at < match_timestamp
        AND team_id IN (home_team_id, away_team_id)
    ORDER BY known_at DESC, standings_id, table_index, line_index
)
SELECT finished.match_id, competition, season, home_result,
    host.position AS home_position, host.points AS home_table_points,
    host.known_at AS home_standings_at,
    guest.position AS away_position, guest.points AS away_table_points,
    guest.known_at AS away_standings_at,
    CASE
        WHEN host.position > guest.position THEN home_result = 'WIN'
        WHEN host.position < guest.position THEN home_result = 'LOSS'
        WHEN host.position = guest.position THEN false
    END AS upset
FROM finished
LEFT JOIN places AS host ON host.match_id = finished.match_id AND host.team_id = home_team_id
LEFT JOIN places AS guest ON guest.match_id = finished.match_id AND guest.team_id = away_team_id
