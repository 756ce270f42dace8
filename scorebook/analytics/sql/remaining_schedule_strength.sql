WITH kept AS (FROM $current_sides WHERE team_id <> opponent_id), rates AS (
    SELECT competition, season, team_id AS opponent_id, avg(points) AS rate
    FROM kept
    WHERE status = 'FINISHED'
    GROUP BY competition, season, team_id
)
SELECT competition, season, team_id, count(*) AS remaining,
    count(*) FILTER (venue = 'HOME') AS remaining_home, avg(rate) AS opponent_rate,
    first(match_id ORDER BY match_timestamp, match_id) AS next_match_id
FROM kept LEFT JOIN rates USING (competition, season, opponent_id)
WHERE status IN ('SCHEDULED', 'TIMED', 'POSTPONED', 'IN_PLAY', 'PAUSED', 'SUSPENDED')
GROUP BY ALL
