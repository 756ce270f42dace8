WITH kept AS (
    FROM $current_sides
    WHERE team_id <> opponent_id AND (stage = 'LEAGUE' OR starts_with(stage, 'DIVISION_'))
), teams AS (
    SELECT DISTINCT competition, season, stage, team_id FROM kept
), due AS (
    SELECT competition, season, stage, host.team_id AS home_team_id, guest.team_id AS away_team_id
    FROM teams AS host JOIN teams AS guest USING (competition, season, stage)
    WHERE host.team_id <> guest.team_id
)
SELECT competition, season, stage, home_team_id, away_team_id, count(match_id) AS listed,
    if(count(match_id) = 0, 'MISSING', 'REPEATED') AS problem
FROM due
LEFT JOIN (FROM kept WHERE venue = 'HOME')
    USING (competition, season, stage, home_team_id, away_team_id)
GROUP BY ALL
HAVING listed <> 1
