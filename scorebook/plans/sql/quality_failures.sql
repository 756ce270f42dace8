WITH staged AS $stg_matches, teams AS $dim_teams, cells (model, column_name, id, value) AS (
    SELECT 'stg_matches', 'match_id', match_id, match_id::TEXT FROM staged
    UNION ALL SELECT 'stg_matches', 'home_team_id', match_id, home_team_id::TEXT FROM staged
    UNION ALL SELECT 'stg_matches', 'away_team_id', match_id, away_team_id::TEXT FROM staged
    UNION ALL SELECT 'dim_teams', 'team_id', team_id, team_id::TEXT FROM teams
    UNION ALL SELECT 'dim_teams', 'total_points', team_id, total_points::TEXT FROM teams
    UNION ALL SELECT 'fct_matches', 'match_id', match_id, match_id::TEXT FROM $fct_matches
)
SELECT model, column_name, 'not_null' AS check_name, id AS record_id, value AS bad_value,
    1::BIGINT AS occurrences
FROM cells
WHERE value IS NULL
UNION ALL
SELECT model, column_name, 'unique', NULL, value, count(*)
FROM cells
WHERE column_name IN ('match_id', 'team_id')
GROUP BY ALL
HAVING count(value) > 1
UNION ALL
SELECT 'stg_matches', 'status', 'accepted_values', NULL, status, count(*)
FROM staged
WHERE status IN (SELECT value FROM $check_accepted_values)
GROUP BY ALL
