WITH staged AS (SELECT *, 0 AS league FROM $stg_matches)
SELECT team_id, team_name, COLUMNS('^(matches|points|goals_.*)') AS "away_\1"
FROM $venue_totals
WHERE venue = 'away'
