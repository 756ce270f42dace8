WITH staged AS (SELECT *, 0 AS league FROM $stg_matches)
SELECT * EXCLUDE (league) FROM $ranked_teams
