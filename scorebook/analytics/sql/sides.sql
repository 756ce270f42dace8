-- One row per side with a team id of a relation `matches`, which the caller defines.
SELECT *, CASE result WHEN 'W' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS points,
    goals_for - goals_against AS margin
FROM (
    SELECT *, 'HOME' AS venue, home_team_id AS team_id, home_team_name AS team_name,
        away_team_id AS opponent_id, coalesce(home_score, 0) AS goals_for,
        coalesce(away_score, 0) AS goals_against, home_score_ht - away_score_ht AS half_time_lead,
        MAP {'WIN': 'W', 'DRAW': 'D', 'LOSS': 'L'}[home_result] AS result
    FROM matches
    UNION ALL
    SELECT *, 'AWAY', away_team_id, away_team_name, home_team_id, coalesce(away_score, 0),
        coalesce(home_score, 0), away_score_ht - home_score_ht,
        MAP {'WIN': 'L', 'DRAW': 'D', 'LOSS': 'W'}[home_result]
    FROM matches
)
WHERE team_id IS NOT NULL
