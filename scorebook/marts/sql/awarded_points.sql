-- The finished matches of a relation `staged`, which the caller defines, with their points.
SELECT *,
    MAP {'WIN': 3, 'DRAW': 1, 'LOSS': 0}[home_result]::BIGINT AS home_points,
    MAP {'WIN': 0, 'DRAW': 1, 'LOSS': 3}[home_result]::BIGINT AS away_points,
    home_score - away_score AS home_goal_diff
FROM staged
WHERE status = 'FINISHED'
