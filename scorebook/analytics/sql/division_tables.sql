SELECT competition, season, stage, team_id, count(*) AS played, sum(points)::BIGINT AS points,
    sum(margin)::BIGINT AS goal_difference,
    rank() OVER (division ORDER BY sum(points) DESC, sum(margin) DESC) AS position,
    count(*) OVER division AS teams,
    (max(sum(points)) OVER division - sum(points))::BIGINT AS points_behind
FROM $played_sides
WHERE stage = 'LEAGUE' OR starts_with(stage, 'DIVISION_')
GROUP BY competition, season, stage, team_id
WINDOW division AS (PARTITION BY competition, season, stage)
