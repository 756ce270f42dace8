-- Matches, points, goal difference and position from a relation `matches` that the caller defines.
SELECT competition, season, team_id, count(*) AS played, sum(points)::BIGINT AS points,
    sum(margin)::BIGINT AS goal_difference,
    rank() OVER (PARTITION BY competition, season ORDER BY sum(points) DESC, sum(margin) DESC)
        AS position
FROM $sides
WHERE status = 'FINISHED'
GROUP BY competition, season, team_id
