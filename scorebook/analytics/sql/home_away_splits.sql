SELECT competition, season, venue, team_id, count(*) AS played, sum(points)::BIGINT AS points,
    sum(goals_for)::BIGINT AS goals_for, sum(goals_against)::BIGINT AS goals_against,
    sum(points) / count(*) AS points_per_match,
    rank() OVER (
        PARTITION BY competition, season, venue ORDER BY sum(points) DESC, sum(margin) DESC
    ) AS position
FROM $played_sides
GROUP BY competition, season, venue, team_id
