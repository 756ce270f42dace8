SELECT competition, season, team_id,
    first(team_name ORDER BY match_timestamp DESC, team_name) FILTER (team_name IS NOT NULL)
        AS team_name,
    count(*) AS played, count(*) FILTER (result = 'W') AS won,
    count(*) FILTER (result = 'D') AS drawn, count(*) FILTER (result = 'L') AS lost,
    sum(points)::BIGINT AS points, sum(goals_for)::BIGINT AS goals_for,
    sum(goals_against)::BIGINT AS goals_against, sum(margin)::BIGINT AS goal_difference,
    rank() OVER (PARTITION BY competition, season ORDER BY sum(points) DESC, sum(margin) DESC)
        AS position
FROM $played_sides
GROUP BY competition, season, team_id
