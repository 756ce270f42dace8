SELECT club_id,
    first(team_name ORDER BY match_timestamp DESC, team_name) FILTER (team_name IS NOT NULL)
        AS club_name,
    count(DISTINCT team_id) AS team_ids, count(*) AS played, sum(points)::BIGINT AS points,
    sum(margin)::BIGINT AS goal_difference,
    rank() OVER (ORDER BY sum(points) DESC, sum(margin) DESC) AS position
FROM $played_sides JOIN $team_identity_resolution USING (team_id)
GROUP BY club_id
