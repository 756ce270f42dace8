SELECT team_id AS team_a, opponent_id AS team_b, count(*) AS meetings,
    count(*) FILTER (result = 'W') AS wins_a, count(*) FILTER (result = 'D') AS draws,
    count(*) FILTER (result = 'L') AS wins_b, sum(goals_for)::BIGINT AS goals_a,
    sum(goals_against)::BIGINT AS goals_b,
    first(match_id ORDER BY match_timestamp DESC, match_id DESC) AS last_match_id
FROM $played_sides
WHERE team_id < opponent_id
GROUP BY ALL
