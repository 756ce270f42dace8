-- The sides of the finished matches that have two teams, a result and a kick-off.
FROM $played_sides
WHERE team_id <> opponent_id AND result IS NOT NULL AND match_timestamp IS NOT NULL
