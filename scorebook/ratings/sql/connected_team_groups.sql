WITH RECURSIVE links AS (
    SELECT DISTINCT team_id, opponent_id FROM $played_sides
), reached (team_id, origin) AS (
    SELECT team_id, team_id FROM links
    UNION
    SELECT opponent_id, origin FROM reached JOIN links USING (team_id) WHERE origin < opponent_id
)
SELECT team_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY team_id
