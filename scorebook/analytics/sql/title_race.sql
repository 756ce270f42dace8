WITH teams AS (
    SELECT competition, season, team_id, sum(if(status = 'FINISHED', points, 0))::BIGINT AS earned,
        count(*) FILTER (status <> 'FINISHED') AS remaining, earned + 3 * remaining AS max_points
    FROM $current_sides
    WHERE status IN (
        'FINISHED', 'SCHEDULED', 'TIMED', 'POSTPONED', 'IN_PLAY', 'PAUSED', 'SUSPENDED'
    )
    GROUP BY competition, season, team_id
), bounded AS (
    SELECT competition, season, own.team_id, own.earned AS points, own.remaining, own.max_points,
        1 + count(*) FILTER (rival.earned > own.max_points) AS best_position,
        1 + count(*) FILTER (rival.team_id <> own.team_id AND rival.max_points >= own.earned)
            AS worst_position
    FROM teams AS own JOIN teams AS rival USING (competition, season)
    GROUP BY ALL
)
SELECT *,
    CASE WHEN worst_position = 1 THEN 'CLINCHED' WHEN best_position > 1 THEN 'OUT' ELSE 'OPEN' END
        AS outlook
FROM bounded
