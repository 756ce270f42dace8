SELECT competition, season, team_id, count(*) AS played,
    count(*) FILTER (half_time_lead > 0) AS led, count(*) FILTER (half_time_lead < 0) AS trailed,
    count(*) FILTER (half_time_lead < 0 AND result = 'W') AS comeback_wins,
    sum(if(half_time_lead < 0, points, 0))::BIGINT AS points_recovered,
    count(*) FILTER (half_time_lead > 0 AND result <> 'W') AS leads_lost,
    sum(if(half_time_lead > 0, 3 - points, 0))::BIGINT AS points_dropped
FROM $played_sides
WHERE half_time_lead IS NOT NULL AND result IS NOT NULL
GROUP BY ALL
