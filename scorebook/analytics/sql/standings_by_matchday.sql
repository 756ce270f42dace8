WITH played AS $played_sides, tables AS (
    SELECT competition, season, days.matchday, team_id, count(*) AS played,
        sum(points)::BIGINT AS points, sum(margin)::BIGINT AS goal_difference,
        rank() OVER (
            PARTITION BY competition, season, days.matchday
            ORDER BY sum(points) DESC, sum(margin) DESC
        ) AS position
    FROM (
        SELECT DISTINCT competition, season, matchday
        FROM $current_matches
        WHERE status = 'FINISHED'
    ) AS days
    JOIN played USING (competition, season)
    WHERE played.matchday <= days.matchday
    GROUP BY competition, season, days.matchday, team_id
)
SELECT *,
    lag(position) OVER (PARTITION BY competition, season, team_id ORDER BY matchday) - position
        AS places_gained
FROM tables
