SELECT MAP {0: 'MONTH', 1: 'YEAR', 3: 'COMPETITION', 7: 'ALL'}[grouping(competition, year, month)]
        AS level,
    competition, year, month, count(*) AS matches,
    count(*) FILTER (home_result = 'WIN') AS home_wins,
    count(*) FILTER (home_result = 'DRAW') AS draws,
    count(*) FILTER (home_result = 'LOSS') AS away_wins,
    sum(total_goals)::BIGINT AS goals, avg(total_goals) AS mean_goals,
    median(total_goals) AS median_goals
FROM (
    SELECT *, year(match_timestamp)::INT AS year, month(match_timestamp)::INT AS month
    FROM $current_matches
    WHERE status = 'FINISHED'
)
GROUP BY ROLLUP (competition, year, month)
