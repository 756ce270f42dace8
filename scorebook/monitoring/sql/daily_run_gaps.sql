WITH calendar AS (
    SELECT competition, unnest((
        SELECT generate_series(min(execution_date)::DATE, max(execution_date)::DATE, INTERVAL 1 DAY)
        FROM api_responses
    ))::DATE AS day
    FROM (SELECT DISTINCT competition FROM api_responses)
), uncovered AS (
    SELECT competition, day, count(response_id) AS responses,
        day - (row_number() OVER (PARTITION BY competition ORDER BY day))::INT AS gap
    FROM calendar
    LEFT JOIN (SELECT *, execution_date::DATE AS day FROM api_responses) USING (competition, day)
    GROUP BY competition, day
    HAVING count(*) FILTER (http_status = 200) = 0
)
SELECT competition, min(day) AS gap_start, max(day) AS gap_end, count(*) AS days,
    sum(responses)::BIGINT AS failed_responses
FROM uncovered
GROUP BY competition, gap
