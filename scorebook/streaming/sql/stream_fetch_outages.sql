WITH marked AS (
    SELECT *,
        fetched_at - lag(fetched_at) OVER (PARTITION BY competition ORDER BY fetched_at) AS pause
    FROM $timed_responses
    WHERE failed
), numbered AS (
    SELECT *,
        count(*) FILTER (pause >= INTERVAL 15 MINUTES)
            OVER (PARTITION BY competition ORDER BY fetched_at) AS outage
    FROM marked
)
SELECT competition, min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
    count(*) AS failures, count(*) FILTER (http_status IS NULL) AS timeouts,
    count(*) FILTER (http_status = 429) AS rate_limited, max(attempt) >= 4 AS retries_exhausted
FROM numbered
GROUP BY competition, outage
