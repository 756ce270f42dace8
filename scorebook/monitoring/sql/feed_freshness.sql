SELECT competition, count(*) AS responses, count(*) FILTER (failed) AS failures,
    count(*) FILTER (attempt > 1) AS retries, last_success_at,
    (epoch_us(last_request_at) - epoch_us(last_success_at)) / 3600000000 AS age_hours,
    count(*) FILTER (failed AND coalesce(fetched_at > last_success_at, true)) AS failures_since,
    coalesce(age_hours > 24, true) AS is_stale
FROM (
    SELECT *, max(fetched_at) OVER () AS last_request_at,
        max(fetched_at) FILTER (NOT failed) OVER (PARTITION BY competition) AS last_success_at
    FROM $timed_responses
)
GROUP BY competition, last_success_at, last_request_at
