-- The responses with their times as zone-less UTC, and whether each failed.
SELECT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at),
    http_status IS DISTINCT FROM 200 AS failed
FROM api_responses
