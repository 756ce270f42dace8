-- The pages of each competition's last successful fetch of a date that are JSON objects.
SELECT *, replace(strftime(timezone('UTC', fetched_at), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
    AS ingested_at
FROM (
    FROM api_responses
    WHERE http_status = 200
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY competition, execution_date)
)
WHERE try(json_type(body)) = 'OBJECT'
