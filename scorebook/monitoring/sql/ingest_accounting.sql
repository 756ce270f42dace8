WITH files AS (
    SELECT response_id AS file_path, json_object('data', try(body::JSON)) AS content
    FROM $landed_responses
), fates AS (
    SELECT responses.competition, responses.execution_date, len(data.matches) AS entries,
        CASE
            WHEN http_status IS DISTINCT FROM 200 THEN 'FAILED'
            WHEN fetched_at < max(fetched_at) FILTER (http_status = 200) OVER run THEN 'SUPERSEDED'
            WHEN file_path IS NULL THEN 'NOT_JSON'
            ELSE coalesce(reason, 'PASSED')
        END AS fate
    FROM api_responses AS responses LEFT JOIN $checked_files ON file_path = response_id
    WINDOW run AS (PARTITION BY responses.competition, responses.execution_date)
)
SELECT competition, execution_date, count(*) AS responses,
    count(*) FILTER (fate = 'FAILED') AS failed,
    count(*) FILTER (fate = 'SUPERSEDED') AS superseded,
    count(*) FILTER (fate = 'NOT_JSON') AS not_json,
    count(*) FILTER (fate = 'SCHEMA_MISMATCH') AS schema_mismatch,
    count(*) FILTER (fate = 'EMPTY') AS empty,
    count(*) FILTER (fate = 'NULL_ID') AS null_id,
    count(*) FILTER (fate = 'PASSED') AS passed,
    sum(if(fate = 'PASSED', entries, 0))::BIGINT AS accepted_rows
FROM fates
GROUP BY competition, execution_date
