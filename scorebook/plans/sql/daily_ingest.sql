WITH files AS (
    SELECT response_id AS file_path,
        json_object(
            'ingested_at', ingested_at, 'execution_date', execution_date,
            'competition', competition, 'data', try(body::JSON)
        ) AS content
    FROM $landed_responses
    WHERE execution_date = (SELECT max(execution_date) FROM api_responses)
), envelopes AS (
    FROM $checked_files WHERE reason IS NULL
)
SELECT * EXCLUDE (file_path, content, reason, entry_index, year, month) FROM $cleaned_entries
