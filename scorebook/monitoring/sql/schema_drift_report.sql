WITH files AS (FROM match_files)
SELECT json_path, json_type, count(*) AS occurrences, count(DISTINCT file_path) AS files,
    min(day) AS first_date, max(day) AS last_date
FROM $json_values
JOIN (SELECT file_path, try(content ->> 'execution_date') AS day FROM files) USING (file_path)
GROUP BY ALL
