WITH files AS (FROM match_files)
SELECT file_path, reason, strlen(content) AS content_bytes
FROM $checked_files
WHERE reason IS NOT NULL
