-- One row per match and ingestion time, numbered from the earliest.
SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY seen_at) AS version
FROM (SELECT DISTINCT ON (match_id, seen_at) * FROM $match_rows ORDER BY age)
