SELECT DISTINCT ON (match_id) * EXCLUDE (seen_at, age) FROM $match_rows ORDER BY age
