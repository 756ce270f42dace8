SELECT match_id AS value, count(*) AS occurrences
FROM raw_matches
GROUP BY match_id
HAVING count(match_id) > 1
