SELECT competition, from_status, status AS to_status, count(*) AS transitions,
    count(DISTINCT match_id) AS matches,
    count(*) / sum(count(*)) OVER (PARTITION BY competition, from_status) AS share
FROM (
    SELECT *, lag(status) OVER (PARTITION BY match_id ORDER BY version) AS from_status
    FROM $match_versions
)
WHERE version > 1 AND from_status IS DISTINCT FROM status
GROUP BY competition, from_status, status
