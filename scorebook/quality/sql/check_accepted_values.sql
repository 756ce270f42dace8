SELECT status AS value, count(*) AS occurrences
FROM raw_matches
-- Every match status that the provider documents.
WHERE status NOT IN (
    'FINISHED', 'SCHEDULED', 'TIMED', 'POSTPONED', 'CANCELLED', 'IN_PLAY', 'PAUSED', 'SUSPENDED'
)
GROUP BY status
