WITH responses AS $timed_responses
SELECT DISTINCT ON (failure.response_id) failure.response_id, failure.competition,
    failure.fetched_at AS failed_at, success.response_id AS recovery_id,
    success.fetched_at AS recovered_at
FROM responses AS failure
LEFT JOIN responses AS success
    ON NOT success.failed AND success.competition = failure.competition
    AND success.execution_date = failure.execution_date AND success.fetched_at > failure.fetched_at
    AND success.fetched_at <= failure.fetched_at + INTERVAL 20 MINUTES
WHERE failure.failed
ORDER BY success.fetched_at, success.response_id
