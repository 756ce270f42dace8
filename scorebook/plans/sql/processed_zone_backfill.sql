WITH last_runs AS (
    FROM match_envelopes
    QUALIFY rank() OVER (
        PARTITION BY competition, execution_date ORDER BY ingested_at::TIMESTAMP DESC
    ) = 1
)
SELECT execution_date, year, month, count(*) AS row_count, count(DISTINCT match_id) AS matches,
    sum(total_goals)::BIGINT AS total_goals
FROM $accepted_entries
WHERE envelope_id IN (
    SELECT min(envelope_id)
    FROM last_runs
    GROUP BY ingested_at, execution_date, source, competition, data
)
GROUP BY ALL
